"""Token counts of texts under a piece vocabulary, without building the tokens.

A byte-pair tokenizer joins the neighbouring symbols whose union ranks first, again and
again. Only the number of symbols left at the end matters here, so the words of many texts
are held as one ragged numpy array and merged in step: in each round every word joins its
own lowest-ranked pair, and wherever it occurs if the result can't depend on their order. No piece of the vocabulary continues over a
space, therefore words can be merged apart from each other and each distinct word only once.
In the same way a word is cut between two characters that no piece holds side by side, so
long words, and texts without spaces, take few rounds too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import WordTable, documents, slices, tokenizer_file

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN = np.iinfo(np.int64).max
LAST_CODE = 0x110000


class PieceMerger:
    """Counts the pieces into which a sentencepiece BPE model with byte fallback cuts words."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {model.id_to_piece(i): i for i in normal}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("a piece of this model continues over a space")
        #: Symbol of each character; one outside the vocabulary falls back to its UTF-8 bytes.
        points = np.arange(LAST_CODE)
        self.symbol = size + 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        #: Characters that some piece holds side by side.
        self.beside = np.unique([ord(a) * LAST_CODE + ord(b) for piece in ids for a, b in zip(piece, piece[1:])])
        self.base = size + 5
        self.pieces = np.ones(self.base, np.int64)
        self.pieces[size + 1:] = (1, 2, 3, 4)
        self.space = ids[SPACE]
        scores = {i: model.get_score(i) for i in normal}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        joins = {}
        for piece, i in ids.items():
            if piece.strip(SPACE):
                for cut in range(1, len(piece)):
                    left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                    if left is not None and right is not None:
                        joins[left * self.base + right] = (order[scores[i]], i)
        self.keys = np.array(sorted(joins), np.int64)
        self.ranks = np.array([joins[k][0] for k in self.keys.tolist()] + [UNKNOWN], np.int64)
        self.joined = np.array([joins[k][1] for k in self.keys.tolist()] + [0], np.int64)
        # A piece may be joined everywhere at once if nothing ranks before or with it that it is a part of.
        next_rank = np.full(self.base, UNKNOWN)
        for side in np.divmod(self.keys, self.base):
            np.minimum.at(next_rank, side, self.ranks[:-1])
        tied = np.bincount([order[score] for score in scores.values()])[self.ranks[:-1]] > 1
        self.together = np.append((next_rank[self.joined[:-1]] > self.ranks[:-1]) & ~tied, False)
        self.reach = 2 * max(map(len, ids))
        self.longest_blank = max(len(p) for p in ids if not p.strip(SPACE))
        self.blank_pieces = {len(p) for p in ids if not p.strip(SPACE)}

    def pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each index in ``at``, the entry that joins the symbol there with the next one of its word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.base + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found[(self.keys[found] != keys) | (owner[at] != owner[after]) | (at == after)] = len(self.keys)
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word, its pieces with one space before it, and whether that space stays alone."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begins = np.zeros(len(codes), bool)
        begins[np.cumsum(lengths) - lengths] = True
        owner = np.cumsum(begins | ~np.isin(np.roll(codes, 1) * LAST_CODE + codes, self.beside)) - 1  # a part of a word
        symbols, first_parts = self.symbol[codes], owner[begins]
        joins = self.pairs(symbols, owner, np.arange(len(symbols)))
        count, alone = np.zeros(owner[-1] + 1, np.int64), np.zeros(owner[-1] + 1, bool)
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(first, append=len(symbols))
            rank = self.ranks[joins]
            best = np.minimum.reduceat(rank, first)
            over = best == UNKNOWN
            if over.any():
                ended = owner[first[over]]
                count[ended] = np.add.reduceat(self.pieces[symbols], first)[over]
                alone[ended] = symbols[first[over]] == self.space
            spots = np.flatnonzero((rank == np.repeat(best, lengths)) & (rank != UNKNOWN))
            # Such pairs may overlap, as in a run of one letter: from the left, every second one joins.
            run = np.maximum.accumulate(np.where(np.diff(spots, prepend=-2) > 1, np.arange(len(spots)), 0))
            # Others wait for the pair on their left, unless it is too far away for its piece to reach them.
            leftmost = (np.diff(owner[spots], prepend=-1) != 0) | (np.diff(spots, prepend=0) > self.reach)
            spots = spots[leftmost | self.together[joins[spots]] & ((np.arange(len(spots)) - run) % 2 == 0)]
            symbols[spots] = self.joined[joins[spots]]
            keep = np.repeat(~over, lengths)
            keep[spots + 1] = False
            spots = np.cumsum(keep)[spots] - 1
            symbols, owner, joins = symbols[keep], owner[keep], joins[keep]
            if len(spots):
                joins[spots] = self.pairs(symbols, owner, spots)
                before = spots[spots > 0] - 1
                joins[before] = self.pairs(symbols, owner, before)
        return np.add.reduceat(count, first_parts), alone[first_parts]

    def count(self, words: list[str]) -> list[int]:
        """Pieces of each word with one space before it."""
        return self.merge(words)[0].tolist()

    def stands_alone(self, word: str) -> bool:
        """Whether the space before ``word`` is a piece of its own."""
        return bool(self.merge([word])[1][0])

    def blank(self, length: int) -> int:
        """Pieces of a run of spaces: they all rank alike, so the leftmost pair joins first."""
        whole, rest = divmod(length, self.longest_blank)
        left = 0
        while rest:
            take = 1
            while take < rest and take + 1 in self.blank_pieces:
                take += 1
            left, rest = left + 1, rest - take
        return whole + left


def piece_counts(texts: list[str], merger: PieceMerger, words: WordTable) -> list[int]:
    """Tokens of each text, as the model's own library counts them; 0 for an empty text."""
    parts = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
    words.learn(set().union(*parts))
    counts = []
    for text, part in zip(texts, parts, strict=True):
        total = sum(map(words.__getitem__, part))
        if "" in part:  # runs of spaces, counting the one that the library puts before a text
            for run, word in re.findall("( {2,}| $)([^ ]*)", " " + text.replace(SPACE, " ")):
                alone = not word or merger.stands_alone(word)
                total += merger.blank(len(run) - (not alone)) - len(run) + (not alone)
        counts.append(total)
    return counts


def count_tokens(docs: DataFrame, model_file: str, limit: int, text: str = "text") -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to ``docs``.

    A null or empty text has no bytes and no tokens. Columns of these names are replaced,
    all others stay. Rows are independent, so repeated rows and an empty table need nothing.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger = PieceMerger(model_file)
        words = WordTable(merger.count)
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([n for part in slices(texts) for n in piece_counts(texts[part], merger, words)],
                            dtype="int64")

    tokens = F.pandas_udf(count, "long")
    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
                             "n_tokens": tokens(text)}).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 4096 tokens."""
    counted = count_tokens(documents(spark, folder, "doc_id", "text"), tokenizer_file("piece_bpe_32k.model"), 4096)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
