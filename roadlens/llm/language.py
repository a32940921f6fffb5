"""Language identification: known words first, then ever shorter character n-grams.

The model holds log frequencies of words and of character n-grams by language, counted on
labelled texts. A word that the model knows votes with its own frequencies; an unseen one
with those of its longest n-grams that are known. A text's votes add up to a probability
for each language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import cut_lineage

from .texts import documents, slices

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5  # characters of an n-gram, word borders included
UNKNOWN = "und"


def grams(word: str, length: int) -> list[str]:
    """The character n-grams of a word between its border marks."""
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies of words (order 0) and n-grams (their length as order) by language."""

    def __init__(self, rows: list[tuple[str, int, str, int]]):
        """``rows`` are (language, order, gram, count)."""
        self.languages = sorted({r[0] for r in rows})
        column = {name: i for i, name in enumerate(self.languages)}
        at: dict[tuple[int, str], int] = {}
        for _, order, gram, _ in rows:
            at.setdefault((order, gram), len(at))
        counts = np.full((len(at), len(column)), 0.5)
        for language, order, gram, count in rows:
            counts[at[order, gram], column[language]] += count
        orders = np.fromiter((order for order, _ in at), np.int64, len(at))
        for order in range(LONGEST + 1):
            counts[orders == order] /= counts[orders == order].sum(axis=0)
        self.votes = np.log(counts)
        self.words = {gram: i for (order, gram), i in at.items() if not order}
        self.grams = {gram: i for (order, gram), i in at.items() if order}

    def known(self, word: str) -> list[int]:
        """Entries that vote for a word: its own, or those of its longest n-grams that are known."""
        if (at := self.words.get(word)) is not None:
            return [at]
        for length in range(LONGEST, 0, -1):
            if known := [self.grams[g] for g in grams(word, length) if g in self.grams]:
                return known
        return []

    def vote(self, words: Iterable[str]) -> np.ndarray:
        """Log frequency of each word by language; no preference if nothing of a word is known."""
        known = [self.known(w) for w in words]
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        votes, full = np.zeros((len(known), len(self.languages))), np.flatnonzero(sizes)
        if len(full):
            entries = self.votes[np.fromiter(chain.from_iterable(known), np.int64, sizes.sum())]
            votes[full] = np.add.reduceat(entries, (np.cumsum(sizes) - sizes)[full]) / sizes[full][:, None]
        return votes

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Most likely language of each text and its probability; ``und`` and 0 without a letter."""
        words = [LETTERS.findall(text.lower()) for text in texts]
        names = {w: i for i, w in enumerate(set().union(*words))}
        lettered = np.array([any(map(str.isalpha, w)) for w in names], bool)
        found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if self.languages and names:
            votes = self.vote(names)
            sizes = np.array([len(w) for w in words])
            at = np.fromiter(map(names.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
            full = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[full]
            total = np.add.reduceat(votes[at], first)
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            known = np.logical_or.reduceat(lettered[at], first)
            found[full[known]] = np.array(self.languages, object)[chance.argmax(axis=1)[known]]
            score[full[known]] = chance.max(axis=1)[known]
        return found.tolist(), score.tolist()


def fit_languages(labelled: DataFrame, most_texts: int = 5_000, least_share: float = 2e-5) -> LanguageModel:
    """Count words and n-grams of labelled texts (``text`` and ``lang``) and keep the frequent ones.

    The model is fitted on a sample of about ``most_texts`` texts, chosen by a hash of the
    text. It holds the words, and the n-grams of each length, that make up at least
    ``least_share`` of those of their language. A rare language so keeps its vocabulary, and
    the model's size doesn't grow with the corpus. Copies of a text in one language count once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for part in slices(texts, 1_000_000):
                    found = Counter(chain.from_iterable(LETTERS.findall(t.lower()) for t in texts[part]))
                    pieces = Counter()
                    for word, n in found.items():
                        for length in range(1, LONGEST + 1):
                            for gram in grams(word, length):
                                pieces[length, gram] += n
                    rows = [(language, 0, w, n) for w, n in found.items()]
                    rows += [(language, length, g, n) for (length, g), n in pieces.items()]
                    yield pd.DataFrame(rows, columns=["lang", "order", "gram", "n"])

    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    share = min(1.0, most_texts / max(1, labelled.select("lang", "hash").distinct().count()))
    sample = labelled.filter(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["lang", "hash"])
    counts = (sample.select("lang", "text").mapInPandas(count, "lang string, order int, gram string, n long")
                    .groupBy("lang", "order", "gram").agg(F.sum("n").alias("n")))
    counts = cut_lineage(counts)
    all_of_kind = counts.groupBy("lang", "order").agg(F.sum("n").alias("all"))
    frequent = counts.join(all_of_kind, ["lang", "order"]).filter(F.col("n") >= least_share * F.col("all"))
    return LanguageModel([tuple(r) for r in frequent.select("lang", "order", "gram", "n").orderBy("order", "gram", "lang").collect()])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its probability) to ``docs``.

    A null text, and one without a letter, is ``und`` with score 0. Columns of these names
    are replaced, all others stay; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            found = [shared.value.predict(texts[part]) for part in slices(texts)]
            yield pd.DataFrame({"lang_pred": [x for langs, _ in found for x in langs],
                                "score": [x for _, scores in found for x in scores]})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict(text)).select(*kept, "_found.lang_pred", "_found.score")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the documents that aren't held out."""
    model = fit_languages(documents(spark, folder, "doc_id", "text", "lang").filter(~held_out()))
    found = identify_language(documents(spark, folder, "doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
