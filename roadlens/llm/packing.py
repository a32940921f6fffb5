"""Packing of documents into token sequences of several context sizes.

Every document is cut into full windows of the largest context and a rest. Rests are routed
to the smallest context that holds them. Packing goes from the largest context to the
smallest: a window opens with the longest rest left, its gap is filled with rests of the
same and of shorter contexts, the longest that fits first, and a window that comes out
exactly full is done. One that does not grows to the next context, so only windows of the
largest context can end with padding. Where that would leave a wide gap, the rests are cut
at the context sizes, which gives full windows of these sizes and short ends that pack well.

Token ids never leave the task that made them: what is shuffled is a few numbers for each
piece, and packing works on groups of pieces of bounded size.
"""

from __future__ import annotations

import zlib
from base64 import b64decode
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import documents, tokenizer_file

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: How the vocabulary's tokenizer cuts a text before merging bytes.
TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def byte_encoding(file: str):
    """The byte-level tokenizer of a rank file; each worker process builds it once.

    Gives the same ids as the tokenizers library with the same vocabulary and its default
    settings: the text of the end-of-text token counts as that token.
    """
    from tiktoken import Encoding

    with open(file, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding(file, pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut_sizes(length: int, contexts: tuple[int, ...]) -> list[int]:
    """``length`` as full contexts, the largest first, and an end shorter than all of them."""
    sizes = []
    for context in sorted(contexts, reverse=True):
        sizes += [context] * (length // context)
        length %= context
    return sizes + [length] * (length > 0)


def checksums(ids: np.ndarray, start: int, sizes: list[int]) -> list[int]:
    """CRC-32 of consecutive runs of ids from ``start`` on."""
    ends = np.cumsum([start, *sizes]).tolist()
    return [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def cut_pieces(docs: DataFrame, ranks: str, contexts: tuple[int, ...], end_id: int) -> DataFrame:
    """The pieces of every document: full windows of the largest context, and the rest.

    Each document's ids are followed by ``end_id``, so an empty or null text has one id.
    ``cut_crc32`` has the checksums that the rest's parts get if ``cut_sizes`` cuts it.
    """

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long,cut_crc32:array<long>>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding, window = byte_encoding(ranks), max(contexts)
        for batch in batches:
            found = []
            for text in batch:
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                total = len(ids)
                sizes = [min(window, total - at) for at in range(0, total, window)]
                found.append([{"start": i * window, "length": size, "ids_crc32": whole, "doc_tokens": total,
                               "cut_crc32": checksums(ids, i * window, cut_sizes(size, contexts))}
                              for i, (size, whole) in enumerate(zip(sizes, checksums(ids, 0, sizes), strict=True))])
            yield pd.Series(found)

    return docs.select("doc_id", F.explode(cut("text")).alias("piece")).select("doc_id", "piece.*")


def fill_windows(lengths: np.ndarray, contexts: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece and its offset there; windows are numbered from 0."""
    largest = max(contexts)
    waiting: dict[int, list[int]] = {}
    for i, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append(i)
    sizes = sorted(waiting)
    window, offset, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while sizes:
        filled, context = 0, min(c for c in contexts if c >= sizes[-1])
        while True:
            at = bisect_right(sizes, context - filled) - 1
            if at >= 0:
                size = sizes[at]
                piece = waiting[size].pop()
                if not waiting[size]:
                    del sizes[at], waiting[size]
                window[piece], offset[piece] = number, filled
                filled += size
            elif filled < context < largest:
                context = min(c for c in contexts if c > context)
            if filled == context or at < 0 and context == largest:
                break
        number += 1
    return window, offset


def break_up(rows: pd.DataFrame, contexts: tuple[int, ...]) -> pd.DataFrame:
    """The rows' pieces, cut at the context sizes."""
    rows = rows.assign(length=[cut_sizes(n, contexts) for n in rows["length"]], ids_crc32=rows["cut_crc32"])
    rows = rows.explode(["length", "ids_crc32"]).astype({"length": "int64", "ids_crc32": "int64"})
    before = rows["length"].groupby(level=0).cumsum() - rows["length"]
    return rows.assign(start=rows["start"] + before)


def pack_pieces(pieces: DataFrame, groups: int, contexts: tuple[int, ...], step: int) -> DataFrame:
    """Adds ``sequence_id``, ``offset`` and ``step_id`` to pieces.

    Pieces are dealt into ``groups`` by document and packed group by group. The sequences
    of a group are dealt into steps of about ``step`` sequences in turns, the longest
    first, so that the steps of training hold about equally many tokens.
    """

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "length", "ids_crc32"], ignore_index=True)
        window, offset = fill_windows(rows["length"].to_numpy(), contexts)
        filled = np.bincount(window, weights=rows["length"]).astype(int)
        wide = (max(contexts) - filled > max(contexts) // 128) & ~np.isin(filled, contexts)
        kept, loose = rows[~wide[window]], break_up(rows[wide[window]], contexts)
        again, place = fill_windows(loose["length"].to_numpy(), contexts)
        rows = pd.concat([kept, loose], ignore_index=True)
        window = np.unique(np.concatenate([window[~wide[window]], len(filled) + again]), return_inverse=True)[1]
        offset = np.concatenate([offset[kept.index], place])
        filled = np.bincount(window, weights=rows["length"])
        steps = max(1, round(len(filled) / step))
        turn = np.arange(len(filled)) % (2 * steps)
        dealt = np.empty(len(filled), np.int64)
        dealt[np.argsort(-filled, kind="stable")] = np.minimum(turn, 2 * steps - 1 - turn)
        base = int(key[0]) << 32
        return rows.drop(columns=["group", "cut_crc32"]).assign(
            sequence_id=base + window, offset=offset, step_id=base + dealt[window])

    group = F.pmod(F.xxhash64("doc_id", F.floor(F.col("start") / (1 << 20))), F.lit(groups))
    return (pieces.withColumn("group", group).groupBy("group")
                  .applyInPandas(pack, f"{PIECES}, sequence_id long, offset long, step_id long"))


def pack_documents(docs: DataFrame, ranks: str, contexts: tuple[int, ...] = (128, 256, 512, 1024),
                   end_id: int = 0, group_size: int = 10_000, step: int = 64) -> DataFrame:
    """Pack the texts of ``docs`` into sequences of at most the largest of ``contexts``.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and ``step_id``, the
    training step that the sequence belongs to. A null or empty text is a single end id.
    Other columns of ``docs`` are ignored, repeated rows are packed as often as they
    occur, and an empty table gives no pieces. ``group_size`` is the number of documents
    packed together, which bounds what a task holds.
    """
    groups = max(1, docs.count() // group_size)
    return pack_pieces(cut_pieces(docs, ranks, contexts, end_id), groups, contexts, step)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
