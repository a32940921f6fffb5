"""Passages that texts share, found with a sparse suffix array.

Sorting the suffixes of all texts would shuffle the whole corpus once for each word. Only
suffixes at minimisers are kept: the words where the least hash of some stretch of the text
begins. Equal passages have equal minimisers, and every passage of the sought length has
one, so no such passage is missed. The kept suffixes are sorted by the words that follow,
compared with their neighbours, and the matches extended to the left and to the right.
Longer passages come out as overlapping matches, which are united.

A suffix in a frequent phrase has more suffixes with equal first words than neighbours. The
passages of the sought length around it are hashed, and equal hashes found by counting.
Each of them belongs to one suffix, so it is counted once for each place where it stands.

Sorting deals the suffixes out by range, so the many copies of a frequent passage spread
over tasks. Suffixes that may have equals in the next range are hashed like frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.session import cut_lineage

from .texts import documents, slices

SEED_WORDS = 8  # hashed together at each word
NEIGHBOURS = 4  # compared on each side
TOGETHER = 20_000  # sorted suffixes compared at once
SUFFIXES = "doc_id long, at long, seed long, after binary, before binary, first int, last int"
MATCHES = "doc_id long, start long, end long, others array<long>, begin long, hashes array<long>"
LETTERS = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64)  # a number for each byte
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXER = np.uint64(0xD6E8FEB86659FD93)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (width - step)], values[width - step:])


def minimisers(seeds: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the least seed of ``width`` neighbours in one text stands, the leftmost of equal ones.

    ``ends`` has for each index where its text ends. Also returns where the first and the last
    neighbours begin that have this least seed.
    """
    if len(seeds) < width:
        return (np.zeros(0, np.int64),) * 3
    low = np.uint64((1 << 32) - 1)
    least = sliding(seeds & ~low | np.arange(len(seeds), dtype=np.uint64), width, np.minimum)
    begins = np.flatnonzero(np.arange(len(least)) + width <= ends[:len(least)])
    at = (least[begins] & low).astype(np.int64)
    new = np.diff(at, prepend=-1) != 0
    return at[new], begins[new], begins[np.append(new[1:], True)[:len(new)]]


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of the texts, one after the other, and the number of words of each text.

    A word's hash is a polynomial in its bytes, taken as the difference of two running sums.
    """
    raw = [text.encode("utf-8", "surrogatepass") + b" " for text in texts]
    letters = np.frombuffer(b"".join(raw), np.uint8)
    borders = np.flatnonzero(np.diff((letters != 32) & ((letters < 9) | (letters > 13)), prepend=False))
    begins, ends = borders[::2], borders[1::2]
    powers, inverses = (np.multiply.accumulate(np.full(len(letters), base, np.uint64)) for base in (BASE, INVERSE))
    sums = np.cumsum(LETTERS[letters] * powers)
    codes = (sums[ends - 1] - np.where(begins > 0, sums[begins - 1], 0)) * inverses[begins]
    codes = (codes ^ (codes >> np.uint64(32))) * MIXER
    return codes ^ (codes >> np.uint64(29)), np.diff(np.searchsorted(begins, np.cumsum([len(r) for r in raw])), prepend=0)


def suffixes_of(names: np.ndarray, texts: list[str], reach: int) -> pd.DataFrame:
    """The rows ``SUFFIXES`` of some texts."""
    codes, sizes = word_codes(texts)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seeds, width = codes, 1
    while width < SEED_WORDS:  # hashes of 2, 4, 8 neighbouring words
        seeds = (seeds[:-width] ^ (seeds[:-width] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + seeds[width:]
        width *= 2
    seeds = (seeds ^ (seeds >> np.uint64(32))) * MIXER | np.uint64(1)
    at, first, last = minimisers(seeds, ends[owner[:len(seeds)]] - SEED_WORDS + 1, reach + 1)
    text = owner[at]
    begin, end = (ends - sizes)[text], ends[text]
    pad = np.zeros(reach, np.uint16)
    # Row i has the codes of the words from i - reach on.
    around = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([pad, (codes >> np.uint64(48)).astype(np.uint16) | 1, pad, pad]), reach)
    steps = np.arange(reach)
    after = around[at + SEED_WORDS + reach] * (steps < (end - at - SEED_WORDS)[:, None])
    before = around[at][:, ::-1] * (steps < (at - begin)[:, None])
    cells = f"V{2 * reach}"
    return pd.DataFrame({
        "doc_id": names[text], "at": at - begin, "seed": seeds[at].view(np.int64),
        "after": after.astype(np.uint16).view(cells).ravel().tolist(),
        "before": np.ascontiguousarray(before.astype(np.uint16)).view(cells).ravel().tolist(),
        "first": (at - first).astype(np.int32), "last": (at - last).astype(np.int32)})


def kept_suffixes(docs: DataFrame, least: int) -> DataFrame:
    """The suffixes at minimisers, each with the words around it as 16-bit codes.

    ``after`` has the words after the seed and ``before`` those before it, the nearest first;
    zeros stand beyond the text's borders. Together they span a passage of ``least`` words.
    The passages of this length that belong to a suffix begin ``first`` to ``last`` words before it.
    """

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, texts = batch["doc_id"].to_numpy(), batch["text"].fillna("").tolist()
            for part in slices(texts, 1_000_000):
                yield suffixes_of(names[part], texts[part], least - SEED_WORDS)

    return docs.select("doc_id", "text").mapInPandas(keep, SUFFIXES)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows of codes."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def cells(column: pa.ChunkedArray) -> np.ndarray:
    """The 16-bit codes of a column, a row for each of its values."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def passage_hashes(seed: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of all passages around each seed, from the one that begins furthest to the left on."""
    reach = after.shape[1]
    sides = [np.zeros((len(seed), reach + 1), np.uint64) for _ in range(2)]
    factors = np.random.default_rng(0).integers(1 << 63, size=(2, reach), dtype=np.uint64)
    for sums, codes, by_place in zip(sides, (before, after), factors, strict=True):
        np.cumsum(codes * by_place, axis=1, out=sums[:, 1:])
    found = (sides[0][:, ::-1] + sides[1] + seed.view(np.uint64)[:, None]) * MIXER
    return (found ^ (found >> np.uint64(32))).view(np.int64)


def lists(values: pa.Array, counts: np.ndarray, empty: np.ndarray) -> pa.Array:
    """Consecutive ``values`` as lists of so many each, null where ``empty``."""
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32(), mask=np.append(empty, False))
    return pa.ListArray.from_arrays(offsets, values)


def matches_of(rows: pa.Table, part: slice, least: int) -> pa.RecordBatch:
    """The rows ``MATCHES`` of a part of the sorted suffixes, of which ``rows`` has some more on both sides.

    All matches of a suffix contain its seed, so together they are one span. A suffix with
    more equal seeds than neighbours also has the hashes of its passages, from ``begin`` on.
    """
    seed, after, before = rows["seed"].to_numpy(), cells(rows["after"]), cells(rows["before"])
    size, reach = len(rows), after.shape[1]
    most_left, most_right = np.zeros((2, size), np.int64)
    follows = np.full(size + 1, reach)  # words that a suffix shares with the one before it; unknown at the borders
    mine, others = [], []
    follows[1:size] = np.where(seed[1:] == seed[:-1], common(after[:-1], after[1:]), -1)
    for step in range(1, NEIGHBOURS + 1):
        two = np.arange(step, size)
        two = two[seed[two] == seed[two - step]]
        right, left = common(after[two - step], after[two]), common(before[two - step], before[two])
        long = SEED_WORDS + left + right >= least
        two, right, left = two[long], right[long], left[long]
        for one, other in ((two, two - step), (two - step, two)):
            most_left[one] = np.maximum(most_left[one], left)
            most_right[one] = np.maximum(most_right[one], right)
            mine.append(one)
            others.append(other)
    mine, others = np.concatenate(mine), np.concatenate(others)
    counts = np.bincount(mine, minlength=size)
    far = np.arange(size)
    busy = (seed[np.maximum(far - NEIGHBOURS - 1, 0)] == seed) | (seed[np.minimum(far + NEIGHBOURS + 1, size - 1)] == seed)
    # No other text goes on like this one for longer than the suffixes sorted next to it.
    first, last = rows["first"].to_numpy(), rows["last"].to_numpy()
    last = np.maximum(last, reach - np.maximum(follows[:-1], follows[1:]))
    busy &= first >= last
    found = np.flatnonzero((counts > 0) | busy)
    found = found[(found >= part.start) & (found < part.stop)]
    ids, at, matched = rows["doc_id"].combine_chunks(), rows["at"].to_numpy(), counts[found] > 0
    inside = np.isin(mine, found)
    others = others[inside][np.argsort(mine[inside], kind="stable")]
    hashed = found[busy[found]]
    begins = reach - np.arange(reach + 1)
    wanted = (begins <= first[hashed, None]) & (begins >= last[hashed, None])
    hashes = passage_hashes(seed[hashed], after[hashed], before[hashed])[wanted]
    return pa.record_batch({
        "doc_id": ids.take(pa.array(found)),
        "start": pa.array((at - most_left)[found], mask=~matched),
        "end": pa.array((at + SEED_WORDS + most_right)[found], mask=~matched),
        "others": lists(ids.take(pa.array(others)), counts[found], ~matched),
        "begin": pa.array((at - first)[found], mask=~busy[found]),
        "hashes": lists(pa.array(hashes), np.where(busy, first - last + 1, 0)[found], ~busy[found])})


def compare_neighbours(suffixes: DataFrame, least: int) -> DataFrame:
    """The rows ``MATCHES`` of sorted suffixes: matches of at least ``least`` words, and hashes."""
    around = NEIGHBOURS + 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
            if not waiting or batch is not None and sum(map(len, waiting)) < TOGETHER:
                continue
            rows = pa.Table.from_batches(waiting)
            until = len(rows) - (around if batch is not None else 0)
            if len(rows):
                yield matches_of(rows, slice(done, until), least)
            kept = max(0, until - around)
            waiting, done = rows[kept:].combine_chunks().to_batches(), until - kept

    return suffixes.mapInArrow(compare, MATCHES)


def repeated_hashes(found: DataFrame, least: int) -> DataFrame:
    """Passages of ``least`` words whose hash occurs again, without those inside a match of their suffix."""
    hashed = found.filter("hashes IS NOT NULL").select(
        "doc_id", "start", "end", "begin", F.posexplode("hashes").alias("place", "hash"))
    repeated = hashed.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("one"), F.max("doc_id").alias("two")).filter("n > 1").drop("n")
    begin = F.col("begin") + F.col("place")
    new = hashed.filter(F.col("start").isNull() | (begin < F.col("start")) | (begin + least > F.col("end")))
    others = F.when(F.col("one") == F.col("two"), F.array("one")).otherwise(
        F.filter(F.array("one", "two"), lambda other: ~other.eqNullSafe(F.col("doc_id"))))
    return new.join(repeated, "hash").select("doc_id", begin.alias("start"), (begin + least).alias("end"), others.alias("others"))


def shared_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that occur again, in another text or in the same one.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``start`` and
    ``end`` (in words, the end excluded), ``n_words`` and ``other_ids``, texts in which parts
    of the passage were found. Null, empty and shorter texts have none. Rows that repeat a
    doc_id are texts of their own whose passages are united. An empty table gives none.
    """
    if least < 2 * SEED_WORDS:
        raise ValueError(f"passages need at least {2 * SEED_WORDS} words")
    order = ("seed", "after", "before", "doc_id", "at")
    found = cut_lineage(compare_neighbours(
        kept_suffixes(docs, least).repartitionByRange(*order).sortWithinPartitions(*order), least))
    matches = found.filter("start IS NOT NULL").select("doc_id", "start", "end", "others").unionByName(
        repeated_hashes(found, least))
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    passages = (matches.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(
        earlier.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"),
             F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set("others"))))).alias("other_ids")))
    return passages.select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"), "other_ids")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur again in the documents."""
    return shared_passages(documents(spark, folder, "doc_id", "text"), least=50)
