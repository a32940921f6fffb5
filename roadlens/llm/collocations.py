"""Phrase collocations: word pairs and triples that occur together far more often than apart.

Phrases grow from their prefixes, best first. A phrase of words that never occur apart scores
highest, so the counts of a prefix bound the score of every longer phrase that begins with it:

    a^2 / (l * r) <= a / l <= count(prefix) / count(first word)

The search counts triples only around the word pairs whose bound reaches a language's present
limit. It lowers the limit until enough phrases above it survive: then nothing that is still
unexpanded can enter the report, ties included. Each round is one pass over the texts of the
languages not yet settled. Tasks look up word pairs in a bitmap of fixed size; a wrong hit
there costs a needless count and never a result, as all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.texts import documents, slices
from roadlens.session import cut_lineage

# Phrases don't reach across these characters; words lie between spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACE = pa.scalar(" ", pa.large_string())
FILTER_BITS = 2 ** 26
COUNTS = "lang string, phrase string, n long"
REPORT = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def word_codes(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as positions in a list of distinct words, which follows.

    Capitals A-Z are lowered. The word ``.`` (always the first of the list) stands for a break.
    """
    data = b"\n".join([b"", *(t.encode() for t in texts), b""]).lower()
    data = data.translate(bytes.maketrans(BREAKS, b"." * len(BREAKS))).replace(b".", b" . ").strip()
    words = pc.ascii_split_whitespace(pa.array([data], pa.large_binary()).cast(pa.large_string())).flatten()
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def pair_keys(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of word pairs from the hashes of their words."""
    seed = pd.util.hash_array(np.array([lang], object))
    key = (first ^ seed) * np.uint64(0x9E3779B97F4A7C15)
    key = ((key ^ (key >> np.uint64(29))) + second) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def places(keys: np.ndarray) -> np.ndarray:
    """The two places of every key in the bitmap."""
    return np.stack([keys % np.uint64(FILTER_BITS), (keys >> np.uint64(32)) % np.uint64(FILTER_BITS)]).astype(np.int64)


def count_short(lang: str, codes: np.ndarray, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Counts of the empty phrase (that is, of all words), of every word and every word pair."""
    each = np.bincount(codes, minlength=len(words))
    yield pa.array([""]), np.array([each[1:].sum()])
    yield words[1:], each[1:]
    whole = (codes[:-1] > 0) & (codes[1:] > 0)
    pairs, n = np.unique((codes[:-1] * len(words) + codes[1:])[whole], return_counts=True)
    yield pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in np.divmod(pairs, len(words))), SPACE), n


def count_triples(lang: str, codes: np.ndarray, words: pa.Array, bitmap: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Counts of the triples that begin or end with a word pair of the bitmap."""
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object))[codes]
    at = places(pair_keys(lang, hashes[:-1], hashes[1:]))
    wanted = ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)
    start = np.flatnonzero((wanted[:-1] | wanted[1:]) & (codes[:-2] > 0) & (codes[1:-1] > 0) & (codes[2:] > 0))
    pairs, which = np.unique(codes[start] * len(words) + codes[start + 1], return_inverse=True)
    triples, n = np.unique(which * len(words) + codes[start + 2], return_counts=True)
    which, last = np.divmod(triples, len(words))
    parts = (*np.divmod(pairs[which], len(words)), last)
    yield pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in parts), SPACE), n


def count_phrases(docs: DataFrame, count: Callable[..., Iterator[tuple[pa.Array, np.ndarray]]]) -> DataFrame:
    """Apply ``count`` to the texts and add up its counts by language and phrase."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                texts = texts.tolist()
                for part in slices(texts):
                    for phrases, n in count(lang, *word_codes(texts[part])):
                        for i in range(0, len(n), 100_000):
                            some = phrases[i:i + 100_000].cast(pa.string())
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([lang] * len(some)), some, pa.array(n[i:i + 100_000], pa.int64())],
                                ["lang", "phrase", "n"])

    return docs.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with the places of all word pairs (lang, phrase)."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, phrases in frame.groupby("lang")["phrase"]:
                words = phrases.str.split(" ", expand=True)
                keys = pair_keys(lang, *(pd.util.hash_array(words[i].to_numpy(object)) for i in (0, 1)))
                yield pd.DataFrame({"place": places(keys).ravel() + 1})

    blocks = (pairs.select("lang", "phrase").mapInPandas(run, "place long")
              .groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, bits in blocks.collect():  # at most FILTER_BITS / 32768 rows, whatever the input
        bitmap[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10^15."""
    wide = {name: f"cast({name} as decimal(16,0))" for name in (a, left, right)}
    return F.expr(f"cast(1000000 as decimal(7,0)) * {wide[a]} * {wide[a]} div ({wide[left]} * {wide[right]})")


def best(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's first ``most`` phrases with their ``rank``, by score, count and phrase.

    The phrases are first ranked within 64 parts of a language, so that a large language
    doesn't pass through one task whole.
    """
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (("lang", part), ("lang",)):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
        phrases = phrases.filter(F.col("rank") <= most)
    return phrases


def scored_pairs(counts: DataFrame) -> DataFrame:
    """Word pairs with their counts, their words' counts and the score."""
    def words(side: str) -> DataFrame:
        return counts.filter("phrase != '' AND phrase NOT LIKE '% %'").select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))

    parts = F.split("phrase", " ")
    return (counts.filter("phrase LIKE '% %'")
            .select("lang", "phrase", F.col("n").alias("a"), parts[0].alias("left"), parts[1].alias("right"))
            .join(words("left"), ["lang", "left"]).join(words("right"), ["lang", "right"])
            .select("lang", "phrase", "a", "l", "r", score("a", "l", "r").alias("score")))


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the cut that scores lowest; of equal cuts, the one after the first word."""
    head = pairs.select("lang", F.col("phrase").alias("head"), F.col("a").alias("head_n"), F.col("l").alias("first_n"))
    tail = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("tail_n"), F.col("r").alias("last_n"))
    cuts = [F.struct(score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, left, right in ((1, "first_n", "tail_n"), (2, "head_n", "last_n"))]
    return (triples.select("lang", "phrase", F.col("n").alias("a"), F.substring_index("phrase", " ", 2).alias("head"),
                           F.substring_index("phrase", " ", -2).alias("tail"))
            .join(head, ["lang", "head"]).join(tail, ["lang", "tail"])
            .withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "head", "tail", "cut.l", "cut.r", "cut.score"))


def mine_collocations(docs: DataFrame, most: int = 2_000, least_count: int = 10, inside: int = 50) -> DataFrame:
    """The ``most`` best phrases of two or three words of every language.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``). A phrase needs
    ``least_count`` occurrences, and is dropped if a triple around it reaches ``inside``
    percent of its count. Returns lang, rank, phrase, a (its count), l and r (the counts of its
    parts at the lowest-scoring cut), n (all words of the language) and score. A language
    with fewer phrases returns all it has; one without any returns no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = cut_lineage(count_phrases(docs, count_short).filter((F.col("n") >= least_count) | (F.col("phrase") == "")))
    pairs = cut_lineage(scored_pairs(counts))
    bound = F.expr("1000000 * cast(a as decimal(16,0)) div l")
    settled, ahead = None, most
    while True:
        ahead *= 4
        limits = (best(pairs, ahead).groupBy("lang")
                  .agg(F.when(F.count("*") == ahead, F.min("score")).otherwise(0).alias("limit")))
        if settled is not None:
            limits = limits.join(settled.select("lang").distinct(), "lang", "left_anti")
        limits = cut_lineage(limits)
        languages = limits.count()
        if not languages:
            break
        bitmap = docs.sparkSession.sparkContext.broadcast(
            pair_bitmap(pairs.join(limits, "lang").filter(bound >= F.col("limit"))))
        unsettled = docs
        if settled is not None:  # a few languages are looked up in each task; very many need a shuffle
            unsettled = docs.join(F.broadcast(limits) if languages <= 10_000 else limits, "lang", "left_semi")
        triples = count_phrases(unsettled,
                                lambda lang, codes, words, bits=bitmap: count_triples(lang, codes, words, bits.value))
        triples = cut_lineage(scored_triples(triples.filter(F.col("n") >= least_count), pairs))
        around = (triples.select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
        alone = pairs.join(around, ["lang", "phrase"], "left").filter(
            F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
        found = best(alone.select(*pairs.columns).unionByName(triples.select(*pairs.columns))
                     .join(limits, "lang").filter("score >= limit"), most)
        enough = found.withColumn("found", F.count("*").over(Window.partitionBy("lang"))).filter(
            (F.col("found") == most) | (F.col("limit") == 0)).drop("found", "limit")
        enough = cut_lineage(enough)
        settled = enough if settled is None else settled.unionByName(enough)
        bitmap.unpersist()
        if limits.join(enough, "lang", "left_anti").isEmpty():
            break
    totals = counts.filter("phrase = ''").select("lang", "n")
    if settled is None:
        settled = pairs.withColumn("rank", F.lit(0).cast("long"))
    return settled.join(totals, "lang").select(*REPORT)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of every language of the folder's documents."""
    return mine_collocations(documents(spark, folder, "lang", "text"))
