"""Document fingerprints from closed syncmers, made of built-in column functions only.

A run of ``RUN`` words is an anchor if the least of the hashes of its inner word pairs lies
at one of its edges. Whether a run is one depends on nothing outside it, so an edit moves
no anchor elsewhere, and equal passages have equal anchors wherever they stand. The
fingerprint is a sketch: the lowest hashes of a text's distinct anchors, from which the
share of anchors that two texts have in common can be estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import documents

RUN = 6  # words
SKETCH = 128  # hashes


def _words(text: Column | str) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _with_pairs(df: DataFrame, text: str, words: str, pairs: str) -> DataFrame:
    """Adds a text's words and the hash of each two neighbouring ones."""
    df = df.withColumn(words, _words(F.coalesce(text, F.lit(""))))
    places = F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    return df.withColumn(pairs, F.transform(places, lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i))))


def _anchor(pairs: str, i: Column) -> Column:
    """Hash of the run of words that begins at ``i``, or null if it is no closed syncmer."""
    inner = [F.get(pairs, i + j) for j in range(RUN - 1)]
    closed = F.least(inner[0], inner[-1]) <= F.least(*inner[1:-1])
    return F.when(closed, F.xxhash64(*inner[::2]))


def _short(code: Column) -> Column:
    return F.shiftright(code, 32).cast("int")


def _runs(pairs: str) -> Column:
    last = F.size(pairs) - (RUN - 1)
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def anchors(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``anchors``, an array of (position, hash): the word at which each anchor begins.

    Equal hashes at a steady distance of positions show a passage that two texts share.
    """
    found = F.transform(_runs("_pairs"), lambda i: F.struct(i.alias("position"), _anchor("_pairs", i).alias("hash")))
    return (_with_pairs(docs, text, "_words", "_pairs")
            .withColumn("anchors", F.filter(found, lambda a: a["hash"].isNotNull())).drop("_words", "_pairs"))


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the sketch of a text, a sorted array of at most ``SKETCH`` whole numbers.

    A text without an anchor, as most under ``RUN`` words are, has one hash of all its
    words. A null text, and one without words, has an empty sketch.
    """
    df = _with_pairs(docs, text, "_words", "_pairs")
    found = F.array_compact(F.transform(_runs("_pairs"), lambda i: _short(_anchor("_pairs", i))))
    df = df.withColumn("_found", F.array_distinct(found))
    whole = F.when(F.size("_words") > 0, F.array(_short(F.xxhash64("_words")))).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(name, F.when(F.size("_found") > 0, F.slice(F.sort_array("_found"), 1, SKETCH)).otherwise(whole))
    return df.drop("_words", "_pairs", "_found")


def likeness(a: str, b: str) -> Column:
    """Estimated share (0 to 1) of the anchors of two texts that both have; 1 for two empty sketches."""
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), lowest))
    return F.when(F.size(lowest) == 0, 1.0).otherwise(shared / F.size(lowest))


def hexadecimal(sketch: str) -> Column:
    """A sketch as text, eight digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def with_next(docs: DataFrame, order: str, columns: tuple[str, ...], blocks: int) -> DataFrame:
    """Adds ``next_<column>``, the value in the next row by ``order``; after the last comes the first.

    Rows are dealt into ranges of about equal size and ordered within them, so no task
    sees the whole table. The first row of each range also stands at the end of the one
    before. Rows without a value of ``order`` come first in their range.
    """
    shares = [i / blocks for i in range(1, blocks + 1)]
    found = docs.agg(F.min(order).alias("first"), F.percentile_approx(order, shares, 100 * blocks).alias("cuts")).first()
    starts = sorted({found["first"], *found["cuts"]}) if found["cuts"] else [0]
    steps = F.lit([1 << i for i in reversed(range(len(starts).bit_length()))])
    heads = F.lit(starts).cast("array<long>")
    # Binary search for the last start that isn't above the row.
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(heads, at + step) <= F.col(order), at + step).otherwise(at))
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"), F.lit(False).alias("wrapped"))
    guest = F.struct(F.pmod(F.col("_block") - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("guest"),
                     (F.col("_block") == 0).alias("wrapped"))
    places = F.array_compact(F.array(own, F.when(F.get(heads, F.col("_block")) == F.col(order), guest)))
    dealt = docs.withColumn("_block", block).withColumn("_at", F.explode(places))
    following = Window.partitionBy("_at.block").orderBy("_at.wrapped", F.asc_nulls_first(order), "_at.guest")
    ahead = dealt.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
    return ahead.filter("NOT _at.guest").drop("_block", "_at")


def fingerprint_edits(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprints of texts, and how far they tell an edit and a neighbour from the text.

    Takes ``doc_id`` and ``text``; other columns are ignored. The edit replaces the second
    half of each text by the beginning of the next document's. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. A null text counts as empty, an only document is its own next one,
    and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ahead = with_next(with_sketch(texts, "text", "sketch"), "doc_id", ("text", "sketch"), blocks)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (ahead.withColumn("n_chars", F.length("text").cast("long"))
                   .withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half)))
                   .drop("text", "next_text"))
    return with_sketch(edited, "edited", "edited_sketch").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        hexadecimal("sketch").alias("fingerprint"), hexadecimal("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprint_edits(documents(spark, folder, "doc_id", "text"), blocks)
