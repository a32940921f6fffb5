"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on; the last
returns the packed pieces. ``run`` writes each stage's result as Parquet to the shared
folder and reads it again, so a stage that fails can be repeated without the earlier ones.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.language import UNKNOWN, fit_languages, held_out, identify_language
from roadlens.llm.mixing import mix_sources, take_mix
from roadlens.llm.packing import pack_documents
from roadlens.llm.personal_data import remove_personal_data
from roadlens.llm.simhash import first_of_each_group
from roadlens.llm.texts import limit_batches, tokenizer_file
from roadlens.session import output_dir
from roadlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found and drop documents in none: without a letter, or
    more likely in some other language than in the best match. All other columns keep their
    values. Null and empty texts are in no language. Without any labelled document there is
    nothing to judge by, and all documents with text stay as they are."""
    limit_batches(spark)
    model = fit_languages(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter("text IS NOT NULL")
    found = identify_language(docs.select(F.struct("*").alias("row"), "text"), model)
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return known.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates, or one
    without a doc_id if none of the group has any. Different texts under one doc_id are
    documents of their own; null and empty texts are near-duplicates of each other. An empty
    table stays empty."""
    limit_batches(spark)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    first = first_of_each_group(docs.select(key.alias("doc_id"), "text"), shingle=3, max_bits=3)
    kept = rows.join(first.withColumnRenamed("doc_id", "key"), "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind. No document is dropped, null and empty
    texts stay, and so do all other columns."""
    limit_batches(spark)
    return remove_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop and repeat documents so that the sources come near their shares of 1.5 epochs. A null
    source is a source of its own, and rows that repeat a doc_id of a source go together."""
    return take_mix(docs, mix_sources(docs, weights=(3, 1, 2), epochs=1.5))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens. A null or empty text is a
    document of one token, its end; an empty table gives no pieces."""
    limit_batches(spark)
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs, place = read_table(spark, folder, "documents"), output_dir(spark, "corpus", uuid4().hex)
    for name, stage in STAGES:
        path = f"{place}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
