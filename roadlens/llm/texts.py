"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import read_table

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. ``bytes.split()`` cuts at exactly these characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session hand at most so many rows at once to Python functions.

    Texts can be long, and Spark's usual 10,000 of them are more than a task should hold.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The named columns of the folder's documents, a null text read as an empty one."""
    limit_batches(spark)
    df = read_table(spark, folder, "documents", columns)
    return df.withColumn("text", F.coalesce("text", F.lit(""))) if "text" in columns else df


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordTable(dict):
    """Results by word, computed for many unseen words at once and kept for later texts.

    ``compute`` maps a list of words to their results. The table empties itself beyond
    ``most`` words, so a task's memory stays bounded whatever the vocabulary.
    """

    def __init__(self, compute: Callable[[list], Iterable], most: int = 400_000):
        super().__init__()
        self.compute, self.most = compute, most

    def learn(self, words: set) -> None:
        """Make sure that every one of ``words`` has its result."""
        if len(self) > self.most:
            self.clear()
        if new := list(words.difference(self)):
            self.update(zip(new, self.compute(new), strict=True))


def slices(texts: list[str], characters: int = 4_000_000) -> Iterable[slice]:
    """Consecutive slices of ``texts`` of about so many characters each, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
