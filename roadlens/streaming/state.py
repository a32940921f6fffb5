"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch may run again after a failure (same batch id, same input files). Every
write here is keyed by the batch id, so a replay overwrites what the first attempt
wrote instead of appending twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadlens.session import cut_lineage, output_dir


def stream_root(spark: SparkSession, name: str, source) -> str:
    """Folder of one streaming job over one source: checkpoint, ledger and outputs.

    Keyed by the source and the library version, so an upgraded job starts its own
    progress instead of resuming state written by other code.
    """
    from roadlens import __version__

    digest = hashlib.sha1(f"{source!r}/{__version__}".encode()).hexdigest()[:12]
    return output_dir(spark, "streams", name, digest)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the ``batch_id`` partition of an append-only table."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def read_partitioned(spark: SparkSession, table: str) -> DataFrame | None:
    """A batch-partitioned table, or None before its first batch."""
    return _read_or_none(spark, table)


def file_offsets(spark: SparkSession, ledger: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """(file_path, offset) for the files of this batch, from the ledger.

    The first run of a batch numbers its files after every row of earlier batches, in
    path order, and records them; a replay finds its own record and reuses it.
    """
    known = read_partitioned(spark, ledger)
    if known is not None:
        mine = known.filter(F.col("batch_id") == batch_id)
        if mine.limit(1).count() > 0:
            return mine.select("file_path", "offset")
        earlier = known.filter(F.col("batch_id") < batch_id)
        start = earlier.agg(F.max(F.col("offset") + F.col("rows"))).first()[0] or 0
    else:
        start = 0
    counts = batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")).orderBy("file_path").collect()
    rows, pos = [], start
    for r in counts:  # one row per input file of the batch
        rows.append((r["file_path"], int(r["rows"]), pos))
        pos += int(r["rows"])
    entry = spark.createDataFrame(rows, "file_path string, rows bigint, offset bigint")
    write_batch_partition(entry, ledger, batch_id)
    return entry.select("file_path", "offset")


def newest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """Each key's row from the newest batch that wrote one, or None before the first batch.

    Batches write only the rows they changed; one aggregate, combined map-side, finds the
    current ones.
    """
    changes = read_partitioned(spark, table)
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
    return newest.select(*keys, "row.*")


def newest_groups(spark: SparkSession, table: str, key: str) -> DataFrame | None:
    """All rows of each ``key`` from the newest batch that wrote any, or None before the first batch.

    For tables in which a batch replaces all rows of the keys it touched. The newest batch of
    every key is stored first, so that adaptive execution can split a key with many rows.
    """
    rows = read_partitioned(spark, table)
    if rows is None:
        return None
    newest = cut_lineage(rows.groupBy(key).agg(F.max("batch_id").alias("batch_id")))
    return rows.join(newest, [key, "batch_id"]).drop("batch_id")
