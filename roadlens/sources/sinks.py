"""Writing outputs: full-refresh tables, exports, reject files and load reconciliation.

A table is a Parquet folder replaced as a whole on every run (``mode='overwrite'``),
so a rerun after a stop at any point leaves exactly one copy of every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` (replacing it by default); returns the path."""
    df.write.mode(mode).parquet(path)
    return path


def jdbc_write_options(url: str, table: str, batch_size: int = 1_000, truncate: bool = True,
                       num_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Options for ``df.write.format('jdbc')``: a full refresh that truncates rather than
    drops the table (keeping its indexes and grants), inserting in batches from at most
    ``num_partitions`` parallel connections."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "truncate": str(truncate).lower()}
    if num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options) -> None:
    """Write ``df`` to a relational table over JDBC, replacing its rows by default."""
    df.write.format("jdbc").mode(mode).options(**jdbc_write_options(url, table, **options)).save()


def load_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and return the rows it then holds.

    Spark counts the rows as it writes them; the load fails if reading them back gives
    another number.
    """
    handed_on = Observation()
    write_table(df.observe(handed_on, F.count(F.lit(1)).alias("rows")), path)
    held = count_rows(df.sparkSession, path)
    reconcile(handed_on.get["rows"], held, f"load of {path}")
    return held


def load_tables(outputs: Mapping[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Load independent tables ``{name: (df, path)}`` as concurrent Spark jobs, so their
    scans share the cluster instead of queueing; returns ``{name: rows}``. Any failed
    load raises after the others finish."""
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = {name: pool.submit(load_table, df, path) for name, (df, path) in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def count_rows(spark: SparkSession, path: str) -> int:
    """Rows held at ``path``, counted by reading it back."""
    return spark.read.parquet(path).count()


def write_rejects(df: DataFrame, path: str) -> str:
    """Write rows as CSV with a header; list and map columns become JSON text."""
    cols = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        cols.append(F.to_json(f.name).alias(f.name) if name in ("array", "map", "struct") else F.col(f.name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)
    return path


def require_output_columns(spark: SparkSession, path: str, columns: Iterable[str], what: str) -> None:
    """Fail when the written output at ``path`` lacks any expected column."""
    have = set(spark.read.parquet(path).columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise RuntimeError(f"{what} at {path} lacks columns: {', '.join(missing)}")


def reconcile(expected: int, written: int, what: str) -> None:
    """Fail when a load's read-back row count differs from the expected count."""
    if expected != written:
        raise RuntimeError(f"{what}: expected {expected} rows, read back {written}")


def counts_frame(spark: SparkSession, name_col: str, counts: dict[str, int]) -> DataFrame:
    """A small report frame of (name, row_count) pairs."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()],
                                 f"{name_col} string, row_count bigint")
