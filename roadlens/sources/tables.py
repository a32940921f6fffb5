"""Reading input tables: a folder of Parquet files, or a relational database over JDBC."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

TRAJECTORY_COLUMNS = ("devid", "lon", "lat", "tms", "roads", "route")


def is_database(source: str) -> bool:
    """Whether a source or target is a database's JDBC address instead of a folder."""
    return source.startswith("jdbc:")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None, where: str | Column | None = None) -> DataFrame:
    """Read one table of a folder, or of the database at a ``jdbc:`` address.

    ``where`` filters and ``columns`` prunes, both pushed to the scan.
    """
    df = read_jdbc(spark, base_dir, name) if is_database(base_dir) else spark.read.parquet(table_path(base_dir, name))
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Fail, naming every missing column, when ``df`` lacks any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def jdbc_read_options(url: str, table: str, columns: Iterable[str] | None = None, where: str | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None,
                      fetch_size: int = 10_000, **extra: str) -> dict[str, str]:
    """Options for ``spark.read.format('jdbc')`` reading ``table`` with projection and filter.

    A projection or filter becomes a subquery, so the database sends only those rows and
    columns. With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel; without it one task
    reads everything, which only suits small tables.
    """
    source = table
    if columns is not None or where is not None:
        cols = ", ".join(columns) if columns is not None else "*"
        cond = f" WHERE {where}" if where is not None else ""
        source = f"(SELECT {cols} FROM {table}{cond}) AS src"
    opts = {"url": url, "dbtable": source, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a relational table over JDBC (see ``jdbc_read_options`` for the options)."""
    return spark.read.format("jdbc").options(**jdbc_read_options(url, table, **options)).load()
