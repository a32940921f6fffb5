"""Trajectory scans with dense, stable trip ids.

A trip id is the row's 1-based position in the input: files in path order, rows in
stored order. Spark numbers rows inside each Parquet file (``_metadata.row_index``);
adding the number of rows of all earlier files gives the global position. The per-file
row counts form a table with one row per file, so the offsets cost one small aggregate
and a broadcast join of a table whose size is bounded by the file count, never a
global sort or a single-task ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.sources.tables import TRAJECTORY_COLUMNS, require_columns, table_path

_FILE = "_roadlens_file"
_ROW = "_roadlens_row"


def with_row_position(raw: DataFrame, id_col: str = "traj_id", start: int = 1) -> DataFrame:
    """Add ``id_col``: the row's position across files (path order) and rows (stored order).

    ``raw`` must come straight from a file scan so that ``_metadata`` is available.
    """
    located = raw.withColumns({
        _FILE: F.col("_metadata.file_path"),
        _ROW: F.col("_metadata.row_index"),
    })
    per_file = located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        _FILE,
        (F.sum("_rows").over(Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per input file: bounded by the file listing, safe to broadcast.
    joined = located.join(F.broadcast(offsets), _FILE, "left")
    return joined.withColumn(
        id_col, (F.col("_offset") + F.col(_ROW) + F.lit(start)).cast("bigint")
    ).drop(_FILE, _ROW, "_offset")


def scan_trajectories(spark: SparkSession, path: str) -> DataFrame:
    """Read typed trajectories, failing with the names of missing required columns.

    Returns ``traj_id`` plus the six trajectory columns.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, TRAJECTORY_COLUMNS, f"trajectory input {path}")
    return with_row_position(raw).select("traj_id", *TRAJECTORY_COLUMNS)


def load_trajectories(spark: SparkSession, base_dir: str, name: str = "trajectories") -> DataFrame:
    """``scan_trajectories`` over table ``name`` of ``base_dir``."""
    return scan_trajectories(spark, table_path(base_dir, name))


def load_trajectory_text(spark: SparkSession, base_dir: str,
                         name: str = "trajectory_text") -> DataFrame:
    """Read trajectories whose lists are JSON text, with ``traj_id``; cells stay raw strings."""
    return scan_trajectories(spark, table_path(base_dir, name))
