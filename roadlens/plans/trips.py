"""Trajectory ingest jobs and the trip-level views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import overlaps
from roadlens.operators import trips as T
from roadlens.session import cut_lineage, output_dir
from roadlens.sources import history, sinks
from roadlens.sources.tables import TRAJECTORY_COLUMNS, require_columns, table_path
from roadlens.sources.trajectories import load_trajectories, load_trajectory_text, with_row_position


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_trajectories(spark, base_dir)


def trip_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip facts of every trajectory row."""
    return T.trip_info(_trips(spark, base_dir))


def pickup_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """First fix and first route road of every trip with matched roads."""
    return T.pickup_points(_trips(spark, base_dir))


def trip_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road id and fix time lists of every trip with matched roads."""
    return T.trip_roads(_trips(spark, base_dir))


def ingest_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counters of the typed trajectory input."""
    return T.ingest_quality(_trips(spark, base_dir))


def sample_trip_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five trip facts, for the load report."""
    return T.sample_rows(T.trip_info(_trips(spark, base_dir)))


def _text(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_trajectory_text(spark, base_dir)


def parse_trajectory_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lists from JSON text trajectories."""
    return T.normalise_text(_text(spark, base_dir))


def trajectory_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-field problems found in JSON text trajectories."""
    return T.trajectory_issues(_text(spark, base_dir))


def trip_info_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip facts of trajectories delivered with JSON-text lists."""
    return T.trip_info_text(_text(spark, base_dir))


def pickup_points_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup points of JSON-text trajectories, invalid road ids nulled."""
    return T.pickup_points_text(_text(spark, base_dir))


def trip_roads_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road and fix-time lists of JSON-text trajectories."""
    return T.trip_roads_text(_text(spark, base_dir))


def ingest_quality_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counters of the JSON-text trajectory input."""
    return T.ingest_quality_text(_text(spark, base_dir))


def quarantine_bad_trajectories(spark: SparkSession, base_dir: str, reject_dir: str | None = None) -> DataFrame:
    """Write the text trajectories with issues, raw, as CSV; return them."""
    bad = T.quarantine(_text(spark, base_dir))
    path = reject_dir or output_dir(spark, "rejects", "trajectory_text")
    sinks.write_rejects(bad, path)
    return bad


def device_trip_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices whose trips overlap in time, a sign that several vehicles share the id."""
    return overlaps.device_trip_overlaps(trip_info(spark, base_dir))


def ingest_trajectories(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                        table: str = "trajectories") -> DataFrame:
    """Whole typed ingest: check columns, write the three split tables, reconcile.

    Each table is written from its own pruned scan of the input (only the columns it
    needs); the three writes run as concurrent jobs, and every table is replaced, so a
    rerun gives the same tables.
    """
    path = table_path(base_dir, table)
    raw = spark.read.parquet(path)
    require_columns(raw, TRAJECTORY_COLUMNS, f"trajectory input {path}")
    traj = with_row_position(raw).select("traj_id", *TRAJECTORY_COLUMNS)
    target = target_dir or output_dir(spark, "warehouse", "trajectory_ingest")
    outputs = {"trip_info": T.trip_info(traj), "pickup_points": T.pickup_points(traj),
               "trip_roads": T.trip_roads(traj)}
    counts = sinks.load_tables({name: (df, f"{target}/{name}") for name, df in outputs.items()})
    sinks.reconcile(raw.count(), counts["trip_info"], "trip_info load")
    return sinks.counts_frame(spark, "table_name", counts)


def load_trip_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Replace the trip history, divided by local trip date, and report on each date."""
    path = history.write_history(trip_info(spark, base_dir), path or output_dir(spark, "warehouse", "trip_history"))
    dates = history.history_dates(spark, path)
    held = dates.agg(F.sum("trip_count")).first()[0] or 0
    sinks.reconcile(_trips(spark, base_dir).count(), held, "trip history load")
    return dates


def ingest_trajectory_text(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                           table: str = "trajectory_text") -> DataFrame:
    """Whole text ingest: validate, quarantine, write the split tables, report quality."""
    path = table_path(base_dir, table)
    raw = spark.read.parquet(path)
    require_columns(raw, TRAJECTORY_COLUMNS, f"trajectory input {path}")
    traj = with_row_position(raw).select("traj_id", *TRAJECTORY_COLUMNS)
    target = target_dir or output_dir(spark, "warehouse", "text_ingest")
    # Parse every JSON list once; the quarantine, the three tables and the quality
    # report all read the checkpointed parse.
    traj = cut_lineage(T.with_kinds(traj))
    sinks.write_rejects(T.quarantine(traj), f"{target}/rejects")
    outputs = {"trip_info": T.trip_info_text(traj), "pickup_points": T.pickup_points_text(traj),
               "trip_roads": T.trip_roads_text(traj)}
    counts = sinks.load_tables({name: (df, f"{target}/{name}") for name, df in outputs.items()})
    sinks.reconcile(raw.count(), counts["trip_info"], "trip_info load")
    quality = T.ingest_quality_text(traj)
    q = sinks.write_table(quality, f"{target}/ingest_quality")
    return spark.read.parquet(q)


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests.

TRIP_INFO_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, devid, tms FROM trajectories),
x AS (
  SELECT traj_id, devid,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS b,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[-1]) THEN trunc(tms[-1])::BIGINT END AS e
  FROM t)
SELECT traj_id, devid, coalesce(e - b, 0)::BIGINT AS travel_time, b AS begin_time, e AS end_time FROM x
"""

PICKUP_POINTS_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, * FROM trajectories)
SELECT traj_id, devid, lon[1] AS lon, lat[1] AS lat,
       CASE WHEN NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS tms, route[1] AS way_id
FROM t WHERE len(roads) > 0
"""

TRIP_ROADS_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, * FROM trajectories),
x AS (
  SELECT traj_id, devid, tms, list_filter(roads, lambda r: r IS NOT NULL) AS road_list,
         list_transform(list_filter(tms, lambda v: v IS NOT NULL AND NOT isnan(v)), lambda v: trunc(v)::BIGINT) AS tms_list
  FROM t)
SELECT traj_id, devid, road_list, tms_list FROM x WHERE tms IS NOT NULL AND len(road_list) > 0
"""

SAMPLE_TRIP_ROWS_SQL = f"SELECT * FROM ({TRIP_INFO_SQL}) ORDER BY traj_id LIMIT 5"

INGEST_QUALITY_SQL = """
WITH t AS (SELECT row_number() OVER () AS traj_id, * FROM trajectories),
f AS (
  SELECT traj_id, devid,
         tms IS NULL OR coalesce(len(list_filter(roads, lambda r: r IS NOT NULL)), 0) = 0 AS empty_roads,
         coalesce(len(roads) > 0 AND tms IS NOT NULL
                  AND len(list_filter(tms, lambda v: v IS NOT NULL AND NOT isnan(v))) = 0, false) AS empty_time
  FROM t)
SELECT count(*)::BIGINT AS total_rows,
       count_if(empty_roads)::BIGINT AS empty_roads,
       0::BIGINT AS invalid_way_ids,
       count_if(empty_time)::BIGINT AS empty_time_lists,
       (SELECT list(devid ORDER BY traj_id)
          FROM (SELECT traj_id, devid FROM f WHERE empty_roads ORDER BY traj_id LIMIT 10)) AS sample_devids
FROM f
"""
