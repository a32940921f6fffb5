"""Driver and road marts over the trajectory table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import marts as M
from roadlens.operators import spatial as SP
from roadlens.operators import trips as T
from roadlens.session import cut_lineage, output_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories

# Start of 2025-03-17 local: trips before it form the stored behaviour mart, later
# (or undated) trips arrive as the refresh batch.
REFRESH_SPLIT = 1742140800


def _trip_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trip_info(load_trajectories(spark, base_dir))


def _trip_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trip_roads(load_trajectories(spark, base_dir))


def _replace(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = sinks.write_table(df, output_dir(spark, "warehouse", "marts", name))
    return spark.read.parquet(path)


def driver_trip_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the driver trip profile mart."""
    return _replace(spark, M.driver_trip_profile(_trip_info(spark, base_dir)), "driver_trip_profile")


def driver_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the driver behaviour mart, stamped with the run time."""
    return _replace(spark, M.driver_behavior(_trip_info(spark, base_dir)), "driver_behavior")


def fleet_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver count and fleet means of trip duration, morning trips and night trips."""
    return M.fleet_summary(_trip_info(spark, base_dir))


def trip_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local start time, hour, daypart and night flag of every trip."""
    return M.trip_time_of_day(_trip_info(spark, base_dir))


def format_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip facts with readable local begin and end times."""
    return M.format_trips(_trip_info(spark, base_dir))


def road_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each road appears in matched trips."""
    return M.road_frequency(_trip_roads(spark, base_dir))


def road_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the road popularity mart."""
    return _replace(spark, M.road_popularity(M.road_frequency(_trip_roads(spark, base_dir))),
                    "road_popularity")


def approx_road_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road popularity tiers cut at approximate quartiles, for very large trip sets."""
    return M.approx_road_popularity(M.road_frequency(_trip_roads(spark, base_dir)))


def ranked_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most travelled roads, ranked."""
    return M.ranked_roads(M.road_frequency(_trip_roads(spark, base_dir)))


def approx_top_roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most travelled roads with their counts, which are exact."""
    return M.approx_top_roads(_trip_roads(spark, base_dir))


def upsert_driver_behavior(spark: SparkSession, base_dir: str, split: int = REFRESH_SPLIT) -> DataFrame:
    """Build the behaviour mart from earlier trips, then merge the later batch into it.

    The stored table is written first; the merge reads it back, recomputes only the
    drivers present in the batch and writes the next version of the table.
    """
    trips = _trip_info(spark, base_dir)
    earlier = F.col("begin_time") < split
    root = output_dir(spark, "warehouse", "marts", "driver_behavior_versions")
    stored = sinks.write_table(M.driver_behavior(trips.filter(earlier)), f"{root}/v1")
    existing = spark.read.parquet(stored)
    batch = trips.filter(~F.coalesce(earlier, F.lit(False)))
    merged = sinks.write_table(M.merge_driver_behavior(existing, batch), f"{root}/v2")
    return spark.read.parquet(merged)


# What adds up to a mart's control total.
CONTROLS = {"driver_trip_profile": "sum(trip_count)", "driver_behavior": "sum(total_trips)",
            "road_popularity": "sum(frequence)", "pickup_district": "count(district_code)",
            "district_pickup_counts": "sum(pickup_count)"}


def refresh_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all marts from one stored state of the trips and report what each holds.

    The trajectories are read once: what the marts need of every trip is stored first. Each
    mart is replaced as a whole, so a rerun leaves the same tables.
    """
    trips = cut_lineage(T.trip_ends(load_trajectories(spark, base_dir)))
    shapes = SP.district_shapes(read_table(spark, base_dir, "districts"))
    facts, pickups = T.trip_info(trips), T.pickup_points(trips)
    marts = {
        "driver_trip_profile": M.driver_trip_profile(facts),
        "driver_behavior": M.driver_behavior(facts),
        "road_popularity": M.road_popularity(cut_lineage(M.road_frequency(T.trip_roads(trips)))),
        "pickup_district": SP.pickup_district(pickups, shapes),
        "district_pickup_counts": SP.district_pickup_counts(pickups, shapes),
    }
    outputs = {name: (df, output_dir(spark, "warehouse", "marts", name)) for name, df in marts.items()}
    counts = sinks.load_tables(outputs)
    report = []
    for name, (df, path) in outputs.items():
        sinks.require_output_columns(spark, path, df.columns, name)
        report.append((name, counts[name], spark.read.parquet(path).agg(F.expr(CONTROLS[name])).first()[0] or 0))
    return spark.createDataFrame(report, "mart_name string, row_count bigint, control_total bigint")


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests.

_TRIPS = """
WITH t AS (SELECT row_number() OVER () AS traj_id, devid, tms FROM trajectories),
x AS (
  SELECT traj_id, devid,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[1]) THEN trunc(tms[1])::BIGINT END AS b,
         CASE WHEN len(tms) >= 2 AND NOT isnan(tms[-1]) THEN trunc(tms[-1])::BIGINT END AS e
  FROM t),
trips AS (SELECT traj_id, devid, coalesce(e - b, 0)::BIGINT AS travel_time, b AS begin_time, e AS end_time FROM x)
"""

_ROADS = """
WITH t AS (SELECT row_number() OVER () AS traj_id, * FROM trajectories),
r AS (SELECT unnest(list_filter(roads, lambda v: v IS NOT NULL)) AS way_id FROM t WHERE tms IS NOT NULL),
freq AS (SELECT way_id, count(*)::BIGINT AS frequence FROM r GROUP BY way_id)
"""

DRIVER_TRIP_PROFILE_SQL = _TRIPS + """
SELECT devid, count(*)::BIGINT AS trip_count, avg(travel_time) AS avg_travel_time,
       max(travel_time) AS max_travel_time, min(travel_time) AS min_travel_time,
       sum(travel_time)::BIGINT AS total_travel_time
FROM trips GROUP BY devid
"""

FLEET_SUMMARY_SQL = _TRIPS + """
, g AS (
  SELECT devid, avg(travel_time) AS a,
         count_if(((begin_time + 28800) % 86400) // 3600 BETWEEN 5 AND 11) AS morning,
         count_if(((begin_time + 28800) % 86400) // 3600 IN (22, 23, 0, 1, 2, 3, 4)) AS night
  FROM trips GROUP BY devid)
SELECT count(*)::BIGINT AS driver_count, avg(a) AS mean_avg_trip_duration,
       avg(morning) AS mean_morning_trips, avg(night) AS mean_night_trips FROM g
"""

ROAD_FREQUENCY_SQL = _ROADS + "SELECT way_id, frequence FROM freq"

ROAD_POPULARITY_SQL = _ROADS + """
, q AS (SELECT quantile_cont(frequence, 0.25) AS p25, quantile_cont(frequence, 0.5) AS p50,
               quantile_cont(frequence, 0.75) AS p75 FROM freq)
SELECT way_id, frequence,
       CASE WHEN frequence >= p75 THEN '极热门路段' WHEN frequence >= p50 THEN '热门路段'
            WHEN frequence >= p25 THEN '普通路段' ELSE '冷门路段' END AS popularity_tag
FROM freq, q
"""

RANKED_ROADS_SQL = _ROADS + """
SELECT (row_number() OVER (ORDER BY frequence DESC, way_id))::INTEGER AS rank, way_id, frequence
FROM freq ORDER BY frequence DESC, way_id LIMIT 100
"""

FORMAT_TRIPS_SQL = _TRIPS + """
SELECT *, strftime(to_timestamp(begin_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS begin_time_formatted,
          strftime(to_timestamp(end_time + 28800) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS end_time_formatted
FROM trips
"""

TRIP_TIME_OF_DAY_SQL = _TRIPS + """
, h AS (SELECT traj_id, begin_time, ((begin_time + 28800) % 86400) // 3600 AS hr FROM trips)
SELECT traj_id,
       CASE WHEN begin_time IS NOT NULL THEN (to_timestamp(begin_time + 28800) AT TIME ZONE 'UTC') END AS begin_local,
       hr::INTEGER AS begin_hour,
       CASE WHEN hr BETWEEN 5 AND 11 THEN 'morning' WHEN hr BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hr BETWEEN 18 AND 21 THEN 'evening' WHEN hr IS NOT NULL THEN 'night' END AS daypart,
       hr >= 23 OR hr < 5 AS is_night
FROM h
"""
