"""Pickup-to-district jobs: assignment, counts, unmatched pickups, extents and the
district mart job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import spatial as SP
from roadlens.operators import trips as T
from roadlens.plans import ANALYSIS_AS_OF
from roadlens.session import output_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories

log = logging.getLogger(__name__)


def _pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.pickup_points(load_trajectories(spark, base_dir))


def _shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.district_shapes(read_table(spark, base_dir, "districts"))


def decode_district_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """District multipolygons as parts, rings and vertices."""
    return _shapes(spark, base_dir).select("pac", "parts")


def pickup_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the pickup-to-district table."""
    df = SP.pickup_district(_pickups(spark, base_dir), _shapes(spark, base_dir))
    path = sinks.write_table(df, output_dir(spark, "warehouse", "marts", "pickup_district"))
    return spark.read.parquet(path)


def district_pickup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the pickups-per-district table."""
    df = SP.district_pickup_counts(_pickups(spark, base_dir), _shapes(spark, base_dir))
    path = sinks.write_table(df, output_dir(spark, "warehouse", "marts", "district_pickup_counts"))
    return spark.read.parquet(path)


def unmatched_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pickups near no district."""
    return SP.unmatched_pickups(_pickups(spark, base_dir), _shapes(spark, base_dir))


def forecast_district_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected pickups of every district in each hour of the week before the analysis time,
    learned from the three weeks before it, beside the actual ones."""
    return SP.forecast_district_pickups(_pickups(spark, base_dir), _shapes(spark, base_dir), ANALYSIS_AS_OF - 7 * 86_400)


def pickup_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and hours in which significantly more trips start than elsewhere."""
    return SP.pickup_hotspots(_pickups(spark, base_dir))


def pickup_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding coordinates and row count of the pickups, for the run log."""
    return SP.pickup_extent(_pickups(spark, base_dir))


def district_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope of all districts, for the run log."""
    return SP.district_extent(_shapes(spark, base_dir))


def district_daypart_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups near each district per daypart of the pickup time."""
    return SP.district_daypart_pickups(_pickups(spark, base_dir), _shapes(spark, base_dir))


def approx_district_distinct_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices picking up near each district."""
    return SP.approx_district_distinct_drivers(_pickups(spark, base_dir), _shapes(spark, base_dir))


def district_trip_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips by the districts in which they start and end."""
    return SP.district_trip_flows(load_trajectories(spark, base_dir), _shapes(spark, base_dir))


def district_pickup_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole district job: log extents, replace the count mart, report the run.

    Pickups are located twice, for the counts and for the total of unmatched ones.
    """
    pickups = _pickups(spark, base_dir)
    shapes = _shapes(spark, base_dir)
    log.info("pickup extent: %s", SP.pickup_extent(pickups).first())
    log.info("district extent: %s", SP.district_extent(shapes).first())
    table = output_dir(spark, "warehouse", "marts", "district_pickup_counts")
    sinks.write_table(SP.district_pickup_counts(pickups, shapes), table)
    counts = spark.read.parquet(table)
    report = counts.agg(
        F.count(F.lit(1)).alias("district_rows"),
        F.sum("pickup_count").cast("bigint").alias("pickup_count_sum"),
        F.count_if(F.col("pickup_count") == 0).alias("districts_without_pickups"),
    )
    return report.select(
        "district_rows",
        pickups.agg(F.count(F.lit(1))).scalar().alias("pickup_rows"),
        "pickup_count_sum",
        SP.unmatched_pickups(pickups, shapes).scalar().alias("unmatched_pickups"),
        "districts_without_pickups",
    )


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests.

PICKUP_EXTENT_SQL = """
WITH t AS (SELECT lon[1] AS lon, lat[1] AS lat FROM trajectories WHERE len(roads) > 0)
SELECT min(lon) FILTER (WHERE NOT isnan(lon)) AS min_lon, max(lon) FILTER (WHERE NOT isnan(lon)) AS max_lon,
       min(lat) FILTER (WHERE NOT isnan(lat)) AS min_lat, max(lat) FILTER (WHERE NOT isnan(lat)) AS max_lat,
       count(*)::BIGINT AS pickup_rows
FROM t
"""
