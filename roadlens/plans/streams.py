"""Streaming jobs over the tables of a folder, run until the present input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import ANALYSIS_AS_OF
from roadlens.plans import advice as advice_plans
from roadlens.plans import fatigue as fatigue_plans
from roadlens.plans import marts as marts_plans
from roadlens.plans import trips as trips_plans
from roadlens.sources.tables import read_table
from roadlens.streaming import jobs as J


def stream_trip_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingest of trajectory files; returns the final trip facts."""
    return J.stream_trip_info(spark, (base_dir, "trajectories.parquet"))


def stream_driver_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver trip profile kept current as trajectory files arrive."""
    return J.stream_driver_profile(spark, (base_dir, "trajectories.parquet"))


def stream_road_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Road usage counts kept current as trajectory files arrive."""
    return J.stream_road_frequency(spark, (base_dir, "trajectories.parquet"))


def stream_long_session_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions over three hours, corrected as late trips arrive."""
    return J.stream_long_session_alerts(spark, (base_dir, "trajectories.parquet"))


def stream_district_pickup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups per district kept current as trajectory files arrive."""
    return J.stream_district_pickup_counts(spark, (base_dir, "trajectories.parquet"),
                                           read_table(spark, base_dir, "districts"))


def stream_reply_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model replies assembled per device as their pieces arrive."""
    return J.stream_reply_assembly(spark, (base_dir, "reply_chunks.parquet"))


def stream_fatigue_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fatigue grade per driver at the analysis time, kept current as trips arrive."""
    return J.stream_fatigue_grades(spark, (base_dir, "trajectories.parquet"), ANALYSIS_AS_OF)


def stream_night_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Night minutes per driver over the look-back, kept current as trips arrive."""
    return J.stream_night_minutes(spark, (base_dir, "trajectories.parquet"), ANALYSIS_AS_OF)


# Expected-result SQL: a stream, once its input is consumed, equals its batch job.

STREAM_TRIP_INGEST_SQL = trips_plans.TRIP_INFO_SQL
STREAM_DRIVER_PROFILE_SQL = marts_plans.DRIVER_TRIP_PROFILE_SQL
STREAM_ROAD_FREQUENCY_SQL = marts_plans.ROAD_FREQUENCY_SQL
STREAM_LONG_SESSION_ALERTS_SQL = fatigue_plans.STREAM_LONG_SESSIONS_SQL
STREAM_FATIGUE_GRADES_SQL = fatigue_plans.STREAM_FATIGUE_GRADES_SQL
STREAM_NIGHT_MINUTES_SQL = fatigue_plans.NIGHT_MINUTES_SQL
STREAM_REPLY_ASSEMBLY_SQL = advice_plans.ASSEMBLE_REPLIES_SQL
