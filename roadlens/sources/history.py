"""The trip history: all trips in a table divided by local date, so that look-backs read few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import timeparts as TP

HISTORY = "traj_id long, devid string, travel_time long, begin_time long, end_time long, trip_date date"


def write_history(trips: DataFrame, path: str, utc_offset: int = TP.UTC_PLUS_8) -> str:
    """Replace the history at ``path`` by ``trips`` (trip facts), one folder per ``trip_date``.

    The date is the local one of the trip's begin, null without a begin. Spark gathers the
    rows of a date before the write and splits a date that is very large.
    """
    dated = trips.withColumn("trip_date", TP.local_timestamp("begin_time", utc_offset).cast("date"))
    dated.hint("rebalance", "trip_date").write.mode("overwrite").partitionBy("trip_date").parquet(path)
    return path


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All trips of the history."""
    return spark.read.schema(HISTORY).parquet(path)


def history_since(spark: SparkSession, path: str, as_of: int, days_back: int,
                  utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Trips of the dates that a look-back of ``days_back`` days from ``as_of`` touches.

    Only the folders of these dates are read.
    """
    first, last = ((at + utc_offset) // TP.DAY for at in (as_of - days_back * TP.DAY, as_of))
    return read_history(spark, path).filter(F.col("trip_date").between(
        F.date_add(F.lit("1970-01-01").cast("date"), first), F.date_add(F.lit("1970-01-01").cast("date"), last)))


def history_dates(spark: SparkSession, path: str) -> DataFrame:
    """Trips and travel seconds of every date in the history."""
    return read_history(spark, path).groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("travel_time").alias("total_travel_time"))
