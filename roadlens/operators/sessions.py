"""Look-back windows and continuous driving sessions.

Sessions depend on trip order within a device, which normally means one window
partition per device. A shared or very busy device can hold a large share of all trips,
so the order is cut into (device, time bucket) partitions instead: each bucket orders
its own trips, a small per-bucket summary (one row per device and bucket) stitches the
buckets together, and session numbers come from a running count of session starts.
No task ever holds more than one bucket of one device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import cut_lineage

DAY = 86_400
REST_SECONDS = 20 * 60
LONG_SESSION_MINUTES = 180.0
DEFAULT_BUCKET_SECONDS = 3_600


def trips_in_window(trips: DataFrame, as_of: int, days_back: int = 7, devid: str | None = None) -> DataFrame:
    """Trips of known devices that began within [as_of - days_back days, as_of].

    Only the start is tested and trips are not clipped. ``devid`` restricts the
    window to one device.
    """
    cond = (F.col("devid").isNotNull()
            & F.col("begin_time").between(F.lit(as_of - days_back * DAY), F.lit(as_of)))
    if devid is not None:
        cond = cond & (F.col("devid") == devid)
    return trips.filter(cond)


def effective_end(trips: DataFrame) -> DataFrame:
    """Add ``end``: the trip's end time, or its start when the end is unknown."""
    return trips.withColumn("end", F.coalesce("end_time", "begin_time"))


def number_sessions(trips: DataFrame, keys: Sequence[str] = ("devid",),
                    rest_seconds: int = REST_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``session_id`` (1, 2, ... per key) to trips with ``begin_time``, ``end``, ``traj_id``.

    Trips are taken in (begin_time, traj_id) order; a trip opens a new session unless
    it begins less than ``rest_seconds`` after the previous trip's end.
    """
    keys = list(keys)
    order = ["begin_time", "traj_id"]
    part = keys + ["_bucket"]
    t = trips.withColumn("_bucket", F.floor(F.col("begin_time") / bucket_seconds))
    w_in = Window.partitionBy(*part).orderBy(*order)
    prev_end = F.lag("end").over(w_in)
    t = t.withColumn("_start", F.when(prev_end.isNull(), 0)
                     .otherwise((F.col("begin_time") - prev_end >= rest_seconds).cast("int")))
    t = t.withColumn("_starts_before",
                     F.sum("_start").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    # Both the summary and the final numbering read these rows: materialise them once
    # instead of shuffling and sorting the trips twice.
    t = cut_lineage(t)

    # One row per key and bucket: how the bucket begins and ends, and its inner starts.
    summary = t.groupBy(*part).agg(
        F.min("begin_time").alias("_first_begin"),
        F.max_by("end", F.struct(*order)).alias("_last_end"),
        F.sum("_start").alias("_inner_starts"),
    )
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    prev_last_end = F.lag("_last_end").over(w_b)
    summary = summary.withColumn(
        "_first_starts",
        F.when(prev_last_end.isNull(), 1)
         .otherwise((F.col("_first_begin") - prev_last_end >= rest_seconds).cast("int")))
    summary = summary.withColumn(
        "_base",
        F.coalesce(F.sum(F.col("_first_starts") + F.col("_inner_starts"))
                   .over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.select(*part, "_first_starts", "_base")

    numbered = t.join(summary, part)
    return numbered.withColumn(
        "session_id", (F.col("_base") + F.col("_first_starts") + F.col("_starts_before")).cast("int")
    ).drop("_bucket", "_start", "_starts_before", "_first_starts", "_base")


def sessions_of(numbered: DataFrame, keys: Sequence[str] = ("devid",)) -> DataFrame:
    """One row per session: first trip's begin, last trip's end (not the maximum end),
    duration in minutes including short rests, and trip count."""
    keys = list(keys)
    return (numbered.groupBy(*keys, "session_id").agg(
                F.min("begin_time").alias("begin_time"),
                F.max_by("end", F.struct("begin_time", "traj_id")).alias("end_time"),
                F.count(F.lit(1)).alias("trip_count"))
            .withColumn("duration_minutes", (F.col("end_time") - F.col("begin_time")) / 60.0)
            .select(*keys, "session_id", "begin_time", "end_time", "duration_minutes", "trip_count"))


def driving_sessions(window_trips: DataFrame, keys: Sequence[str] = ("devid",),
                     rest_seconds: int = REST_SECONDS,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of trips merged across rests shorter than ``rest_seconds``."""
    numbered = number_sessions(effective_end(window_trips), keys, rest_seconds, bucket_seconds)
    return sessions_of(numbered, keys)


def continuous_driving(sessions: DataFrame, keys: Sequence[str] = ("devid",),
                       incident_minutes: float = LONG_SESSION_MINUTES) -> DataFrame:
    """Sessions longer than ``incident_minutes`` and the longest session (0 if all negative)."""
    return sessions.groupBy(*keys).agg(
        F.count_if(F.col("duration_minutes") > incident_minutes).alias("continuous_driving_incidents"),
        F.greatest(F.max("duration_minutes"), F.lit(0.0)).alias("longest_continuous_driving_minutes"),
    )


def long_sessions(sessions: DataFrame, incident_minutes: float = LONG_SESSION_MINUTES) -> DataFrame:
    """Sessions strictly longer than ``incident_minutes``."""
    return sessions.filter(F.col("duration_minutes") > incident_minutes)


def as_of_windows(trips: DataFrame, as_ofs: Column, days_back: int = 7) -> DataFrame:
    """Replicate each trip of a known device into every analysis time whose look-back
    holds its start. ``as_ofs`` is an array column of analysis times."""
    lo = F.col("begin_time")
    return (trips.filter(F.col("devid").isNotNull() & F.col("begin_time").isNotNull())
                 .withColumn("as_of", F.explode(F.filter(as_ofs, lambda a: (a >= lo) & (a - days_back * DAY <= lo)))))
