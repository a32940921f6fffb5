"""Devices that several vehicles share: trips of one device under way at the same time.

The begin and end of every trip are events; a running sum of them tells how many trips are
under way. The events of a device are cut into time buckets, each of which sums up its own,
and one row per device and bucket carries the count over. So no task orders all trips of a
busy device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.sessions import DEFAULT_BUCKET_SECONDS
from roadlens.session import cut_lineage


def device_trip_overlaps(trips: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per device: its trips, the most of them at one moment, and the seconds with two or more.

    Takes trips with ``devid``, ``begin_time`` and ``end_time`` (excluded). Repeated uploads of
    a trip count once; trips without a known device or a positive length are left out.
    """
    events = F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), F.lit(begun).alias("begun"))
                       for at, step, begun in (("begin_time", 1, 1), ("end_time", -1, 0))])
    moments = (trips.filter("devid IS NOT NULL AND end_time > begin_time")
               .select("devid", "begin_time", "end_time").distinct()
               .select("devid", F.inline(events))
               .groupBy("devid", "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
               .withColumn("bucket", F.floor(F.col("at") / bucket_seconds)))
    inside = Window.partitionBy("devid", "bucket").orderBy("at")
    moments = cut_lineage(moments.withColumns({
        "under_way": F.sum("step").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
        "until": F.lead("at").over(inside)}))
    buckets = moments.groupBy("devid", "bucket").agg(F.sum("step").alias("step"), F.min("at").alias("first"))
    along = Window.partitionBy("devid").orderBy("bucket")
    carried = buckets.select(
        "devid", "bucket",
        F.coalesce(F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(along).alias("next_first"))
    under_way = F.col("under_way") + F.col("before")
    shared = F.when(under_way >= 2, F.coalesce("until", "next_first") - F.col("at")).otherwise(0)
    return moments.join(carried, ["devid", "bucket"]).groupBy("devid").agg(
        F.sum("begun").cast("long").alias("trip_count"), F.max(under_way).cast("long").alias("max_concurrent"),
        F.sum(shared).cast("long").alias("overlap_seconds"))
