"""Driver and road marts over trip facts and road sequences.

All aggregations group on one key with partial (map-side) aggregation, so a device
or road holding a large share of the rows is pre-aggregated in every task before the
shuffle and never gathered whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import timeparts as TP

# Road popularity tiers, most popular first, with the quantile each starts at.
VERY_POPULAR, POPULAR, ORDINARY, QUIET = "极热门路段", "热门路段", "普通路段", "冷门路段"
TIER_QUANTILES = (0.75, 0.5, 0.25)


def driver_trip_profile(trips: DataFrame) -> DataFrame:
    """Trip count and mean, longest, shortest and total travel time per device."""
    return trips.groupBy("devid").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("travel_time").alias("avg_travel_time"),
        F.max("travel_time").alias("max_travel_time"),
        F.min("travel_time").alias("min_travel_time"),
        F.sum("travel_time").alias("total_travel_time"),
    )


def _daypart_counts(hour: Column) -> list[Column]:
    return [F.count_if(TP.daypart(hour) == part).cast("bigint").alias(f"{part}_trips")
            for part in (TP.MORNING, TP.AFTERNOON, TP.EVENING, TP.NIGHT)]


def behaviour_sums(trips: DataFrame, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Additive per-driver sums from which the behaviour mart is derived (and merged)."""
    hour = TP.local_hour("begin_time", utc_offset)
    return trips.groupBy(F.col("devid").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.max("travel_time").alias("max_trip_duration"),
        F.min("travel_time").alias("min_trip_duration"),
        F.sum("travel_time").alias("total_driving_time"),
        *_daypart_counts(hour),
    )


BEHAVIOUR_COLUMNS = ("driver_id", "total_trips", "avg_trip_duration", "max_trip_duration",
                     "min_trip_duration", "total_driving_time", "morning_trips", "afternoon_trips",
                     "evening_trips", "night_trips", "last_updated")


def _behaviour_from_sums(sums: DataFrame, run_ts: Column) -> DataFrame:
    # The mean truncated toward zero, from the exact integer sum and count.
    avg = F.expr("total_driving_time div total_trips")
    return sums.withColumns({"avg_trip_duration": avg, "last_updated": run_ts}).select(*BEHAVIOUR_COLUMNS)


def driver_behavior(trips: DataFrame, run_ts: Column | None = None,
                    utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Duration statistics and trips per daypart (local hour of the start) per driver.

    ``run_ts`` stamps every row (default: the query's current timestamp). A trip with
    no start time counts in total_trips only.
    """
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    return _behaviour_from_sums(behaviour_sums(trips, utc_offset), run_ts)


def merge_driver_behavior(existing: DataFrame, batch_trips: DataFrame, run_ts: Column | None = None,
                          utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Merge newly arrived trips into a behaviour mart, keyed by driver (null is a key).

    Drivers in the batch get their rows recomputed from the stored sums plus the
    batch's sums (counts and totals add, extremes combine, the mean is re-derived)
    and a new stamp; other rows, stamps included, are kept unchanged.
    """
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    new = behaviour_sums(batch_trips, utc_offset).alias("n")
    old = existing.alias("o")
    joined = old.join(new, F.col("o.driver_id").eqNullSafe(F.col("n.driver_id")), "full_outer")
    in_batch = F.col("n.total_trips").isNotNull()

    def add(c: str) -> Column:
        return F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))

    merged = joined.select(
        F.when(in_batch, F.col("n.driver_id")).otherwise(F.col("o.driver_id")).alias("driver_id"),
        in_batch.alias("_changed"),
        add("total_trips").alias("total_trips"),
        F.greatest("o.max_trip_duration", "n.max_trip_duration").alias("max_trip_duration"),
        F.least("o.min_trip_duration", "n.min_trip_duration").alias("min_trip_duration"),
        add("total_driving_time").alias("total_driving_time"),
        *[add(f"{p}_trips").alias(f"{p}_trips")
          for p in (TP.MORNING, TP.AFTERNOON, TP.EVENING, TP.NIGHT)],
        F.col("o.avg_trip_duration").alias("_old_avg"),
        F.col("o.last_updated").alias("_old_ts"),
    )
    return merged.select(
        "driver_id", "total_trips",
        F.when(F.col("_changed"), F.expr("total_driving_time div total_trips"))
         .otherwise(F.col("_old_avg")).alias("avg_trip_duration"),
        "max_trip_duration", "min_trip_duration", "total_driving_time",
        "morning_trips", "afternoon_trips", "evening_trips", "night_trips",
        F.when(F.col("_changed"), run_ts).otherwise(F.col("_old_ts")).alias("last_updated"),
    )


def fleet_summary(trips: DataFrame, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Driver count and unweighted fleet means of per-driver mean duration (untruncated),
    morning trips and night trips."""
    sums = behaviour_sums(trips, utc_offset)
    return sums.agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.avg(F.col("total_driving_time") / F.col("total_trips")).alias("mean_avg_trip_duration"),
        F.avg("morning_trips").alias("mean_morning_trips"),
        F.avg("night_trips").alias("mean_night_trips"),
    )


def trip_time_of_day(trips: DataFrame, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Local start time, hour, daypart and fatigue-night flag of every trip."""
    hour = TP.local_hour("begin_time", utc_offset)
    return trips.select(
        "traj_id",
        TP.local_timestamp("begin_time", utc_offset).alias("begin_local"),
        hour.alias("begin_hour"),
        TP.daypart(hour).alias("daypart"),
        TP.is_fatigue_night(hour).alias("is_night"),
    )


def format_trips(trips: DataFrame, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Trips with 'yyyy-MM-dd HH:mm:ss' local begin and end times."""
    return trips.withColumns({
        "begin_time_formatted": TP.format_local("begin_time", utc_offset),
        "end_time_formatted": TP.format_local("end_time", utc_offset),
    })


# ---------------------------------------------------------------------------
# Roads


def road_frequency(trip_roads: DataFrame) -> DataFrame:
    """Appearances of each road id over all road lists, repeats counted."""
    return (trip_roads.select(F.explode("road_list").alias("way_id"))
                      .groupBy("way_id").agg(F.count(F.lit(1)).alias("frequence")))


def _tiers(freq: DataFrame, p25: Column, p50: Column, p75: Column) -> DataFrame:
    f = F.col("frequence")
    tag = (F.when(f >= p75, VERY_POPULAR).when(f >= p50, POPULAR)
           .when(f >= p25, ORDINARY).otherwise(QUIET))
    return freq.select("way_id", "frequence", tag.alias("popularity_tag"))


def road_popularity(freq: DataFrame) -> DataFrame:
    """Four tiers cut at the exact quartiles (linear interpolation) of road frequency.

    The exact percentile keeps one counter per distinct frequency value, far fewer
    than roads; the three cuts enter the tiering as scalar subqueries.
    """
    cuts = freq.agg(F.percentile("frequence", [0.25, 0.5, 0.75]).alias("q"))
    return _tiers(freq, *(cuts.select(F.col("q")[i]).scalar() for i in range(3)))


def approx_road_popularity(freq: DataFrame, relative_rank_error: float = 1e-4) -> DataFrame:
    """Tiers cut at approximate quartiles from a mergeable quantile sketch.

    The cut for q interpolates between the sketch's values at the two ranks around
    q * (n - 1), so small inputs are exact and large ones within
    ``relative_rank_error * n`` ranks.
    """
    n = freq.count()
    if n == 0:
        return _tiers(freq, F.lit(0.0), F.lit(0.0), F.lit(0.0))
    accuracy = max(1, int(round(1.0 / relative_rank_error)))
    ranks, weights = [], []
    for q in (0.25, 0.5, 0.75):
        pos = q * (n - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        ranks += [lo, hi]
        weights.append(pos - lo)
    pct = [min(1.0, (r + 0.5) / n) for r in ranks]
    sketch = freq.agg(F.percentile_approx("frequence", pct, accuracy).alias("v"))
    cuts = []
    for i, w in enumerate(weights):
        lo_v, hi_v = F.col("v")[2 * i].cast("double"), F.col("v")[2 * i + 1].cast("double")
        cuts.append(sketch.select(lo_v + F.lit(w) * (hi_v - lo_v)).scalar())
    return _tiers(freq, *cuts)


def ranked_roads(freq: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent roads, ties by smaller way id, ranked 1..k."""
    top = freq.orderBy(F.desc("frequence"), "way_id").limit(k)
    # At most k rows reach the window.
    w = Window.orderBy(F.desc("frequence"), "way_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "way_id", "frequence")


def approx_top_roads(trip_roads: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most travelled roads with their counts as estimates.

    Counts are exact: they are summed map-side by road, which takes less time and memory
    than summaries of a bounded size would.
    """
    return ranked_roads(road_frequency(trip_roads), k).withColumnRenamed("frequence", "est_frequence")
