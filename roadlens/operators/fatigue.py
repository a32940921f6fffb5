"""Fleet-wide driving patterns, night driving, recent load and rule-based fatigue advice.

Each report is one job over the whole fleet: trips are filtered to the look-back,
per-trip night seconds are computed in closed form, and two per-device aggregates
(trip sums and session summaries) are joined on the device key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import fatigue as FX
from roadlens.functions import timeparts as TP
from roadlens.operators import sessions as S

DAY = 86_400


def _with_night(trips: DataFrame, utc_offset: int, exact: bool = False) -> DataFrame:
    t = S.effective_end(trips)
    seconds = (TP.exact_night_seconds if exact else TP.stepped_night_seconds)("begin_time", "end", utc_offset)
    return t.withColumn("night_seconds", seconds)


def night_minutes(window_trips: DataFrame, exact: bool = False,
                  utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Night minutes (23:00-05:00 local) per device: stepped count by default, or exact."""
    return night_seconds(window_trips, exact, utc_offset).select(
        "devid", (F.col("night_seconds") / 60.0).alias("night_minutes"))


def night_seconds(window_trips: DataFrame, exact: bool = False, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """``night_minutes`` in whole seconds."""
    return _with_night(window_trips, utc_offset, exact).groupBy("devid").agg(F.sum("night_seconds").alias("night_seconds"))


def trip_sums(window_trips: DataFrame, as_of: Column | int, keys: Sequence[str] = ("devid",),
              utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Per key: trips, travel seconds and stepped night seconds over the window and over
    the last day before ``as_of``."""
    as_of = F.lit(as_of) if isinstance(as_of, int) else as_of
    t = _with_night(window_trips, utc_offset)
    recent = F.col("begin_time") >= as_of - DAY
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("travel_time").alias("travel_seconds"),
        F.sum("night_seconds").alias("night_seconds"),
        F.count_if(recent).alias("recent_trips"),
        F.coalesce(F.sum(F.when(recent, F.col("travel_time"))), F.lit(0)).alias("recent_travel_seconds"),
        F.coalesce(F.sum(F.when(recent, F.col("night_seconds"))), F.lit(0)).alias("recent_night_seconds"),
    )


def recent_load(window_trips: DataFrame, as_of: int, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Trips, driving minutes and stepped night minutes of the last day, per device."""
    s = trip_sums(window_trips, as_of, utc_offset=utc_offset)
    return s.select("devid", F.col("recent_trips").cast("bigint"),
                    (F.col("recent_travel_seconds") / 60.0).alias("recent_driving_minutes"),
                    (F.col("recent_night_seconds") / 60.0).alias("recent_night_minutes"))


def driver_metrics(window_trips: DataFrame, as_of: Column | int, keys: Sequence[str] = ("devid",),
                   utc_offset: int = TP.UTC_PLUS_8,
                   bucket_seconds: int = S.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Unrounded per-key metrics shared by the pattern report and the fatigue advice."""
    keys = list(keys)
    sums = trip_sums(window_trips, as_of, keys, utc_offset)
    cont = S.continuous_driving(S.driving_sessions(window_trips, keys, bucket_seconds=bucket_seconds), keys)
    return sums.join(cont, keys).select(
        *keys, "total_trips",
        (F.col("travel_seconds") / 60.0).alias("driving_minutes"),
        (F.col("night_seconds") / 60.0).alias("night_minutes"),
        "continuous_driving_incidents", "longest_continuous_driving_minutes",
        F.col("recent_trips").cast("bigint").alias("recent_trips"),
        (F.col("recent_travel_seconds") / 60.0).alias("recent_driving_minutes"),
        (F.col("recent_night_seconds") / 60.0).alias("recent_night_minutes"),
    )


def _pattern_columns() -> list[Column]:
    t = F.col("driving_minutes")
    return [
        F.col("total_trips").cast("bigint").alias("total_trips"),
        TP.round1(t).alias("total_driving_time_minutes"),
        TP.round1(t / F.col("total_trips")).alias("average_trip_duration_minutes"),
        F.when(t > 0, TP.round1(F.col("night_minutes") / t * 100.0)).otherwise(F.lit(0.0))
         .alias("night_driving_percentage"),
        F.col("continuous_driving_incidents").cast("bigint").alias("continuous_driving_incidents"),
        TP.round1("longest_continuous_driving_minutes").alias("longest_continuous_driving_minutes"),
    ]


def patterns_from_metrics(m: DataFrame, keys: Sequence[str] = ("devid",), extra: Sequence[str] = ()) -> DataFrame:
    """The rounded six-metric report; ``extra`` metric columns are passed through."""
    return m.select(*keys, *extra, *_pattern_columns())


def driving_patterns(window_trips: DataFrame, as_of: int, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """The six-metric driving report per device, rounded to one decimal."""
    return patterns_from_metrics(driver_metrics(window_trips, as_of, utc_offset=utc_offset))


def _grade() -> Column:
    return FX.fatigue_level(F.col("longest_continuous_driving_minutes"),
                            F.col("recent_driving_minutes"), F.col("recent_night_minutes"))


def _recommendation_columns() -> list[Column]:
    level = _grade()
    return [
        (level != FX.NORMAL).alias("needs_rest"),
        level.alias("fatigue_level"),
        FX.reason_text(level, F.col("longest_continuous_driving_minutes"),
                       F.col("recent_driving_minutes"), F.col("recent_night_minutes")).alias("reason"),
        FX.advice_text(level).alias("recommendation"),
        FX.advice_text(level).alias("who_standard_advice"),
        F.lit(None).cast("array<string>").alias("rest_methods"),
        F.lit(None).cast("string").alias("duration_advice"),
    ]


def recommendation_from_metrics(m: DataFrame, keys: Sequence[str] = ("devid",)) -> DataFrame:
    """Grade, reason and advice from the per-device metrics."""
    return m.select(*keys, *_recommendation_columns())


def rest_recommendation(window_trips: DataFrame, as_of: int, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Rule-based fatigue grade, reason and advice per device."""
    return recommendation_from_metrics(driver_metrics(window_trips, as_of, utc_offset=utc_offset))


def fatigue_grade_counts(recommendations: DataFrame) -> DataFrame:
    """Drivers per fatigue grade, and how many of them need rest."""
    return recommendations.groupBy("fatigue_level").agg(
        F.count(F.lit(1)).alias("drivers"), F.count_if("needs_rest").alias("needing_rest"))


def rest_methods(recommendations: DataFrame) -> DataFrame:
    """The rest methods suited to each driver's grade."""
    methods = FX.rest_methods(F.col("fatigue_level"))
    return recommendations.select("devid", "fatigue_level", methods.alias("rest_methods"),
                                  F.size(methods).cast("int").alias("method_count"))


def daily_fatigue_grades(trips: DataFrame, as_ofs: list[int], days_back: int = 7,
                         utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Fatigue grade of every device at each analysis time, in one job.

    Each trip is replicated into the analysis times whose look-back holds it, and
    every aggregate is keyed by (as_of, devid).
    """
    keyed = S.as_of_windows(trips, F.array(*[F.lit(a).cast("bigint") for a in as_ofs]), days_back)
    keys = ["as_of", "devid"]
    m = driver_metrics(keyed, F.col("as_of"), keys, utc_offset)
    level = _grade()
    return m.select("as_of", "devid", level.alias("fatigue_level"),
                    (level != FX.NORMAL).alias("needs_rest"))


MODEL_ADVICE_REASON = "Advice generated by the model from the driving metrics."


def driver_analysis(window_trips: DataFrame, as_of: int, utc_offset: int = TP.UTC_PLUS_8,
                    advice: DataFrame | None = None) -> DataFrame:
    """Pattern report and recommendation per device as two nested records, both
    projected from one per-device metrics row.

    With ``advice`` (parsed model replies: devid, is_error and the advice fields, at
    most one row per device), a device's usable model advice replaces the rule-based
    recommendation; other devices keep the rules.
    """
    m = driver_metrics(window_trips, as_of, utc_offset=utc_offset)
    rules = F.struct(*_recommendation_columns())
    if advice is None:
        rec = rules
    else:
        usable = advice.filter(~F.col("is_error")).select(
            "devid", F.struct(
                F.col("needs_rest"), F.col("fatigue_level"), F.lit(MODEL_ADVICE_REASON).alias("reason"),
                F.col("recommendation"), F.col("duration_advice").alias("who_standard_advice"),
                F.col("rest_methods"), F.col("duration_advice")).alias("_model"))
        m = m.join(usable, "devid", "left")
        rec = F.when(F.col("_model").isNotNull(), F.col("_model")).otherwise(rules)
    return m.select("devid", F.struct(*_pattern_columns()).alias("driving_patterns"),
                    rec.alias("rest_recommendation"))
