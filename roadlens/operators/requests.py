"""Reports on request: drivers, analysis times and look-backs of many requests, answered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators import fatigue as FT
from roadlens.operators.advice import first_usable_advice
from roadlens.operators.sessions import DAY

WINDOW = ("devid", "as_of", "days_back")
ADVICE = ("needs_rest", "fatigue_level", "recommendation")


def requested_trips(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """The trips that each distinct (devid, as_of, days_back) of the requests looks back on.

    A window is cut into days, so trips meet only requests for their device and day. That
    also divides the trips of a busy device over many keys.
    """
    def day(at):
        return F.floor(at / DAY)

    begin = F.col("as_of") - F.col("days_back") * DAY
    windows = requests.select(*WINDOW).filter("devid IS NOT NULL AND days_back >= 0").distinct().withColumn(
        "day", F.explode(F.sequence(day(begin), day(F.col("as_of")))))
    return (trips.withColumn("day", day(F.col("begin_time"))).join(windows, ["devid", "day"])
            .filter(F.col("begin_time").between(begin, F.col("as_of"))).drop("day"))


def answer_requests(trips: DataFrame, requests: DataFrame, advice: DataFrame) -> DataFrame:
    """One row per request: its ``status``, the driving report and the rest advice.

    ``requests`` has devid, as_of (epoch seconds), days_back and use_llm; ``advice`` has parsed
    model replies. ``status`` is ``no_trips`` if the driver has none in the window, else
    ``model_error`` if model advice is asked for and the driver has no usable reply (of several,
    the first by text counts), else ``ok``. Only answers that are ok have a report.
    """
    metrics = FT.driver_metrics(requested_trips(trips, requests), F.col("as_of"), WINDOW)
    rules = FT.recommendation_from_metrics(metrics, WINDOW).select(*WINDOW, F.struct(*ADVICE).alias("rules"))
    report = FT.patterns_from_metrics(metrics, WINDOW)
    figures = [c for c in report.columns if c not in WINDOW]
    model = first_usable_advice(advice).select("devid", F.struct(*ADVICE).alias("model"))
    answers = (requests.join(report, list(WINDOW), "left").join(rules, list(WINDOW), "left").join(model, "devid", "left")
               .withColumn("advice", F.when(F.col("use_llm"), F.col("model")).otherwise(F.col("rules")))
               .withColumn("status", F.when(F.col("total_trips").isNull(), "no_trips")
                           .when(F.col("advice").isNull(), "model_error").otherwise("ok")))
    shown = [F.when(F.col("status") == "ok", F.col(c)).alias(c.split(".")[-1]) for c in (*figures, *(f"advice.{a}" for a in ADVICE))]
    return answers.select(*WINDOW, "use_llm", "status", *shown)
