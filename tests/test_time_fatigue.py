"""Local time, rounding, night minutes, sessions and fatigue grades."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadlens.functions import timeparts as TP
from roadlens.operators import sessions as S

# 2025-03-10 00:00 local (UTC+8) as epoch seconds.
MIDNIGHT = 1741536000


def local(h, m=0):
    return MIDNIGHT + h * 3600 + m * 60


def test_format_and_hour(spark):
    r = spark.range(1).select(TP.format_local(F.lit(1420667113)).alias("f"),
                              TP.local_hour(F.lit(1420667113)).alias("h")).first()
    assert (r["f"], r["h"]) == ("2015-01-08 05:45:13", 5)


def test_night_minutes_examples(spark):
    cases = [(local(23), local(25), 120, 120), (local(23, 30), local(25, 30), 60, 120),
             (local(22, 50), local(23, 40), 0, 40), (local(23, 50), local(24, 20), 10, 30),
             (local(4, 30), local(5, 30), 30, 30), (local(10), local(9), 0, 0)]
    df = spark.createDataFrame([(b, e) for b, e, _, _ in cases], "b long, e long")
    got = df.select((TP.stepped_night_seconds("b", "e") / 60).alias("s"),
                    (TP.exact_night_seconds("b", "e") / 60).alias("x")).collect()
    assert [(r["s"], r["x"]) for r in got] == [(float(s), float(x)) for _, _, s, x in cases]


def _stepped(b, e):
    total, c = 0, b
    while c <= e:
        if ((c + 28800) % 86400) // 3600 in (23, 0, 1, 2, 3, 4):
            total += min(e, c - (c + 28800) % 3600 + 3600) - c
        c += 3600
    return total


@settings(max_examples=60, deadline=None)
@given(st.integers(1_700_000_000, 1_800_000_000), st.integers(-7200, 3 * 86400))
def test_stepped_closed_form_matches_loop(spark, b, d):
    r = spark.range(1).select(TP.stepped_night_seconds(F.lit(b), F.lit(b + d)).alias("s"),
                              TP.exact_night_seconds(F.lit(b), F.lit(b + d)).alias("x")).first()
    assert r["s"] == (_stepped(b, b + d) if d >= 0 else 0)
    assert r["s"] <= r["x"]


@settings(max_examples=80, deadline=None)
@given(st.integers(0, 60_000))
def test_round1_matches_python(spark, seconds):
    x = seconds / 60
    assert spark.range(1).select(TP.round1(F.lit(x)).alias("r")).first()["r"] == round(x, 1)


def test_round1_examples(spark):
    df = spark.createDataFrame([(s,) for s in (3, 9, 15, 21, 27)], "s long")
    assert [r[0] for r in df.select(TP.round1(F.col("s") / 60.0)).collect()] == [0.1, 0.1, 0.2, 0.3, 0.5]


def _sessions(spark, trips, bucket_seconds=3600):
    """Sessions of one made-up device with the given (begin, end) trips."""
    rows = [("d", i, b, e) for i, (b, e) in enumerate(trips, start=1)]
    df = spark.createDataFrame(rows, "devid string, traj_id long, begin_time long, end_time long")
    return S.driving_sessions(df, bucket_seconds=bucket_seconds)


def test_session_examples(spark):
    cases = [([(0, 600), (1799, 2400)], 1, 40.0, 0), ([(0, 600), (1800, 2400)], 2, 10.0, 0),
             ([(0, 10800)], 1, 180.0, 0), ([(0, 10860)], 1, 181.0, 1), ([(0, 14400), (600, 1200)], 1, 20.0, 0)]
    for trips, n, longest, incidents in cases:
        for bucket in (60, 3600):
            s = _sessions(spark, trips, bucket)
            c = S.continuous_driving(s).first()
            assert s.count() == n
            assert (c["longest_continuous_driving_minutes"], c["continuous_driving_incidents"]) == (longest, incidents)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40_000), st.integers(-300, 5_000)), min_size=1, max_size=25))
def test_sessions_independent_of_bucketing(spark, raw):
    trips = [(b, b + d) for b, d in raw]
    a = sorted(tuple(r) for r in _sessions(spark, trips, 600).collect())
    b = sorted(tuple(r) for r in _sessions(spark, trips, 10 ** 9).collect())
    assert a == b
    assert sum(r["trip_count"] for r in _sessions(spark, trips, 600).collect()) == len(trips)


def test_daily_grades_equal_per_day_reports(spark, sf001):
    from roadlens.operators import fatigue as FT
    from roadlens.operators import trips as T
    from roadlens.sources.trajectories import load_trajectories

    trips = T.trip_info(load_trajectories(spark, sf001)).cache()
    as_ofs = [1741276800, 1742486400, 1743264000]
    daily = FT.daily_fatigue_grades(trips, as_ofs)
    for a in as_ofs:
        want = FT.rest_recommendation(S.trips_in_window(trips, a), a).select("devid", "fatigue_level", "needs_rest")
        got = daily.filter(F.col("as_of") == a).select("devid", "fatigue_level", "needs_rest")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
