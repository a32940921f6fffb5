"""Model replies, rest flags, reply assembly, popularity tiers, approximate reports and
the behaviour-mart merge."""

from __future__ import annotations

from pyspark.sql import functions as F
from roadlens.operators import marts as M
from roadlens.operators import trips as T
from roadlens.sources.trajectories import load_trajectories


def test_popularity_example(spark):
    freq = spark.createDataFrame([(i, f) for i, f in enumerate([1, 2, 3, 4, 10, 20])], "way_id long, frequence long")
    tiers = {r["frequence"]: r["popularity_tag"] for r in M.road_popularity(freq).collect()}
    assert tiers == {20: M.VERY_POPULAR, 10: M.VERY_POPULAR, 4: M.POPULAR, 3: M.ORDINARY, 1: M.QUIET, 2: M.QUIET}
    same = spark.createDataFrame([(1, 5), (2, 5)], "way_id long, frequence long")
    assert {r["popularity_tag"] for r in M.road_popularity(same).collect()} == {M.VERY_POPULAR}
    approx = {r["frequence"]: r["popularity_tag"] for r in M.approx_road_popularity(freq).collect()}
    assert approx == tiers


def test_top_roads_estimates_are_the_counts(spark, sf001):
    roads = T.trip_roads(load_trajectories(spark, sf001))
    exact = {r["way_id"]: r["frequence"] for r in M.road_frequency(roads).collect()}
    got = M.approx_top_roads(roads).collect()
    assert [r["est_frequence"] for r in got] == sorted(exact.values(), reverse=True)[:100]
    assert all(exact[r["way_id"]] == r["est_frequence"] for r in got)


def test_upsert_equals_full_rebuild(spark, sf001):
    trips = T.trip_info(load_trajectories(spark, sf001))
    split = 1742140800
    stamp_old, stamp_new = F.lit("2025-01-01 00:00:00").cast("timestamp"), F.lit("2025-02-01 00:00:00").cast("timestamp")
    existing = M.driver_behavior(trips.filter(F.col("begin_time") < split), stamp_old)
    batch = trips.filter(~F.coalesce(F.col("begin_time") < split, F.lit(False)))
    merged = M.merge_driver_behavior(existing, batch, stamp_new)
    full = M.driver_behavior(trips, stamp_new)
    cols = [c for c in full.columns if c != "last_updated"]
    assert sorted(map(tuple, merged.select(cols).collect()), key=str) == sorted(map(tuple, full.select(cols).collect()), key=str)
    touched = {r[0] for r in batch.select("devid").distinct().collect()}
    for r in merged.collect():
        assert (r["last_updated"].month == 2) == (r["driver_id"] in touched)


def test_driver_behavior_against_plain_python(spark, sf0001):
    from collections import defaultdict

    trips = defaultdict(list)
    for r in T.trip_info(load_trajectories(spark, sf0001)).collect():
        trips[r["devid"]].append((r["travel_time"], None if r["begin_time"] is None else (r["begin_time"] + 28_800) // 3600 % 24))
    want = {}
    for device, rows in trips.items():
        times, hours = [t for t, _ in rows], [h for _, h in rows if h is not None]
        want[device] = (len(rows), int(sum(times) / len(times)), max(times), min(times), sum(times),
                        sum(5 <= h < 12 for h in hours), sum(12 <= h < 18 for h in hours), sum(18 <= h < 22 for h in hours),
                        sum(h >= 22 or h < 5 for h in hours))
    got = M.driver_behavior(T.trip_info(load_trajectories(spark, sf0001))).drop("last_updated").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
