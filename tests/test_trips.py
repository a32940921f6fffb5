"""Trajectory split rules on small hand-built rows, typed and as JSON text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from roadlens.operators import trips as T
from roadlens.sources.trajectories import load_trajectories

TYPED = ("traj_id long, devid string, lon array<double>, lat array<double>, tms array<double>, "
         "roads array<bigint>, route array<bigint>")
TEXT = "traj_id long, devid string, lon string, lat string, tms string, roads string, route string"

# Trip rows below are made up for the tests.
BASE = dict(lon=[126.1, 126.2, 126.3], lat=[45.1, 45.2, 45.3], tms=[100.9, 160.2, 400.7],
            roads=[11, 12, 11], route=[7, 8])


def typed(spark, changes):
    rows = []
    for i, change in enumerate(changes, start=1):
        r = dict(BASE, **change)
        rows.append((i, f"d{i}", r["lon"], r["lat"], r["tms"], r["roads"], r["route"]))
    return spark.createDataFrame(rows, TYPED)


def by_id(df):
    return {r["traj_id"]: r for r in df.collect()}


def test_trip_info_typed(spark):
    df = typed(spark, [{}, {"tms": [100.0]}, {"tms": [100.0, None]}, {"tms": [400.0, 100.0]},
                       {"tms": None}, {"tms": [math.nan, 200.0]}, {"tms": []}, {"tms": [-5.5, 3.5]}])
    got = {k: (r["travel_time"], r["begin_time"], r["end_time"]) for k, r in by_id(T.trip_info(df)).items()}
    assert got == {1: (300, 100, 400), 2: (0, None, None), 3: (0, 100, None), 4: (-300, 400, 100),
                   5: (0, None, None), 6: (0, None, 200), 7: (0, None, None), 8: (8, -5, 3)}


def test_pickup_points_typed(spark):
    df = typed(spark, [{}, {"roads": []}, {"roads": [None]}, {"route": []}, {"tms": None},
                       {"roads": None}, {"lon": [], "lat": None}])
    got = by_id(T.pickup_points(df))
    assert set(got) == {1, 3, 4, 5, 7}
    assert (got[1]["tms"], got[1]["way_id"], got[1]["lon"]) == (100, 7, 126.1)
    assert got[4]["way_id"] is None
    assert got[5]["tms"] is None
    assert got[7]["lon"] is None and got[7]["lat"] is None


def test_trip_roads_typed(spark):
    df = typed(spark, [{}, {"roads": [None]}, {"tms": None}, {"tms": []}, {"roads": [5, None, 5]},
                       {"tms": [math.nan, 200.2]}])
    got = by_id(T.trip_roads(df))
    assert set(got) == {1, 4, 5, 6}
    assert got[1]["road_list"] == [11, 12, 11] and got[1]["tms_list"] == [100, 160, 400]
    assert got[4]["tms_list"] == []
    assert got[5]["road_list"] == [5, 5]
    assert got[6]["tms_list"] == [200]


def test_ingest_quality_typed(spark):
    df = typed(spark, [{}, {"roads": []}, {"tms": None}, {"tms": []}, {"roads": [None]}])
    q = T.ingest_quality(df).first()
    assert (q["total_rows"], q["empty_roads"], q["invalid_way_ids"], q["empty_time_lists"]) == (5, 3, 0, 1)
    assert q["sample_devids"] == ["d2", "d3", "d5"]


def text(spark, cells):
    rows = []
    for i, c in enumerate(cells, start=1):
        r = dict(lon="[126.1, 126.2]", lat="[45.1, 45.2]", tms="[100.9, 160.2, 400.7]",
                 roads="[11, 12, 11]", route="[7, 8]")
        r.update(c)
        rows.append((i, f"d{i}", r["lon"], r["lat"], r["tms"], r["roads"], r["route"]))
    return spark.createDataFrame(rows, TEXT)


def test_text_lists_follow_json_types(spark):
    # Deliberately malformed cells, made up for the test.
    df = text(spark, [{}, {"roads": '[1,"2",null,3.9]'}, {"tms": "[100, 2"}, {"route": "[1e30]"},
                      {"tms": '[100, "x"]'}, {"tms": '[NaN, 200]'}, {"route": '["300", 4]'},
                      {"tms": None}, {"roads": "{}"}, {"tms": '["100.5", 200]'}])
    info = {k: (r["travel_time"], r["begin_time"], r["end_time"]) for k, r in by_id(T.trip_info_text(df)).items()}
    assert info[1] == (300, 100, 400)
    assert info[3] == (0, None, None)
    assert info[5] == (0, None, None)
    assert info[6] == (0, None, 200)
    assert info[10] == (100, 100, 200)
    roads = by_id(T.trip_roads_text(df))
    assert roads[2]["road_list"] == [1, 3]
    assert roads[3]["tms_list"] == []
    assert 8 not in roads and 9 not in roads
    picks = by_id(T.pickup_points_text(df))
    assert picks[4]["way_id"] is None and picks[7]["way_id"] == 300
    assert 9 not in picks
    q = T.ingest_quality_text(df).first()
    assert q["invalid_way_ids"] == 1
    assert q["empty_time_lists"] == 1


def test_normalised_text_keeps_positions(spark):
    df = text(spark, [{"lon": '[1.5, NaN, "2", null, 1e400]'}, {"lon": "nan"}, {"lon": None}, {"lon": ""}])
    got = by_id(T.normalise_text(df))
    first = got[1]["lon"]
    assert first[0] == 1.5 and math.isnan(first[1]) and first[2:] == [None, None, None]
    assert got[2]["lon"] == [] and got[3]["lon"] is None and got[4]["lon"] == []


def test_issues_and_quarantine(spark):
    df = text(spark, [{}, {"lat": "nan"}, {"tms": None}, {"lon": "[]"}, {"roads": "[]", "route": "[5]"},
                      {"route": "{}"}])
    issues = {(r["traj_id"], r["field"], r["issue"]) for r in T.trajectory_issues(df).collect()}
    assert issues == {(2, "lat", "unparseable"), (3, "tms", "not_a_list"), (4, "lon", "empty"),
                      (5, "route", "route_without_roads"), (6, "route", "not_a_list")}
    q = by_id(T.quarantine(df))
    assert set(q) == {2, 3, 4, 5, 6}
    assert q[2]["issues"] == ["lat:unparseable"] and q[2]["lat"] == "nan"


def test_trip_ids_follow_file_order(spark, sf001):
    ids = load_trajectories(spark, sf001).select("traj_id")
    stats = ids.agg(F.min("traj_id"), F.max("traj_id"), F.count("*"), F.count_distinct("traj_id")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_ingest_fails_naming_missing_columns(spark, tmp_path):
    from roadlens.plans.trips import ingest_trajectories

    folder = tmp_path / "input"
    spark.createDataFrame([("d", [1.0])], "devid string, tms array<double>").write.parquet(
        str(folder / "trajectories.parquet"))
    target = tmp_path / "out"
    try:
        ingest_trajectories(spark, str(folder), target_dir=str(target))
        raise AssertionError("expected a failure")
    except ValueError as exc:
        for name in ("lon", "lat", "roads", "route"):
            assert name in str(exc)
    assert not target.exists()
