"""Plan properties: no Python in the JVM-side queries; results independent of the
session time zone and of how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import fatigue as FT
from roadlens.operators import marts as M
from roadlens.operators import sessions as S
from roadlens.operators import trips as T
from roadlens.plans import areas, fatigue, marts, network, spatial, trips
from roadlens.sources.trajectories import load_trajectories

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInPandas")

JVM_QUERIES = [trips.trip_info, trips.trip_roads, trips.ingest_quality, trips.trajectory_issues,
               trips.trip_info_from_text, marts.driver_behavior, marts.road_popularity, fatigue.driving_patterns,
               fatigue.rest_recommendation, spatial.district_pickup_counts, spatial.pickup_district,
               network.road_segments, network.road_points, areas.area_members]


@pytest.mark.parametrize("query", JVM_QUERIES, ids=[q.__name__ for q in JVM_QUERIES])
def test_no_python_in_plan(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_independent_of_time_zone_and_partitioning(spark, sf001):
    base = T.trip_info(load_trajectories(spark, sf001)).cache()
    as_of = 1743350400

    def results(trips):
        window = S.trips_in_window(trips, as_of)
        return [_rows(M.trip_time_of_day(trips)), _rows(M.format_trips(trips).drop("travel_time")),
                _rows(FT.rest_recommendation(window, as_of)), _rows(FT.driving_patterns(window, as_of)),
                _rows(M.driver_behavior(trips, F.lit(None).cast("timestamp")))]

    zone = spark.conf.get("spark.sql.session.timeZone")
    first = results(base)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        second = results(base.repartition(7, "traj_id"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == second
