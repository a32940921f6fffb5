"""Streaming jobs end equal to the batch jobs, across several files and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from roadlens.operators import marts as M
from roadlens.operators import sessions as S
from roadlens.operators import trips as T
from roadlens.plans import marts as PM
from roadlens.plans import streams as PS
from roadlens.plans import trips as PT
from roadlens.sources.trajectories import with_row_position
from roadlens.streaming import jobs as J


def split_table(src: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files named <name>-<k>.parquet in a new folder."""
    folder = tempfile.mkdtemp(prefix="roadlens-stream-")
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"{name}-{k}.parquet"))
    return folder


def rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


def batch_trips(spark, folder, pattern):
    raw = spark.read.option("pathGlobFilter", pattern).parquet(folder)
    return with_row_position(raw)


def test_stream_ingest_and_marts_equal_batch(spark, sf0001):
    folder = split_table(os.path.join(sf0001, "trajectories.parquet"), "trajectories", 3)
    source = (folder, "trajectories-*.parquet")
    traj = batch_trips(spark, folder, "trajectories-*.parquet")
    tables = J.trip_ingest(spark, source, max_files=1)
    assert rows(spark.read.parquet(tables["trip_info"]).drop("batch_id")) == rows(T.trip_info(traj))
    assert rows(spark.read.parquet(tables["trip_roads"]).drop("batch_id")) == rows(T.trip_roads(traj))
    assert rows(J.stream_driver_profile(spark, source)) == rows(M.driver_trip_profile(T.trip_info(traj)))
    assert rows(J.stream_road_frequency(spark, source)) == rows(M.road_frequency(T.trip_roads(traj)))
    trips = T.trip_info(traj).filter(F.col("devid").isNotNull() & F.col("begin_time").isNotNull())
    sessions = S.long_sessions(S.driving_sessions(trips))
    cols = ["devid", "begin_time", "end_time", "duration_minutes", "trip_count"]
    assert rows(J.stream_long_session_alerts(spark, source), cols) == rows(sessions, cols)


def test_restart_after_new_files(spark, sf0001):
    folder = split_table(os.path.join(sf0001, "trajectories.parquet"), "trajectories", 3)
    late = tempfile.mkdtemp(prefix="roadlens-late-")
    shutil.move(os.path.join(folder, "trajectories-2.parquet"), os.path.join(late, "trajectories-2.parquet"))
    source = (folder, "trajectories-*.parquet")
    J.stream_trip_info(spark, source)
    shutil.move(os.path.join(late, "trajectories-2.parquet"), os.path.join(folder, "trajectories-2.parquet"))
    again = J.stream_trip_info(spark, source)
    traj = batch_trips(spark, folder, "trajectories-*.parquet")
    assert rows(again) == rows(T.trip_info(traj))
    assert rows(J.stream_trip_info(spark, source)) == rows(again)


def test_alerts_follow_shuffled_arrivals(spark):
    import random

    import pyarrow as pa

    # Trips made up for the test: three devices, arriving in shuffled order.
    rng = random.Random(7)
    trips, t = [], 1_741_000_000
    for _ in range(120):
        t += rng.choice([60, 300, 1199, 1200, 1500, 4000])
        d = rng.choice([600, 1800, 3600, 5400])
        trips.append((f"dev{rng.randint(0, 2)}", [float(t), float(t + d)]))
    rng.shuffle(trips)
    folder = tempfile.mkdtemp(prefix="roadlens-shuffled-")
    for k in range(5):
        part = trips[k * 24:(k + 1) * 24]
        pq.write_table(pa.table({
            "devid": [d for d, _ in part], "lon": [[126.0, 126.1]] * len(part), "lat": [[45.0, 45.1]] * len(part),
            "tms": [tms for _, tms in part], "roads": [[1, 2]] * len(part), "route": [[1]] * len(part)}),
            os.path.join(folder, f"trajectories-{k}.parquet"))
    source = (folder, "trajectories-*.parquet")
    got = J.stream_long_session_alerts(spark, source)
    trips_df = T.trip_info(batch_trips(spark, folder, "trajectories-*.parquet"))
    want = S.long_sessions(S.driving_sessions(trips_df))
    cols = ["devid", "begin_time", "end_time", "duration_minutes", "trip_count"]
    assert rows(got, cols) == rows(want, cols)
    assert want.count() > 0


def test_newest_rows_of_each_key(spark, tmp_path):
    from roadlens.streaming.state import newest_groups, newest_rows, write_batch_partition
    table = str(tmp_path / "t")
    assert newest_rows(spark, table, ["k"]) is None and newest_groups(spark, table, "k") is None
    # Changed rows by batch, as an update-mode aggregation emits them; null keys included.
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [(None, 1)], [("b", 5), (None, 2)], [], [("c", 1)]]
    want = {}
    for batch_id, changed in enumerate(batches):
        for _ in range(2 if batch_id == 3 else 1):  # batch 3 is replayed
            write_batch_partition(spark.createDataFrame(changed, "k string, n bigint"), table, batch_id)
        want.update(dict(changed))
        assert {r["k"]: r["n"] for r in newest_rows(spark, table, ["k"]).collect()} == want
    write_batch_partition(spark.createDataFrame([("a", 7), ("a", 8)], "k string, n bigint"), table, 6)
    assert rows(newest_groups(spark, table, "k"), ["k", "n"]) == [("a", 7), ("a", 8), ("b", 5), ("c", 1)]


def test_streams_go_on_after_a_restart(spark, sf0001):
    from roadlens.operators import fatigue as FT
    from roadlens.plans import ANALYSIS_AS_OF
    folder = split_table(os.path.join(sf0001, "trajectories.parquet"), "trajectories", 3)
    late = tempfile.mkdtemp(prefix="roadlens-late-")
    shutil.move(os.path.join(folder, "trajectories-2.parquet"), os.path.join(late, "trajectories-2.parquet"))
    source = (folder, "trajectories-*.parquet")

    def results():
        return (J.stream_night_minutes(spark, source, ANALYSIS_AS_OF, max_files=1), J.stream_driver_profile(spark, source),
                J.stream_fatigue_grades(spark, source, ANALYSIS_AS_OF, max_files=1), J.stream_long_session_alerts(spark, source))

    early = [rows(df) for df in results()]
    shutil.move(os.path.join(late, "trajectories-2.parquet"), os.path.join(folder, "trajectories-2.parquet"))
    trips = T.trip_info(batch_trips(spark, folder, "trajectories-*.parquet"))
    window = S.trips_in_window(trips, ANALYSIS_AS_OF)
    dated = trips.filter("devid IS NOT NULL AND begin_time IS NOT NULL")
    wanted = (FT.night_minutes(window), M.driver_trip_profile(trips),
              FT.rest_recommendation(window, ANALYSIS_AS_OF).select("devid", "fatigue_level", "needs_rest"),
              S.long_sessions(S.driving_sessions(dated)).drop("session_id"))
    late = [rows(df) for df in results()]
    assert late == [rows(df) for df in wanted] and late[:2] != early[:2]


def test_fatigue_grade_stream_equals_batch(spark, sf0001):
    from roadlens.operators import fatigue as FT
    from roadlens.plans import ANALYSIS_AS_OF
    folder = split_table(os.path.join(sf0001, "trajectories.parquet"), "trajectories", 3)
    got = J.stream_fatigue_grades(spark, (folder, "trajectories-*.parquet"), ANALYSIS_AS_OF)
    trips = T.trip_info(batch_trips(spark, folder, "trajectories-*.parquet"))
    want = FT.rest_recommendation(S.trips_in_window(trips, ANALYSIS_AS_OF), ANALYSIS_AS_OF)
    cols = ["devid", "fatigue_level", "needs_rest"]
    assert rows(got, cols) == rows(want, cols)


def test_streams_read_folder_tables_in_path_order(spark, sf0001):
    # The file that comes first by name is the newest.
    parts = split_table(os.path.join(sf0001, "trajectories.parquet"), "trajectories", 2)
    folder = tempfile.mkdtemp(prefix="roadlens-stream-")
    table = os.path.join(folder, "trajectories.parquet")
    shutil.copytree(parts, table)
    os.utime(os.path.join(table, "trajectories-1.parquet"), (10**9, 10**9))
    got = PS.stream_trip_ingest(spark, folder)
    want = PT.trip_info(spark, folder)
    assert rows(got, want.columns) == rows(want)
    assert rows(PS.stream_driver_profile(spark, folder)) == rows(PM.driver_trip_profile(spark, folder))
