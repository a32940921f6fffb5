"""Whole jobs: written outputs read back equal to their operators, export round trips,
and district reports against plain Python."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq

from roadlens.functions import geometry as G
from roadlens.operators import spatial as SP
from roadlens.operators import trips as T
from roadlens.plans import areas as PA
from roadlens.plans import network as PN
from roadlens.plans import spatial as PS
from roadlens.plans import trips as PT
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories
from roadlens.streaming import jobs as J
from tests.wkb_plain import parse_multipolygon


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_tables_round_trip(spark, sf001, tmp_path):
    target = str(tmp_path / "ingest")
    report = {r["table_name"]: r["row_count"] for r in PT.ingest_trajectories(spark, sf001, target_dir=target).collect()}
    traj = load_trajectories(spark, sf001)
    for name, op in (("trip_info", T.trip_info), ("pickup_points", T.pickup_points), ("trip_roads", T.trip_roads)):
        written = spark.read.parquet(os.path.join(target, name))
        assert report[name] == written.count()
        assert rows(written) == rows(op(traj))
    again = {r["table_name"]: r["row_count"] for r in PT.ingest_trajectories(spark, sf001, target_dir=target).collect()}
    assert again == report


def test_wkt_export_round_trip(spark, sf001):
    segs = {r["gid"]: [(p["x"], p["y"]) for p in r["points"]] for r in PN.road_segments(spark, sf001).collect()}
    out = PN.export_road_segments_wkt(spark, sf001).collect()
    assert {r["gid"] for r in out} == set(segs)
    for r in out:
        assert "e" not in r["geom_wkt"].lower().replace("linestring", "")
        body = re.fullmatch(r"LINESTRING\((.*)\)", r["geom_wkt"]).group(1)
        pts = [tuple(float(v) for v in pair.split(" ")) for pair in body.split(", ")]
        assert len(pts) == len(segs[r["gid"]])
        assert all(abs(a - c) <= 1e-9 and abs(b - d) <= 1e-9 for (a, b), (c, d) in zip(pts, segs[r["gid"]]))


def test_wkb_export_decodes_to_segments(spark, sf001):
    segs = PN.road_segments(spark, sf001).select("gid", "points")
    out = PN.export_road_segments_wkb(spark, sf001)
    back = out.select("gid", G.line_points("geom").alias("points"))
    assert out.count() == segs.count()
    assert back.exceptAll(segs).count() == 0 and segs.exceptAll(back).count() == 0


def test_area_load_reads_back(spark, sf001):
    report = PA.build_area_members(spark, sf001).first()
    members = read_table(spark, sf001, "relation_members").count()
    assert (report["member_rows"], report["loaded_rows"], report["exported_rows"]) == (members, members, members)
    assert report["unmatched_members"] == PA.unmatched_members(spark, sf001).count()


def test_district_reports_match_plain_python(spark, sf001):
    picks = T.pickup_points(load_trajectories(spark, sf001))
    shapes = SP.district_shapes(read_table(spark, sf001, "districts"))
    near = SP.with_districts_near(picks.select("traj_id", "devid", "lon", "lat", "tms"), shapes).collect()
    by_part = collections.Counter()
    devices = collections.defaultdict(set)
    for r in near:
        for pac in r["near"]:
            devices[pac].add(r["devid"]) if r["devid"] is not None else None
            if r["tms"] is not None:
                hour = ((r["tms"] + 28800) % 86400) // 3600
                part = ("morning" if 5 <= hour <= 11 else "afternoon" if 12 <= hour <= 17
                        else "evening" if 18 <= hour <= 21 else "night")
                by_part[(pac, part)] += 1
    got = {(r["pac"], r["daypart"]): r["pickup_count"] for r in PS.district_daypart_pickups(spark, sf001).collect()}
    assert got == dict(by_part)
    for r in PS.approx_district_distinct_drivers(spark, sf001).collect():
        exact = len(devices.get(r["pac"], ()))
        assert abs(r["distinct_devices"] - exact) <= 0.05 * exact + 1
        if exact == 0:
            assert r["distinct_devices"] == 0
    verts = [(p["x"], p["y"]) for g in pq.read_table(f"{sf001}/districts.parquet").column("geom").to_pylist()
             for poly in (parse_multipolygon(g) or []) for ring in poly for p in ring]
    ext = PS.district_extent(spark, sf001).first()
    assert (ext["min_x"], ext["max_x"], ext["min_y"], ext["max_y"]) == (
        min(x for x, _ in verts), max(x for x, _ in verts), min(y for _, y in verts), max(y for _, y in verts))
    analysis = PS.district_pickup_analysis(spark, sf001).first()
    counts = PS.district_pickup_counts(spark, sf001).collect()
    assert analysis["pickup_count_sum"] == sum(r["pickup_count"] for r in counts)
    assert analysis["districts_without_pickups"] == sum(1 for r in counts if r["pickup_count"] == 0)
    assert analysis["unmatched_pickups"] == sum(1 for r in near if not r["near"])


def test_district_count_stream_equals_batch(spark, sf0001):
    districts = read_table(spark, sf0001, "districts")
    got = J.stream_district_pickup_counts(spark, (sf0001, "trajectories.parquet"), districts)
    picks = T.pickup_points(load_trajectories(spark, sf0001))
    want = SP.district_pickup_counts(picks, SP.district_shapes(districts))
    assert rows(got) == rows(want)


def test_text_ingest_round_trip(spark, sf001, tmp_path):
    from roadlens.sources.trajectories import load_trajectory_text

    target = str(tmp_path / "text")
    report = PT.ingest_trajectory_text(spark, sf001, target_dir=target).first()
    raw = load_trajectory_text(spark, sf001)
    assert report == T.ingest_quality_text(raw).first()
    for name, op in (("trip_info", T.trip_info_text), ("pickup_points", T.pickup_points_text),
                     ("trip_roads", T.trip_roads_text)):
        assert rows(spark.read.parquet(os.path.join(target, name))) == rows(op(raw))
    rejects = spark.read.option("header", True).csv(os.path.join(target, "rejects"))
    assert rejects.count() == T.quarantine(raw).count()
    assert set(rejects.columns) == {"traj_id", "devid", "lon", "lat", "tms", "roads", "route", "issues"}
