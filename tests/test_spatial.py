"""Point-in-district and near-district joins: hand cases and a brute-force check."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F

from tests.wkb_plain import parse_multipolygon
from roadlens.functions.geometry import decode_multipolygons
from roadlens.operators import spatial as SP
from roadlens.operators import trips as T
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories


def wkb_multipolygon(polys, big_endian=False, srid=None):
    fmt = ">" if big_endian else "<"
    order = b"\x00" if big_endian else b"\x01"
    t = 6 | (0x20000000 if srid else 0)
    out = order + struct.pack(fmt + "I", t) + (struct.pack(fmt + "I", srid) if srid else b"")
    out += struct.pack(fmt + "I", len(polys))
    for rings in polys:
        out += order + struct.pack(fmt + "II", 3, len(rings))
        for ring in rings:
            out += struct.pack(fmt + "I", len(ring))
            for x, y in ring:
                out += struct.pack(fmt + "dd", x, y)
    return out


def square(x0, y0, size=1.0):
    return [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]


def districts(spark, shapes):
    rows = [(pac, f"D{pac}", "city", "prov", geom) for pac, geom in shapes]
    return SP.district_shapes(spark.createDataFrame(rows, "pac long, district_name string, city string, "
                                                          "province string, geom binary"))


def pickups(spark, points):
    rows = [(i, f"d{i}", None if x is None else float(x), None if y is None else float(y), 1741536000, 9)
            for i, (x, y) in enumerate(points, start=1)]
    return spark.createDataFrame(rows, "traj_id long, devid string, lon double, lat double, tms long, way_id long")


POINTS = [(0.5, 0.5), (1.0, 0.5), (0.9995, 0.5), (-0.0005, 0.5), (-0.0008, -0.0008), (None, None)]


def hand_shapes(spark):
    return districts(spark, [(1, wkb_multipolygon([[square(0, 0)]])),
                             (2, wkb_multipolygon([[square(1, 0)]], big_endian=True, srid=4326)),
                             (3, wkb_multipolygon([[square(10, 10)]])),
                             (4, None)])


def test_within_and_near_hand_cases(spark):
    shapes, pts = hand_shapes(spark), pickups(spark, POINTS)
    within = {(r["traj_id"], r["district_code"]) for r in SP.pickup_district(pts, shapes).collect()}
    assert within == {(1, "1"), (2, None), (3, "1"), (4, None), (5, None), (6, None)}
    counts = {r["pac"]: r["pickup_count"] for r in SP.district_pickup_counts(pts, shapes).collect()}
    assert counts == {1: 4, 2: 2, 3: 0, 4: 0}
    assert SP.unmatched_pickups(pts, shapes).first()["unmatched_count"] == 2


def test_holes_concave_and_parts(spark):
    outer = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    hole = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
    concave = [(10, 0), (14, 0), (14, 4), (12, 1), (10, 4), (10, 0)]
    shapes = districts(spark, [(1, wkb_multipolygon([[outer, hole]])), (2, wkb_multipolygon([[concave]])),
                               (3, wkb_multipolygon([[square(20, 0)], [square(30, 0)]]))])
    pts = pickups(spark, [(1.5, 1.5), (3, 3), (12, 3), (11, 1), (30.5, 0.5), (20.5, 0.5), (25, 0.5)])
    got = {(r["traj_id"], r["district_code"]) for r in SP.pickup_district(pts, shapes).collect()}
    assert got == {(1, None), (2, "1"), (3, None), (4, "2"), (5, "3"), (6, "3"), (7, None)}


def test_overlapping_parts_and_detailed_borders(spark):
    # A point in two overlapping parts of one district is inside it.
    shapes = districts(spark, [(1, wkb_multipolygon([[square(0, 0)], [square(0.5, 0.5)]]))])
    got = SP.with_districts_within(pickups(spark, [(0.75, 0.75), (1.2, 0.2)]), shapes).orderBy("traj_id").collect()
    assert [[m["pac"] for m in r["matches"]] for r in got] == [[1], []]
    # A round district of 5,000 edges: cells carry the edges near them, not all.
    ring = [(math.cos(2 * math.pi * i / 5000), math.sin(2 * math.pi * i / 5000)) for i in range(5000)]
    cells = SP.cell_candidates(districts(spark, [(2, wkb_multipolygon([[[*ring, ring[0]]]]))]), 0.001, 0.02)
    carried = cells.select(F.sum(F.aggregate("cands", F.lit(0), lambda n, c: n + F.size(c["edges"])))).first()[0]
    assert 5000 <= carried < 200_000


def _inside(px, py, rings):
    c = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > py) != (b["y"] > py):
                if px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                    c = not c
    return c


def _seg_dist(px, py, a, b):
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - a["x"]) * dx + (py - a["y"]) * dy) / l2))
    return ((px - a["x"] - t * dx) ** 2 + (py - a["y"] - t * dy) ** 2) ** 0.5


def test_grid_join_equals_brute_force(spark, sf001):
    shapes_df = read_table(spark, sf001, "districts")
    polys = {r["pac"]: parse_multipolygon(r["geom"]) for r in shapes_df.collect()}
    pts = [(r["traj_id"], r["lon"], r["lat"]) for r in
           T.pickup_points(load_trajectories(spark, sf001)).select("traj_id", "lon", "lat").collect()]
    want_within, want_near = set(), set()
    for tid, x, y in pts:
        if x is None or y is None:
            continue
        for pac, parts in polys.items():
            if not parts:
                continue
            rings = [ring for poly in parts for ring in poly]
            d = min(_seg_dist(x, y, a, b) for ring in rings for a, b in zip(ring, ring[1:]))
            ins = _inside(x, y, rings)
            if ins and d > 0:
                want_within.add((tid, pac))
            if ins or d <= 0.001:
                want_near.add((tid, pac))
    shapes = SP.district_shapes(shapes_df)
    picks = T.pickup_points(load_trajectories(spark, sf001))
    got_within = {(r["traj_id"], int(r["district_code"])) for r in
                  SP.pickup_district(picks, shapes).filter(F.col("district_code").isNotNull()).collect()}
    assert got_within == want_within
    near = SP.with_districts_near(picks.select("traj_id", "lon", "lat"), shapes)
    got_near = {(r["traj_id"], p) for r in near.collect() for p in r["near"]}
    assert got_near == want_near
    counts = {r["pac"]: r["pickup_count"] for r in SP.district_pickup_counts(picks, shapes).collect()}
    for pac in polys:
        assert counts[pac] == sum(1 for _, p in want_near if p == pac)


def _as_lists(parts):
    if parts is None:
        return None
    return [[[(p["x"], p["y"]) for p in ring] for ring in poly] for poly in parts]


def test_multipolygon_decoder_matches_plain_reader(spark, sf001, odd):
    outer, hole = square(0, 0, 4), [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
    mixed = wkb_multipolygon([[outer, hole]]) [:9] + wkb_multipolygon([[outer, hole]], big_endian=True)[9:]
    made = [wkb_multipolygon([[outer, hole], [square(9, 9)]]), wkb_multipolygon([[outer]], big_endian=True, srid=4326),
            wkb_multipolygon([]), wkb_multipolygon([[outer]])[:-5], b"\x01\x03\x00\x00\x00", mixed, None]
    rows = [(i, g) for i, g in enumerate(made)]
    for folder in (sf001, odd):
        rows += [(1000 + i, r["geom"]) for i, r in enumerate(read_table(spark, folder, "districts").collect())]
    df = spark.createDataFrame(rows, "pac long, geom binary")
    got = {r["pac"]: _as_lists(r["parts"]) for r in decode_multipolygons(df, "pac", "geom").collect()}
    want = {pac: _as_lists(parse_multipolygon(g)) for pac, g in rows}
    assert got == want
    assert want[0] is not None and want[3] is None and want[4] is None
