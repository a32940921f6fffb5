"""Road network and area-member rules on hand-built rows, and graph components
against a union-find."""

from __future__ import annotations

import struct

import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions import geometry as G
from roadlens.functions.geometry import decode_point_columns
from roadlens.operators import areas as A
from roadlens.operators import network as N
from roadlens.plans import network as PN
from roadlens.sources.tables import read_table


def test_point_wkb_variants(spark):
    le = bytes.fromhex("0101000000b81e85eb51a85f400000000000e04640")
    ewkb = bytes.fromhex("0101000020e6100000b81e85eb51a85f400000000000e04640")
    be = b"\x00" + struct.pack(">I", 1) + struct.pack(">dd", 126.63, 45.75)
    line = b"\x01" + struct.pack("<II", 2, 1) + struct.pack("<dd", 1.0, 2.0)
    df = spark.createDataFrame([(1, le), (2, ewkb), (3, be), (4, le[:-3]), (5, None), (6, line)], "id long, geom binary")
    got = {r["id"]: (r["lon"], r["lat"]) for r in decode_point_columns(df, "geom").collect()}
    assert got[1] == got[2] == got[3] == (126.63, 45.75)
    assert got[4] == got[5] == got[6] == (None, None)


# Doubles that stress the bit-pattern arithmetic: signed zeros, subnormals, the largest
# and smallest normals, neighbours of powers of two, infinities.
EDGE_DOUBLES = [0.0, -0.0, 1.0, -1.0, 0.5, 3.0, 126.123456789, 45.5, 0.1, 1 / 3, 5e-324, 1e-310,
                -2.2250738585072014e-308, 2.0 ** -1022, 2.0 ** 1023, 1.7976931348623157e308,
                0.9999999999999999, 1.0000000000000002, 4503599627370497.0, math.inf, -math.inf]


def test_line_wkb_matches_struct_pack(spark):
    rows = [([{"x": v, "y": -v} for v in EDGE_DOUBLES[i:i + 4]],) for i in range(0, len(EDGE_DOUBLES), 4)]
    rows += [([],), (None,)]
    df = spark.createDataFrame(rows, "points array<struct<x:double,y:double>>")
    for r in G.encode_geometry(df, "points", "line").collect():
        if r["points"] is None:
            assert r["geom_wkb"] is None
            continue
        want = struct.pack("<BII", 1, 2, len(r["points"])) + b"".join(
            struct.pack("<dd", p["x"], p["y"]) for p in r["points"])
        assert bytes(r["geom_wkb"]) == want


def test_point_and_multipolygon_wkb_round_trip(spark):
    pts = spark.createDataFrame([({"x": 126.5, "y": -45.25},), (None,)], "p struct<x:double,y:double>")
    got = [r["w"] for r in pts.select(G.point_wkb("p").alias("w")).collect()]
    assert bytes(got[0]) == struct.pack("<BIdd", 1, 1, 126.5, -45.25) and got[1] is None
    square = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]
    parts = [[square], [square, []]]
    df = spark.createDataFrame([(parts,)], "parts array<array<array<struct<x:double,y:double>>>>")
    r = df.select("parts", G.multipolygon_wkb("parts").alias("w")) \
          .select("parts", G.multipolygon_parts("w").alias("back")).first()
    assert r["back"] == r["parts"]


def test_single_way_nodes_closed_ring(spark):
    df = spark.createDataFrame([(1, 10, 0), (2, 10, 1), (3, 10, 2), (1, 10, 3), (4, None, None)],
                               "node_id long, way_id long, sequence_id int")
    assert sorted(r["node_id"] for r in N.single_way_nodes(df).collect()) == [2, 3, 4]


def test_clean_tags(spark):
    # Tag maps made up for the test, including an over-long value.
    long_value = "x" * 300
    df = spark.createDataFrame([(1, None), (2, {"a": None, "b": "v"}), (3, {"d": long_value, "Name ": " y "})],
                               "id long, tags map<string,string>")
    got = {r["id"]: r["tags"] for r in A.clean_relation_tags(df).collect()}
    assert got[1] == {} and got[2] == {"b": "v"}
    assert len(got[3]["d"]) == 255 and got[3]["Name "] == " y "


def test_roads_keep_lowest_gid_and_round_half_away(spark):
    rows = [(3, 7, 0.5, -0.5), (2, 7, 2.5, 1.4), (5, 8, -1.0, -2.5)]
    seg = spark.createDataFrame([(g, r, 1, 2, 10.0, rev, pri, 1, [{"x": 0.0, "y": 0.0}], {})
                                 for g, r, rev, pri in rows],
                                "gid long, road_id long, source long, target long, length double, reverse double, "
                                "priority double, class_id int, points array<struct<x:double,y:double>>, "
                                "tags map<string,string>")
    got = {r["road_id"]: (r["gid"], r["reverse"], r["priority"]) for r in N.roads(seg).collect()}
    assert got == {7: (2, 3, 1), 8: (5, -1, -3)}


def _union_find(edges):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_match_union_find(spark, sf001):
    ways = read_table(spark, sf001, "bfmap_ways")
    edges = [(r["source"], r["target"]) for r in ways.select("source", "target").collect()]
    want = _union_find(edges)
    got = {r["vertex_id"]: (r["component_id"], r["component_size"]) for r in PN.road_network_components(spark, sf001).collect()}
    assert {v: c for v, (c, _) in got.items()} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(1000, 1001)], "src long, dst long")
    got = {r["vertex_id"]: r["component_id"] for r in N.connected_components(edges).collect()}
    assert set(got[v] for v in range(201)) == {0} and got[1001] == 1000


def test_components_rounds_do_not_multiply_size_estimates(spark):
    edges = spark.range(200).selectExpr("id AS src", "id + 1 AS dst")
    plan = N.connected_components(edges)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes().bit_length() < 1000


def test_components_hub_loops_and_repeats(spark):
    # A hub that is not the smallest vertex, self-loops, repeated and reversed edges.
    pairs = [(50, i) for i in range(1, 100) if i != 50] + [(7, 7), (3, 50), (50, 3), (200, 201), (201, 200), (300, 300)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r["vertex_id"]: r["component_id"] for r in N.connected_components(edges).collect()}
    assert got == _union_find(pairs)


def test_star_forest_check(spark):
    def check(pairs):
        return N._is_star_forest(spark.createDataFrame(pairs, "high long, low long"))
    assert check([(2, 1), (3, 1), (9, 8)])
    assert not check([(2, 1), (3, 2)])
    assert not check([(3, 1), (3, 2)])


@pytest.fixture
def shuffled_joins(spark):
    """No broadcasts, and low limits from which adaptive execution splits a partition."""
    adaptive = "spark.sql.adaptive."
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", f"{adaptive}skewJoin.skewedPartitionThresholdInBytes": "16k",
                f"{adaptive}skewJoin.skewedPartitionFactor": "1.5", f"{adaptive}advisoryPartitionSizeInBytes": "16k",
                f"{adaptive}coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def largest_task(df) -> int:
    """Rows in the largest partition that a join gives."""
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_joins_split_a_hub(spark, shuffled_joins):
    for hub, end, how in ((0, "low", "left"), (10**9, "high", "inner")):
        pairs = spark.range(1, 200_001).select(F.col("id").alias("src"), F.lit(hub).alias("dst"))
        edges = N._edges(F.col("src"), F.col("dst"), pairs)
        assert largest_task(N._with_smallest(edges, end, how)[0]) < 200_000
    parts = N.connected_components(pairs).agg(F.count_distinct("component_id"), F.max("component_size")).first()
    assert tuple(parts) == (1, 200_001)


def test_repeated_members_are_split(spark, shuffled_joins):
    half = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
    members = spark.range(200_000).select(half.alias("member_id"), F.col("id").alias("relation_id"),
                                          F.lit("W").alias("member_type"), F.lit(0).alias("sequence_id"))
    found = A.duplicate_members(A.untagged_members(members))
    assert largest_task(found) < 100_000 and found.count() == 100_001


def test_detailed_borders_decode_in_linear_time(spark):
    import math
    import struct
    import time

    from roadlens.functions.geometry import decode_multipolygons
    from tests.wkb_plain import parse_multipolygon

    def seconds(vertices: int) -> float:
        ring = [(math.cos(i), math.sin(i)) for i in range(vertices)]
        wkb = (struct.pack("<BIIBII", 1, 6, 1, 1, 3, 1) + struct.pack("<I", vertices) + b"".join(struct.pack("<dd", *p) for p in ring))
        start = time.monotonic()
        row = decode_multipolygons(spark.createDataFrame([(1, bytearray(wkb))], "pac long, geom binary"), "pac", "geom").first()
        taken = time.monotonic() - start
        assert [[[p.asDict() for p in r] for r in part] for part in row["parts"]] == parse_multipolygon(wkb)
        return taken

    seconds(10)  # the first query compiles
    assert seconds(20_000) < 15


def test_named_roads_connect_within_the_whole_graph(spark, sf001):
    named = {w["id"] for w in read_table(spark, sf001, "ways").collect() if w["tags"] and "name" in w["tags"]}
    ways = read_table(spark, sf001, "bfmap_ways").select("osm_id", "source", "target").collect()
    want = _union_find([(w["source"], w["target"]) for w in ways if w["osm_id"] in named])
    assert {r["vertex_id"]: r["component_id"] for r in PN.named_road_components(spark, sf001).collect()} == want


def test_area_members_keep_every_member(spark, odd):
    members = read_table(spark, odd, "relation_members")
    areas = A.area_members(members, read_table(spark, odd, "relations"))
    assert areas.count() == members.count()
    assert areas.filter("tags IS NULL").count() == 0


def test_road_tables_match_plain_python(spark, sf001):
    import collections

    import pyarrow.parquet as pq

    from tests.wkb_plain import parse_line, parse_point

    def table(name):
        return pq.read_table(f"{sf001}/{name}.parquet").to_pylist()

    nodes = {r["id"]: parse_point(r["geom"]) for r in table("nodes")}
    in_box = {i: p for i, p in nodes.items() if p and 125.5 <= p[0] <= 127.5 and 44.5 <= p[1] <= 46.5}
    way_nodes = table("way_nodes")
    counts = collections.Counter(r["node_id"] for r in way_nodes)
    want_points = sorted(
        (r["node_id"], in_box[r["node_id"]][0], in_box[r["node_id"]][1],
         -1 if r["way_id"] is None else r["way_id"], -1 if r["sequence_id"] is None else r["sequence_id"])
        for r in way_nodes if counts[r["node_id"]] == 1 and r["node_id"] in in_box)
    got_points = sorted(tuple(r) for r in PN.road_points(spark, sf001).collect())
    assert got_points == want_points

    named = {}
    for r in table("ways"):
        if r["tags"] is not None and "name" in dict(r["tags"]):
            named[r["id"]] = dict(r["tags"])
    segs = {}
    for r in table("bfmap_ways"):
        pts = parse_line(r["geom"])
        if pts is not None:
            segs[r["gid"]] = (r["osm_id"], pts, named.get(r["osm_id"], {}))
    got = {r["gid"]: (r["road_id"], [(p["x"], p["y"]) for p in r["points"]], r["tags"])
           for r in PN.road_segments(spark, sf001).collect()}
    assert got == segs
    first = {}
    for gid, (road, _, _) in sorted(segs.items()):
        first.setdefault(road, gid)
    assert {r["road_id"]: r["gid"] for r in PN.roads(spark, sf001).collect()} == first
