"""Trip history, shared devices, matched routes, road speeds, flows and requested reports
against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlens.operators import overlaps
from roadlens.operators.requests import answer_requests
from roadlens.plans import areas, fatigue, marts, network, spatial as spatial_jobs, trips
from roadlens.sources import history
from tests.wkb_plain import parse_multipolygon

DAY = 86_400


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def plain_trips(folder: str) -> list[tuple]:
    """(devid, begin, end) of every trajectory."""
    def seconds(t):
        return None if t is None or math.isnan(t) else int(t)

    found = []
    for r in table(folder, "trajectories"):
        tms = r["tms"] or []
        found.append((r["devid"], seconds(tms[0]), seconds(tms[-1])) if len(tms) >= 2 else (r["devid"], None, None))
    return found


def test_trip_history_by_date(spark, folder, tmp_path):
    want = defaultdict(lambda: [0, 0])
    for _, begin, end in plain_trips(folder):
        day = None if begin is None else date(1970, 1, 1) + timedelta(days=(begin + 8 * 3600) // DAY)
        want[day][0] += 1
        want[day][1] += 0 if begin is None or end is None else end - begin
    path = str(tmp_path / "history")
    for _ in range(2):  # a rerun replaces the table
        got = {r[0]: [r[1], r[2]] for r in trips.load_trip_history(spark, folder, path).collect()}
        assert got == want


def test_history_look_back_reads_only_its_dates(spark, sf0001, tmp_path):
    path = str(tmp_path / "history")
    trips.load_trip_history(spark, sf0001, path)
    as_of, days = 1742140800 + 3600, 2
    recent = history.history_since(spark, path, as_of, days)
    files = {f.split("trip_date=")[1][:10] for f in recent.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    dates = {str(r[0]) for r in history.history_dates(spark, path).collect()}
    assert files == dates & {"2025-03-15", "2025-03-16", "2025-03-17"} and len(dates) > 10
    assert "PartitionFilters: [isnotnull(trip_date" in recent._jdf.queryExecution().toString()
    kept = recent.filter(F.col("begin_time").between(as_of - days * DAY, as_of) & F.col("devid").isNotNull())
    assert kept.count() == fatigue.trips_in_window(spark, sf0001, as_of, days).count() > 0


def plain_overlaps(rows) -> dict:
    by_device = defaultdict(set)
    for device, begin, end in rows:
        if device is not None and begin is not None and end is not None and end > begin:
            by_device[device].add((begin, end))
    found = {}
    for device, spans in by_device.items():
        steps = Counter()
        for begin, end in spans:
            steps[begin] += 1
            steps[end] -= 1
        running = most = shared = 0
        moments = sorted(steps)
        for at, until in zip(moments, moments[1:] + moments[-1:]):
            running += steps[at]
            most = max(most, running)
            shared += (until - at) * (running >= 2)
        found[device] = (len(spans), most, shared)
    return found


def test_device_trip_overlaps(spark, folder):
    got = {r[0]: tuple(r[1:]) for r in trips.device_trip_overlaps(spark, folder).collect()}
    assert got == plain_overlaps(plain_trips(folder))


@pytest.mark.parametrize("bucket", [7, 60, 10_000])
def test_overlaps_across_time_buckets(spark, bucket):
    rows = [("a", 0, 100), ("a", 50, 150), ("a", 90, 95), ("a", 90, 95), ("b", 0, 10), ("b", 10, 20), ("b ", 5, 5), (None, 0, 9),
            ("c", -50, 1000), ("c", 20, 900), ("c", 900, 2000), ("d", 3, None), ("e", 9, 3)]
    got = overlaps.device_trip_overlaps(spark.createDataFrame(rows, "devid string, begin_time long, end_time long"), bucket)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_overlaps(rows) | {"a": (3, 3, 50), "b": (2, 1, 0)}


def test_matched_routes(spark, folder):
    vertices = defaultdict(set)
    for r in table(folder, "bfmap_ways"):
        vertices[r["osm_id"]] |= {r["source"], r["target"]}
    want = {}
    for i, r in enumerate(table(folder, "trajectories"), 1):
        roads = [x for x in r["roads"] or [] if x is not None]
        if roads and r["tms"] is not None:
            changes = [(a, b) for a, b in zip(roads, roads[1:]) if a != b]
            unknown = sum(a not in vertices or b not in vertices for a, b in changes)
            broken = sum(a in vertices and b in vertices and not vertices[a] & vertices[b] for a, b in changes)
            want[i] = (r["devid"], len(changes), unknown, broken)
    got = {r[0]: tuple(r[1:]) for r in network.check_matched_routes(spark, folder).collect()}
    assert got == want and (folder.endswith("odd") or sum(w[2] for w in want.values()))


def plain_pairs(folder: str):
    """(devid, road, time, metres, seconds) of each two usable neighbouring fixes."""
    for r in table(folder, "trajectories"):
        fixes = list(zip(*(r[c] or [] for c in ("lon", "lat", "tms", "roads"))))
        for a, b in zip(fixes, fixes[1:]):
            if any(v is None or not math.isfinite(v) for v in a + b) or a[3] != b[3] or b[2] <= a[2]:
                continue
            if all(125.5 <= x <= 127.5 and 44.5 <= y <= 46.5 for x, y in (a[:2], b[:2])):
                (x1, y1), (x2, y2) = [tuple(map(math.radians, p[:2])) for p in (a, b)]
                h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
                yield r["devid"], a[3], a[2], 2 * 6_371_000 * math.asin(math.sqrt(h)), b[2] - a[2]


def test_road_speeds(spark, folder):
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for _, road, at, metres, seconds in plain_pairs(folder):
        row = want[road, int((at + 8 * 3600) % DAY // 3600)]
        row[:] = row[0] + 1, row[1] + metres, row[2] + seconds
    result = network.road_speed_profile(spark, folder)
    got = {(r[0], r[1]): r for r in result.collect()}
    assert set(got) == set(want) and "Python" not in result._jdf.queryExecution().toString()
    for key, (n, metres, seconds) in want.items():
        assert got[key]["pair_count"] == n
        assert tuple(got[key][3:]) == pytest.approx((metres, seconds, 3.6 * metres / seconds), rel=1e-9, abs=1e-6)


def test_speeding(spark, folder):
    limits = {}
    for r in table(folder, "ways"):
        limit = (dict(r["tags"] or ()).get("maxspeed") or "").strip()
        if limit.isdigit():
            limits[r["id"]] = int(limit)
    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    for device, road, _, metres, seconds in plain_pairs(folder):
        if device is not None and road in limits:
            row, excess = want[device], 3.6 * metres / seconds - limits[road]
            row[:] = row[0] + seconds, row[1] + seconds * (excess > 0), max(row[2], excess)
    got = {r[0]: tuple(r[1:]) for r in network.report_speeding(spark, folder).collect()}
    assert set(got) == set(want) and want
    for device, row in want.items():
        assert got[device] == pytest.approx(tuple(row), rel=1e-9, abs=1e-6)


def test_hotspots(spark, folder):
    counts = Counter()
    for r in table(folder, "trajectories"):
        lon, lat, tms = (r[c][0] if r[c] else None for c in ("lon", "lat", "tms"))
        if r["roads"] and None not in (lon, lat, tms) and not math.isnan(lon + lat + tms):
            x, y = (round(v * 1_000_000) // 20_000 for v in (lon, lat))
            if 6275 <= x <= 6374 and 2225 <= y <= 2324:
                counts[x, y, (int(tms) + 28_800) % DAY // 3600] += 1
    n, total = 240_000, counts.total()
    mean, spread = total / n, math.sqrt(sum(c * c for c in counts.values()) / n - (total / n) ** 2)
    want = {}
    for x, y, h in {(x + i, y + j, (h + k) % 24) for x, y, h in counts for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)}:
        if 6275 <= x <= 6374 and 2225 <= y <= 2324:
            block = [(a, b, (h + k) % 24) for a in range(max(x - 1, 6275), min(x + 1, 6374) + 1)
                     for b in range(max(y - 1, 2225), min(y + 1, 2324) + 1) for k in (-1, 0, 1)]
            w = len(block)
            z = (sum(counts[c] for c in block) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1)))
            if z >= 2.576:
                want[x, y, h] = (counts[x, y, h], pytest.approx(z, rel=1e-6))
    assert want and {tuple(r[:3]): tuple(r[3:]) for r in spatial_jobs.pickup_hotspots(spark, folder).collect()} == want


def inside(x: float, y: float, parts) -> bool:
    for part in parts:
        edges = [(a, b) for ring in part for a, b in zip(ring, ring[1:] + ring[:1])]
        if any((b[0] - a[0]) * (y - a[1]) == (b[1] - a[1]) * (x - a[0]) and min(a[0], b[0]) <= x <= max(a[0], b[0])
               and min(a[1], b[1]) <= y <= max(a[1], b[1]) for a, b in edges):
            continue
        if sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in edges) % 2:
            return True
    return False


def test_trip_flows(spark, folder):
    districts = {r["pac"]: [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in parts]
                 for r in table(folder, "districts") if (parts := parse_multipolygon(r["geom"]))}
    want = Counter()
    for r in table(folder, "trajectories"):
        if r["roads"]:
            ends = []
            for at in (0, -1):
                x, y = [r[c][at] if r[c] else None for c in ("lon", "lat")]
                known = x is not None and y is not None and not math.isnan(x + y)
                ends.append([p for p, parts in districts.items() if known and inside(x, y, parts)] or [None])
            want.update((a, b) for a in ends[0] for b in ends[1])
    assert {(r[0], r[1]): r[2] for r in spatial_jobs.district_trip_flows(spark, folder).collect()} == want


def test_area_traffic(spark, folder):
    direct, nested = defaultdict(set), defaultdict(set)
    for r in table(folder, "relation_members"):
        {"W": direct, "R": nested}.get(r["member_type"], defaultdict(set))[r["relation_id"]].add(r["member_id"])
    driven = Counter(x for r in table(folder, "trajectories") if r["tms"] is not None for x in r["roads"] or [] if x is not None)
    want = {}
    for r in table(folder, "relations"):
        seen, todo = set(), [r["id"]]
        while todo:
            if (one := todo.pop()) not in seen:
                seen.add(one)
                todo += nested[one]
        roads = set().union(*(direct[s] for s in seen))
        want[r["id"]] = (dict(r["tags"] or ()).get("name"), len(roads), sum(x in driven for x in roads), sum(driven[x] for x in roads))
    assert {r["relation_id"]: (r["area_name"], r["road_count"], r["driven_roads"], r["frequence"])
            for r in areas.area_traffic(spark, folder).collect()} == want


def test_nesting_in_circles(spark):
    from roadlens.operators.areas import nested_relations

    pairs = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 6), (6, 7), (7, 8), (8, 9), (9, 10)]
    members = spark.createDataFrame([(*p, "R") for p in pairs] + [(1, 99, "W")], "relation_id long, member_id long, member_type string")
    want = {(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3)} | {(a, b) for a in range(5, 10) for b in range(a + 1, 11)}
    assert {tuple(r) for r in nested_relations(members).collect()} == want


def test_forecast_beats_plain_ones(spark, sf001):
    begin = 1742745600
    rows = spatial_jobs.forecast_district_pickups(spark, sf001).collect()
    places = [r["pac"] for r in table(sf001, "districts")]
    assert sorted((r["pac"], r["hour_start"]) for r in rows) == sorted((p, begin + 3600 * h) for p in places for h in range(168))
    actual = Counter()
    for r in spatial_jobs.pickup_district(spark, sf001).join(trips.pickup_points(spark, sf001).select("traj_id", "tms"), "traj_id").collect():
        if r["district_code"] is not None and r["tms"] is not None:
            actual[int(r["district_code"]), r["tms"] // 3600 * 3600] += 1
    assert all(r["actual_pickups"] == actual[r["pac"], r["hour_start"]] and 0 <= r["forecast_pickups"] < 1e6 for r in rows)
    ours, none, last_week = (sum((f(r) - r["actual_pickups"]) ** 2 for r in rows) for f in (
        lambda r: r["forecast_pickups"], lambda r: 0, lambda r: actual[r["pac"], r["hour_start"] - 604_800]))
    assert ours < min(none, last_week)


def requests_frame(spark, rows):
    return spark.createDataFrame(rows, "devid string, as_of long, days_back int, use_llm boolean")


def test_requested_reports_equal_the_fleet_reports(spark, sf0001):
    as_of, days = 1743350400, 7
    patterns = {r["devid"]: tuple(r[1:]) for r in fatigue.driving_patterns(spark, sf0001).collect()}
    rest = {r["devid"]: (r["needs_rest"], r["fatigue_level"], r["recommendation"]) for r in fatigue.rest_recommendation(spark, sf0001).collect()}
    asked = [(d, as_of, days, False) for d in patterns] + [("nobody", as_of, days, False), (None, as_of, days, True)]
    answers = fatigue.answer_report_requests(spark, sf0001, requests_frame(spark, asked)).collect()
    assert len(answers) == len(asked)
    for r in answers:
        if r["devid"] in patterns:
            assert r["status"] == "ok" and tuple(r[5:11]) == patterns[r["devid"]] and tuple(r[11:]) == rest[r["devid"]]
        else:
            assert r["status"] == "no_trips" and set(r[5:]) == {None}


def test_requested_reports_are_independent(spark):
    begins = [0, 3600, DAY, DAY + 60, 3 * DAY, 3 * DAY + 5000]
    found = spark.createDataFrame([(i, d, 1800, b, b + 1800) for d in "ab" for i, b in enumerate(begins)],
                                  "traj_id long, devid string, travel_time long, begin_time long, end_time long")
    advice = spark.createDataFrame(
        [("a", "{2}", False, True, "重度", "second"), ("a", "{1}", False, False, "正常", "first"), ("b", "x", True, None, None, None)],
        "devid string, reply string, is_error boolean, needs_rest boolean, fatigue_level string, recommendation string")
    asked = [(d, a, b, m) for d in "abc" for a in (DAY, 3 * DAY, 3 * DAY + 5000, 10 * DAY) for b in (0, 1, 3) for m in (True, False)]
    together = {tuple(r[:4]): r for r in answer_requests(found, requests_frame(spark, asked), advice).collect()}
    for d, a, b, m in asked:
        n = sum(a - b * DAY <= t <= a for t in begins) * (d != "c")
        r = together[d, a, b, m]
        assert r["total_trips"] == (n if n and not (m and d == "b") else None)
        assert r["status"] == ("no_trips" if not n else "model_error" if m and d == "b" else "ok")
        assert r["recommendation"] == "first" if m and d == "a" and n else True
    for one in asked[5], asked[30]:
        assert answer_requests(found, requests_frame(spark, [one]), advice).collect() == [together[one]]


def test_refresh_gives_the_same_marts(spark, folder):
    report = {r[0]: tuple(r[1:]) for r in marts.refresh_marts(spark, folder).collect()}
    rows = len(table(folder, "trajectories"))
    assert report["driver_trip_profile"] == report["driver_behavior"]
    assert report["driver_behavior"][1] == rows and report["district_pickup_counts"][0] == len(table(folder, "districts"))
    root = spark.conf.get("roadlens.output.dir") + "/warehouse/marts/"
    for name, job in (("driver_trip_profile", marts.driver_trip_profile), ("road_popularity", marts.road_popularity),
                      ("pickup_district", spatial_jobs.pickup_district), ("district_pickup_counts", spatial_jobs.district_pickup_counts)):
        refreshed = sorted(map(str, spark.read.parquet(root + name).collect()))
        assert refreshed == sorted(map(str, job(spark, folder).collect()))
