"""The JSON-text trajectory rules against a plain-Python implementation, row by row."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from roadlens.functions import jsonlists as JL
from roadlens.operators import trips as T
from roadlens.sources.trajectories import load_trajectory_text

FIELDS = ("lon", "lat", "tms", "roads", "route")
LO, HI = -(2 ** 63), 2 ** 63 - 1


def parse(cell):
    """('null' | 'unparseable' | 'array' | 'other', value)."""
    if cell is None:
        return "null", None
    try:
        v = json.loads(cell)
    except ValueError:
        return "unparseable", None
    return ("array", v) if isinstance(v, list) else ("other", v)


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def as_double(x, strings=False):
    if is_number(x):
        f = float(x)
        return None if math.isinf(f) else f
    if strings and isinstance(x, str):
        try:
            f = float(x)
        except ValueError:
            return None
        return None if math.isinf(f) else f
    return None


def trunc64(x):
    if isinstance(x, int):
        return x if LO <= x <= HI else None
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    v = int(x)
    return v if LO <= v <= HI else None


def long_of(x, strings=False):
    if is_number(x):
        return trunc64(x)
    if strings and isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        if not d.is_finite():
            return None
        v = int(d)
        return v if LO <= v <= HI else None
    return None


def seconds(x):
    """A fix time: numbers and numeric strings, truncated; null, NaN and others give None."""
    d = as_double(x, strings=True)
    return None if d is None or math.isnan(d) else trunc64(d)


def is_numeric(x):
    return is_number(x) or (isinstance(x, str) and as_double(x, strings=True) is not None
                            or (isinstance(x, str) and x.strip().lower() in ("nan", "+nan", "-nan")))


def expected(rows):
    info, roads, picks, normal, issues = {}, {}, {}, {}, set()
    quality = dict(total_rows=len(rows), empty_roads=0, invalid_way_ids=0, empty_time_lists=0)
    empty_ids = []
    for tid, r in enumerate(rows, start=1):
        p = {f: parse(r[f]) for f in FIELDS}
        normal[tid] = tuple(None if p[f][0] == "null" else
                            ([as_double(x) for x in p[f][1]] if p[f][0] == "array" else []) for f in FIELDS)
        for f in FIELDS:
            kind, v = p[f]
            if kind == "unparseable":
                issues.add((tid, f, "unparseable"))
            if kind in ("null", "other"):
                issues.add((tid, f, "not_a_list"))
            if f in ("lon", "lat", "tms") and kind == "array" and not v:
                issues.add((tid, f, "empty"))
        roads_ok = p["roads"][0] == "array" and len(p["roads"][1]) > 0
        if p["route"][0] == "array" and p["route"][1] and not roads_ok:
            issues.add((tid, "route", "route_without_roads"))
        tk, tv = p["tms"]
        b = e = None
        if tk == "array" and len(tv) >= 2:
            last = tv[-1]
            if last is None or is_numeric(last):
                b, e = seconds(tv[0]), seconds(last)
        info[tid] = (0 if b is None or e is None else e - b, b, e)
        road_list = [long_of(x) for x in (p["roads"][1] if roads_ok else [])]
        road_list = [x for x in road_list if x is not None]
        tms_list = [long_of(x) for x in (tv if tk == "array" else [])]
        tms_list = [x for x in tms_list if x is not None]
        if r["tms"] is not None and road_list:
            roads[tid] = (road_list, tms_list)
        else:
            quality["empty_roads"] += 1
            empty_ids.append(r["devid"])
        if roads_ok:
            def first(f):
                kind, v = p[f]
                return v[0] if kind == "array" and v else None
            lon, lat = as_double(first("lon"), True), as_double(first("lat"), True)
            picks[tid] = (lon, lat, seconds(first("tms")), long_of(first("route"), strings=True))
            fr = first("route")
            nan_first = isinstance(fr, float) and math.isnan(fr) or (isinstance(fr, str) and fr.strip().lower() == "nan")
            if fr is not None and not nan_first and (not is_numeric(fr) or long_of(fr, strings=True) is None):
                quality["invalid_way_ids"] += 1
            if r["tms"] is not None and not tms_list:
                quality["empty_time_lists"] += 1
    quality["sample_devids"] = empty_ids[:10]
    return info, roads, picks, normal, issues, quality


def _same_double(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
def test_text_rules_match_plain_python(spark, folder_name):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    rows = pq.read_table(os.path.join(folder, "trajectory_text.parquet")).to_pylist()
    info, roads, picks, normal, issues, quality = expected(rows)
    raw = load_trajectory_text(spark, folder)

    got = {r["traj_id"]: (r["travel_time"], r["begin_time"], r["end_time"]) for r in T.trip_info_text(raw).collect()}
    assert got == info
    got = {r["traj_id"]: (r["road_list"], r["tms_list"]) for r in T.trip_roads_text(raw).collect()}
    assert got == roads
    got = {r["traj_id"]: (r["lon"], r["lat"], r["tms"], r["way_id"]) for r in T.pickup_points_text(raw).collect()}
    assert got == picks
    got = {(r["traj_id"], r["field"], r["issue"]) for r in T.trajectory_issues(raw).collect()}
    assert got == issues
    q = T.ingest_quality_text(raw).first().asDict()
    assert q == quality
    for r in T.normalise_text(raw).collect():
        want = normal[r["traj_id"]]
        for f, w in zip(FIELDS, want):
            g = r[f]
            assert (g is None) == (w is None)
            if g is not None:
                assert len(g) == len(w) and all(_same_double(a, b) for a, b in zip(g, w)), (r["traj_id"], f)


def test_text_around_a_list_is_no_list(spark):
    # Made-up cells: text after a list, a bracket too many, single quotes, a repeated key, a bare NaN.
    cells = ["[1,2] x", "[1,2]]", "['a']", '{"a":1,"a":2}', "[NaN, 1]", "[]", " [1] "]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    rows = df.select(JL.json_kind("cell").alias("kind"), F.size(JL.parse_list("cell")).alias("n")).collect()
    assert [r["kind"] for r in rows] == ["unparseable"] * 3 + ["other"] + ["array"] * 3
    assert [r["n"] for r in rows] == [None] * 4 + [2, 0, 1]


def test_white_space_marks_and_repeated_names_in_lists(spark):
    # Cells made up for the test, with the list they hold and the problem they have.
    cells = {"\n[1,2]": ([1.0, 2.0], "array"), "\t [1]": ([1.0], "array"), "[1],2]": ([], "unparseable"),
             "[1,2],[3]]": ([], "unparseable"), '[{"a":1,"a":2}, 5]': ([None, 5.0], "array"), '[1],"end"]': ([], "unparseable"),
             ' {"a":1}': ([], "other")}
    raw = spark.createDataFrame([(i, "d", *[c] * 5) for i, c in enumerate(cells)],
                                "traj_id long, devid string, lon string, lat string, tms string, roads string, route string")
    kinds = [r[0] for r in T.with_kinds(raw).orderBy("traj_id").select("tms_kind").collect()]
    lists = [r[0] for r in T.normalise_text(raw).orderBy("traj_id").select("tms").collect()]
    assert list(zip(lists, kinds)) == list(cells.values())
