"""Point-in-district and point-near-district joins without a spatial library.

Plan: the bounding box of every district part, widened by the tolerance, is cut into grid
cells; every pickup falls in exactly one cell, so candidate pairs come from an equi-join on
the cell, whose method Spark chooses by size. Each candidate then gets the exact planar test
against the part's edges near the cell: even-odd ray casting (holes included), an explicit
on-edge test (the boundary is not inside), and the minimum edge distance for the tolerance
test. Parts are tested one by one, as they may overlap. Cells lying wholly inside a part
skip the exact test and carry no edges.

A busy cell in the city centre holds many pickups; where the join shuffles, adaptive
execution splits such cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geometry import decode_multipolygons
from roadlens.functions import timeparts as TP
from roadlens.session import cut_lineage

DEFAULT_CELL_DEGREES = 0.02
EDGES_TYPE = "array<struct<x1:double,y1:double,x2:double,y2:double>>"
NEAR_TOLERANCE = 0.001


def district_shapes(districts: DataFrame) -> DataFrame:
    """Districts with decoded ``parts`` (null when the geometry does not decode).

    The district table is a small dimension; it is decoded once and checkpointed so
    every later use (size check, broadcast, attributes) reads the decoded rows.
    """
    decoded = decode_multipolygons(districts, "pac", "geom", "parts")
    return cut_lineage(districts.drop("geom").join(decoded, "pac", "left"))


def _edges(parts: Column) -> Column:
    """All ring edges of a multipolygon as (x1, y1, x2, y2); closing edges included.
    Rings with fewer than two vertices have no edges."""
    rings = F.filter(F.flatten(parts), lambda r: F.size(r) >= 2)
    return F.flatten(F.transform(rings, lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 1),
        lambda i: F.struct(ring[i]["x"].alias("x1"), ring[i]["y"].alias("y1"),
                           ring[(i + 1) % F.size(ring)]["x"].alias("x2"),
                           ring[(i + 1) % F.size(ring)]["y"].alias("y2")))))


def district_edges(shapes: DataFrame) -> DataFrame:
    """(pac, edges, bounding box) of every part of every district whose geometry decodes."""
    parts = shapes.filter(F.col("parts").isNotNull()).select("pac", F.explode("parts").alias("part"))
    pts = F.flatten("part")
    return parts.filter(F.size(pts) > 0).select(
        "pac", _edges(F.array("part")).alias("edges"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_x"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_x"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_y"),
    )


def part_cells(edges: DataFrame, tolerance: float, cell: float) -> DataFrame:
    """(cx, cy, pac, edges) for every grid cell meeting a part's box widened by ``tolerance``.

    A cell carries only the edges at its own height that don't lie wholly to its left: a ray
    to the right from any of its points meets no others. Edges are picked by row of cells first.
    """
    def span(lo: str, hi: str) -> Column:
        return F.sequence(F.floor((F.col(lo) - tolerance) / cell).cast("long"),
                          F.floor((F.col(hi) + tolerance) / cell).cast("long"))

    def in_row(e: Column) -> Column:
        return ((F.greatest(e["y1"], e["y2"]) >= F.col("cy") * cell - tolerance)
                & (F.least(e["y1"], e["y2"]) <= (F.col("cy") + 1) * cell + tolerance))

    rows = edges.withColumn("cy", F.explode(span("min_y", "max_y"))).withColumn("edges", F.filter("edges", in_row))
    cells = rows.withColumn("cx", F.explode(span("min_x", "max_x")))
    ahead = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= F.col("cx") * cell - tolerance)
    return cells.select("cx", "cy", "pac", ahead.alias("edges"))


def _on_edge(px: Column, py: Column, edges: Column) -> Column:
    def test(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, test)


def _inside_even_odd(px: Column, py: Column, edges: Column) -> Column:
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)
    return F.size(F.filter(edges, crosses)) % 2 == 1


def _edge_distance(px: Column, py: Column, edges: Column) -> Column:
    def dist(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        len2 = dx * dx + dy * dy
        t = F.when(len2 == 0, F.lit(0.0)).otherwise(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2)))
        return F.hypot(px - (e["x1"] + t * dx), py - (e["y1"] + t * dy))
    return F.array_min(F.transform(edges, dist))


def _touches_box(x0: Column, y0: Column, x1: Column, y1: Column, edges: Column) -> Column:
    """Some edge meets the closed box [x0, x1] x [y0, y1].

    Separating axes: the segment's box must overlap the cell, and the segment's line
    must not leave all four corners strictly on one side.
    """
    def meets(e):
        overlap = ((F.least(e["x1"], e["x2"]) <= x1) & (F.greatest(e["x1"], e["x2"]) >= x0)
                   & (F.least(e["y1"], e["y2"]) <= y1) & (F.greatest(e["y1"], e["y2"]) >= y0))

        def side(cx: Column, cy: Column) -> Column:
            return F.signum((e["x2"] - e["x1"]) * (cy - e["y1"]) - (e["y2"] - e["y1"]) * (cx - e["x1"]))

        sides = [side(x0, y0), side(x1, y0), side(x0, y1), side(x1, y1)]
        all_pos = sides[0] > 0
        all_neg = sides[0] < 0
        for sd in sides[1:]:
            all_pos = all_pos & (sd > 0)
            all_neg = all_neg & (sd < 0)
        return overlap & ~all_pos & ~all_neg
    return F.exists(edges, meets)


def cell_candidates(shapes: DataFrame, tolerance: float, cell: float) -> DataFrame:
    """One row per grid cell: (cx, cy, cands), cands = the district parts that the cell may
    touch within ``tolerance``, each with pac, district_name, ``interior`` and edges.

    A cell is interior to a part when no edge touches the closed cell and its centre is
    inside: every point of it is then strictly inside, so it needs no exact test and
    carries no edges. A cell that lies outside a part and away from its edges is left out.
    """
    x0, y0 = F.col("cx") * cell, F.col("cy") * cell
    x1, y1 = (F.col("cx") + 1) * cell, (F.col("cy") + 1) * cell
    e, wide = F.col("edges"), tolerance + 1e-9
    cells = part_cells(district_edges(shapes), tolerance, cell).withColumns({
        "interior": ~_touches_box(x0, y0, x1, y1, e) & _inside_even_odd((x0 + x1) / 2, (y0 + y1) / 2, e),
        "border": _touches_box(x0 - wide, y0 - wide, x1 + wide, y1 + wide, e)})
    cand = F.struct("pac", "district_name", "interior",
                    F.when(F.col("interior"), F.array().cast(EDGES_TYPE)).otherwise(e).alias("edges"))
    return (cells.filter("interior OR border").join(shapes.select("pac", "district_name"), "pac")
                 .groupBy("cx", "cy").agg(F.collect_list(cand).alias("cands")))


def _locate(points: DataFrame, shapes: DataFrame, tolerance: float, cell: float) -> DataFrame:
    """Left-join every point to its cell's candidate parts (empty when none)."""
    cells = cut_lineage(cell_candidates(shapes, tolerance, cell))
    usable = F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat")
    located = points.withColumns({
        "cx": F.when(usable, F.floor(F.col("lon") / cell)).cast("long"),
        "cy": F.when(usable, F.floor(F.col("lat") / cell)).cast("long")})
    return (located.join(cells, ["cx", "cy"], "left").drop("cx", "cy")
                   .withColumn("cands", F.coalesce("cands", F.array().cast(cells.schema["cands"].dataType))))


def with_districts_within(points: DataFrame, shapes: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Add ``matches``: (pac, district_name) of every district the point is strictly inside."""
    px, py = F.col("lon"), F.col("lat")
    located = _locate(points, shapes, 0.0, cell)
    hit = F.filter("cands", lambda c: c["interior"]
                   | (_inside_even_odd(px, py, c["edges"]) & ~_on_edge(px, py, c["edges"])))
    return located.withColumn("matches", F.array_distinct(F.transform(hit, lambda c: F.struct(c["pac"], c["district_name"])))) \
                  .drop("cands")


def with_districts_near(points: DataFrame, shapes: DataFrame, tolerance: float = NEAR_TOLERANCE,
                        cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Add ``near``: pac of every district within ``tolerance`` degrees of the point
    (0 inside or on the boundary)."""
    px, py = F.col("lon"), F.col("lat")
    located = _locate(points, shapes, tolerance, cell)
    hit = F.filter("cands", lambda c: c["interior"] | _inside_even_odd(px, py, c["edges"])
                   | (_edge_distance(px, py, c["edges"]) <= tolerance))
    return located.withColumn("near", F.array_distinct(F.transform(hit, lambda c: c["pac"]))).drop("cands")


def pickup_district(pickups: DataFrame, shapes: DataFrame, **kw) -> DataFrame:
    """Each pickup with every district it lies strictly inside; unmatched pickups keep one
    row with no district."""
    m = with_districts_within(pickups, shapes, **kw)
    return m.select("traj_id", "devid", "lon", "lat", F.explode_outer("matches").alias("d"), "way_id") \
            .select("traj_id", "devid", "lon", "lat", F.col("d.pac").cast("string").alias("district_code"),
                    F.col("d.district_name").alias("district_name"), "way_id")


def district_trip_flows(traj: DataFrame, shapes: DataFrame, **kw) -> DataFrame:
    """Trips with matched roads by the districts in which they start and end (null: in none).

    Both ends of a trip are located in one pass over the districts' cells and then paired
    again. A trip counts once for each combination of districts that overlap at its ends.
    """
    ends = F.array(*[F.struct(F.lit(end).alias("end"), *[F.try_element_at(c, F.lit(at)).alias(c) for c in ("lon", "lat")])
                     for end, at in (("origin", 1), ("destination", -1))])
    points = traj.filter(F.size("roads") > 0).select("traj_id", F.inline(ends))
    located = with_districts_within(points, shapes, **kw).select(
        "traj_id", "end", F.transform("matches", lambda m: m["pac"]).alias("pacs"))
    flows = located.groupBy("traj_id").agg(*[
        F.any_value(F.when(F.col("end") == end, F.col("pacs")), F.lit(True)).alias(end) for end in ("origin", "destination")])
    return (flows.select(F.explode_outer("origin").alias("origin_pac"), "destination")
            .select("origin_pac", F.explode_outer("destination").alias("destination_pac"))
            .groupBy("origin_pac", "destination_pac").agg(F.count(F.lit(1)).alias("trip_count")))


def district_pickup_counts(pickups: DataFrame, shapes: DataFrame, tolerance: float = NEAR_TOLERANCE,
                           **kw) -> DataFrame:
    """Pickups near each district (zeros kept), with the district's attributes."""
    near = with_districts_near(pickups.select("lon", "lat"), shapes, tolerance, **kw)
    counts = near.select(F.explode("near").alias("pac")).groupBy("pac").agg(
        F.count(F.lit(1)).alias("pickup_count"))
    return (shapes.select("pac", "district_name", "city", "province")
                  .join(counts, "pac", "left")
                  .withColumn("pickup_count", F.coalesce("pickup_count", F.lit(0)).cast("bigint")))


def unmatched_pickups(pickups: DataFrame, shapes: DataFrame, tolerance: float = NEAR_TOLERANCE,
                      **kw) -> DataFrame:
    """Number of pickups near no district (null coordinates count as unmatched)."""
    near = with_districts_near(pickups.select("lon", "lat"), shapes, tolerance, **kw)
    return near.agg(F.count_if(F.size("near") == 0).alias("unmatched_count"))


def district_daypart_pickups(pickups: DataFrame, shapes: DataFrame, tolerance: float = NEAR_TOLERANCE,
                             utc_offset: int = TP.UTC_PLUS_8, **kw) -> DataFrame:
    """Pickups near each district per daypart of the pickup's local time."""
    timed = pickups.filter(F.col("tms").isNotNull()).select("lon", "lat", "tms")
    near = with_districts_near(timed, shapes, tolerance, **kw)
    return (near.select(F.explode("near").alias("pac"),
                        TP.daypart(TP.local_hour("tms", utc_offset)).alias("daypart"))
                .groupBy("pac", "daypart").agg(F.count(F.lit(1)).alias("pickup_count")))


def approx_district_distinct_drivers(pickups: DataFrame, shapes: DataFrame,
                                     tolerance: float = NEAR_TOLERANCE, rsd: float = 0.01,
                                     **kw) -> DataFrame:
    """Estimated distinct devices picking up near each district (HyperLogLog++), zeros kept."""
    known = pickups.filter(F.col("devid").isNotNull()).select("devid", "lon", "lat")
    near = with_districts_near(known, shapes, tolerance, **kw)
    est = (near.select("devid", F.explode("near").alias("pac"))
               .groupBy("pac").agg(F.approx_count_distinct("devid", rsd).alias("distinct_devices")))
    return (shapes.select("pac").join(est, "pac", "left")
                  .withColumn("distinct_devices", F.coalesce("distinct_devices", F.lit(0)).cast("bigint")))


def forecast_district_pickups(pickups: DataFrame, shapes: DataFrame, begin: int, weeks: int = 3, prior: float = 24.0,
                              utc_offset: int = TP.UTC_PLUS_8, **kw) -> DataFrame:
    """Expected and actual pickups of every district in each hour of the week from ``begin`` on.

    Learned from the ``weeks`` before: a district's daily pickups, spread over the hours of the
    day as its own pickups were, and over the weekdays as those of all districts. A district
    with few pickups leans on the hours of all districts, which count like ``prior`` of its own.
    """
    day, week = TP.DAY, 7 * TP.DAY
    located = with_districts_within(pickups.filter(F.col("tms").between(begin - weeks * week, begin + week - 1)), shapes, **kw)
    hours = (located.select(F.explode("matches").alias("d"), F.floor(F.col("tms") / TP.HOUR).alias("hour"))
             .groupBy(F.col("d.pac").alias("pac"), "hour").agg(F.count(F.lit(1)).alias("n")))
    hours = cut_lineage(hours.withColumns({
        "hour_start": F.col("hour") * TP.HOUR, "h": TP.local_hour(F.col("hour") * TP.HOUR, utc_offset),
        "weekday": F.floor(TP.local_seconds(F.col("hour") * TP.HOUR, utc_offset) / day) % 7}))
    past = hours.filter(F.col("hour_start") < begin)
    everyone = past.agg(F.sum("n").alias("everyone"))
    by_hour, by_weekday = (past.groupBy(c).agg(F.sum("n").alias(f"n_{c}")) for c in ("h", "weekday"))
    own = past.groupBy("pac").agg(F.sum("n").alias("own"))
    own_hours = past.groupBy("pac", "h").agg(F.sum("n").alias("own_h"))
    actual = hours.filter(F.col("hour_start") >= begin).select("pac", "hour_start", F.col("n").alias("actual_pickups"))
    coming = shapes.select("pac", F.explode(F.sequence(
        F.lit(begin).cast("long"), F.lit(begin + week - 1).cast("long"), F.lit(TP.HOUR).cast("long"))).alias("hour_start"))
    coming = coming.withColumns({"h": TP.local_hour("hour_start", utc_offset),
                                 "weekday": F.floor(TP.local_seconds("hour_start", utc_offset) / day) % 7})
    filled = (coming.join(own, "pac", "left").join(own_hours, ["pac", "h"], "left").join(by_hour, "h", "left")
              .join(by_weekday, "weekday", "left").join(actual, ["pac", "hour_start"], "left")
              .fillna(0, ["own", "own_h", "n_h", "n_weekday", "actual_pickups"]).withColumn("everyone", everyone.scalar()))
    of_day = (F.col("own_h") + prior * F.col("n_h") / F.col("everyone")) / (F.col("own") + prior)
    expected = F.col("own") / (7 * weeks) * of_day * 7 * F.col("n_weekday") / F.col("everyone")
    return filled.select("pac", "hour_start", "actual_pickups", F.coalesce(expected, F.lit(0.0)).alias("forecast_pickups"))


def pickup_hotspots(pickups: DataFrame, cells: tuple[int, int, int, int] = (6275, 2225, 6374, 2324),
                    cell_millionths: int = 20_000, least_z: float = 2.576, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Grid cells and local hours in which significantly more trips start than elsewhere.

    ``cells`` is the range of the grid (first x, first y, last x, last y) in cells of
    ``cell_millionths`` millionths of a degree. The score is Getis-Ord Gi*: pickups of a cell
    and its neighbours in place and hour against those of all cells, empty ones included.
    """
    x0, y0, x1, y1 = cells

    def cell(c: str) -> Column:
        return F.floor(F.round(F.col(c) * 1_000_000) / cell_millionths)

    def inside(x: Column, y: Column) -> Column:
        return x.between(x0, x1) & y.between(y0, y1)

    counts = (pickups.filter("tms IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)")
              .groupBy(cell("lon").alias("x"), cell("lat").alias("y"), TP.local_hour("tms", utc_offset).alias("h"))
              .agg(F.count(F.lit(1)).alias("own")).filter(inside(F.col("x"), F.col("y"))))
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = counts
    for axis in ("x", "y", "h"):
        around = around.withColumn(f"d{axis}", F.explode(steps))
    own = F.when((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dh") == 0), F.col("own")).otherwise(0)
    blocks = (around.select((F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"),
                            F.pmod(F.col("h") + F.col("dh"), F.lit(24)).alias("h"), F.col("own").alias("near"), own.alias("own"))
              .filter(inside(F.col("x"), F.col("y")))
              .groupBy("x", "y", "h").agg(F.sum("near").alias("b"), F.sum("own").alias("own")))
    n = 24.0 * (x1 - x0 + 1) * (y1 - y0 + 1)
    totals = counts.agg((F.sum("own") / n).alias("m"), (F.sum(F.col("own") * F.col("own")) / n).alias("squares"))
    m, squares = (totals.select(c).scalar() for c in ("m", "squares"))
    # A block at the grid's border lacks the cells beyond it.
    w = 3 * (3 - F.col("x").isin(x0, x1).cast("int")) * (3 - F.col("y").isin(y0, y1).cast("int"))
    spread = F.sqrt(squares - m * m) * F.sqrt((n * w - w * w) / (n - 1))
    return (blocks.withColumn("z_score", F.try_divide(F.col("b") - m * w, spread)).filter(F.col("z_score") >= least_z)
            .select(F.col("x").cast("int").alias("cell_x"), F.col("y").cast("int").alias("cell_y"),
                    F.col("h").cast("int").alias("hour"), F.col("own").alias("pickup_count"), "z_score"))


def pickup_extent(pickups: DataFrame) -> DataFrame:
    """Bounding coordinates over non-null, non-NaN values, and the row count."""
    def clean(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))
    return pickups.agg(F.min(clean("lon")).alias("min_lon"), F.max(clean("lon")).alias("max_lon"),
                       F.min(clean("lat")).alias("min_lat"), F.max(clean("lat")).alias("max_lat"),
                       F.count(F.lit(1)).alias("pickup_rows"))


def district_extent(shapes: DataFrame) -> DataFrame:
    """Envelope of every vertex of every decodable district."""
    e = district_edges(shapes)
    return e.agg(F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
                 F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))
