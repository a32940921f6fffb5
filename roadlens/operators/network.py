"""Road network tables from map nodes, way nodes, matcher segments and way tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geometry import decode_line_column, decode_point_columns, line_wkb, line_wkt
from roadlens.session import cut_lineage, drop_checkpoint, forget_size

# The city map box: lon 125.5-127.5, lat 44.5-46.5 (inclusive).
CITY_BBOX = (125.5, 44.5, 127.5, 46.5)

SEGMENT_COLUMNS = ("gid", "road_id", "source", "target", "length", "reverse", "priority", "class_id")


def decode_nodes(nodes: DataFrame) -> DataFrame:
    """(id, lon, lat) of every node; null coordinates when the point does not decode."""
    return decode_point_columns(nodes, "geom").select("id", "lon", "lat")


def nodes_in_bbox(nodes: DataFrame, bbox: tuple[float, float, float, float] = CITY_BBOX) -> DataFrame:
    """Decoded nodes inside the inclusive box (min_lon, min_lat, max_lon, max_lat)."""
    x0, y0, x1, y1 = bbox
    d = decode_nodes(nodes)
    return d.filter(F.col("lon").between(x0, x1) & F.col("lat").between(y0, y1))


def single_way_nodes(way_nodes: DataFrame) -> DataFrame:
    """Way-node rows whose node occurs in exactly one row of the whole table.

    Counting rows (not ways) also drops the repeated closing node of a ring. The
    per-node counts are pre-aggregated map-side; a node in many rows never joins back.
    """
    once = (way_nodes.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") == 1).select("node_id"))
    return way_nodes.join(once, "node_id", "left_semi")


def road_points(nodes: DataFrame, way_nodes: DataFrame,
                bbox: tuple[float, float, float, float] = CITY_BBOX) -> DataFrame:
    """In-box nodes that sit on exactly one way position, with way and sequence (-1 if null)."""
    pts = nodes_in_bbox(nodes, bbox)
    single = single_way_nodes(way_nodes)
    return (pts.join(single, pts["id"] == single["node_id"])
               .select("node_id", "lon", "lat",
                       F.coalesce("way_id", F.lit(-1)).cast("bigint").alias("way_id"),
                       F.coalesce("sequence_id", F.lit(-1)).cast("int").alias("sequence_id")))


def named_ways(ways: DataFrame) -> DataFrame:
    """Ways whose tags hold the key 'name', one row per id (copies collapse)."""
    return (ways.filter(F.map_contains_key("tags", "name"))
                .dropDuplicates(["id"]).select("id", "tags"))


def road_segments(bfmap_ways: DataFrame, ways: DataFrame) -> DataFrame:
    """Segments with decoded line geometry and their named way's tags ({} when none)."""
    segs = decode_line_column(bfmap_ways, "geom", "points").filter(F.col("points").isNotNull())
    named = named_ways(ways).withColumnRenamed("id", "_way")
    joined = segs.join(named, segs["osm_id"] == named["_way"], "left")
    return joined.select(
        "gid", F.col("osm_id").alias("road_id"), "source", "target", "length", "reverse", "priority",
        "class_id", "points",
        F.coalesce("tags", F.create_map().cast("map<string,string>")).alias("tags"))


def roads(segments: DataFrame) -> DataFrame:
    """One segment per road, the lowest gid, with direction and priority rounded half
    away from zero to integers. A partial aggregate (min_by), so a road split into many
    segments is reduced map-side."""
    row = F.struct(*[c for c in segments.columns if c != "road_id"])
    first = segments.groupBy("road_id").agg(F.min_by(row, F.col("gid")).alias("r")).select("road_id", "r.*")
    return first.select(
        "road_id", "gid", "source", "target", "length",
        F.round("reverse").cast("int").alias("reverse"),
        F.round("priority").cast("int").alias("priority"),
        "class_id", "points", "tags")


def segments_wkt(segments: DataFrame) -> DataFrame:
    """Segments for export: all columns but points, plus the line as WKT."""
    return segments.select(*SEGMENT_COLUMNS, "tags", line_wkt("points").alias("geom_wkt"))


def segments_wkb(segments: DataFrame) -> DataFrame:
    """Segments for export to spatial tools: all columns but points, plus the line as
    standard little-endian WKB, the form a spatial database stores."""
    return segments.select(*SEGMENT_COLUMNS, "tags", line_wkb("points").alias("geom"))


def _edges(src: Column, dst: Column, df: DataFrame) -> DataFrame:
    # Every edge once, from its larger to its smaller end. distinct() spreads the rows by
    # both ends, so the edges of a hub don't gather in one partition.
    return (df.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
              .filter("high > low").distinct())


def _with_smallest(e: DataFrame, end: str, how: str) -> tuple[DataFrame, DataFrame]:
    """The edges with ``least``, the smallest neighbour of the vertex at ``end``, where it has a
    smaller one; and the stored table of smallest neighbours.

    The table is combined map-side and stored first. Both sides of the join are then plain
    shuffles, so adaptive execution can split the edges of a hub.
    """
    smallest = cut_lineage(e.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "v"))
    return e.join(smallest, F.col(end) == F.col("v"), how), smallest


def _star_round(e: DataFrame) -> DataFrame:
    """One large-star and one small-star step; the files of what lies between are deleted."""
    # Each vertex hands its larger neighbours to the smallest of its neighbours and itself.
    joined, smallest = _with_smallest(e, "low", "left")
    large = cut_lineage(_edges(F.col("high"), F.coalesce("least", "low"), joined))
    drop_checkpoint(smallest)
    # Each vertex hands its smaller neighbours and itself to the smallest of them.
    joined, smallest = _with_smallest(large, "high", "inner")
    both = joined.select("low", "least").union(smallest)
    small = cut_lineage(forget_size(_edges(F.col("low"), F.col("least"), both)))
    drop_checkpoint(smallest)
    drop_checkpoint(large)
    return small


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex: no vertex has a
    smaller neighbour together with a larger one or a second smaller one."""
    ends = e.select(F.explode(F.array(F.struct(F.col("high").alias("v"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                      F.struct(F.col("low").alias("v"), F.lit(0).alias("up"), F.lit(1).alias("down"))
                                      )).alias("end")).select("end.*")
    per_vertex = ends.groupBy("v").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_vertex.filter((F.col("up") > 0) & (F.col("up") + F.col("down") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex_id, component_id, component_size) of an undirected graph given as (src, dst).

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest vertex in O(log^2 n) rounds. Every step is an
    aggregate and a join, stored in the shared folder, so lost executors recompute only one
    step. The files of a round are deleted once the next one is written.
    """
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()
    e = cut_lineage(_edges(F.col("src"), F.col("dst"), edges))
    while not _is_star_forest(e):
        last, e = e, _star_round(e)
        drop_checkpoint(last)
    labelled = (vertices.join(e, F.col("vertex_id") == F.col("high"), "left")
                        .select("vertex_id", F.coalesce("low", "vertex_id").alias("component_id")))
    # Stored, like the smallest neighbours above: most vertices may lie in one component.
    sizes = cut_lineage(labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component_id").select("vertex_id", "component_id", "component_size")


def road_network_components(bfmap_ways: DataFrame) -> DataFrame:
    """Connected parts of the road graph, every segment an undirected edge."""
    return connected_components(bfmap_ways.select(F.col("source").alias("src"), F.col("target").alias("dst")))


def named_road_components(bfmap_ways: DataFrame, ways: DataFrame) -> DataFrame:
    """Connected parts of the graph of those segments whose way has a name."""
    named = named_ways(ways).select(F.col("id").alias("osm_id"))
    return road_network_components(bfmap_ways.join(named, "osm_id", "left_semi"))
