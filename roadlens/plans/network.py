"""Road-network jobs over nodes, way nodes, matcher segments and way tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import network as N
from roadlens.operators import routes as R
from roadlens.operators.trips import trip_roads
from roadlens.session import output_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories


def decode_node_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longitude and latitude of every map node."""
    return N.decode_nodes(read_table(spark, base_dir, "nodes"))


def nodes_in_bbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map nodes inside the city map box."""
    return N.nodes_in_bbox(read_table(spark, base_dir, "nodes"))


def single_way_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Way-node rows of nodes used at exactly one way position."""
    return N.single_way_nodes(read_table(spark, base_dir, "way_nodes"))


def _road_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.road_points(read_table(spark, base_dir, "nodes"), read_table(spark, base_dir, "way_nodes"))


def road_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the road points table."""
    path = sinks.write_table(_road_points(spark, base_dir), output_dir(spark, "warehouse", "network", "road_points"))
    return spark.read.parquet(path)


def named_ways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ways that carry a name tag."""
    return N.named_ways(read_table(spark, base_dir, "ways"))


def _segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.road_segments(read_table(spark, base_dir, "bfmap_ways"), read_table(spark, base_dir, "ways"))


def road_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routable segments with decoded geometry and their named way's tags."""
    return _segments(spark, base_dir)


def roads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace and return the roads table (one segment per road)."""
    path = sinks.write_table(N.roads(_segments(spark, base_dir)), output_dir(spark, "warehouse", "network", "roads"))
    return spark.read.parquet(path)


def export_road_segments_wkt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all segments with WKT geometry as a Parquet export and return it."""
    path = sinks.write_table(N.segments_wkt(_segments(spark, base_dir)),
                             output_dir(spark, "exports", "road_segments"))
    return spark.read.parquet(path)


def export_road_segments_wkb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all segments with their line re-encoded as WKB as a Parquet export and return it."""
    path = sinks.write_table(N.segments_wkb(_segments(spark, base_dir)),
                             output_dir(spark, "exports", "road_segments_wkb"))
    return spark.read.parquet(path)


def road_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected parts of the road graph, to find islands trips cannot cross."""
    return N.road_network_components(read_table(spark, base_dir, "bfmap_ways"))


def named_road_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected parts of the road graph when only roads with a name may be used."""
    return N.named_road_components(read_table(spark, base_dir, "bfmap_ways"), read_table(spark, base_dir, "ways"))


def check_matched_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each matched trip jumps between roads that don't meet or that the graph lacks."""
    return R.check_matched_routes(trip_roads(load_trajectories(spark, base_dir)), read_table(spark, base_dir, "bfmap_ways"))


def road_speed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean driving speed on every road for each hour of the day."""
    return R.road_speed_profile(R.driven_pairs(read_table(spark, base_dir, "trajectories", ("lon", "lat", "tms", "roads"))))


def report_speeding(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each driver drove faster than the roads' speed limits.

    The limits are written as a table first: Spark then knows their size and can choose to
    send them to all tasks, or to shuffle both sides and split busy roads.
    """
    limits = sinks.write_table(R.speed_limits(read_table(spark, base_dir, "ways")), output_dir(spark, "staging", "speed_limits"))
    trips = read_table(spark, base_dir, "trajectories", ("devid", "lon", "lat", "tms", "roads"))
    return R.report_speeding(R.driven_pairs(trips), spark.read.parquet(limits))


OUTPUT_COLUMNS = {
    "road_points": ("node_id", "lon", "lat", "way_id", "sequence_id"),
    "roads": ("road_id", "gid", "source", "target", "length", "reverse", "priority", "class_id", "points", "tags"),
    "road_segments": (*N.SEGMENT_COLUMNS, "tags", "geom_wkt"),
}


def build_road_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole road-network load: road points and roads tables plus the segment export.

    The decoded segments are written once and read back for both the roads table and
    the export, so the line geometry is decoded a single time.
    """
    root = output_dir(spark, "warehouse", "network")
    staged = sinks.write_table(_segments(spark, base_dir), output_dir(spark, "staging", "road_segments"))
    segments = spark.read.parquet(staged)
    outputs = {
        "road_points": (_road_points(spark, base_dir), f"{root}/road_points"),
        "roads": (N.roads(segments), f"{root}/roads"),
        "road_segments": (N.segments_wkt(segments), output_dir(spark, "exports", "road_segments")),
    }
    counts = sinks.load_tables(outputs)
    for name, (_, path) in outputs.items():
        sinks.require_output_columns(spark, path, OUTPUT_COLUMNS[name], name)
    return sinks.counts_frame(spark, "output_name", counts)


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests.

SINGLE_WAY_NODES_SQL = """
SELECT node_id, way_id, sequence_id FROM way_nodes
WHERE node_id IN (SELECT node_id FROM way_nodes GROUP BY node_id HAVING count(*) = 1)
"""

NAMED_WAYS_SQL = """
SELECT id, any_value(tags) AS tags FROM ways WHERE list_contains(map_keys(tags), 'name') GROUP BY id
"""
