"""Matched roads of trips: whether a trip's roads meet, and how fast they are driven."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import timeparts as TP
from roadlens.operators.network import CITY_BBOX
from roadlens.session import cut_lineage

EARTH_RADIUS_METRES = 6_371_000.0


def _neighbours(items: str | Column) -> Column:
    """Each two neighbouring elements of a list, as structs of fields ``0`` and ``1``."""
    items = F.col(items) if isinstance(items, str) else items
    pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, 1, pairs).alias("0"), F.slice(items, 2, pairs).alias("1"))


def road_changes(trip_roads: DataFrame) -> DataFrame:
    """Trips with ``changes``: each two different neighbouring roads, the smaller id first."""
    changed = F.filter(_neighbours("road_list"), lambda p: p["0"] != p["1"])
    return trip_roads.select("traj_id", "devid", F.transform(changed, lambda p: F.struct(
        F.least(p["0"], p["1"]).alias("low"), F.greatest(p["0"], p["1"]).alias("high"))).alias("changes"))


def check_matched_routes(trip_roads: DataFrame, bfmap_ways: DataFrame) -> DataFrame:
    """Per trip: its road changes, those with a road that the graph lacks, and those between
    roads that share no vertex.

    Each distinct pair of roads is tested once against the graph. Only the pairs that fail are
    joined back to the trips; they are stored first, so that a pair in very many trips is
    split by adaptive execution.
    """
    trips = cut_lineage(road_changes(trip_roads))
    changes = trips.select("traj_id", F.inline("changes"))
    vertices = (bfmap_ways.select(F.col("osm_id").alias("road"), F.explode(F.array("source", "target")).alias("vertex"))
                .groupBy("road").agg(F.collect_set("vertex").alias("vertices")))
    tested = changes.select("low", "high").distinct()
    for end in ("low", "high"):
        tested = tested.join(vertices.select(F.col("road").alias(end), F.col("vertices").alias(f"{end}_vertices")), end, "left")
    unknown = F.col("low_vertices").isNull() | F.col("high_vertices").isNull()
    faulty = cut_lineage(tested.filter(unknown | ~F.arrays_overlap("low_vertices", "high_vertices"))
                         .select("low", "high", unknown.alias("unknown")))
    faults = changes.join(faulty, ["low", "high"]).groupBy("traj_id").agg(
        F.count_if("unknown").alias("unknown_changes"), F.count_if(~F.col("unknown")).alias("broken_changes"))
    return trips.join(faults, "traj_id", "left").select(
        "traj_id", "devid", F.size("changes").cast("long").alias("road_changes"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("unknown_changes", "broken_changes")])


def great_circle_metres(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance of two points on a sphere of the earth's mean radius (haversine formula)."""
    half_lat, half_lon = F.radians((lat2 - lat1) / 2), F.radians((lon2 - lon1) / 2)
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def driven_pairs(traj: DataFrame, bbox: tuple[float, float, float, float] = CITY_BBOX) -> DataFrame:
    """Each two neighbouring fixes of a trip on the same road: way_id, tms (of the first), metres
    and seconds between them, and ``devid`` if the trips have it.

    Fixes need all four values, a place in the box (min_lon, min_lat, max_lon, max_lat) and
    growing times. Lists of unequal length are read as far as all reach.
    """
    west, south, east, north = bbox
    fixes = F.arrays_zip("lon", "lat", "tms", "roads")
    device = [c for c in ("devid",) if c in traj.columns]
    pairs = (traj.select(*device, F.inline(_neighbours(fixes))).select(*device, *[
        F.col(end)[name].alias(f"{name}{end}") for end in ("0", "1") for name in ("lon", "lat", "tms", "roads")]))
    # NaN is greater than any number, so the upper limits leave it out.
    usable = (F.col("roads0") == F.col("roads1")) & (F.col("tms1") > F.col("tms0"))
    for end in ("0", "1"):
        usable &= (F.col(f"lon{end}").between(west, east) & F.col(f"lat{end}").between(south, north)
                   & (F.abs(f"tms{end}") < float("inf")))
    return pairs.filter(usable).select(
        *device, F.col("roads0").alias("way_id"), F.col("tms0").alias("tms"),
        great_circle_metres(F.col("lon0"), F.col("lat0"), F.col("lon1"), F.col("lat1")).alias("metres"),
        (F.col("tms1") - F.col("tms0")).alias("seconds"))


def road_speed_profile(pairs: DataFrame, utc_offset: int = TP.UTC_PLUS_8) -> DataFrame:
    """Mean speed of ``driven_pairs`` on every road by local hour.

    The pairs are summed by road and hour within each task before the shuffle.
    """
    sums = pairs.groupBy("way_id", TP.local_hour("tms", utc_offset).alias("hour")).agg(
        F.count(F.lit(1)).alias("pair_count"), F.sum("metres").alias("distance_m"), F.sum("seconds").alias("drive_seconds"))
    return sums.withColumn("speed_kmh", 3.6 * F.col("distance_m") / F.col("drive_seconds"))


def speed_limits(ways: DataFrame) -> DataFrame:
    """(way_id, limit_kmh) of every way whose ``maxspeed`` tag is a plain number."""
    limit = F.regexp_extract(F.try_element_at("tags", F.lit("maxspeed")), r"^\s*([0-9]+)\s*$", 1)
    return (ways.select(F.col("id").alias("way_id"), limit.try_cast("double").alias("limit_kmh"))
            .filter("limit_kmh IS NOT NULL").dropDuplicates(["way_id"]))


def report_speeding(pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """Per driver: seconds on roads with a speed limit, those above it, and the largest excess."""
    speed = 3.6 * F.col("metres") / F.col("seconds")
    excess = F.greatest(speed - F.col("limit_kmh"), F.lit(0.0))
    return (pairs.filter("devid IS NOT NULL").join(limits, "way_id").groupBy("devid").agg(
        F.sum("seconds").alias("limited_seconds"),
        F.sum(F.when(speed > F.col("limit_kmh"), F.col("seconds")).otherwise(0.0)).alias("speeding_seconds"),
        F.max(excess).alias("max_excess_kmh")))
