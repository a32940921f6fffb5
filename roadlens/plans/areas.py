"""Area-member load and its audits over relations and relation members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import areas as A
from roadlens.operators.marts import road_frequency
from roadlens.operators.trips import trip_roads
from roadlens.session import output_dir
from roadlens.sources import sinks
from roadlens.sources.tables import read_table
from roadlens.sources.trajectories import load_trajectories


def _members(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "relation_members")


def _relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "relations")


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.area_members(_members(spark, base_dir), _relations(spark, base_dir))


def area_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every relation member with its relation's cleaned tags."""
    return _areas(spark, base_dir)


def clean_relation_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relation tags made safe for storage: no null maps or values, bounded value length."""
    return A.clean_relation_tags(_relations(spark, base_dir))


def relation_tag_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and type lookups and the sorted key list of every relation."""
    return A.relation_tag_lookup(_relations(spark, base_dir))


def unmatched_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members whose relation is missing or untagged, for the load report."""
    return A.unmatched_members(_members(spark, base_dir), _relations(spark, base_dir))


def relation_id_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct relation ids among members, in the relation table, and in both."""
    return A.relation_id_overlap(_members(spark, base_dir), _relations(spark, base_dir))


def member_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area members per member type."""
    return A.member_type_counts(A.untagged_members(_members(spark, base_dir)))


def duplicate_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area members whose member id occurs more than once."""
    return A.duplicate_members(A.untagged_members(_members(spark, base_dir)))


def tag_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many area rows carry no tags, any tags, a name and a type."""
    return A.tag_coverage(_areas(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count per column of the area table, for the load report."""
    return A.null_profile(A.untagged_members(_members(spark, base_dir)), A.AREA_COLUMNS)


def area_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the roads of every map relation are driven, nested relations included."""
    frequency = road_frequency(trip_roads(load_trajectories(spark, base_dir)))
    return A.area_traffic(_members(spark, base_dir), _relations(spark, base_dir), frequency)


def build_area_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the area table and its Parquet export, verify both against the member count."""
    members = _members(spark, base_dir)
    relations = _relations(spark, base_dir)
    table = sinks.write_table(A.area_members(members, relations),
                              output_dir(spark, "warehouse", "areas", "area_members"))
    export = sinks.write_table(spark.read.parquet(table), output_dir(spark, "exports", "area_members"))
    expected = members.count()
    loaded, exported = sinks.count_rows(spark, table), sinks.count_rows(spark, export)
    sinks.reconcile(expected, loaded, "area_members table")
    sinks.reconcile(expected, exported, "area_members export")
    unmatched = A.unmatched_members(members, relations).count()
    return spark.createDataFrame([(expected, loaded, exported, unmatched)],
                                 "member_rows bigint, loaded_rows bigint, exported_rows bigint, unmatched_members bigint")


# Expected-result SQL (DuckDB, over the input tables as views), used by the tests.

_AREAS = """
WITH rel AS (
  SELECT id, map_from_entries(list_transform(list_filter(map_entries(tags), lambda e: e.value IS NOT NULL),
                                             lambda e: {'key': e.key, 'value': substr(e.value, 1, 255)})) AS tags
  FROM relations WHERE tags IS NOT NULL),
areas AS (
  SELECT m.member_id AS id, m.relation_id, m.member_type, m.sequence_id, coalesce(cardinality(r.tags), 0) AS n_tags,
         coalesce(list_contains(map_keys(r.tags), 'name'), false) AS has_name,
         coalesce(list_contains(map_keys(r.tags), 'type'), false) AS has_type
  FROM relation_members m LEFT JOIN rel r ON m.relation_id = r.id)
"""

UNMATCHED_MEMBERS_SQL = """
SELECT relation_id, member_id, member_type, sequence_id FROM relation_members m
WHERE NOT EXISTS (SELECT 1 FROM relations r WHERE r.id = m.relation_id AND r.tags IS NOT NULL)
"""

RELATION_ID_OVERLAP_SQL = """
SELECT (SELECT count(DISTINCT relation_id) FROM relation_members)::BIGINT AS member_relation_ids,
       (SELECT count(DISTINCT id) FROM relations)::BIGINT AS relation_ids,
       (SELECT count(*) FROM (SELECT relation_id FROM relation_members INTERSECT SELECT id FROM relations))::BIGINT
         AS common_ids
"""

MEMBER_TYPE_COUNTS_SQL = """
SELECT member_type, count(*)::BIGINT AS member_rows FROM relation_members
WHERE member_type IS NOT NULL GROUP BY member_type
"""

DUPLICATE_MEMBERS_SQL = """
SELECT * FROM (SELECT member_id AS id, relation_id, member_type, sequence_id,
                      count(*) OVER (PARTITION BY member_id) AS occurrences FROM relation_members)
WHERE occurrences > 1
"""

TAG_COVERAGE_SQL = _AREAS + """
SELECT count(*)::BIGINT AS total_rows, count_if(n_tags = 0)::BIGINT AS empty_tags,
       count_if(n_tags > 0)::BIGINT AS with_tags, count_if(has_name)::BIGINT AS with_name,
       count_if(has_type)::BIGINT AS with_type
FROM areas
"""

NULL_PROFILE_SQL = """
SELECT 'id' AS column_name, count_if(member_id IS NULL)::BIGINT AS null_count FROM relation_members
UNION ALL SELECT 'relation_id', count_if(relation_id IS NULL)::BIGINT FROM relation_members
UNION ALL SELECT 'member_type', count_if(member_type IS NULL)::BIGINT FROM relation_members
UNION ALL SELECT 'sequence_id', count_if(sequence_id IS NULL)::BIGINT FROM relation_members
UNION ALL SELECT 'tags', 0::BIGINT
"""

_CLEAN = """
WITH rel AS (
  SELECT id, CASE WHEN tags IS NULL THEN MAP {} ELSE
         map_from_entries(list_transform(list_filter(map_entries(tags), lambda e: e.value IS NOT NULL),
                                         lambda e: {'key': e.key, 'value': substr(e.value, 1, 255)})) END AS tags
  FROM relations)
"""

CLEAN_RELATION_TAGS_SQL = _CLEAN + "SELECT id, tags FROM rel"

RELATION_TAG_LOOKUP_SQL = _CLEAN + """
SELECT id, list_contains(map_keys(tags), 'name') AS has_name, tags['name'] AS name,
       list_contains(map_keys(tags), 'type') AS has_type, tags['type'] AS type,
       list_sort(map_keys(tags)) AS tag_keys, cardinality(tags) > 0 AS has_tags
FROM rel
"""

AREA_MEMBERS_SQL = _CLEAN + """
SELECT m.member_id AS id, m.relation_id, m.member_type, m.sequence_id, coalesce(r.tags, MAP {}) AS tags
FROM relation_members m LEFT JOIN rel r ON m.relation_id = r.id
"""
