"""Area members: relation members with their relation's cleaned tags, and load audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import cut_lineage, drop_checkpoint

MAX_TAG_LENGTH = 255
AREA_COLUMNS = ("id", "relation_id", "member_type", "sequence_id", "tags")


def clean_tags(tags, max_len: int = MAX_TAG_LENGTH) -> Column:
    """Null map -> {}, entries with null values dropped, values cut to ``max_len`` characters."""
    t = F.col(tags) if isinstance(tags, str) else tags
    kept = F.map_filter(F.coalesce(t, F.create_map().cast("map<string,string>")), lambda k, v: v.isNotNull())
    return F.transform_values(kept, lambda k, v: F.substring(v, 1, max_len))


def clean_relation_tags(relations: DataFrame) -> DataFrame:
    """Relations with cleaned tag maps."""
    return relations.select("id", clean_tags("tags").alias("tags"))


def tag_lookup(df: DataFrame, key: str, tags: str = "tags") -> DataFrame:
    """Add ``has_<key>`` (key present, exact) and ``<key>`` (its value or null)."""
    t = F.col(tags)
    return df.withColumns({f"has_{key}": F.coalesce(F.map_contains_key(t, key), F.lit(False)),
                           key: F.try_element_at(t, F.lit(key))})


def relation_tag_lookup(relations: DataFrame) -> DataFrame:
    """Key tests, values and sorted key lists of cleaned relation tags."""
    cleaned = clean_relation_tags(relations)
    looked = tag_lookup(tag_lookup(cleaned, "name"), "type")
    return looked.select("id", "has_name", "name", "has_type", "type",
                         F.array_sort(F.map_keys("tags")).alias("tag_keys"),
                         (F.size("tags") > 0).alias("has_tags"))


def area_members(members: DataFrame, relations: DataFrame) -> DataFrame:
    """Every member with its relation's cleaned tags ({} when the relation is missing or
    has no tags)."""
    rel = clean_relation_tags(relations).withColumnRenamed("id", "_rel")
    joined = members.join(rel, members["relation_id"] == rel["_rel"], "left")
    return joined.select(F.col("member_id").alias("id"), "relation_id", "member_type", "sequence_id",
                         F.coalesce("tags", F.create_map().cast("map<string,string>")).alias("tags"))


def untagged_members(members: DataFrame) -> DataFrame:
    """The rows of ``area_members`` with empty tags, for counts that don't read any tag:
    relation ids are unique, so no relation adds or drops a member."""
    return members.select(F.col("member_id").alias("id"), "relation_id", "member_type", "sequence_id",
                          F.create_map().cast("map<string,string>").alias("tags"))


def unmatched_members(members: DataFrame, relations: DataFrame) -> DataFrame:
    """Members whose relation is missing or has a null tag map."""
    tagged = relations.filter(F.col("tags").isNotNull()).select(F.col("id").alias("relation_id"))
    return members.join(tagged, "relation_id", "left_anti").select(
        "relation_id", "member_id", "member_type", "sequence_id")


def relation_id_overlap(members: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct relation ids among members, in the relation table, and in both."""
    m = members.select(F.col("relation_id").alias("rid")).distinct()
    r = relations.select(F.col("id").alias("rid")).distinct()
    both = m.join(r, "rid")
    return m.agg(F.count(F.lit(1)).alias("member_relation_ids")).select(
        "member_relation_ids",
        r.agg(F.count(F.lit(1))).scalar().alias("relation_ids"),
        both.agg(F.count(F.lit(1))).scalar().alias("common_ids"))


def member_type_counts(areas: DataFrame) -> DataFrame:
    """Rows per non-null member type."""
    return (areas.filter(F.col("member_type").isNotNull())
                 .groupBy("member_type").agg(F.count(F.lit(1)).alias("member_rows")))


def duplicate_members(areas: DataFrame) -> DataFrame:
    """Rows whose member id occurs at least twice, with the number of occurrences.

    Counts are pre-aggregated per id and stored before the join back. Both sides of the
    join are then plain shuffles, so adaptive execution can split a very common id.
    """
    counts = cut_lineage(areas.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
                              .filter(F.col("occurrences") > 1))
    return areas.join(counts, "id").select("id", "relation_id", "member_type", "sequence_id", "occurrences")


def tag_coverage(areas: DataFrame, keys: tuple[str, ...] = ("name", "type")) -> DataFrame:
    """Rows with empty tags, any tags, and each of ``keys``."""
    t = F.col("tags")
    return areas.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.size(t) == 0).alias("empty_tags"),
        F.count_if(F.size(t) > 0).alias("with_tags"),
        *[F.count_if(F.map_contains_key(t, k)).alias(f"with_{k}") for k in keys],
    )


def null_profile(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per column: how many rows hold null there (an empty map is not null)."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "null_count")


def nested_relations(members: DataFrame) -> DataFrame:
    """(outer, inner) of every relation that lies in another one, at any depth; circles allowed.

    Each round joins the pairs found so far with themselves and so doubles the depth.
    """
    pairs = cut_lineage(members.filter("member_type = 'R'").select(
        F.col("relation_id").alias("outer"), F.col("member_id").alias("inner")).distinct())
    found, before = pairs.count(), 0
    while found > before:
        further = pairs.select(F.col("outer").alias("inner"), F.col("inner").alias("innermost"))
        longer = pairs.join(further, "inner").select("outer", F.col("innermost").alias("inner"))
        last, pairs = pairs, cut_lineage(pairs.union(longer).distinct())
        drop_checkpoint(last)
        before, found = found, pairs.count()
    return pairs


def area_traffic(members: DataFrame, relations: DataFrame, frequency: DataFrame) -> DataFrame:
    """Per relation: its roads, those that trips drove on, and how often, nested relations included.

    ``frequency`` has ``way_id`` and ``frequence``. A road counts once for each relation.
    """
    direct = members.filter("member_type = 'W'").select("relation_id", F.col("member_id").alias("way_id"))
    inner = nested_relations(members).join(direct.withColumnRenamed("relation_id", "inner"), "inner")
    roads = direct.union(inner.select(F.col("outer").alias("relation_id"), "way_id")).distinct()
    traffic = roads.join(frequency, "way_id", "left").groupBy("relation_id").agg(
        F.count(F.lit(1)).alias("road_count"), F.count("frequence").alias("driven_roads"), F.sum("frequence").alias("frequence"))
    named = relations.select(F.col("id").alias("relation_id"), F.try_element_at("tags", F.lit("name")).alias("area_name"))
    return named.join(traffic, "relation_id", "left").fillna(0, ["road_count", "driven_roads", "frequence"])
