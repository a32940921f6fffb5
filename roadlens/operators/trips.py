"""Splitting trajectories into trip facts, pickups and road sequences.

Every operator here is a narrow projection or filter over the trajectory scan: no
shuffle, so the three outputs of an ingest can be computed from one cached parse.
Input is ``traj_id`` plus the trajectory columns (see ``sources.trajectories``).

Typed input has ``array<double>`` fixes and ``array<bigint>`` roads. Text input holds
every list as JSON text; ``parse_text_lists`` turns it into ``array<variant>`` so that
the same rules can be applied with JSON types in view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import jsonlists as J

TRIP_INFO_COLUMNS = ("traj_id", "devid", "travel_time", "begin_time", "end_time")
LIST_COLUMNS = ("lon", "lat", "tms", "roads", "route")


def _whole_seconds(x: Column) -> Column:
    """A fix time truncated toward zero; null for null, NaN or out-of-range values."""
    return F.when(~F.isnan(x), x.try_cast("bigint"))


def _trip_times(begin: Column, end: Column) -> list[Column]:
    return [F.coalesce(end - begin, F.lit(0)).cast("bigint").alias("travel_time"),
            begin.alias("begin_time"), end.alias("end_time")]


# ---------------------------------------------------------------------------
# Typed trajectories


def trip_info(traj: DataFrame) -> DataFrame:
    """First and last fix time of every row and their difference.

    With fewer than two fixes both times are null. Times are the first and last
    element, not the minimum and maximum, so travel_time may be negative; it is 0
    when either end is null. Every input row gives one row.
    """
    has_two = F.size("tms") >= 2
    begin = F.when(has_two, _whole_seconds(F.try_element_at("tms", F.lit(1))))
    end = F.when(has_two, _whole_seconds(F.try_element_at("tms", F.lit(-1))))
    return traj.select("traj_id", "devid", *_trip_times(begin, end))


def pickup_points(traj: DataFrame) -> DataFrame:
    """First fix and first route road of every trip with a non-empty roads list."""
    return (traj.filter(F.size("roads") > 0)
                .select("traj_id", "devid",
                        F.try_element_at("lon", F.lit(1)).alias("lon"),
                        F.try_element_at("lat", F.lit(1)).alias("lat"),
                        _whole_seconds(F.try_element_at("tms", F.lit(1))).alias("tms"),
                        F.try_element_at("route", F.lit(1)).alias("way_id")))


def trip_ends(traj: DataFrame) -> DataFrame:
    """Trajectories cut down to their first and last fixes, with all matched roads.

    ``trip_info``, ``pickup_points`` and the road lists of ``trip_roads`` come out the same.
    """
    ends = {c: F.slice(c, 1, 1) for c in ("lon", "lat", "route")}
    ends["tms"] = F.when(F.size("tms") > 2, F.array(F.get("tms", F.lit(0)), F.element_at("tms", -1))).otherwise(F.col("tms"))
    return traj.withColumns(ends)


def _road_list_typed() -> Column:
    return F.filter("roads", lambda r: r.isNotNull())


def _tms_list_typed() -> Column:
    return F.filter(F.transform("tms", _whole_seconds), lambda t: t.isNotNull())


def trip_roads(traj: DataFrame) -> DataFrame:
    """Non-null road ids and whole-second fix times of trips with a road and a tms list."""
    return (traj.filter(F.col("tms").isNotNull())
                .select("traj_id", "devid", _road_list_typed().alias("road_list"),
                        _tms_list_typed().alias("tms_list"))
                .filter(F.size("road_list") > 0))


def _first_rows(df: DataFrame, flag: Column, n: int) -> Column:
    """Scalar subquery: ``devid`` of the first ``n`` flagged rows by ``traj_id``.

    A distributed top-n (each partition keeps n rows), then a list of at most n.
    """
    first = df.filter(flag).select("traj_id", "devid").orderBy("traj_id").limit(n)
    return first.select(
        F.transform(F.sort_array(F.collect_list(F.struct("traj_id", "devid"))),
                    lambda s: s["devid"]).alias("sample_devids")).scalar()


def _quality(flags: DataFrame, sample_size: int) -> DataFrame:
    counts = flags.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("empty_roads").alias("empty_roads"),
        F.count_if("invalid_way_id").alias("invalid_way_ids"),
        F.count_if("empty_time_list").alias("empty_time_lists"),
    )
    return counts.withColumn("sample_devids", _first_rows(flags, F.col("empty_roads"), sample_size))


def ingest_quality(traj: DataFrame, sample_size: int = 10) -> DataFrame:
    """Counters over a typed ingest: rows, rows without road sequence, invalid way ids,
    rows with roads but no usable fix time, and the first devices lacking roads."""
    has_roads = F.size("roads") > 0
    no_road_row = F.col("tms").isNull() | F.coalesce(F.size(_road_list_typed()) == 0, F.lit(True))
    flags = traj.select(
        "traj_id", "devid",
        no_road_row.alias("empty_roads"),
        F.lit(False).alias("invalid_way_id"),
        F.coalesce(has_roads & F.col("tms").isNotNull() & (F.size(_tms_list_typed()) == 0),
                   F.lit(False)).alias("empty_time_list"),
    )
    return _quality(flags, sample_size)


def sample_rows(df: DataFrame, order_by: str = "traj_id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a distributed top-n)."""
    return df.orderBy(order_by).limit(n)


# ---------------------------------------------------------------------------
# Text trajectories


def parse_text_lists(raw: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """Add ``<name>_v`` (``array<variant>``) for JSON text list columns not parsed yet.

    A job that needs several outputs parses once (and checkpoints); the operators
    below then reuse the parsed columns.
    """
    J.allow_repeated_names(raw.sparkSession)
    todo = {f"{c}_v": J.parse_list(c) for c in columns if f"{c}_v" not in raw.columns}
    return raw.withColumns(todo) if todo else raw


def normalise_text(raw: DataFrame) -> DataFrame:
    """Typed lists from JSON text, keeping every row and every element position.

    Null cells stay null; cells that are not JSON arrays become empty lists. Numbers
    keep their value (NaN kept); strings, nulls, other values and numbers too large
    for a double become null elements.
    """
    parsed = parse_text_lists(raw)
    cols = {
        c: F.when(F.col(c).isNull(), F.lit(None).cast("array<double>"))
            .otherwise(F.coalesce(F.expr(f"transform({c}_v, e -> {J.number_as_double('e')})"),
                                  F.array().cast("array<double>")))
        for c in LIST_COLUMNS
    }
    return parsed.select("traj_id", "devid", *[v.alias(k) for k, v in cols.items()])


def trip_info_text(raw: DataFrame) -> DataFrame:
    """``trip_info`` for JSON text lists; numeric strings count as numbers.

    A last element that is neither numeric, null nor NaN voids both times.
    """
    has_two = F.coalesce(F.size("tms_v") >= 2, F.lit(False))
    last = "try_element_at(tms_v, -1)"
    last_bad = F.expr(f"NOT {J.is_json_null(last)} AND NOT {J.is_numeric(last)}")

    def value(e: str) -> Column:
        return _whole_seconds(F.expr(J.numeric_as_double(e)))

    ok = has_two & ~last_bad
    begin = F.when(ok, value("try_element_at(tms_v, 1)"))
    end = F.when(ok, value(last))
    parsed = parse_text_lists(raw, ("tms",))
    return parsed.select("traj_id", "devid", *_trip_times(begin, end))


def _text_road_list() -> Column:
    return F.expr(f"filter(transform(roads_v, e -> {J.number_as_long('e')}), x -> x IS NOT NULL)")


def _text_tms_list() -> Column:
    return F.expr(f"filter(transform(coalesce(tms_v, array()), e -> {J.number_as_long('e')}), x -> x IS NOT NULL)")


def trip_roads_text(raw: DataFrame) -> DataFrame:
    """``trip_roads`` for JSON text lists: only JSON numbers that fit 64 bits once
    truncated count; an unparseable or empty tms gives an empty time list."""
    parsed = parse_text_lists(raw, ("roads", "tms"))
    return (parsed.select("traj_id", "devid", "tms",
                          F.coalesce(_text_road_list(), F.array().cast("array<bigint>")).alias("road_list"),
                          _text_tms_list().cast("array<bigint>").alias("tms_list"))
                  .filter(F.col("tms").isNotNull() & (F.size("road_list") > 0))
                  .drop("tms"))


def pickup_points_text(raw: DataFrame) -> DataFrame:
    """``pickup_points`` for JSON text lists; numeric strings count, invalid way ids are null."""
    parsed = parse_text_lists(raw)
    return (parsed.filter(F.size("roads_v") > 0)
                  .select("traj_id", "devid",
                          F.expr(J.numeric_as_double("try_element_at(lon_v, 1)")).alias("lon"),
                          F.expr(J.numeric_as_double("try_element_at(lat_v, 1)")).alias("lat"),
                          _whole_seconds(F.expr(J.numeric_as_double("try_element_at(tms_v, 1)"))).alias("tms"),
                          F.expr(J.numeric_as_long("try_element_at(route_v, 1)")).alias("way_id")))


def ingest_quality_text(raw: DataFrame, sample_size: int = 10) -> DataFrame:
    """Ingest counters for JSON text input, counting route ids that are not valid integers."""
    parsed = parse_text_lists(raw, ("roads", "tms", "route"))
    has_roads = F.coalesce(F.size("roads_v") > 0, F.lit(False))
    first_route = "try_element_at(route_v, 1)"
    invalid = F.expr(f"NOT {J.is_json_null(first_route)} AND NOT coalesce({J.is_nan_value(first_route)}, false) "
                     f"AND (NOT {J.is_numeric(first_route)} OR {J.numeric_as_long(first_route)} IS NULL)")
    road_list = F.coalesce(_text_road_list(), F.array().cast("array<bigint>"))
    flags = parsed.select(
        "traj_id", "devid",
        (F.col("tms").isNull() | (F.size(road_list) == 0)).alias("empty_roads"),
        (has_roads & F.coalesce(invalid, F.lit(False))).alias("invalid_way_id"),
        (has_roads & F.col("tms").isNotNull() & (F.size(_text_tms_list()) == 0)).alias("empty_time_list"),
    )
    return _quality(flags, sample_size)


ISSUE_FIELDS = LIST_COLUMNS


def _issues(prefix: bool) -> Column:
    """Array of the row's (field, issue) findings, or 'field:issue' strings."""
    found = []
    for c in ISSUE_FIELDS:
        kind = F.col(f"{c}_kind")
        checks = [(kind == "unparseable", "unparseable"),
                  (kind.isin("null", "other"), "not_a_list")]
        if c in ("lon", "lat", "tms"):
            checks.append(((kind == "array") & (F.size(f"{c}_v") == 0), "empty"))
        if c == "route":
            roads_unusable = (F.col("roads_kind") != "array") | (F.size("roads_v") == 0)
            checks.append(((kind == "array") & (F.size("route_v") > 0) & roads_unusable,
                           "route_without_roads"))
        for cond, issue in checks:
            value = (F.lit(f"{c}:{issue}") if prefix
                     else F.struct(F.lit(c).alias("field"), F.lit(issue).alias("issue")))
            found.append(F.when(cond, value))
    return F.array_compact(F.array(*found))


def with_kinds(raw: DataFrame) -> DataFrame:
    """Parsed lists plus ``<name>_kind`` ('null', 'unparseable', 'array', 'other') per cell."""
    parsed = parse_text_lists(raw)
    todo = {f"{c}_kind": J.json_kind(c) for c in ISSUE_FIELDS if f"{c}_kind" not in parsed.columns}
    return parsed.withColumns(todo) if todo else parsed


def trajectory_issues(raw: DataFrame) -> DataFrame:
    """One row per (traj_id, field, issue) found while parsing JSON text lists."""
    return (with_kinds(raw)
            .select("traj_id", F.explode(_issues(prefix=False)).alias("i"))
            .select("traj_id", "i.field", "i.issue"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one issue, with their sorted ``field:issue`` list."""
    return (with_kinds(raw)
            .withColumn("issues", F.array_sort(F.array_distinct(_issues(prefix=True))))
            .filter(F.size("issues") > 0)
            .select("traj_id", "devid", *LIST_COLUMNS, "issues"))
