"""Streaming jobs over trajectory and reply-chunk files.

Each job reads its source as a file stream (files in path order within a batch), runs with ``availableNow`` so it consumes what is
there and stops, and keeps its progress in a checkpoint under the shared folder: a
restart continues after the last committed batch, and a replayed batch rewrites its
own outputs. The returned DataFrame reads the job's final table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import advice as AD
from roadlens.operators import fatigue as FT
from roadlens.operators import sessions as S
from roadlens.operators import spatial as SP
from roadlens.operators import trips as T
from roadlens.sources.tables import TRAJECTORY_COLUMNS, require_columns
from roadlens.streaming.state import (file_offsets, newest_groups, newest_rows, read_partitioned, stream_root,
                                      write_batch_partition)


def _located(spark: SparkSession, source: tuple[str, str]) -> tuple[str, str]:
    """``source`` = (folder, file-name pattern), or all files of the table if the name is a folder."""
    folder, name = source
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if found and len(found) == 1 and found[0].isDirectory():
        return os.path.join(folder, name), "*"
    return source


def _static(spark: SparkSession, source: tuple[str, str]) -> DataFrame:
    folder, pattern = _located(spark, source)
    return spark.read.option("pathGlobFilter", pattern).parquet(folder)


def _file_stream(spark: SparkSession, source: tuple[str, str], max_files: int | None) -> DataFrame:
    """Files of ``source`` (see ``_located``) as a stream, at most ``max_files`` in a batch.

    Without a limit a batch takes all files present, and numbers their rows in path order.
    """
    folder, pattern = _located(spark, source)
    reader = spark.readStream.schema(_static(spark, source).schema).option("pathGlobFilter", pattern)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).withColumns({"file_path": F.col("_metadata.file_path"),
                                               "row_index": F.col("_metadata.row_index")})


def _run(stream: DataFrame, checkpoint: str, handler=None, mode: str = "append") -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    query = writer.foreachBatch(handler).trigger(availableNow=True).start()
    query.awaitTermination()


def _numbered(batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """Trajectory rows of a batch with ``traj_id`` from the file ledger."""
    offsets = file_offsets(batch.sparkSession, ledger, batch, batch_id)
    return (batch.join(F.broadcast(offsets), "file_path")
                 .withColumn("traj_id", (F.col("offset") + F.col("row_index") + 1).cast("bigint"))
                 .select("traj_id", *TRAJECTORY_COLUMNS))


def trip_ingest(spark: SparkSession, source: tuple[str, str], max_files: int | None = None) -> dict[str, str]:
    """Append trip facts, pickups and road sequences as trajectory files arrive.

    Returns the three table folders. Rows are numbered across files in path order via
    the ledger, so the tables equal the batch ingest once all files are consumed.
    """
    require_columns(_static(spark, source), TRAJECTORY_COLUMNS, f"trajectory input {source}")
    root = stream_root(spark, "trip_ingest", source)
    tables = {name: os.path.join(root, name) for name in ("trip_info", "pickup_points", "trip_roads")}
    ledger = os.path.join(root, "_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        traj = _numbered(batch, batch_id, ledger).persist()
        write_batch_partition(T.trip_info(traj), tables["trip_info"], batch_id)
        write_batch_partition(T.pickup_points(traj), tables["pickup_points"], batch_id)
        write_batch_partition(T.trip_roads(traj), tables["trip_roads"], batch_id)
        traj.unpersist()

    _run(_file_stream(spark, source, max_files), os.path.join(root, "_checkpoint"), handle)
    return tables


def _final(spark: SparkSession, table: str, columns) -> DataFrame:
    return spark.read.parquet(table).select(*columns)


def stream_trip_info(spark: SparkSession, source: tuple[str, str], max_files: int | None = None) -> DataFrame:
    """Run the ingest stream and return the final trip facts."""
    tables = trip_ingest(spark, source, max_files)
    return _final(spark, tables["trip_info"], T.TRIP_INFO_COLUMNS)


def _aggregate_stream(spark: SparkSession, name: str, source: tuple[str, str], stream: DataFrame,
                      keys: list[str], finish=None) -> DataFrame:
    """Run a streaming aggregation in update mode. Spark's streaming state holds the running
    results; each batch writes the groups it changed, and the newest row of each counts."""
    root = stream_root(spark, name, source)
    table = os.path.join(root, "table")
    _run(stream, os.path.join(root, "_checkpoint"), lambda df, batch_id: write_batch_partition(df, table, batch_id), "update")
    result = newest_rows(spark, table, keys)
    if result is None:
        result = spark.createDataFrame([], stream.schema)
    return finish(result) if finish else result


def stream_driver_profile(spark: SparkSession, source: tuple[str, str], max_files: int | None = None) -> DataFrame:
    """Driver trip profile kept current: running count, sum, min and max per device
    in the streaming state store; the mean is derived at each batch."""
    trips = T.trip_info(_file_stream(spark, source, max_files).withColumn("traj_id", F.lit(0).cast("bigint")))
    agg = trips.groupBy("devid").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("travel_time").alias("total_travel_time"),
        F.max("travel_time").alias("max_travel_time"), F.min("travel_time").alias("min_travel_time"))

    def finish(r: DataFrame) -> DataFrame:
        return r.select("devid", "trip_count", (F.col("total_travel_time") / F.col("trip_count")).alias("avg_travel_time"),
                        "max_travel_time", "min_travel_time", "total_travel_time")

    return _aggregate_stream(spark, "driver_profile", source, agg, ["devid"], finish)


def stream_road_frequency(spark: SparkSession, source: tuple[str, str], max_files: int | None = None) -> DataFrame:
    """Road usage counts kept current in the streaming state store."""
    roads = T.trip_roads(_file_stream(spark, source, max_files).withColumn("traj_id", F.lit(0).cast("bigint")))
    agg = roads.select(F.explode("road_list").alias("way_id")).groupBy("way_id").agg(
        F.count(F.lit(1)).alias("frequence"))
    return _aggregate_stream(spark, "road_frequency", source, agg, ["way_id"])


def stream_district_pickup_counts(spark: SparkSession, source: tuple[str, str], districts: DataFrame,
                                  max_files: int | None = None) -> DataFrame:
    """Pickups per district kept current against a static district table (zeros kept)."""
    shapes = SP.district_shapes(districts).cache()
    pickups = T.pickup_points(_file_stream(spark, source, max_files).withColumn("traj_id", F.lit(0).cast("bigint")))
    near = SP.with_districts_near(pickups.select("lon", "lat"), shapes)
    agg = near.select(F.explode("near").alias("pac")).groupBy("pac").agg(F.count(F.lit(1)).alias("pickup_count"))

    def finish(r: DataFrame) -> DataFrame:
        return (shapes.select("pac", "district_name", "city", "province").join(r, "pac", "left")
                      .withColumn("pickup_count", F.coalesce("pickup_count", F.lit(0)).cast("bigint")))

    return _aggregate_stream(spark, "district_pickup_counts", source, agg, ["pac"], finish)


def stream_reply_assembly(spark: SparkSession, source: tuple[str, str], max_files: int | None = None,
                          bucket_pieces: int = 1024) -> DataFrame:
    """Streamed replies assembled per device as pieces arrive, in any order.

    The state keeps the distinct non-empty pieces per (device, seq range); each batch
    joins the ranges in order and flags rest advice.
    """
    chunks = _file_stream(spark, source, max_files)
    piece = F.when(F.col("content").isNotNull() & (F.col("content") != ""), F.struct("seq", "content"))
    agg = chunks.groupBy("devid", F.floor(F.col("seq") / bucket_pieces).alias("_b")).agg(
        F.collect_set(piece).alias("_p"))

    def finish(r: DataFrame) -> DataFrame:
        parts = r.select("devid", "_b", F.array_sort("_p").alias("_p"))
        parts = parts.select("devid", "_b", F.array_join(F.transform("_p", lambda p: p["content"]), "").alias("_t"),
                             F.size("_p").alias("_n"))
        out = parts.groupBy("devid").agg(F.array_sort(F.collect_list(F.struct("_b", "_t"))).alias("_parts"),
                                         F.sum("_n").cast("bigint").alias("chunk_count"))
        out = out.select("devid", F.array_join(F.transform("_parts", lambda p: p["_t"]), "").alias("text"),
                         "chunk_count")
        return out.withColumn("needs_rest", AD.mentions_rest("text"))

    return _aggregate_stream(spark, "reply_assembly", source, agg, ["devid", "_b"], finish)


def stream_night_minutes(spark: SparkSession, source: tuple[str, str], as_of: int, days_back: int = 7,
                         max_files: int | None = None) -> DataFrame:
    """Night minutes per driver over a look-back, kept current as running sums of seconds."""
    trips = T.trip_info(_file_stream(spark, source, max_files).withColumn("traj_id", F.lit(0).cast("bigint")))
    agg = FT.night_seconds(S.trips_in_window(trips, as_of, days_back))
    return _aggregate_stream(spark, f"night_minutes_{as_of}_{days_back}", source, agg, ["devid"], lambda r: r.select(
        "devid", (F.col("night_seconds") / 60.0).alias("night_minutes")))


def _recompute_touched(spark: SparkSession, name: str, source: tuple[str, str], max_files: int | None,
                       relevant: Callable[[DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a per-device report current whose rows depend on the order of all trips of a device.

    A batch appends its ``relevant`` trips to the stored ones, and then writes the ``report``
    anew for the devices it has trips of. Late trips therefore correct earlier rows. A batch
    reads the stored trips of its own devices only.
    """
    root = stream_root(spark, name, source)
    stored, table, ledger = (os.path.join(root, part) for part in ("trips", "table", "_ledger"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(relevant(T.trip_info(_numbered(batch, batch_id, ledger))), stored, batch_id)
        trips = read_partitioned(spark, stored).filter(F.col("batch_id") <= batch_id)
        touched = trips.filter(F.col("batch_id") == batch_id).select("devid").distinct()
        write_batch_partition(report(trips.drop("batch_id").join(touched, "devid", "left_semi")), table, batch_id)

    _run(_file_stream(spark, source, max_files), os.path.join(root, "_checkpoint"), handle)
    return newest_groups(spark, table, "devid")


def stream_long_session_alerts(spark: SparkSession, source: tuple[str, str], max_files: int | None = None) -> DataFrame:
    """Sessions over three hours across each device's whole history, corrected as late trips arrive."""
    sessions = _recompute_touched(
        spark, "long_session_alerts", source, max_files,
        relevant=lambda trips: trips.filter("devid IS NOT NULL AND begin_time IS NOT NULL"), report=S.driving_sessions)
    return S.long_sessions(sessions).select("devid", "begin_time", "end_time", "duration_minutes", "trip_count")


def stream_fatigue_grades(spark: SparkSession, source: tuple[str, str], as_of: int, max_files: int | None = None) -> DataFrame:
    """Fatigue grade and rest flag per device at ``as_of``, kept current as trips arrive."""
    return _recompute_touched(
        spark, "fatigue_grades", source, max_files, relevant=lambda trips: S.trips_in_window(trips, as_of),
        report=lambda trips: FT.rest_recommendation(trips, as_of).select("devid", "fatigue_level", "needs_rest"))
