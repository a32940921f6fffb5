"""Relational source and sink options: projection and filter reach the database, and
partitioned reads split on a column range."""

from __future__ import annotations

import pytest

from roadlens.sources.sinks import jdbc_write_options
from roadlens.sources.tables import jdbc_read_options

URL = "jdbc:postgresql://db.example/roads"  # made up for the test; nothing connects to it


def test_plain_table_read():
    opts = jdbc_read_options(URL, "ways")
    assert opts == {"url": URL, "dbtable": "ways", "fetchsize": "10000"}


def test_projection_and_filter_become_a_subquery():
    opts = jdbc_read_options(URL, "nodes", columns=["id", "geom"], where="id > 0")
    assert opts["dbtable"] == "(SELECT id, geom FROM nodes WHERE id > 0) AS src"


def test_partitioned_read_needs_its_bounds():
    opts = jdbc_read_options(URL, "ways", partition_column="id", lower_bound=1, upper_bound=1000,
                             num_partitions=8, user="reader")
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"],
            opts["user"]) == ("id", "1", "1000", "8", "reader")
    with pytest.raises(ValueError):
        jdbc_read_options(URL, "ways", partition_column="id", lower_bound=1)


def test_write_truncates_and_batches():
    opts = jdbc_write_options(URL, "dwd_roads", num_partitions=4)
    assert opts == {"url": URL, "dbtable": "dwd_roads", "batchsize": "1000", "truncate": "true",
                    "numPartitions": "4"}


def test_concurrent_loads_land_whole(spark, tmp_path):
    from roadlens.sources.sinks import load_tables
    frames = {f"t{k}": (spark.range(0, 1000 * (k + 1)), str(tmp_path / f"t{k}")) for k in range(3)}
    assert load_tables(frames) == {"t0": 1000, "t1": 2000, "t2": 3000}
    assert {n: spark.read.parquet(p).count() for n, (_, p) in frames.items()} == {"t0": 1000, "t1": 2000, "t2": 3000}
    with pytest.raises(Exception):
        load_tables({"bad": (spark.range(3).selectExpr("raise_error('made-up failure') AS x"), str(tmp_path / "bad")),
                      "good": (spark.range(3), str(tmp_path / "good"))})


def test_a_load_that_loses_rows_fails(spark, tmp_path, monkeypatch):
    from roadlens.sources import sinks

    monkeypatch.setattr(sinks, "count_rows", lambda spark, path: 999)
    with pytest.raises(RuntimeError, match="expected 1000 rows, read back 999"):
        sinks.load_table(spark.range(1000), str(tmp_path / "short"))


def test_jobs_take_their_arguments(spark, sf0001, tmp_path):
    from roadlens.__main__ import run_job

    earlier = run_job(spark, "trips_in_window", sf0001, as_of=1742140800, days_back=3, devid=None).collect()
    assert earlier and all(1742140800 - 3 * 86_400 <= r["begin_time"] <= 1742140800 for r in earlier)
    one = earlier[0]["devid"]
    run_job(spark, "driving_patterns", sf0001, str(tmp_path / "one"), as_of=1742140800, devid=one)
    assert [r["devid"] for r in spark.read.parquet(str(tmp_path / "one")).collect()] == [one]
    with pytest.raises(ValueError, match="takes no devid"):
        run_job(spark, "road_frequency", sf0001, devid=one)


def test_jobs_read_and_write_databases(spark, sf0001, monkeypatch):
    # No database runs here: tables of the folder stand in for those at the address.
    from roadlens import __main__ as command
    from roadlens.sources import tables

    written = {}
    monkeypatch.setattr(tables, "read_jdbc", lambda spark, url, table: spark.read.parquet(tables.table_path(sf0001, table)))
    monkeypatch.setattr(command, "write_jdbc", lambda df, url, table: written.update({(url, table): df.count()}))
    command.run_job(spark, "single_way_nodes", URL, URL)
    assert written == {(URL, "single_way_nodes"): command.run_job(spark, "single_way_nodes", sf0001).count()}
