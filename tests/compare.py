"""Comparing a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v)) if abs(v) < 2 ** 53 else ("i", v)
    return ("v", v)


def normalise(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows, column by name."""
    cols, expected = duckdb_rows(folder, sql)
    got = df.select(*cols).collect()
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
