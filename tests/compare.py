"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, bytes | bytearray):
        return ("b", bytes(v))
    if v is None:
        return ("null",)
    if isinstance(v, int):
        return ("n", v)
    return ("v", v)


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    if got == want:
        return None
    got_set, want_set = set(got), set(want)
    only_spark = [r for r in got if r not in want_set][:limit]
    only_sql = [r for r in want if r not in got_set][:limit]
    return (
        f"rows spark={len(got)} sql={len(want)}\n only spark: {only_spark}\n only sql: {only_sql}"
    )
