"""Comparing a Spark result with rows stated another way (DuckDB SQL or a brute-force list)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["start_urls", "web_pages", "doc_messages", "player_docs", "club_docs", "league_docs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm_value(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def sql_rows(folder: str, sql: str):
    cur = duck(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, columns, rows, ordered: bool = False):
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    got = df.collect()
    if ordered:
        assert [tuple(norm_value(v) for v in r) for r in got] == [tuple(norm_value(v) for v in r) for r in rows]
    else:
        a, b = norm_rows(got), norm_rows(rows)
        assert len(a) == len(b), (len(a), len(b))
        assert a == b
