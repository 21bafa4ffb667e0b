"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb

TABLES = ["swipe_log", "swipe_requests", "member_profiles", "match_log", "timeline_items"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows_equal(df, sql: str, data_dir: str) -> tuple[list, list]:
    con = duck(data_dir)
    want_rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=repr)
    return got, want
