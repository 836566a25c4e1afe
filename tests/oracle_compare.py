"""Run a DuckDB statement over the table files and compare its rows with a DataFrame."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    return v


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def rows_of_spark(df, cols):
    return [tuple(norm(x) for x in r) for r in df.select(*cols).collect()]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (tuple, list)) else repr(x))
                 for x in row)


def compare(df, con, sql):
    cols, want = rows_of_duck(con, sql)
    got = rows_of_spark(df, cols)
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    if got_sorted == want_sorted:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got_sorted if r not in ws][:3]
    missing = [r for r in want_sorted if r not in gs][:3]
    return (f"{len(got)} rows vs {len(want)} expected; "
            f"extra {extra!r:.1500}; missing {missing!r:.1500}")
