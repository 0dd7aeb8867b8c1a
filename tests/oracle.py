"""Compare a Spark result with a DuckDB query over the same parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["play_lines", "word_requests", "request_arrivals", "peer_adjacency", "spam_train", "spam_test", "model_lines"]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(round(v, 12), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def assert_same(df, data_dir, sql, digits=9):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, digits)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
