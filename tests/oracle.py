"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        table, ending = os.path.splitext(name)
        if ending == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    names, expected = duck(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} ({sum(got.values())} vs {sum(want.values())} rows)"
