"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("card_accounts", "housing_blocks", "award_winners")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, folder, sql, ordered=False):
    cols, expected = duck(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert [tuple(norm(x) for x in r) for r in got] == [tuple(norm(x) for x in r) for r in expected]
    else:
        assert multiset(got) == multiset(expected)
