"""Run expected-result SQL in DuckDB over the input tables and compare with Spark."""

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ["turbine_records", "turbine_status_drop", "turbine_ml_drop", "reading_fixes", "damage_reports", "model_runs", "model_versions"]


def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql):
    got = Counter(rows_of_spark(spark_df))
    want = Counter(rows_of_duck(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
