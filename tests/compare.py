"""Order-free comparison of a Spark result with the same result computed by SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = (
    "behaviors", "news", "rank_requests", "served_requests", "news_previous", "request_log", "user_feedback",
    "model_metadata", "ranker_trees", "click_weights",
)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 6) -> Counter:
    if not isinstance(df, pd.DataFrame):
        df = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> None:
    assert list(spark_df.columns) == list(duck_df.columns), (spark_df.columns, list(duck_df.columns))
    got, want = rows_of(spark_df, digits), rows_of(duck_df, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\nonly in spark: {extra}\nonly in sql: {missing}"
        )
