"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

TABLES = ["users", "roles", "user_roles", "shifts", "screenshots", "grievances", "grievance_tags",
          "grievance_comments", "user_profiles", "jobs", "applications", "api_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal, int)) and not isinstance(v, bool):
        x = round(float(v), 6)
        return int(x) if x == int(x) else x
    if hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts)
    if isinstance(v, (list, tuple)):
        return str([_norm_value(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((k, _norm_value(x)) for k, x in v.items()))
    return str(v)


def normalize(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(str(_norm_value(v)) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same(spark_df, con, sql: str):
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    na, nb = normalize(a), normalize(b)
    if na != nb:
        sa, sb = set(na), set(nb)
        raise AssertionError(f"{len(na)} vs {len(nb)} rows; only spark: {sorted(sa - sb)[:3]}; "
                             f"only sql: {sorted(sb - sa)[:3]}")
