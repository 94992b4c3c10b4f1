"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "housing", "employee", "location", "water_source", "visits", "water_quality", "well_pollution",
    "auditor_report", "project_progress", "sales_export", "visit_arrivals",
)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def compare(df, con, sql):
    """(ok, message) after comparing rows as multisets and column names in order."""
    expected, names = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    if list(df.columns) != names:
        return False, f"columns {df.columns} != {names}"
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        return False, f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
    return True, f"{len(got)} rows"
