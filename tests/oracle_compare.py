"""Comparison of a Spark job's rows with an independent DuckDB statement's rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("loans_raw", "landing_records", "landing_files", "load_audit_log", "report_filters")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; spark-only {only_spark}; sql-only {only_sql}"
