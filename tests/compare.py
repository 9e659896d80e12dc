"""Helpers to compare a Spark result with a DuckDB reference result as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("runlog_raw", "runlog_clean", "runlog_quarantine", "runlog_landing", "runlog_relay")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):
        return round(float(value), 9)
    return value


def as_multiset(rows, cols, keep) -> Counter:
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(normalize(r[i]) for i in idx) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    dcols, drows = duckdb_rows(folder, sql)
    scols = spark_df.columns
    assert set(dcols) == set(scols), (dcols, scols)
    keep = [c for c in scols if c not in ignore]
    srows = [tuple(r) for r in spark_df.collect()]
    left, right = as_multiset(srows, scols, keep), as_multiset(drows, dcols, keep)
    only_spark, only_ref = left - right, right - left
    assert not only_spark and not only_ref, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_ref.values())} only in the reference, e.g. {list(only_ref)[:3]}"
    )
