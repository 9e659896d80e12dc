"""Collapse repeated deliveries and re-loads of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str] = ("record_id",), order_by: str | Sequence[str] = "ingested_at"
) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` (later columns break ties).

    Written as ``row_number() == 1`` so that Spark plans a per-partition group limit before
    the shuffle: each map task forwards at most one row per key, even for a key that holds a
    large share of all rows.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns``.

    For columns that are all determined by the record key (the parsed fields of a line are a
    function of the line, and the key hashes file and line), this is one row per record,
    computed by hash aggregation with map-side combining instead of a sort.
    """
    return df.select(*columns).distinct()

