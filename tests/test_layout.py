"""The interleaved layout: few files, none lost, and most skipped by a filter on either column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlake.operators.layout import interleaved
from runlake.plans import jobs
from runlake.sources.tables import Warehouse


def share_read(rows: list[tuple], column: int, value) -> float:
    """The share of rows in files whose range holds ``value``, less the value's own share."""
    files: dict[str, list] = {}
    for row in rows:
        files.setdefault(row[-1], []).append(row[column])
    opened = sum(len(v) for v in files.values() if min(v) <= value <= max(v))
    return (opened - sum(r[column] == value for r in rows)) / len(rows)


@pytest.mark.parametrize("hot_agent, hot_day", [(0, 0), (60, 0), (0, 60), (60, 60)])
def test_filters_on_either_column_skip_most_files(spark, scratch, hot_agent, hot_day):
    """Made-up rows: up to 60 % of them belong to one agent, one day or both."""
    rows = spark.range(8000).select(
        "id", F.when(F.col("id") % 100 < hot_agent, 7).otherwise(F.pmod(F.hash("id"), F.lit(50))).alias("agent"),
        F.when(F.col("id") % 97 < hot_day, 3).otherwise(F.pmod(F.hash("id", F.lit(1)), F.lit(20))).alias("day"),
    )
    path = f"{scratch}/laid"
    interleaved(rows, {"_a": F.col("agent"), "_d": F.col("day")}, 64).write.parquet(path)
    found = [tuple(r) for r in spark.read.parquet(path).select("*", "_metadata.file_name").collect()]
    assert sorted(r[:3] for r in found) == sorted(tuple(r) for r in rows.collect())
    assert len({r[3] for r in found}) <= 64
    for column in (1, 2):
        assert max(share_read(found, column, v) for v in {r[column] for r in found}) <= 0.4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_table_is_stored_anew_without_change(spark, data_dir, scratch, folder):
    wh = Warehouse(scratch)
    spark.read.parquet(str(data_dir / folder / "runlog_clean.parquet")).write.parquet(wh.clean)
    before = sorted(map(str, jobs.read_clean(spark, wh).collect()))
    for _ in range(2):
        jobs.compact_interleaved(spark, wh)
        assert sorted(map(str, jobs.read_clean(spark, wh).collect())) == before


def test_empty_table_stays_empty(spark):
    none = spark.createDataFrame([], "agent string, day date")
    assert interleaved(none, {"_a": F.col("agent"), "_d": F.col("day")}, 64).collect() == []
