"""Undo bad loads: take what was loaded on given days out of the tables built from raw.

Raw is the record of what was delivered and keeps its rows. The retracted days are listed in a table
of their own, which every later clean run, replay and KPI refresh obeys, so the loads stay out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.functions.payload import utc_date
from runlake.operators.merge import upsert
from runlake.operators.quality import split_valid
from runlake.plans.jobs import read_clean, refresh_agents, run_time_now, without_retracted, write_clean
from runlake.plans.records import AGENT_LOGS, LogSpec, tagged
from runlake.sources.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA, RAW_SCHEMA
from runlake.sources.tables import Warehouse, append, read_or_empty, replace, shared_dir, stored, table_exists


def retract_loads(
    spark: SparkSession,
    wh: Warehouse,
    days: Sequence[date],
    earlier: DataFrame | None = None,
    run_time: datetime | None = None,
    spec: LogSpec = AGENT_LOGS,
) -> None:
    """Remove everything loaded on the UTC ``days`` from clean, quarantine and the KPIs.

    A record that other loads delivered too goes back to its latest remaining row in raw, or else to
    the one in ``earlier``, a copy of clean from before the loads (an upsert keeps no older rows).
    A reject that other loads delivered too stays, with its latest remaining load time. Rows without
    a load time are never retracted. KPI rows are recomputed for the agents concerned alone.

    Clean is replaced last: until then it still names the records to undo, so a run that was cut short
    is completed by running it again. Retracting the same days again changes nothing.
    """
    shared_dir(spark)
    _list_days(spark, wh, days)
    clean, quarantine = read_clean(spark, wh), read_or_empty(spark, wh.quarantine, QUARANTINE_SCHEMA)
    bad = _loaded_on(days)
    undone = stored(clean.where(bad).select("record_id", "agent_id", "source_file"))
    rejects = stored(quarantine.where(bad).select("record_id", "source_file"))
    left = stored(_remaining_loads(spark, wh, undone.select("record_id", "source_file").union(rejects), spec))

    if not rejects.isEmpty():
        again = left.groupBy("record_id").agg(F.max("ingested_at").alias("ingested_at"))
        kept = quarantine.where(bad).drop("ingested_at").join(again, "record_id")
        replace(quarantine.where(~bad).unionByName(kept).select(*QUARANTINE_COLUMNS), wh.quarantine)
    if undone.isEmpty():
        return
    older = spark.createDataFrame([], CLEAN_SCHEMA) if earlier is None else earlier.select(*CLEAN_COLUMNS).where(~bad)
    known = upsert(older.join(undone, "record_id", "left_semi"), split_valid(left).join(undone, "record_id", "left_semi"))
    restored = stored(known.select(*CLEAN_COLUMNS))
    after = clean.where(~bad).unionByName(restored)
    if table_exists(spark, wh.kpi):
        touched = stored(undone.select("agent_id").union(restored.select("agent_id")).distinct())
        refresh_agents(spark, wh, after, touched, run_time or run_time_now())
    write_clean(spark, wh, after)


def _loaded_on(days: Sequence[date]) -> Column:
    return F.coalesce(utc_date("ingested_at").isin(list(days)), F.lit(False))


def _list_days(spark: SparkSession, wh: Warehouse, days: Sequence[date]) -> None:
    """Add the days to the list of retracted loads, each one once."""
    listed = spark.createDataFrame([(d,) for d in set(days)], "load_date date")
    if table_exists(spark, wh.retracted):
        listed = listed.join(spark.read.parquet(wh.retracted), "load_date", "left_anti")
    if not listed.isEmpty():
        append(listed.coalesce(1), wh.retracted)


def _remaining_loads(spark: SparkSession, wh: Warehouse, records: DataFrame, spec: LogSpec) -> DataFrame:
    """The tagged raw rows of ``records`` from loads that stand.

    A record lies in one file, so only lines of the files concerned are parsed and keyed.
    """
    raw = without_retracted(spark, wh, spark.read.schema(RAW_SCHEMA).parquet(wh.raw))
    lines = raw.join(stored(records.select("source_file").distinct()), "source_file", "left_semi")
    return tagged(lines, spec).join(records.select("record_id").distinct(), "record_id", "left_semi")
