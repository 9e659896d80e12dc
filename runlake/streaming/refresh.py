"""One stream from landing files to the KPI table.

Every micro-batch is a load, and each table keeps what a load gave it in a partition of its own:

* raw: the lines of the load's files
* quarantine: the rejects that no earlier load had
* clean: the load's valid records; none if its gate tripped
* agent_kpi: the rows of the agents that the load touched

A load that is replayed after a crash finds the same files in the stream's checkpoint and overwrites its
own partitions, whatever was left of them. So stopping at any point changes no result, and no
load ever rewrites what earlier ones stored. Readers take the latest load's row of each key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructType

from runlake.operators.dedup import latest_by_key
from runlake.operators.merge import append_once
from runlake.operators.metrics import kpis
from runlake.operators.quality import quality_gate, quality_summary, split_quarantine, split_valid
from runlake.plans.jobs import run_time_now, without_retracted
from runlake.plans.records import AGENT_LOGS, LogSpec, tagged
from runlake.sources.landing import DEFAULT_SOURCE_SYSTEM, with_lineage
from runlake.sources.schemas import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    KPI_COLUMNS,
    KPI_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from runlake.sources.tables import Warehouse, table_exists
from runlake.streaming.ingest import landing_stream

LOAD = "load"
FIRST_LOAD = -1  # what the tables held before the stream began


def write_load(rows: DataFrame, path: str, load: int) -> None:
    """Store ``rows`` as all that ``load`` gave the table."""
    rows.write.mode("overwrite").parquet(f"{path}/{LOAD}={load}")


def read_loads(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The table's rows with their ``load``, of all loads or of those before one; empty without a table."""
    whole = StructType([*schema.fields]).add(LOAD, IntegerType())
    if not table_exists(spark, path):
        return spark.createDataFrame([], whole)
    rows = spark.read.schema(whole).parquet(path)
    return rows if before is None else rows.where(F.col(LOAD) < before)


def current_clean(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The clean table as it stands: one row per record_id, from its latest load."""
    return latest_by_key(read_loads(spark, wh.clean, CLEAN_SCHEMA), ["record_id"], [LOAD, "ingested_at"]).select(*CLEAN_COLUMNS)


def current_kpis(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The KPI table as it stands, in report order."""
    rows = latest_by_key(read_loads(spark, wh.kpi, KPI_SCHEMA), ["agent_id"], LOAD).select(*KPI_COLUMNS)
    return rows.orderBy(F.col("total_runs").desc(), "agent_id")


def begin_with(wh: Warehouse, clean: DataFrame, quarantine: DataFrame, run_time: datetime | None = None) -> None:
    """Fill empty tables with earlier clean and quarantined rows and their KPIs, before the stream's first load."""
    write_load(clean.select(*CLEAN_COLUMNS), wh.clean, FIRST_LOAD)
    write_load(quarantine.select(*QUARANTINE_COLUMNS), wh.quarantine, FIRST_LOAD)
    write_load(kpis(latest_by_key(clean), computed_at=run_time or run_time_now(), order=False).select(*KPI_COLUMNS), wh.kpi, FIRST_LOAD)


def store_load(
    lines: DataFrame, load: int, wh: Warehouse, spec: LogSpec = AGENT_LOGS, source_system: str = DEFAULT_SOURCE_SYSTEM,
    run_time: datetime | None = None,
) -> bool:
    """Take one load's lines (value, source_file) through all tables; tells whether its gate passed.

    Storing a load again replaces what it stored before. Clean is read only for the touched agents.
    """
    spark, at = lines.sparkSession, run_time or run_time_now()
    write_load(with_lineage(lines, at, source_system).select(*RAW_COLUMNS), wh.raw, load)
    stored = spark.read.schema(RAW_SCHEMA).parquet(f"{wh.raw}/{LOAD}={load}")
    rows = tagged(without_retracted(spark, wh, stored), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        earlier = read_loads(spark, wh.quarantine, QUARANTINE_SCHEMA, before=load).drop(LOAD)
        write_load(append_once(earlier, split_quarantine(rows, at).select(*QUARANTINE_COLUMNS)), wh.quarantine, load)
        passed = quality_gate(quality_summary(rows), spec.limit).first()["passed"]
        valid = latest_by_key(split_valid(rows).select(*CLEAN_COLUMNS))
        write_load(valid if passed else valid.limit(0), wh.clean, load)
    finally:
        rows.unpersist()
    clean = read_loads(spark, wh.clean, CLEAN_SCHEMA, before=load + 1)
    touched = clean.where(F.col(LOAD) == load).select("agent_id").distinct()
    records = latest_by_key(
        clean.select("record_id", "agent_id", "execution_status", "duration_ms", LOAD, "ingested_at").join(touched, "agent_id", "left_semi"),
        ["record_id"], [LOAD, "ingested_at"],
    )
    write_load(kpis(records, computed_at=at, order=False).select(*KPI_COLUMNS), wh.kpi, load)
    return passed


def files_to_kpis_stream(
    spark: SparkSession,
    landing_path: str,
    wh: Warehouse,
    checkpoint: str,
    spec: LogSpec = AGENT_LOGS,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    uri_prefix: str | None = None,
    as_prefix: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start taking new landing files through to the KPI table, each micro-batch gated alone.

    With ``available_now`` the files that are there become one load and the query stops. The warehouse's
    tables must have been begun by ``begin_with`` or by this stream, with the same ``checkpoint``.
    """
    lines = landing_stream(spark, landing_path, uri_prefix, as_prefix)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store_load(batch, batch_id, wh, spec, source_system)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
