"""Read-only queries about single runs: redeliveries, tool calls, regressions, concurrency, audit.

Like ``plans.reports``, each function takes a SparkSession and the folder of run-log tables. Some
also read ``runlog_relay``, the lines that a log relay delivered besides the writers' own files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.functions.payload import utc_date
from runlake.functions.rules import TAG_COLUMN, all_pass
from runlake.operators import history, runs
from runlake.operators.hotspots import failure_rates
from runlake.plans.records import CLEAN_VALUES, tagged, valid_records, valid_rows, with_fields
from runlake.sources.schemas import RAW_COLUMNS
from runlake.sources.tables import read_table

LAST_DAY = date(2026, 10, 31)


def all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The writers' own raw rows and those of the relay together."""
    own, relay = (read_table(spark, folder, n).select(*RAW_COLUMNS) for n in ("runlog_raw", "runlog_relay"))
    return own.unionByName(relay)


def run_id_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Runs delivered as two or more different lines, which a key over the line counts repeatedly."""
    return runs.redelivered_runs(tagged(all_deliveries(spark, folder), with_fields("run_id"), keep=("raw_payload", "source_file")))


def tool_call_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tool calls per agent and run day, over all runs and over the slowest, to explain slow tails."""
    records = valid_records(
        read_table(spark, folder, "runlog_raw"), with_fields("started_at", "tool_calls"), carry=("started_at", "tool_calls")
    )
    dated = records.where(F.col("tool_calls").isNotNull()).withColumn("run_date", utc_date("started_at"))
    return runs.tail_tool_calls(dated)


def agent_regressions(spark: SparkSession, folder: str, last_day: date = LAST_DAY) -> DataFrame:
    """Each agent's success rate and p95 duration in the last seven days against the 28 before."""
    records = valid_records(read_table(spark, folder, "runlog_raw"), with_fields("started_at"), carry=("started_at",))
    return runs.regressions(records.withColumn("run_date", utc_date("started_at")), last_day)


def hourly_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """How many runs were active at once in each hour, at most and on average, for capacity planning."""
    records = valid_records(read_table(spark, folder, "runlog_raw"), with_fields("started_at"), carry=("started_at",))
    return runs.peak_concurrency(records)


def clean_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, what the stored clean table lacks, has too much of or holds altered against raw."""
    raw = tagged(read_table(spark, folder, "runlog_raw"), keep=("raw_payload", "source_file"))
    expected = raw.select("source_file", "record_id", all_pass(TAG_COLUMN).alias("valid"))
    values = ("record_id", *CLEAN_VALUES)
    clean = read_table(spark, folder, "runlog_clean").withColumnsRenamed({c: f"stored_{c}" for c in values})
    again = tagged(clean, keep=("raw_payload", "source_file", *[f"stored_{c}" for c in values]))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"stored_{c}"))
    stored = again.select("source_file", F.col("stored_record_id").alias("record_id"), (~same).alias("altered"))
    return runs.audit_by_file(expected, stored)


def restated_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """How far late logs changed each agent's daily figures after they were first published."""
    raw = read_table(spark, folder, "runlog_raw")
    rows = valid_rows(raw, with_fields("started_at"), keep=("raw_payload", "source_file", "ingested_at"))
    dated = rows.withColumn("run_date", utc_date("started_at")).where(F.col("run_date").isNotNull())
    arrivals = dated.groupBy("record_id", "agent_id", "execution_status", "run_date").agg(F.min("ingested_at").alias("arrived"))
    return runs.restatements(arrivals, raw.select(F.col("ingested_at").alias("at")).distinct())


def kpi_history_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every agent's KPIs as they stood after each ingest run, for trend lines."""
    raw = read_table(spark, folder, "runlog_raw")
    rows = valid_rows(raw, keep=("raw_payload", "source_file", "ingested_at"))
    arrivals = rows.groupBy("record_id", *CLEAN_VALUES).agg(F.min("ingested_at").alias("arrived"))
    return history.kpi_history(arrivals, raw.select(F.col("ingested_at").alias("at")).distinct())


def agent_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which an agent failed run after run, when it recovered, and the main error."""
    fields = ("started_at", "error")
    return history.outages(valid_records(read_table(spark, folder, "runlog_raw"), with_fields(*fields), carry=fields))


def failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rates by agent, model, delivering system and day, and by every pair of these."""
    rows = valid_rows(
        read_table(spark, folder, "runlog_raw"), with_fields("started_at", "model"),
        keep=("raw_payload", "source_file", "ingested_at", "source_system"),
    )
    # A record loaded several times counts for the system that delivered it last.
    last = F.min(F.struct((-F.unix_micros("ingested_at")).alias("age"), "source_system")).alias("last")
    records = rows.groupBy("record_id", "agent_id", "execution_status", "model", utc_date("started_at").alias("run_date")).agg(last)
    return failure_rates(
        records.select("agent_id", "model", F.col("last.source_system").alias("source_system"), F.col("run_date").cast("string").alias("run_date"), "execution_status")
    )
