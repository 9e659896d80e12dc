"""Read-only queries over a folder of run-log tables.

Each function takes a SparkSession and the folder holding ``runlog_raw``, ``runlog_clean``,
``runlog_quarantine`` and ``runlog_landing`` (as ``<name>.parquet``) and returns a lazy
DataFrame. Nothing is written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlake.functions.payload import (
    AGENT_LOG_SCHEMA,
    DEFAULT_LANDING_ROOT,
    EXTENDED_LOG_SCHEMA,
    is_json_object,
    json_value_kinds,
    json_value_texts,
    utc_date,
)
from runlake.functions.rules import STATUS_VOCABULARY, TAG_COLUMN, all_pass
from runlake.operators import metrics
from runlake.operators.dedup import latest_by_key
from runlake.operators.merge import change_summary
from runlake.operators.parse import parse_payload, with_record_key, with_relative_key
from runlake.operators.parse import parse_with_corrupt_flag as parse_flagging_corrupt
from runlake.operators.quality import (
    failure_counts,
    gate_by,
    quality_gate,
    quality_summary,
    rule_results,
    split_quarantine,
)
from runlake.plans.records import (
    AGENT_LOGS,
    parsed,
    payload_field,
    payload_fields,
    run_date,
    started_at,
    tagged,
    valid_records,
    valid_rows,
)
from runlake.sources.schemas import CLEAN_COLUMNS
from runlake.sources.tables import read_table


def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "runlog_raw")


def now() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------------------------------------
# KPIs


def agent_kpis_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent run counts, success share and latency straight from the raw table."""
    return metrics.kpis(valid_records(raw_table(spark, folder)), computed_at=now())


def kpi_p95_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank 95th-percentile duration per agent."""
    return metrics.exact_percentile(
        valid_records(raw_table(spark, folder)), ["agent_id"], "duration_ms", 95, 100, "p95_duration_ms"
    )


def agent_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 durations per agent for latency dashboards."""
    return metrics.latency_quantiles(valid_records(raw_table(spark, folder)))


def agent_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per agent and status, with the status's share of the agent's records."""
    return metrics.status_counts(valid_records(raw_table(spark, folder)))


def fleet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI measures over the whole fleet in one row."""
    return metrics.fleet_kpis(valid_records(raw_table(spark, folder)))


def kpis_by_source_system(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent KPIs split by delivering system (the system of the record's latest load)."""
    rows = valid_rows(raw_table(spark, folder), keep=("raw_payload", "source_file", "ingested_at", "source_system"))
    records = latest_by_key(rows.select("record_id", "agent_id", "execution_status", "duration_ms",
                                        "ingested_at", "source_system"))
    return metrics.kpis(records, by=("source_system", "agent_id"), computed_at=False, order=False).orderBy(
        F.col("source_system").asc(), F.col("total_runs").desc(), F.col("agent_id").asc()
    )


def daily_agent_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent KPIs for each UTC day on which runs started (NULL day: no readable start)."""
    records = valid_records(raw_table(spark, folder), extra={"run_date": run_date()})
    return metrics.kpis(records, by=("agent_id", "run_date"), computed_at=False, order=False).select(
        "agent_id", "run_date", "total_runs", "success_runs", "success_rate", "avg_duration_ms",
        "p95_duration_ms", "max_duration_ms",
    )


def agent_success_rate_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling seven-calendar-day success rate per agent and run day."""
    records = valid_records(raw_table(spark, folder), extra={"run_date": run_date()})
    return metrics.rolling_success(records.filter(F.col("run_date").isNotNull()), days=7)


def top_agents_by_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The ten agents with the most failed or timed-out runs."""
    return metrics.failure_leaders(valid_records(raw_table(spark, folder)), k=10)


def slowest_runs_per_agent(spark: SparkSession, folder: str) -> DataFrame:
    """The three slowest records of every agent."""
    records = valid_records(raw_table(spark, folder), carry=["source_file"])
    return metrics.top_per_group(
        records,
        by=["agent_id"],
        order=[F.col("duration_ms").desc(), F.col("record_id").asc()],
        k=3,
        columns=["agent_id", "rank", "record_id", "duration_ms", "execution_status", "source_file"],
    )


def agent_kpis_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Per agent, records accepted versus rejected by the quality rules."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    per_record = t.select("record_id", "agent_id", all_pass(TAG_COLUMN).alias("_ok")).distinct()
    return (
        per_record.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.count_if("_ok").alias("valid_runs"), F.count_if(~F.col("_ok")).alias("rejected_runs"))
        .withColumn("reject_rate", F.col("rejected_runs") / (F.col("valid_runs") + F.col("rejected_runs")))
    )


def agent_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions of each agent, split at gaps of more than 30 minutes between starts."""
    records = valid_records(raw_table(spark, folder), extra={"started_at": started_at()})
    return metrics.activity_sessions(records.filter(F.col("started_at").isNotNull()), gap_minutes=30)


def distinct_agents_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active agents per load day, with the exact record count."""
    rows = valid_rows(raw_table(spark, folder), keep=("raw_payload", "source_file", "ingested_at"))
    latest = rows.groupBy("record_id", "agent_id").agg(F.max("ingested_at").alias("ingested_at"))
    return latest.groupBy(utc_date("ingested_at").alias("load_date")).agg(
        F.approx_count_distinct("agent_id", rsd=0.02).alias("agents_approx"),
        F.count(F.lit(1)).alias("records"),
    )


def agent_model_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per-agent KPIs split by the model the run used, to see which model versions drive
    failures and latency (NULL model: the line names none)."""
    records = valid_records(raw_table(spark, folder), extra={"model": payload_field("model")})
    return metrics.kpis(records, by=("agent_id", "model"), computed_at=False, order=False).orderBy(
        F.col("agent_id").asc(), F.col("total_runs").desc(), F.col("model").asc_nulls_last()
    )


def token_usage_by_agent_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily token totals per agent and run day, and tokens per successful run, for cost tracking."""
    fields = payload_fields(["started_at", "tokens_in", "tokens_out"])
    records = valid_records(
        raw_table(spark, folder),
        extra={"run_date": utc_date(fields["started_at"]), "tokens_in": fields["tokens_in"],
               "tokens_out": fields["tokens_out"]},
    )
    return metrics.token_usage(records)


def error_signature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and timed-out records grouped by the first line of their error text, for triage of
    recurring failures; records: the count, agents: distinct agents hit."""
    records = valid_records(raw_table(spark, folder), extra={"error": F.substring_index(payload_field("error"), "\n", 1)})
    return metrics.error_signatures(records)


# ---------------------------------------------------------------------------------------------
# Parsing and keys


def parse_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line parsed against the declared schema into typed, renamed columns."""
    return parsed(raw_table(spark, folder))


def record_key(spark: SparkSession, folder: str) -> DataFrame:
    """The deterministic record key of every raw row."""
    raw = raw_table(spark, folder)
    return with_record_key(raw).select("record_id", "raw_payload", "source_file", "ingested_at")


def record_key_relative(spark: SparkSession, folder: str, root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """A record key over the path relative to the landing root, one row per distinct line and file."""
    distinct_lines = raw_table(spark, folder).select("source_file", "raw_payload").distinct()
    return with_relative_key(distinct_lines, root).select("record_id", "relative_path", "raw_payload")


def parse_with_corrupt_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows plus the line itself where it is not well-formed JSON text."""
    return parse_flagging_corrupt(raw_table(spark, folder))


def parse_extended_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines parsed with the wider schema: run id, start, model, tokens, tool calls, error."""
    raw = raw_table(spark, folder)
    return parse_payload(raw, EXTENDED_LOG_SCHEMA, keep=("source_file", "ingested_at"))


def payload_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level keys the JSON object lines carry, and how often."""
    raw = raw_table(spark, folder).filter(is_json_object("raw_payload"))
    declared = [f.name for f in AGENT_LOG_SCHEMA.fields]
    keys = raw.select(F.explode(F.array_distinct(F.json_object_keys("raw_payload"))).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("rows_with_key")).withColumn(
        "declared", F.col("key_name").isin(declared)
    )


def payload_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared field and JSON kind, lines whose value has the wrong kind."""
    fields = [f.name for f in AGENT_LOG_SCHEMA.fields]
    raw = raw_table(spark, folder).filter(is_json_object("raw_payload"))
    kinds = json_value_kinds("raw_payload", fields)
    duration_text = json_value_texts("raw_payload", fields).getField("duration_ms")
    typed = raw.select(*[kinds[f].alias(f) for f in fields], duration_text.try_cast("int").alias("_d32"))
    stacked = typed.select(
        F.expr("stack(3, 'agent', agent, 'status', status, 'duration_ms', duration_ms) as (field, json_type)"),
        F.col("_d32"),
    )
    # A duration must be an integer that fits 32 bits; a wider integer is reported as "integer".
    wrong = (F.col("field").isin("agent", "status") & (F.col("json_type") != "string")) | (
        (F.col("field") == "duration_ms") & ((F.col("json_type") != "integer") | F.col("_d32").isNull())
    )
    return (
        stacked.filter(F.col("json_type").isNotNull() & wrong)
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------------------------------------
# Quality


def rule_results_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pass flags of the four rules on every parsed raw row, and their conjunction."""
    p = parsed(raw_table(spark, folder))
    return rule_results(p, AGENT_LOGS.rules(), keep=["raw_payload", "source_file", "ingested_at"])


def tag_failed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed raw row with the names of the rules it fails."""
    return tagged(raw_table(spark, folder))


def split_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw rows that pass every rule, without tags."""
    return valid_rows(raw_table(spark, folder))


def split_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw rows that fail a rule, with their tags and a quarantine time."""
    return split_quarantine(tagged(raw_table(spark, folder)), now())


def quality_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and quarantined rows of the raw table and the quarantine ratio."""
    return quality_summary(tagged(raw_table(spark, folder), keep=("raw_payload", "source_file")))


def quality_gate_query(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """The summary with the limit and the verdict: passed when the ratio is at most the limit."""
    return quality_gate(quality_summary_query(spark, folder), limit)


def quality_gate_per_run(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """Quarantine ratio and verdict for each ingest run."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file", "ingested_at"))
    return gate_by(t, ["ingested_at"], limit)


def quality_gate_per_file(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """Quarantine ratio and verdict for each landed file."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    return gate_by(t, ["source_file"], limit)


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per rule, zero rows included."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    return failure_counts(t, AGENT_LOGS.rule_names())


def rule_failure_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per rule and file, for the pairs with at least one failure."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    return failure_counts(t, AGENT_LOGS.rule_names(), by=["source_file"], keep_zero=False)


def silent_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, rows whose only fault is a missing status: a split that ignores NULLs loses them."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    dropped = F.col("execution_status").isNull() & (F.col(TAG_COLUMN) == F.array(F.lit("status_in_vocabulary")))
    return (
        t.groupBy("source_file")
        .agg(F.count_if(dropped).alias("dropped_rows"), F.count(F.lit(1)).alias("total_rows"))
        .filter(F.col("dropped_rows") > 0)
    )


def unknown_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status values outside the vocabulary (NULL included), by records and agents."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    per_record = (
        t.filter(F.col("agent_id").isNotNull())
        .filter(~F.coalesce(F.col("execution_status").isin(list(STATUS_VOCABULARY)), F.lit(False)))
        .select("record_id", "agent_id", "execution_status")
        .distinct()
    )
    return per_record.groupBy("execution_status").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("agent_id").alias("agents")
    )


def raw_clean_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: raw rows, records, valid and rejected records, and rows collapsed by the key."""
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file"))
    per_record = t.groupBy("source_file", "record_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max(all_pass(TAG_COLUMN).cast("int")).alias("_ok")
    )
    return (
        per_record.groupBy("source_file")
        .agg(
            F.sum("_copies").cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_ok") == 1).alias("valid_records"),
            F.count_if(F.col("_ok") == 0).alias("rejected_records"),
        )
        .withColumn("collapsed_rows", F.col("raw_rows") - F.col("records"))
    )


def simple_lower(text: Column) -> Column:
    """Lower case by Unicode's simple mapping: each character alone gives one character, whatever
    stands around it (a capital sigma at a word's end becomes the usual small one)."""
    characters = F.regexp_extract_all(F.replace(text, F.lit("\u0130"), F.lit("i")), F.lit("(?s)(.)"), F.lit(1))
    return F.array_join(F.transform(characters, F.lower), "")


def agent_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Agent spellings that differ only by case or surrounding spaces."""
    per_agent = valid_records(raw_table(spark, folder)).groupBy("agent_id").agg(F.count(F.lit(1)).alias("records"))
    norm = per_agent.withColumn("normalized", simple_lower(F.trim(F.col("agent_id"))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return norm.withColumn("_k", spellings).filter(F.col("_k") >= 2).select("normalized", "agent_id", "records")


def quarantine_ratio_approx_by_system(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Reject share per delivering system, estimated from a Bernoulli sample of the raw table."""
    sample = raw_table(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)
    t = tagged(sample, keep=("raw_payload", "source_file", "source_system"))
    return t.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.count_if(~all_pass(TAG_COLUMN)) / F.count(F.lit(1))).alias("quarantine_ratio_est"),
    )


def daily_backfill_cumulative_gate(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """Replay of the daily runs with a gate over all raw loaded so far.

    At run t the batch is every raw row loaded at or before t. A passing run puts every valid
    record first loaded at or before t into clean, so clean after run t holds the valid
    records first seen at or before the latest passing run so far. Everything is computed
    from per-run counts; only the per-run rows (one per ingest run) meet in one window.
    """
    t = tagged(raw_table(spark, folder), keep=("raw_payload", "source_file", "ingested_at"))
    per_run = t.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(~all_pass(TAG_COLUMN)).alias("_bad")
    )
    first_seen = (
        t.filter(all_pass(TAG_COLUMN))
        .groupBy("record_id")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .groupBy("ingested_at")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    runs = per_run.join(first_seen, "ingested_at", "left").fillna(0, ["_new"])
    upto = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select(
        "ingested_at",
        F.sum("_rows").over(upto).cast("long").alias("batch_rows"),
        F.sum("_bad").over(upto).cast("long").alias("_bad_cum"),
        F.sum("_new").over(upto).cast("long").alias("_new_cum"),
    ).withColumn("quarantine_ratio", F.col("_bad_cum") / F.col("batch_rows"))
    runs = runs.withColumn("passed", F.col("quarantine_ratio") <= F.lit(float(limit)))
    return runs.withColumn(
        "clean_records",
        F.coalesce(F.max(F.when(F.col("passed"), F.col("_new_cum"))).over(upto), F.lit(0)).cast("long"),
    ).select("ingested_at", "batch_rows", "quarantine_ratio", "passed", "clean_records")


# ---------------------------------------------------------------------------------------------
# Lineage


def landing_files_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files the raw table has not loaded yet."""
    landing = read_table(spark, folder, "runlog_landing")
    loaded = raw_table(spark, folder).select("source_file").distinct()
    return (
        landing.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at"))
        .join(loaded, "source_file", "left_anti")
    )


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest run: rows, files, files an earlier run had loaded, and systems."""
    raw = raw_table(spark, folder)
    per_file_run = raw.groupBy("ingested_at", "source_file", "source_system").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min("ingested_at").over(Window.partitionBy("source_file"))
    marked = per_file_run.withColumn("_reloaded", F.col("ingested_at") > first)
    per_file = marked.groupBy("ingested_at", "source_file").agg(
        F.sum("_rows").alias("_rows"), F.max(F.col("_reloaded").cast("int")).alias("_reloaded")
    )
    systems = per_file_run.groupBy("ingested_at").agg(F.count_distinct("source_system").alias("systems"))
    return (
        per_file.groupBy("ingested_at")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("_reloaded") == 1).alias("reloaded_files"),
        )
        .join(systems, "ingested_at")
    )


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: system, rows, distinct records, the runs that loaded it."""
    raw = with_record_key(raw_table(spark, folder))
    return raw.groupBy("source_file").agg(
        F.max("source_system").alias("source_system"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("ingested_at").alias("runs"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def reingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files appended by more than one ingest run, and the surplus rows they added."""
    per_run = raw_table(spark, folder).groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("source_file")
    marked = per_run.withColumn("_first", F.min("ingested_at").over(w)).withColumn("runs", F.count(F.lit(1)).over(w))
    return (
        marked.filter(F.col("runs") >= 2)
        .groupBy("source_file")
        .agg(
            F.first("runs").alias("runs"),
            F.sum(F.when(F.col("ingested_at") == F.col("_first"), F.col("_rows")).otherwise(0)).cast("long").alias(
                "first_run_rows"
            ),
            F.sum(F.when(F.col("ingested_at") != F.col("_first"), F.col("_rows")).otherwise(0)).cast("long").alias(
                "surplus_rows"
            ),
        )
        .withColumn("runs", F.col("runs").cast("long"))
    )


def duplicate_lines_in_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written more than once into one file (largest copy count within one run)."""
    raw = with_record_key(raw_table(spark, folder))
    per_run = raw.groupBy("record_id", "source_file", "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_run.groupBy("record_id", "source_file")
        .agg(F.max("_n").alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("source_file", "record_id", "copies")
    )


def cross_file_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Identical run lines delivered in two or more files."""
    raw = raw_table(spark, folder)
    with_agent = parse_payload(raw, AGENT_LOG_SCHEMA, keep=("raw_payload", "source_file")).filter(
        F.col("agent_id").isNotNull()
    )
    pairs = with_agent.select("raw_payload", "source_file").distinct()
    return (
        pairs.groupBy("raw_payload")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(F.col("files") >= 2)
    )


def late_arrivals_per_run(spark: SparkSession, folder: str, late_hours: int = 48) -> DataFrame:
    """Per ingest run: records with a readable start, how many were late, the worst lag in hours."""
    raw = with_record_key(raw_table(spark, folder))
    rows = raw.select("ingested_at", "record_id", started_at().alias("started_at")).filter(
        F.col("started_at").isNotNull()
    ).distinct()
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("started_at")
    return rows.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag_us > F.lit(late_hours * 3_600_000_000)).alias("late_records"),
        F.max(lag_us / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
    )


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per record key, the most recently ingested."""
    raw = with_record_key(raw_table(spark, folder))
    return latest_by_key(raw).select("record_id", "raw_payload", "source_file", "ingested_at", "source_system")


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What upserting the raw table's valid records into the clean table would do."""
    target = read_table(spark, folder, "runlog_clean").select(*CLEAN_COLUMNS)
    source = valid_rows(raw_table(spark, folder)).select(*CLEAN_COLUMNS)
    return change_summary(target, source)

