"""Jobs that change stored tables: ingest, clean, KPI rebuild, replay, recovery and upkeep.

Every job takes a ``Warehouse`` (the table locations) and one run time for all the rows it
stamps. Writes are keyed by ``record_id`` or by source file, so re-running a job on the same
input changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.functions.payload import utc_date
from runlake.functions.rules import TAG_COLUMN, all_pass
from runlake.operators.dedup import latest_by_key
from runlake.operators.layout import interleaved
from runlake.operators.merge import append_once, insert_only, upsert
from runlake.operators.metrics import kpis
from runlake.operators.parse import parse_payload
from runlake.operators.quality import (
    enforce_gate,
    quality_summary,
    split_quarantine,
    split_valid,
    tag_failed_rules,
)
from runlake.operators.runs import latest_delivery
from runlake.plans.records import AGENT_LOGS, LogSpec, parsed, tagged, with_fields
from runlake.sources.landing import DEFAULT_SOURCE_SYSTEM, pending_files, read_files, with_lineage
from runlake.sources.schemas import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    KPI_COLUMNS,
    PARTITIONED_RAW_SCHEMA,
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)
from runlake.sources.tables import (
    SchemaMismatch,
    Warehouse,
    append,
    append_counted,
    append_matching,
    read_or_empty,
    replace,
    shared_dir,
    table_exists,
)


@dataclass(frozen=True)
class CleanReport:
    """Counts of one clean-stage run and the gate's verdict."""

    total_rows: int
    valid_rows: int
    quarantined_rows: int
    quarantine_ratio: float
    limit: float
    passed: bool
    quarantine_added: int


def run_time_now() -> datetime:
    """The current time (UTC, zone-aware), one value for a whole run."""
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------------------------------------
# The clean table

BUCKET = "file_bucket"


def file_bucket(buckets: int):
    """Bucket of a row's source file; all rows of one record share it."""
    return F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")


def read_clean(spark: SparkSession, wh: Warehouse, missing_ok: bool = False) -> DataFrame:
    """The clean table's columns, whatever its layout."""
    if missing_ok and not table_exists(spark, wh.clean):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(wh.clean).select(*CLEAN_COLUMNS)


def _laid_out(wh: Warehouse, rows: DataFrame) -> tuple[DataFrame, list[str] | None]:
    if wh.clean_buckets is None:
        return rows.select(*CLEAN_COLUMNS), None
    return rows.select(*CLEAN_COLUMNS).withColumn(BUCKET, file_bucket(wh.clean_buckets)), [BUCKET]


def write_clean(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Replace the whole clean table with ``rows``."""
    laid, parts = _laid_out(wh, rows)
    replace(laid, wh.clean, partition_by=parts)


def upsert_into_clean(spark: SparkSession, wh: Warehouse, source: DataFrame) -> None:
    """Merge records into the clean table by record_id (see ``operators.merge.upsert``).

    Creates the table when absent. A record lies in one file, so with a bucketed layout only the
    buckets of files that the table has rows of already are merged and overwritten; what the batch
    brings for other buckets is appended.
    """
    src = source.select(*CLEAN_COLUMNS)
    if not table_exists(spark, wh.clean):
        laid, parts = _laid_out(wh, latest_by_key(src))
        append(laid, wh.clean, partition_by=parts)
        return
    if wh.clean_buckets is None:
        write_clean(spark, wh, upsert(read_clean(spark, wh), src))
        return
    known = src.select("source_file").intersect(read_clean(spark, wh).select("source_file"))
    merged = [r[0] for r in known.select(file_bucket(wh.clean_buckets)).distinct().collect()]
    laid, parts = _laid_out(wh, latest_by_key(src.where(~file_bucket(wh.clean_buckets).isin(merged))))
    append(laid, wh.clean, partition_by=parts)
    if merged:
        target = spark.read.schema(CLEAN_SCHEMA).parquet(wh.clean).filter(F.col(BUCKET).isin(merged)).select(*CLEAN_COLUMNS)
        laid, parts = _laid_out(wh, upsert(target, src.where(file_bucket(wh.clean_buckets).isin(merged))))
        replace(laid, wh.clean, partition_by=parts, only_partitions=True)


# ---------------------------------------------------------------------------------------------
# Ingest


def ingest_landing(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    run_time: datetime | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    uri_prefix: str | None = None,
    as_prefix: str | None = None,
) -> int:
    """Append every landing file not yet in the raw table; returns the number of rows added.

    Landed files are immutable: a file whose URI already occurs in raw is skipped whole, so a
    second run over the same folder adds nothing and opens no landed file. The row count comes from
    the stored files' footers.
    """
    at = run_time or run_time_now()
    loaded = loaded_files(spark, raw_path) if table_exists(spark, raw_path) else None
    files = pending_files(spark, landing_path, loaded, uri_prefix, as_prefix)
    if not files and loaded is not None:
        return 0
    rows = with_lineage(read_files(spark, files, uri_prefix, as_prefix), at, source_system)
    return append_counted(rows.select(*RAW_COLUMNS), raw_path)


def loaded_files(spark: SparkSession, raw_path: str) -> DataFrame:
    """The source files that the raw table holds rows of, whenever they were loaded.

    This reads one dictionary-encoded column of raw and sums it up before the shuffle.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select("source_file").distinct()


def append_deliveries(spark: SparkSession, raw_path: str, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Offer whole deliveries to the raw table in turn; those with other columns are refused.

    Returns one row per delivery: whether it was accepted, the columns at fault, the rows it added
    and the rows that the table then holds.
    """
    report = []
    for name, rows in deliveries.items():
        extra, missing, wrong, added = [], [], [], 0
        try:
            added = append_matching(rows, raw_path)
        except SchemaMismatch as refused:
            extra, missing, wrong = refused.extra, refused.missing, refused.wrong_types
        fits = not (extra or missing or wrong)
        report.append((name, fits, extra, missing, wrong, added, spark.read.parquet(raw_path).count()))
    return spark.createDataFrame(
        report,
        "delivery string, accepted boolean, extra_columns array<string>, missing_columns array<string>, "
        "wrong_types array<string>, appended_rows bigint, table_rows bigint",
    )


# ---------------------------------------------------------------------------------------------
# Clean


def without_retracted(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` without those of retracted loads (see ``plans.retraction``), told by their UTC load date.

    The list has one row for each retracted day, so it is small enough to broadcast.
    """
    if not table_exists(spark, wh.retracted):
        return rows
    days = F.broadcast(spark.read.parquet(wh.retracted))
    return rows.join(days, utc_date(rows["ingested_at"]) == days["load_date"], "left_anti")


def clean_batch(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    run_time: datetime | None = None,
    spec: LogSpec = AGENT_LOGS,
    raise_on_gate: bool = True,
) -> CleanReport:
    """Parse, key and tag a batch of raw rows; append its rejects to quarantine; gate; upsert.

    The order matters: rejects are stored before the gate is checked, so a tripped gate leaves
    the quarantine written and the clean table untouched. The tagged batch is persisted once
    and feeds the summary, the quarantine append and the upsert. Retracted loads are left out.
    """
    at = run_time or run_time_now()
    t = tagged(without_retracted(spark, wh, batch), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        s = quality_summary(t).first()
        existing_q = read_or_empty(spark, wh.quarantine, QUARANTINE_SCHEMA)
        rejects = split_quarantine(t, at).select(*QUARANTINE_COLUMNS)
        added = append_counted(append_once(existing_q, rejects), wh.quarantine)
        ratio = float(s["quarantine_ratio"])
        report = CleanReport(
            int(s["total_rows"]), int(s["valid_rows"]), int(s["quarantined_rows"]), ratio, spec.limit,
            ratio <= spec.limit, added,
        )
        if not report.passed:
            if raise_on_gate:
                enforce_gate(ratio, spec.limit)
            return report
        upsert_into_clean(spark, wh, split_valid(t))
        return report
    finally:
        t.unpersist()


def clean_stage(
    spark: SparkSession, wh: Warehouse, run_time: datetime | None = None, spec: LogSpec = AGENT_LOGS,
    raise_on_gate: bool = True,
) -> CleanReport:
    """The clean stage over the whole raw table (the cumulative gate)."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(wh.raw)
    return clean_batch(spark, wh, raw, run_time, spec, raise_on_gate)


def clean_by_field(
    spark: SparkSession, wh: Warehouse, raw: DataFrame, key: str = "run_id", run_time: datetime | None = None,
    spec: LogSpec = AGENT_LOGS,
) -> DataFrame:
    """Build a clean table with one row per value of the payload field ``key``, not per line.

    Deliveries of one run by several writers become one row, the latest loaded (``run_key`` is the
    field's value, or the record_id where the line has none). Rejects are appended to quarantine.
    The table is stored as ``runlog_clean_by_<key>`` and returned; there is no gate.
    """
    rows = tagged(raw, with_fields(key, spec=spec))
    quarantine_append(spark, wh, split_quarantine(rows, run_time or run_time_now()))
    path = wh.path(f"runlog_clean_by_{key}")
    replace(latest_delivery(split_valid(rows), key, CLEAN_COLUMNS), path)
    return spark.read.parquet(path)


def clean_first_load(spark: SparkSession, wh: Warehouse, raw: DataFrame, spec: LogSpec = AGENT_LOGS) -> bool:
    """Create the clean table from the valid, deduplicated records when it does not exist yet."""
    if table_exists(spark, wh.clean):
        return False
    upsert_into_clean(spark, wh, split_valid(tagged(without_retracted(spark, wh, raw), spec)))
    return True


# ---------------------------------------------------------------------------------------------
# KPIs


def kpi_overwrite(spark: SparkSession, wh: Warehouse, run_time: datetime | None = None) -> int:
    """Rebuild the KPI table from clean (one row per record_id) and replace it; returns the agents."""
    at = run_time or run_time_now()
    table = kpis(latest_by_key(read_clean(spark, wh)), computed_at=at).select(*KPI_COLUMNS)
    replace(table, wh.kpi)
    return spark.read.schema(table.schema).parquet(wh.kpi).count()


def read_kpis(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored KPI table in report order (a stored table has no read order of its own)."""
    return spark.read.parquet(wh.kpi).orderBy(F.col("total_runs").desc(), F.col("agent_id").asc())


def files_to_kpis(
    spark: SparkSession,
    landing_path: str,
    wh: Warehouse,
    run_time: datetime | None = None,
    spec: LogSpec = AGENT_LOGS,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    uri_prefix: str | None = None,
    as_prefix: str | None = None,
) -> CleanReport:
    """One run from landing files to KPIs with one run time; a tripped gate stops before KPIs."""
    at = run_time or run_time_now()
    ingest_landing(spark, landing_path, wh.raw, at, source_system, uri_prefix, as_prefix)
    report = clean_stage(spark, wh, at, spec, raise_on_gate=True)
    kpi_overwrite(spark, wh, at)
    return report


def refresh_kpis(
    spark: SparkSession, wh: Warehouse, batch: DataFrame, run_time: datetime | None = None, spec: LogSpec = AGENT_LOGS
) -> DataFrame:
    """Upsert a batch's valid records into clean, then recompute KPI rows only for the agents the
    batch touched; every other stored KPI row stays as it was, its ``computed_at`` included.

    Percentiles cannot be combined from finished values, so touched agents are recomputed
    from clean (a semi-join on the touched agents prunes the rest).
    """
    at = run_time or run_time_now()
    shared_dir(spark)
    valid = latest_by_key(split_valid(tagged(without_retracted(spark, wh, batch), spec)).select(*CLEAN_COLUMNS))
    touched = valid.select("agent_id").distinct().checkpoint(eager=True)
    upsert_into_clean(spark, wh, valid)
    refresh_agents(spark, wh, read_clean(spark, wh), touched, at)
    return read_kpis(spark, wh)


def refresh_agents(spark: SparkSession, wh: Warehouse, clean: DataFrame, touched: DataFrame, at: datetime) -> None:
    """Recompute the stored KPI rows of the ``touched`` agents from ``clean``; those without records go."""
    fresh = kpis(latest_by_key(clean.join(touched, "agent_id", "left_semi")), computed_at=at, order=False)
    old = spark.read.parquet(wh.kpi)
    replace(old.join(touched, "agent_id", "left_anti").unionByName(fresh.select(*old.columns)), wh.kpi)


# ---------------------------------------------------------------------------------------------
# Replay, recovery and merges


def replay_from_raw(
    spark: SparkSession, wh: Warehouse, run_time: datetime | None = None, spec: LogSpec = AGENT_LOGS
) -> None:
    """Rebuild clean and quarantine from raw alone, one row per record_id each, no gate.

    Retracted loads stay out.
    """
    at = run_time or run_time_now()
    raw = without_retracted(spark, wh, spark.read.schema(RAW_SCHEMA).parquet(wh.raw))
    t = tagged(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = latest_by_key(split_valid(t).select(*CLEAN_COLUMNS))
        quarantine = latest_by_key(split_quarantine(t, at).select(*QUARANTINE_COLUMNS))
        write_clean(spark, wh, clean)
        replace(quarantine, wh.quarantine)
    finally:
        t.unpersist()


def recheck_quarantine(quarantine: DataFrame, spec: LogSpec) -> DataFrame:
    """Re-parse and re-tag each quarantined line under ``spec``; one row per record_id with its
    latest ingested_at among the quarantine rows, and the new tag list."""
    per_key = quarantine.groupBy("record_id", "raw_payload", "source_file").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    reparsed = parse_payload(per_key, spec.schema, spec.renames, keep=("raw_payload", "source_file", "ingested_at",
                                                                       "record_id"))
    return tag_failed_rules(reparsed, spec.rules())


def quarantine_recover(
    spark: SparkSession, wh: Warehouse, vocabulary: tuple[str, ...], spec: LogSpec = AGENT_LOGS
) -> DataFrame:
    """Promote quarantined lines that pass under a widened status vocabulary.

    Promoted rows are upserted into clean and their keys removed from quarantine. The promoted
    set is checkpointed first, so it does not change while the tables it came from are rewritten.
    """
    shared_dir(spark)
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(wh.quarantine)
    promoted = (
        recheck_quarantine(quarantine, spec.widened(vocabulary))
        .filter(all_pass(TAG_COLUMN))
        .select(*CLEAN_COLUMNS)
        .checkpoint(eager=True)
    )
    upsert_into_clean(spark, wh, promoted)
    remaining = spark.read.schema(QUARANTINE_SCHEMA).parquet(wh.quarantine).join(
        promoted.select("record_id"), "record_id", "left_anti"
    )
    replace(remaining.select(*QUARANTINE_COLUMNS), wh.quarantine)
    return promoted


def upsert_clean(spark: SparkSession, wh: Warehouse, source: DataFrame) -> None:
    """Merge valid records into clean by record_id and store the result."""
    upsert_into_clean(spark, wh, source)


def insert_only_clean(spark: SparkSession, wh: Warehouse, source: DataFrame) -> int:
    """Append only records whose key clean lacks; existing rows never change. Returns rows added."""
    new = insert_only(read_clean(spark, wh, missing_ok=True), source.select(*CLEAN_COLUMNS))
    laid, parts = _laid_out(wh, new)
    return append_counted(laid, wh.clean, parts)


def quarantine_append(spark: SparkSession, wh: Warehouse, rejects: DataFrame) -> int:
    """Append rejected rows whose key quarantine does not hold yet; creates the table if absent."""
    new = append_once(read_or_empty(spark, wh.quarantine, QUARANTINE_SCHEMA), rejects.select(*QUARANTINE_COLUMNS))
    return append_counted(new, wh.quarantine)


def clean_key_repair(spark: SparkSession, wh: Warehouse) -> None:
    """Replace clean with one row per record_id, the latest ingested."""
    write_clean(spark, wh, latest_by_key(read_clean(spark, wh)))


def quarantine_compact(spark: SparkSession, wh: Warehouse, spec: LogSpec = AGENT_LOGS) -> DataFrame:
    """Replace quarantine with one row per record_id and its reasons recomputed from the line.

    The kept row is the latest quarantined (then latest ingested). Rows that now pass every rule
    stay, with an empty list. The stored table keeps its columns, so later appends fit; the returned
    rows add ``times_quarantined``, the rows that the key had.
    """
    q = spark.read.schema(QUARANTINE_SCHEMA).parquet(wh.quarantine)
    shared_dir(spark)
    times = q.groupBy("record_id").agg(F.count(F.lit(1)).alias("times_quarantined")).checkpoint(eager=True)
    latest = latest_by_key(q, ["record_id"], ["quarantined_at", "ingested_at"])
    reparsed = parsed(latest, spec, keep=("raw_payload", "source_file", "ingested_at", "record_id", "quarantined_at"))
    replace(tag_failed_rules(reparsed, spec.rules()).select(*QUARANTINE_COLUMNS), wh.quarantine)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(wh.quarantine).join(times, "record_id").select(*QUARANTINE_COLUMNS, "times_quarantined")


# ---------------------------------------------------------------------------------------------
# Layout


def partitioned_write(raw: DataFrame, path: str) -> None:
    """Append raw rows in one directory per UTC load date, so date filters skip other files."""
    dated = raw.select(*RAW_COLUMNS).withColumn("load_date", utc_date("ingested_at"))
    append(dated, path, partition_by=["load_date"])


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTITIONED_RAW_SCHEMA).parquet(path)


def compact(df: DataFrame, path: str, cluster_by: list[str], files: int) -> None:
    """Rewrite a table as at most ``files`` files, each a sorted, contiguous range of ``cluster_by``.

    ``df`` may be the table at ``path`` itself. Range partitioning samples the keys to pick
    ``files`` boundaries, and each range is sorted and written as one file.
    """
    replace(df, path, layout=lambda staged: cluster(staged, cluster_by, files))


def cluster(df: DataFrame, cluster_by: list[str], files: int) -> DataFrame:
    return df.repartitionByRange(files, *cluster_by).sortWithinPartitions(*cluster_by)


def compact_interleaved(spark: SparkSession, wh: Warehouse, files: int = 64) -> None:
    """Rewrite the clean table as at most ``files`` files, so that filters on one agent and filters on one
    load date (UTC) both skip most of them. The old files go once the new rows are stored complete."""
    columns = {"_agent": F.col("agent_id"), "_load_date": utc_date("ingested_at")}
    replace(read_clean(spark, wh), wh.clean, layout=lambda staged: interleaved(staged, columns, files))
