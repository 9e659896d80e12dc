"""The daily run over tables that the session's catalog knows by name.

``first_run`` sets up an environment: it creates the schemas, loads the landing files, cleans them
behind the quality gate and builds the KPI table. A later run finds its tables by name and goes on.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.operators.dedup import latest_by_key
from runlake.operators.merge import append_once, upsert
from runlake.operators.metrics import kpis
from runlake.operators.quality import quality_summary, split_quarantine, split_valid
from runlake.plans.jobs import run_time_now
from runlake.plans.records import AGENT_LOGS, LogSpec, tagged
from runlake.sources.landing import DEFAULT_SOURCE_SYSTEM, pending_files, read_files, with_lineage
from runlake.sources.schemas import CLEAN_COLUMNS, KPI_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from runlake.sources.tables import remove_own, scratch_path


@dataclass(frozen=True)
class TableNames:
    """Catalog, schemas (for raw, cleaned and reported data) and table names; no catalog means the current one."""

    schemas: tuple[str, str, str] = ("bronze", "silver", "gold")
    raw_table: str = "agent_logs_raw"
    clean_table: str = "agent_logs_clean"
    quarantine_table: str = "agent_logs_quarantine"
    kpi_table: str = "agent_performance"
    catalog: str | None = None

    def schema(self, k: int) -> str:
        return ".".join(f"`{part}`" for part in (self.catalog, self.schemas[k]) if part)

    @property
    def raw(self) -> str:
        return f"{self.schema(0)}.`{self.raw_table}`"

    @property
    def clean(self) -> str:
        return f"{self.schema(1)}.`{self.clean_table}`"

    @property
    def quarantine(self) -> str:
        return f"{self.schema(1)}.`{self.quarantine_table}`"

    @property
    def kpi(self) -> str:
        return f"{self.schema(2)}.`{self.kpi_table}`"


def create_schemas(spark: SparkSession, tables: TableNames, location: str | None = None) -> None:
    """Create the schemas that are missing, each in a folder of its own below ``location`` if given."""
    for k, name in enumerate(tables.schemas):
        place = f" LOCATION '{location.rstrip('/')}/{name}'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {tables.schema(k)}{place}")


def ingest(
    spark: SparkSession, landing_path: str, tables: TableNames, run_time: datetime | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM, uri_prefix: str | None = None, as_prefix: str | None = None,
) -> None:
    """Append the lines of the landed files that the raw table lacks, creating it if absent."""
    loaded = spark.table(tables.raw).select("source_file").distinct() if spark.catalog.tableExists(tables.raw) else None
    files = pending_files(spark, landing_path, loaded, uri_prefix, as_prefix)
    if files or loaded is None:
        rows = with_lineage(read_files(spark, files, uri_prefix, as_prefix), run_time or run_time_now(), source_system)
        rows.select(*RAW_COLUMNS).write.mode("append").saveAsTable(tables.raw)


def clean(spark: SparkSession, tables: TableNames, run_time: datetime | None = None, spec: LogSpec = AGENT_LOGS) -> bool:
    """Store the rejects of the raw table, then merge its valid records into the clean table.

    Returns whether the gate let the records pass; if not, the clean table stays as it was, or absent.
    """
    rows = tagged(spark.table(tables.raw), spec)
    ratio = quality_summary(rows).first()["quarantine_ratio"]
    rejects = split_quarantine(rows, run_time or run_time_now()).select(*QUARANTINE_COLUMNS)
    known = spark.table(tables.quarantine) if spark.catalog.tableExists(tables.quarantine) else rejects.limit(0)
    append_once(known, rejects).write.mode("append").saveAsTable(tables.quarantine)
    if ratio > spec.limit:
        return False
    valid = split_valid(rows).select(*CLEAN_COLUMNS)
    if spark.catalog.tableExists(tables.clean):
        replace(upsert(spark.table(tables.clean), valid), tables.clean)
    else:
        latest_by_key(valid).write.saveAsTable(tables.clean)
    return True


def replace(rows: DataFrame, name: str) -> None:
    """Replace the table ``name`` with ``rows``, which may read it: complete rows are staged first."""
    spark = rows.sparkSession
    staging = scratch_path(spark, "stage")
    rows.write.parquet(staging)
    spark.read.schema(rows.schema).parquet(staging).write.mode("overwrite").saveAsTable(name)
    remove_own(spark, staging)


def rebuild_kpis(spark: SparkSession, tables: TableNames, run_time: datetime | None = None) -> None:
    """Replace the KPI table with the KPIs of the clean table."""
    table = kpis(latest_by_key(spark.table(tables.clean)), computed_at=run_time or run_time_now())
    table.select(*KPI_COLUMNS).write.mode("overwrite").saveAsTable(tables.kpi)


def first_run(
    spark: SparkSession, landing_path: str, tables: TableNames = TableNames(), run_time: datetime | None = None,
    spec: LogSpec = AGENT_LOGS, location: str | None = None, **files: str | None,
) -> bool:
    """Schemas, raw, clean and KPI tables in one run; False if the gate stopped it before the clean table.

    Running it again with the same files changes no table's rows. ``files`` are options of ``ingest``.
    """
    at = run_time or run_time_now()
    create_schemas(spark, tables, location)
    ingest(spark, landing_path, tables, at, **files)
    passed = clean(spark, tables, at, spec)
    if passed:
        rebuild_kpis(spark, tables, at)
    return passed


def inventory(spark: SparkSession, tables: TableNames) -> DataFrame:
    """Name (schema and table), columns in stored order and rows of each table that exists."""
    places = {tables.raw: 0, tables.clean: 1, tables.quarantine: 1, tables.kpi: 2}
    found = spark.createDataFrame([], "table_name string, column_names array<string>, row_count bigint")
    for name, k in places.items():
        if spark.catalog.tableExists(name):
            table = spark.table(name)
            label = f"{tables.schemas[k]}.{name.rsplit('`', 2)[1]}"
            columns = F.array(*map(F.lit, table.columns))
            found = found.unionByName(table.agg(F.count("*").alias("row_count")).select(F.lit(label).alias("table_name"), columns.alias("column_names"), "row_count"))
    return found
