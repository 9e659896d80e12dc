"""Stored table schemas, in column order."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_SCHEMA = StructType(
    [
        StructField("raw_payload", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("source_system", StringType()),
    ]
)

PARSED_COLUMNS = ["agent_id", "execution_status", "duration_ms", "raw_payload", "source_file", "ingested_at"]

CLEAN_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("agent_id", StringType()),
        StructField("execution_status", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("raw_payload", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("agent_id", StringType()),
        StructField("execution_status", StringType()),
        StructField("duration_ms", IntegerType()),
        StructField("raw_payload", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("record_id", StringType()),
        StructField("dq_failed_rules", ArrayType(StringType())),
        StructField("quarantined_at", TimestampType()),
    ]
)

KPI_SCHEMA = StructType(
    [
        StructField("agent_id", StringType()),
        StructField("total_runs", LongType()),
        StructField("success_runs", LongType()),
        StructField("success_rate", DoubleType()),
        StructField("avg_duration_ms", DoubleType()),
        StructField("p95_duration_ms", IntegerType()),
        StructField("max_duration_ms", IntegerType()),
        StructField("computed_at", TimestampType()),
    ]
)

PARTITIONED_RAW_SCHEMA = StructType(RAW_SCHEMA.fields + [StructField("load_date", DateType())])

CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()
QUARANTINE_COLUMNS = QUARANTINE_SCHEMA.fieldNames()
RAW_COLUMNS = RAW_SCHEMA.fieldNames()
KPI_COLUMNS = KPI_SCHEMA.fieldNames()
