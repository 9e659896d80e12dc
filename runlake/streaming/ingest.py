"""Incremental ingest of the landing folder with Structured Streaming.

The file source's checkpoint records which files were offered to the query. A micro-batch can be
replayed after a crash (foreachBatch is at-least-once), and the crash may have left any part of it in
the raw table. So each batch appends only the lines that raw lacks of its files: all lines of a new
file, none of a complete one, and the rest of one that was cut off.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlake.sources.landing import DEFAULT_SOURCE_SYSTEM, shape_lines, with_lineage
from runlake.sources.schemas import RAW_COLUMNS, RAW_SCHEMA
from runlake.sources.tables import append, table_exists


def landing_stream(
    spark: SparkSession, landing_path: str, uri_prefix: str | None = None, as_prefix: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New lines of the landing folder as a stream of ``value`` and ``source_file``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return shape_lines(reader.load(landing_path), uri_prefix, as_prefix)


def missing_lines(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """The lines (value, source_file) that ``raw`` does not hold yet, repeated lines counted one by one."""
    files = lines.select("source_file").distinct()
    held = raw.join(files, "source_file", "left_semi").select(F.col("raw_payload").alias("value"), "source_file")
    return lines.select("value", "source_file").exceptAll(held)


def append_missing_lines(raw_path: str, source_system: str = DEFAULT_SOURCE_SYSTEM):
    """A foreachBatch function that appends a batch's lines that are not yet in raw."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table_exists(spark, raw_path):
            batch = missing_lines(batch, spark.read.schema(RAW_SCHEMA).parquet(raw_path))
        append(with_lineage(batch, datetime.now(timezone.utc), source_system).select(*RAW_COLUMNS), raw_path)

    return write


def ingest_stream(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    checkpoint: str,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    uri_prefix: str | None = None,
    as_prefix: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading landing files into the raw table; with ``available_now`` the query processes
    what is there and stops. Restarting from ``checkpoint`` loads every line
    of a file exactly once, also after a crash in the middle of a batch."""
    lines = landing_stream(spark, landing_path, uri_prefix, as_prefix)
    writer = lines.writeStream.foreachBatch(append_missing_lines(raw_path, source_system)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
