"""Streaming clean stage and running metrics over the raw table.

* ``clean_stream``: the clean stage on every micro-batch, each gated on its own ratio
* ``kpi_stream``: per-agent KPIs kept current, each record counted once
* ``rule_failure_stream``: running failures per rule
* ``dedup_stream``: every record emitted once, later copies dropped

Stateful operators keep their state in the query's checkpoint, so a restart resumes with
the same counts. A micro-batch opens and commits every part of the state, so there is one part a core
and not one for each of the session's shuffle partitions; the parts lie on disk, as seen keys only grow in number. Outputs that are whole tables (complete mode) are rewritten per batch,
which makes a replayed batch harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlake.functions.rules import TAG_COLUMN, all_pass
from runlake.operators.metrics import kpi_aggregates, kpi_columns
from runlake.operators.parse import with_record_key
from runlake.plans.jobs import CleanReport, clean_batch
from runlake.plans.records import AGENT_LOGS, CLEAN_VALUES, LogSpec, tagged
from runlake.sources.schemas import RAW_SCHEMA
from runlake.sources.tables import Warehouse


def raw_stream(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The raw table's files as a stream, oldest file first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(raw_path)


def clean_stream(
    raw: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    spec: LogSpec = AGENT_LOGS,
    reports: list[CleanReport] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the clean stage on each micro-batch of raw rows.

    A batch above the limit adds its rejects to quarantine and nothing to clean; the stream
    goes on with the next batch. Both writes are keyed by record_id, so a batch replayed after
    a restart changes neither table.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        at = datetime.now(timezone.utc)
        report = clean_batch(batch.sparkSession, wh, batch, at, spec, raise_on_gate=False)
        if reports is not None:
            reports.append(report)

    return _start(raw.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def kpi_stream(
    raw: DataFrame, out_path: str, checkpoint: str, spec: LogSpec = AGENT_LOGS, available_now: bool = True
) -> StreamingQuery:
    """Per-agent KPIs over valid records, each record_id counted once over the whole stream.

    Deduplication keeps every seen key in state (no watermark: a re-delivery may come any
    time later); the aggregation state holds one partial row per agent.
    """
    records = (
        tagged(raw, spec, keep=("raw_payload", "source_file"))
        .filter(all_pass(TAG_COLUMN))
        .select(F.unhex("record_id").alias("_key"), *CLEAN_VALUES)  # half as long in the state
        .dropDuplicates(["_key"])
    )
    table = records.groupBy("agent_id").agg(*kpi_aggregates()).select("agent_id", *kpi_columns())
    writer = table.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path))
    with _state_settings(raw.sparkSession):
        return _start(writer, checkpoint, available_now)


def rule_failure_stream(
    raw: DataFrame, out_path: str, checkpoint: str, spec: LogSpec = AGENT_LOGS, available_now: bool = True
) -> StreamingQuery:
    """Running failures per rule over every raw row, repeats included."""
    t = tagged(raw, spec, keep=("raw_payload", "source_file"))
    counts = t.select(F.explode(TAG_COLUMN).alias("rule_name")).groupBy("rule_name").agg(
        F.count(F.lit(1)).alias("failures")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path))
    with _state_settings(raw.sparkSession):
        return _start(writer, checkpoint, available_now)


def dedup_stream(raw: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each record once, from its first delivery; the file sink commits exactly once."""
    lines = ["raw_payload", "source_file", "ingested_at", "source_system"]
    keyed = with_record_key(raw).select(F.unhex("record_id").alias("_key"), *lines)  # half as long in the state
    first = keyed.dropDuplicates(["_key"]).select(F.lower(F.hex("_key")).alias("record_id"), *lines)
    writer = first.writeStream.outputMode("append").format("parquet").option("path", out_path)
    with _state_settings(raw.sparkSession):
        return _start(writer, checkpoint, available_now)


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_STATE = "spark.sql.streaming.stateStore"


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for the state of a query that is started meanwhile; afterwards the session has its own again.

    A store that the session names itself is kept. A query restarted from its checkpoint goes on with
    the settings it began with.
    """
    width, store = "spark.sql.shuffle.partitions", f"{_STATE}.providerClass"
    own = {width: str(min(int(spark.conf.get(width)), spark.sparkContext.defaultParallelism))}
    if spark.conf.get(store, None) is None:
        own |= {
            store: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
        }
    before = {name: spark.conf.get(name, None) for name in own}
    try:
        for name, value in own.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
