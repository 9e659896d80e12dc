"""Jobs that key the clean table by run, and appends that keep to the raw table's columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlake.operators.runs import restatements
from runlake.plans import jobs
from runlake.plans.reference import reference_sql
from runlake.plans.run_reports import all_deliveries, hourly_peak_concurrency
from runlake.sources.tables import SchemaMismatch, Warehouse, append_matching
from tests.compare import assert_same_rows
from tests.rows import GOOD_LINES, raw_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_table_by_run_id(spark, data_dir, scratch, folder):
    wh, path = Warehouse(scratch), str(data_dir / folder)
    assert_same_rows(jobs.clean_by_field(spark, wh, all_deliveries(spark, path)), path, reference_sql()["clean_by_run_id"])
    assert spark.read.parquet(wh.quarantine).where(F.size("dq_failed_rules") == 0).count() == 0


def test_append_takes_columns_in_any_order_and_refuses_others(spark, scratch):
    rows = raw_rows(spark, GOOD_LINES)
    path = f"{scratch}/raw"
    rows.write.parquet(path)
    assert append_matching(rows.select(*reversed(rows.columns)), path) == len(GOOD_LINES)
    wrong = rows.withColumn("hop", F.lit("x")).withColumn("ingested_at", F.lit("today")).drop("source_system")
    with pytest.raises(SchemaMismatch, match="hop") as refused:
        append_matching(wrong, path)
    assert (refused.value.extra, refused.value.missing, refused.value.wrong_types) == (
        ["hop"], ["source_system"], ["ingested_at"]
    )
    assert spark.read.parquet(path).where(F.col("source_system") == "agent_runtime").count() == 2 * len(GOOD_LINES)


def test_concurrency_across_hours_and_at_shared_instants(spark, scratch):
    # Made up: one run over three hours, two that meet at 10:30, and one that takes no time.
    runs = [("09:50:00", 7_800_000), ("10:15:00", 900_000), ("10:30:00", 60_000), ("10:20:00", 0)]
    lines = [f'{{"agent":"a","status":"success","duration_ms":{ms},"started_at":"2026-09-01T{at}Z"}}' for at, ms in runs]
    raw_rows(spark, lines).write.parquet(f"{scratch}/runlog_raw.parquet")
    found = hourly_peak_concurrency(spark, scratch).orderBy("hour_start").collect()
    assert [(r.peak_runs, r.peak_at.minute, round(r.avg_runs, 6)) for r in found] == [
        (1, 50, 0.166667), (2, 15, 1.266667), (1, 0, 1.0)
    ]


def test_late_records_restate_a_published_day(spark):
    """Made-up runs: one in time, one with the publishing load itself, two late; a second day is still open."""
    rows = [(1, "success", "01", "01T12"), (2, "failed", "01", "02T00"), (3, "success", "01", "02T01"), (4, "success", "01", "04T00"),
            (5, "success", "04", "04T00")]
    made = [(i, "a", status, f"2026-09-{day}", f"2026-09-{at}:00:00Z") for i, status, day, at in rows]
    arrivals = spark.createDataFrame(made, "record_id int, agent_id string, execution_status string, run_date string, arrived string")
    arrivals = arrivals.withColumns({"run_date": F.to_date("run_date"), "arrived": F.to_timestamp("arrived")})
    found = restatements(arrivals, arrivals.select(F.col("arrived").alias("at")).distinct()).orderBy("run_date").collect()
    assert [tuple(r)[3:7] for r in found] == [(2, 1, 4, 3), (None, None, 1, 1)]
