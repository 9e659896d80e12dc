"""Retracted loads, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlake.plans import jobs
from runlake.plans.retraction import retract_loads
from runlake.sources.schemas import CLEAN_COLUMNS, RAW_SCHEMA
from runlake.sources.tables import Warehouse, stored
from tests.rows import FILE, T0, raw_rows

BAD = T0 + dt.timedelta(days=1)
LATER = T0 + dt.timedelta(days=2)


def line(agent, ms, status="success"):
    """A made-up run."""
    return f'{{"agent": "{agent}", "status": "{status}", "duration_ms": {ms}}}'


TWICE, ONLY_BAD, GONE, LATEST = line("a", 1), line("a", 2), line("b", 3), line("c", 4)
REJECT_TWICE, REJECT_BAD = "no json at all", "neither is this"


@pytest.fixture()
def loaded(spark, tmp_path):
    """A warehouse after three loads, the second of them bad; every table built from them."""
    wh = Warehouse(str(tmp_path / "wh"))
    loads = [
        raw_rows(spark, [TWICE, REJECT_TWICE, line("d", 9)], at=T0),
        raw_rows(spark, [TWICE, ONLY_BAD, GONE, LATEST, REJECT_TWICE, REJECT_BAD], at=BAD),
        raw_rows(spark, [LATEST], at=LATER),
    ]
    for rows in loads:
        rows.write.mode("append").parquet(wh.raw)
    spec = jobs.LogSpec(limit=1.0)
    jobs.clean_stage(spark, wh, T0, spec)
    jobs.kpi_overwrite(spark, wh, T0)
    return wh


def clean_rows(spark, wh):
    return sorted((r.raw_payload, r.ingested_at.timestamp()) for r in jobs.read_clean(spark, wh).collect())


def test_records_go_back_to_their_remaining_load_or_disappear(spark, loaded):
    raw_before = spark.read.parquet(loaded.raw).count()
    retract_loads(spark, loaded, [BAD.date()], run_time=LATER)
    want = sorted([(TWICE, T0.timestamp()), (line("d", 9), T0.timestamp()), (LATEST, LATER.timestamp())])
    assert clean_rows(spark, loaded) == want
    assert spark.read.parquet(loaded.raw).count() == raw_before
    rejects = spark.read.parquet(loaded.quarantine).collect()
    assert [(r.raw_payload, r.ingested_at.timestamp()) for r in rejects] == [(REJECT_TWICE, T0.timestamp())]


def test_kpis_change_for_the_agents_concerned_alone(spark, loaded):
    retract_loads(spark, loaded, [BAD.date()], run_time=LATER)
    rows = {r.agent_id: (r.total_runs, r.computed_at.timestamp()) for r in spark.read.parquet(loaded.kpi).collect()}
    assert rows == {"a": (1, LATER.timestamp()), "c": (1, T0.timestamp()), "d": (1, T0.timestamp())}


def test_later_runs_and_a_second_retraction_change_nothing(spark, loaded):
    retract_loads(spark, loaded, [BAD.date()])
    want = clean_rows(spark, loaded)
    retract_loads(spark, loaded, [BAD.date()])
    assert clean_rows(spark, loaded) == want
    assert spark.read.parquet(loaded.retracted).count() == 1
    jobs.clean_stage(spark, loaded, LATER, jobs.LogSpec(limit=1.0))
    assert clean_rows(spark, loaded) == want
    jobs.replay_from_raw(spark, loaded, LATER)
    assert clean_rows(spark, loaded) == want


def test_a_day_without_loads_changes_nothing(spark, loaded):
    want = clean_rows(spark, loaded)
    retract_loads(spark, loaded, [dt.date(2020, 1, 1)])
    assert clean_rows(spark, loaded) == want


def test_rows_that_raw_lacks_come_back_from_the_earlier_table(spark, loaded):
    earlier = jobs.read_clean(spark, loaded).where("agent_id = 'b'")
    older = earlier.selectExpr(*[c for c in CLEAN_COLUMNS if c != "ingested_at"], f"timestamp_seconds({T0.timestamp()}) AS ingested_at")
    retract_loads(spark, loaded, [BAD.date()], older.unionByName(earlier))
    assert (GONE, T0.timestamp()) in clean_rows(spark, loaded)


def test_a_run_cut_short_before_clean_is_replaced_can_be_repeated(spark, loaded, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as cut:
        cut.setattr("runlake.plans.retraction.write_clean", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            retract_loads(spark, loaded, [BAD.date()])
    retract_loads(spark, loaded, [BAD.date()])
    assert {p for p, _ in clean_rows(spark, loaded)} == {TWICE, line("d", 9), LATEST}
    assert {r.agent_id for r in spark.read.parquet(loaded.kpi).collect()} == {"a", "c", "d"}


def test_rows_without_a_load_time_stay(spark, loaded):
    spark.createDataFrame([(line("n", 5), FILE, None, "agent_runtime")], RAW_SCHEMA).write.mode("append").parquet(loaded.raw)
    jobs.clean_stage(spark, loaded, LATER, jobs.LogSpec(limit=1.0))
    retract_loads(spark, loaded, [BAD.date()])
    assert jobs.read_clean(spark, loaded).where("agent_id = 'n'").count() == 1


def test_a_small_set_from_a_large_table_is_broadcast_to_it(spark):
    large = spark.range(3_000_000)
    small = stored(large.select((F.col("id") % 3).alias("id")).distinct())
    joined = large.join(small, "id", "left_semi")
    assert joined.count() == 3
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
