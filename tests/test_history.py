"""Running KPIs, outages and failure rates on small made-up runs with known answers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from runlake.operators.history import kpi_history, outages
from runlake.operators.hotspots import failure_rates


def at(hour: float) -> str:
    return f"2026-09-{1 + int(hour // 24):02d}T{int(hour % 24):02d}:{int(hour * 60 % 60):02d}:00Z"


def frame(spark, rows, columns, times):
    made = spark.createDataFrame(rows, columns)
    return made.withColumns({t: F.to_timestamp(t) for t in times})


def test_history_equals_counting_afresh_after_each_load(spark):
    """Made-up durations over all orders of magnitude, in loads that some agents skip."""
    pick = random.Random(5)
    rows = [
        (pick.choice("aab"), pick.choice(["success", "failed"]), int(2 ** pick.uniform(0, 31)) - 1, at(24 * pick.choice([0, 1, 4, 5])))
        for _ in range(3000)
    ] + [("late", "success", 0, at(96))]
    arrivals = frame(spark, rows, "agent_id string, execution_status string, duration_ms int, arrived string", ["arrived"])
    days = [0, 1, 2, 4, 5, 6]
    found = kpi_history(arrivals, frame(spark, [(at(24 * d),) for d in days], "at string", ["at"])).collect()
    expected = set()
    for day in days:
        for agent in ("a", "b", "late"):
            held = sorted(r[2] for r in rows if r[0] == agent and r[3] <= at(24 * day))
            if held:
                good = sum(r[0] == agent and r[3] <= at(24 * day) and r[1] == "success" for r in rows)
                expected.add((day, agent, len(held), good, held[math.ceil(len(held) * 95 / 100) - 1], held[-1]))
    assert len(found) == len(expected)
    assert {(r.as_of.day - 1, r.agent_id, r.total_runs, r.success_runs, r.p95_duration_ms, r.max_duration_ms) for r in found} == expected


def test_outages_end_with_a_success_only(spark):
    """Made up: an outage over a long pause, two failures that are none, one still open, and equal starts."""
    runs = [
        ("a", "success", 0, None), ("a", "failed", 1, "disk\nline 2"), ("a", "timeout", 1, None), ("a", "failed", 90, "disk"), ("a", "success", 91, None),
        ("a", "failed", 92, "x"), ("a", "failed", 93, "x"), ("a", "success", 94, None),
        ("b", "failed", 5, "z"), ("b", "failed", 5.5, "y"), ("b", "timeout", 6, None), ("c", "timeout", 7, None), ("c", "timeout", 8, None), ("c", "timeout", 9, None),
    ]
    rows = [(f"r{i:02d}", agent, status, at(hour), error) for i, (agent, status, hour, error) in enumerate(runs)]
    records = frame(spark, rows, "record_id string, agent_id string, execution_status string, started_at string, error string", ["started_at"])
    found = outages(records).orderBy("agent_id").collect()
    assert [(r.agent_id, r.first_record_id, r.failed_runs, r.recovered_at and r.recovered_at.day, r.main_error) for r in found] == [
        ("a", "r01", 3, 4, "disk"), ("b", "r08", 3, None, "y"), ("c", "r11", 3, None, None)
    ]


def test_failure_rates_count_null_as_a_value(spark):
    """Made up: failures lie where an unknown model meets system t."""
    rows = [("m", "s", "success")] * 3 + [(None, "s", "success")] * 2 + [(None, "t", "failed"), ("m", "t", "success"), (None, "t", "timeout")]
    found = failure_rates(spark.createDataFrame(rows, "model string, system string, execution_status string"), ["model", "system"]).collect()
    by = {(r.value_1, r.attribute_2 and r.value_2, r.attribute_1): r for r in found}
    assert len(found) == len(by) == 8
    worst = by[None, "t", "model"]
    assert (worst.runs, worst.failures, worst.failure_rate, worst.lift, worst.pair_lift) == (2, 2, 1.0, 4.0, 1.5)
    assert by["m", "s", "model"].lift == 0 and by["m", None, "model"].pair_lift is None
    assert sum(r.runs for r in found if r.attribute_2) == len(rows)
