"""Properties over generated lines (all made up for the tests) and plan-shape checks."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runlake.functions.rules import RULE_NAMES
from runlake.operators.metrics import kpis
from runlake.operators.quality import quality_summary
from runlake.plans import reports
from runlake.plans.records import tagged, valid_records
from tests.rows import raw_rows

agents = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "  ", "\t", "b"]), st.integers(0, 9))
statuses = st.one_of(st.none(), st.sampled_from(["success", "failed", "timeout", "SUCCESS", "unknown", ""]))
durations = st.one_of(st.none(), st.integers(-5, 10**10), st.floats(0, 100, allow_nan=False), st.just("12"))


@st.composite
def lines(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "text", "truncated", "array", "blank"]))
    if kind == "text":
        return draw(st.text(alphabet="abc xyz:-", max_size=12))
    if kind == "blank":
        return draw(st.sampled_from(["", "   "]))
    payload = {}
    for key, strat in (("agent", agents), ("status", statuses), ("duration_ms", durations)):
        if draw(st.booleans()) or key == "agent":
            payload[key] = draw(strat)
    text = json.dumps(payload)
    if kind == "truncated":
        return text[: max(1, len(text) // 2)]
    if kind == "array":
        return "[" + text + "]"
    return text


FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(lines(), min_size=0, max_size=40))
def test_every_row_is_valid_or_quarantined(spark, batch):
    t = tagged(raw_rows(spark, batch))
    rows = t.collect()
    assert len(rows) == len(batch)
    for r in rows:
        assert r.dq_failed_rules is not None
        assert r.dq_failed_rules == [n for n in RULE_NAMES if n in r.dq_failed_rules]
        passes = (
            r.agent_id is not None and r.agent_id.strip(" ") != ""
            and r.execution_status in ("success", "failed", "timeout")
            and r.duration_ms is not None and r.duration_ms >= 0
        )
        assert passes == (r.dq_failed_rules == [])
        if "valid_json" in r.dq_failed_rules:
            assert "agent_id_present" in r.dq_failed_rules
    s = quality_summary(t).first()
    assert s.valid_rows + s.quarantined_rows == s.total_rows == len(batch)


@FAST
@given(st.lists(lines(), min_size=1, max_size=40))
def test_kpis_match_a_brute_force_count(spark, batch):
    got = {r.agent_id: r for r in kpis(valid_records(raw_rows(spark, batch)), computed_at=False).collect()}
    seen = {}
    for r in tagged(raw_rows(spark, batch)).collect():
        if not r.dq_failed_rules:
            seen[r.record_id] = r
    by_agent = {}
    for r in seen.values():
        by_agent.setdefault(r.agent_id, []).append(r)
    assert set(got) == set(by_agent)
    for agent, recs in by_agent.items():
        ds = sorted(r.duration_ms for r in recs)
        assert got[agent].total_runs == len(recs)
        assert got[agent].success_runs == sum(r.execution_status == "success" for r in recs)
        assert got[agent].max_duration_ms == ds[-1]
        assert got[agent].p95_duration_ms == ds[-(-95 * len(ds) // 100) - 1]


def test_flagship_plan_parses_once_and_shuffles_twice(spark, data_dir):
    df = reports.agent_kpis_from_raw(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange rangepartitioning") == 1
    assert "ReadSchema: struct<raw_payload:string,source_file:string>" in plan


keys = st.sampled_from([f"k{i}" for i in range(6)])
stamps = st.integers(0, 5)
