"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import pytest

from runlake.plans import reports
from runlake.plans.reference import reference_sql
from tests.compare import duckdb_rows

PRELUDE = (reference_sql()["parse_conform"]).split("\nSELECT agent_id, execution_status")[0]
FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_within_rank_bound(spark, data_dir, folder):
    path = str(data_dir / folder)
    got = {r.agent_id: r for r in reports.agent_latency_quantiles_approx(spark, path).collect()}
    _, rows = duckdb_rows(path, PRELUDE + "\nSELECT agent_id, list(duration_ms ORDER BY duration_ms) FROM valid_records GROUP BY 1")
    assert set(got) == {a for a, _ in rows}
    for agent, values in rows:
        r, n = got[agent], len(values)
        assert r.n == n and r.p50_ms <= r.p90_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = -(-int(q * 100) * n // 100)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = n / 1000 + 1
            assert lo <= target + slack and hi >= target - slack, (agent, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_agents_per_day_within_ten_percent(spark, data_dir, folder):
    path = str(data_dir / folder)
    got = {r.load_date: r for r in reports.distinct_agents_per_day_approx(spark, path).collect()}
    _, rows = duckdb_rows(
        path,
        PRELUDE
        + """
, latest AS (SELECT record_id, agent_id, max(ingested_at) AS last_at FROM tagged WHERE len(dq_failed_rules) = 0 GROUP BY ALL)
SELECT CAST(timezone('UTC', last_at) AS DATE), count(DISTINCT agent_id), count(*) FROM latest GROUP BY 1""",
    )
    assert set(got) == {d for d, _, _ in rows}
    for day, agents, records in rows:
        assert got[day].records == records
        assert abs(got[day].agents_approx - agents) <= 0.1 * agents + 1


def test_sampled_reject_share_is_a_share(spark, data_dir):
    rows = reports.quarantine_ratio_approx_by_system(spark, str(data_dir / "sf0.01")).collect()
    assert rows and all(0.0 <= r.quarantine_ratio_est <= 1.0 and r.sampled_rows > 0 for r in rows)
