"""Brute-force KPI computation in plain Python, for checking the Spark queries."""

from __future__ import annotations

from collections import defaultdict


def half_up(n: int, d: int) -> float:
    return ((200 * n + d) // (2 * d)) / 100


def kpis_by_agent(records) -> dict:
    """records: iterable of (agent_id, execution_status, duration_ms), one per record."""
    groups = defaultdict(list)
    for agent, status, duration in records:
        groups[agent].append((status, duration))
    out = {}
    for agent, rows in groups.items():
        n = len(rows)
        ds = sorted(d for _, d in rows)
        ok = sum(s == "success" for s, _ in rows)
        out[agent] = {
            "total_runs": n,
            "success_runs": ok,
            "success_rate": half_up(ok, n),
            "avg_duration_ms": half_up(sum(ds), n),
            "max_duration_ms": ds[-1],
            "durations": ds,
        }
    return out


def p95_ok(value: int, durations: list[int]) -> bool:
    n = len(durations)
    target = -(-95 * n // 100)
    lo = sum(1 for x in durations if x < value) + 1
    hi = sum(1 for x in durations if x <= value)
    slack = n / 10000 + 1
    return lo <= target + slack and hi >= target - slack


def assert_kpis(rows, expected: dict) -> None:
    got = {r.agent_id: r for r in rows}
    assert set(got) == set(expected)
    for agent, e in expected.items():
        r = got[agent]
        for col in ("total_runs", "success_runs", "success_rate", "avg_duration_ms", "max_duration_ms"):
            assert getattr(r, col) == e[col], (agent, col, getattr(r, col), e[col])
        assert p95_ok(r.p95_duration_ms, e["durations"]), agent
