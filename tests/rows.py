"""Small raw tables built by the tests. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt

from runlake.sources.schemas import RAW_SCHEMA

T0 = dt.datetime(2026, 9, 2, 6, 5, tzinfo=dt.timezone.utc)
FILE = "file:/mnt/landing/agent_runs/2026-09-01/agent_runtime-p000-000.jsonl"

# Made up: good runs at the edges of the rules (no duration, the longest one, a name in spaces or
# with an umlaut, equal durations, keys in another order) ...
GOOD_LINES = [
    '{"agent": "nächtlich-sync", "status": "success", "duration_ms": 0}',
    '{"duration_ms": 45, "agent": " padded ", "status": "timeout"}',
    '{"agent": "nächtlich-sync", "status": "failed", "duration_ms": 45, "run_id": "r-3"}',
    '{"agent":"ledger","status":"success","duration_ms":2147483647}',
    '{"agent": "ledger", "status": "timeout", "duration_ms": 45}',
    '{"agent": 7, "status": "success", "duration_ms": 8}',
]
# ... and two that go to quarantine: log text that is no JSON, and a run without a status.
SAMPLE_LINES = [*GOOD_LINES, "Traceback (most recent call last):", '{"agent": "ledger", "duration_ms": -1}']


def raw_rows(spark, lines, source_file=FILE, at=T0, system="agent_runtime"):
    return spark.createDataFrame([(line, source_file, at, system) for line in lines], RAW_SCHEMA)
