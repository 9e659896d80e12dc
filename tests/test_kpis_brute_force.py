"""KPI reports with a run-time stamp, checked against a brute-force computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlake.plans import reports
from runlake.plans.reference import reference_sql
from tests.brute import assert_kpis, kpis_by_agent
from tests.compare import duckdb_rows

PRELUDE = reference_sql()["parse_conform"].split("\nSELECT agent_id, execution_status")[0]


@pytest.mark.parametrize("folder", ("sf0.001", "sf0.01", "odd"))
def test_agent_kpis_from_raw(spark, data_dir, folder):
    path = str(data_dir / folder)
    _, records = duckdb_rows(path, PRELUDE + "\nSELECT agent_id, execution_status, duration_ms FROM valid_records")
    df = reports.agent_kpis_from_raw(spark, path)
    rows = df.collect()
    assert_kpis(rows, kpis_by_agent(records))
    order = [(-r.total_runs, r.agent_id) for r in rows]
    assert order == sorted(order)
    assert df.select(F.count_distinct("computed_at")).first()[0] == 1
