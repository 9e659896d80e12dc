"""Each read-only report equals its DuckDB reference SQL on the test tables.

Approximate columns are left out of the row comparison and checked against their error
bound instead: a p95 from ``percentile_approx`` must sit within ``n/10000 + 1`` ranks of
the nearest-rank position ``ceil(0.95 n)``.
"""

from __future__ import annotations

import pytest

from runlake.plans import reports, run_reports
from runlake.plans.reference import APPROXIMATE_COLUMNS, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

SQL = reference_sql()
JOBS = {"clean_by_run_id"}  # results of a job, compared where the job is tested
FOLDERS = ("sf0.001", "sf0.01", "odd")


def report_for(name: str):
    return getattr(reports, f"{name}_query", None) or getattr(reports, name, None) or getattr(run_reports, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL.keys() - JOBS))
def test_report_matches_reference(spark, data_dir, folder, name):
    path = str(data_dir / folder)
    assert_same_rows(report_for(name)(spark, path), path, SQL[name], ignore=APPROXIMATE_COLUMNS.get(name, ()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleet_p95_within_rank_bound(spark, data_dir, folder):
    path = str(data_dir / folder)
    row = reports.fleet_kpis(spark, path).first()
    prelude = SQL["fleet_kpis"].split("\n, ranked AS (")[0]
    _, [(below, at_most, n)] = duckdb_rows(
        path,
        prelude
        + f"\nSELECT count_if(duration_ms < {row.p95_duration_ms}), count_if(duration_ms <= {row.p95_duration_ms}),"
        " count(*) FROM valid_records",
    )
    target = -(-95 * n // 100)
    slack = n / 10000 + 1
    assert below + 1 <= target + slack and at_most >= target - slack
