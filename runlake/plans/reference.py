"""Reference SQL for DuckDB, one ``sql/<query>.sql`` file per query it can state exactly.

Every file is a body that follows the shared views of ``sql/_prelude.sql`` (the raw lines
parsed, keyed, tagged, and the valid records), so each returned statement is complete. The
statements read the run-log tables as views named ``runlog_raw``, ``runlog_clean``,
``runlog_quarantine``, ``runlog_landing`` and ``runlog_relay``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Columns that Spark computes approximately; the SQL states the exact value, so comparisons
# check these against their error bound instead of for equality.
APPROXIMATE_COLUMNS = {"fleet_kpis": ("p95_duration_ms",)}

# Queries over the writers' own lines and the relay's together.
WITH_RELAY = ("clean_by_run_id", "run_id_redeliveries")
_BOTH = "FROM (FROM runlog_raw UNION ALL BY NAME FROM runlog_relay)"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL."""
    prelude = (SQL_DIR / "_prelude.sql").read_text()
    both = prelude.replace("FROM runlog_raw", _BOTH)
    return {
        p.stem: (both if p.stem in WITH_RELAY else prelude) + "\n" + p.read_text()
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.stem.startswith("_")
    }
