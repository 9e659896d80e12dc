"""The stream from landing files to KPIs: gates, touched agents, and stops after each step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlake.operators.dedup import latest_by_key
from runlake.operators.metrics import kpis
from runlake.sources.schemas import CLEAN_SCHEMA, QUARANTINE_SCHEMA
from runlake.sources.tables import Warehouse
from runlake.streaming import refresh

# Made-up days: two agents, then a day that is mostly broken, then one of the agents again.
DAYS = [
    ['{"agent":"a","status":"success","duration_ms":5}', '{"agent":"b","status":"failed","duration_ms":7}', '{"agent":"a","status":"success","duration_ms":5}'],
    ['{"agent":"a","status":"success","duration_ms":1}', "cut off {", "cut off {"],
    ['{"agent":"b","status":"success","duration_ms":9}', '{"agent":"b","status":"timeout","duration_ms":2}'],
]


def land(folder, day: int) -> None:
    folder.mkdir(exist_ok=True)
    (folder / f"day-{day}.jsonl").write_text("".join(line + "\n" for line in DAYS[day]))


def counts(spark, wh) -> list[tuple]:
    return sorted((r.agent_id, r.total_runs, r.success_runs, r.max_duration_ms) for r in refresh.current_kpis(spark, wh).collect())


def begun(spark, root: str) -> Warehouse:
    wh = Warehouse(root)
    refresh.begin_with(wh, spark.createDataFrame([], CLEAN_SCHEMA), spark.createDataFrame([], QUARANTINE_SCHEMA))
    return wh


@pytest.mark.parametrize("stop_at", [None, "runlog_raw", "runlog_quarantine", "runlog_clean", "agent_kpi"])
def test_each_load_counts_once_wherever_the_stream_stops(spark, tmp_path, monkeypatch, stop_at):
    """The second and third load fail once, with half of one table's rows already stored."""
    wh, landing, store, failed = begun(spark, str(tmp_path / "wh")), tmp_path / "landing", refresh.write_load, set()

    def failing(rows, path, load):
        if stop_at and path.endswith(stop_at) and load > 0 and load not in failed:
            failed.add(load)
            store(rows.limit(1), path, load)
            raise RuntimeError("stopped for the test")
        store(rows, path, load)

    monkeypatch.setattr(refresh, "write_load", failing)
    for day in range(len(DAYS)):
        land(landing, day)
        for _ in range(2):  # the second start picks up what a failed one left, or finds nothing to do
            try:
                refresh.files_to_kpis_stream(spark, str(landing), wh, str(tmp_path / "checkpoint")).awaitTermination()
            except Exception as error:
                assert "stopped for the test" in str(error)
    assert failed == ({1, 2} if stop_at else set())
    # The broken day changed neither clean nor KPIs; a line that stands twice in a file is one record.
    assert counts(spark, wh) == [("a", 1, 1, 5), ("b", 3, 1, 9)]
    assert spark.read.parquet(wh.raw).count() == sum(map(len, DAYS))
    assert spark.read.parquet(wh.quarantine).count() == 1
    stamps = {r.agent_id: r.computed_at for r in refresh.current_kpis(spark, wh).collect()}
    assert stamps["a"] < stamps["b"]
    whole = kpis(latest_by_key(refresh.current_clean(spark, wh)), computed_at=False)
    assert whole.exceptAll(refresh.current_kpis(spark, wh).drop("computed_at")).count() == 0
    assert refresh.current_clean(spark, wh).select(F.count_distinct("record_id")).first()[0] == 4
