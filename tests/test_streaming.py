"""Streams over files written by the test: restarts repeat no effect and match batch results."""

from __future__ import annotations

import datetime as dt
import os

from runlake.operators.metrics import kpis
from runlake.plans.records import valid_records
from runlake.sources.schemas import RAW_SCHEMA
from runlake.sources.tables import Warehouse
from runlake.streaming.clean import clean_stream, dedup_stream, kpi_stream, raw_stream, rule_failure_stream
from runlake.streaming.ingest import ingest_stream
from tests.rows import SAMPLE_LINES, T0, raw_rows


def write_run(spark, folder, n, lines, at):
    """One parquet file per ingest run, aged so that older runs are read first."""
    path = os.path.join(folder, f"run={n:03d}")
    raw_rows(spark, lines, at=at).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + n
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_ingest_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    landing, raw, ckpt = (str(tmp_path / d) for d in ("landing", "raw", "ckpt"))
    os.makedirs(landing + "/d1")
    with open(landing + "/d1/a.jsonl", "w") as f:
        f.write('{"agent":"a"}\n{"agent":"b"}\n')
    ingest_stream(spark, landing, raw, ckpt).awaitTermination()
    ingest_stream(spark, landing, raw, ckpt).awaitTermination()
    assert spark.read.schema(RAW_SCHEMA).parquet(raw).count() == 2
    with open(landing + "/d1/b.jsonl", "w") as f:
        f.write('{"agent":"c"}\n')
    ingest_stream(spark, landing, raw, ckpt).awaitTermination()
    rows = spark.read.schema(RAW_SCHEMA).parquet(raw).collect()
    assert sorted(r.raw_payload for r in rows) == ['{"agent":"a"}', '{"agent":"b"}', '{"agent":"c"}']


def test_a_replayed_batch_completes_a_file_that_a_crash_cut_off(spark, tmp_path):
    landing, raw, ckpt = (str(tmp_path / d) for d in ("landing", "raw", "ckpt"))
    os.makedirs(landing)
    lines = ["one", "two", "two", "two", "three"]  # made up
    with open(landing + "/a.jsonl", "w") as f:
        f.write("\n".join(lines) + "\n")
    # What a run that died while storing its first batch leaves: a part of the lines and no commit.
    raw_rows(spark, ["two", "one"], source_file=f"file:{landing}/a.jsonl").write.parquet(raw)
    for _ in range(2):
        ingest_stream(spark, landing, raw, ckpt).awaitTermination()
        assert sorted(r.raw_payload for r in spark.read.schema(RAW_SCHEMA).parquet(raw).collect()) == sorted(lines)


def test_stream_kpis_equal_batch_and_survive_restart(spark, tmp_path):
    runs, out, ckpt = (str(tmp_path / d) for d in ("runs", "out", "ckpt"))
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES[:4], T0)
    kpi_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
    write_run(spark, runs, 2, SAMPLE_LINES[2:], T0 + dt.timedelta(days=1))
    kpi_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
    all_raw = spark.read.schema(RAW_SCHEMA).parquet(runs)
    batch = kpis(valid_records(all_raw), computed_at=False)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, batch.collect()))


def test_stream_state_has_one_part_a_core(spark, tmp_path):
    runs, out, ckpt = (str(tmp_path / d) for d in ("runs", "out", "ckpt"))
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES, T0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        kpi_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [d for d in os.listdir(f"{ckpt}/state/0") if d.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism < 20


def test_rule_counts_and_dedup_streams(spark, tmp_path):
    runs = str(tmp_path / "runs")
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES, T0)
    write_run(spark, runs, 2, SAMPLE_LINES[5:], T0 + dt.timedelta(days=1))
    counts_out, dedup_out = str(tmp_path / "counts"), str(tmp_path / "dedup")
    rule_failure_stream(raw_stream(spark, runs), counts_out, str(tmp_path / "c1")).awaitTermination()
    got = {r.rule_name: r.failures for r in spark.read.parquet(counts_out).collect()}
    assert got == {"valid_json": 2, "agent_id_present": 2, "status_in_vocabulary": 4, "duration_non_negative": 4}
    dedup_stream(raw_stream(spark, runs), dedup_out, str(tmp_path / "c2")).awaitTermination()
    rows = spark.read.parquet(dedup_out).collect()
    assert len(rows) == 8 and all(r.ingested_at == T0.replace(tzinfo=None) for r in rows)


def test_clean_stream_gates_each_batch(spark, tmp_path):
    runs = str(tmp_path / "runs")
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES[:6], T0)
    write_run(spark, runs, 2, ["junk 1", "junk 2", SAMPLE_LINES[0]], T0 + dt.timedelta(days=1))
    wh = Warehouse(str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    reports = []
    clean_stream(raw_stream(spark, runs), wh, ckpt, reports=reports).awaitTermination()
    assert [r.passed for r in reports] == [True, False]
    clean = spark.read.parquet(wh.clean).collect()
    assert len(clean) == 6 and all(r.ingested_at == T0.replace(tzinfo=None) for r in clean)
    assert spark.read.parquet(wh.quarantine).count() == 2
    clean_stream(raw_stream(spark, runs), wh, ckpt).awaitTermination()
    assert spark.read.parquet(wh.clean).count() == 6


def test_dedup_stream_keeps_its_state_on_disk(spark, tmp_path):
    runs, out, ckpt = (str(tmp_path / d) for d in ("runs", "out", "ckpt"))
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES, T0)
    dedup_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
    with open(f"{ckpt}/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()


def test_dedup_stream_emits_no_key_twice_across_a_restart(spark, tmp_path):
    runs, out, ckpt = (str(tmp_path / d) for d in ("runs", "out", "ckpt"))
    os.makedirs(runs)
    write_run(spark, runs, 1, SAMPLE_LINES[:5], T0)
    dedup_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
    write_run(spark, runs, 2, SAMPLE_LINES[3:], T0 + dt.timedelta(days=1))
    dedup_stream(raw_stream(spark, runs), out, ckpt).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == len({r.record_id for r in rows}) == 8
    first = {r.raw_payload: r.ingested_at for r in rows}
    assert first[SAMPLE_LINES[3]] == T0.replace(tzinfo=None)
    assert first[SAMPLE_LINES[7]] == (T0 + dt.timedelta(days=1)).replace(tzinfo=None)
