"""Jobs over a warehouse in a temporary folder: ingest, clean, merges, KPIs, replay, layout."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from runlake.functions import payload
from runlake.operators.dedup import latest_by_key
from runlake.operators.metrics import kpis
from runlake.operators.quality import QualityGateError, split_quarantine
from runlake.plans import jobs, named
from runlake.plans.records import tagged, valid_records
from runlake.sources import landing as landing_files
from runlake.sources.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, KPI_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from runlake.sources.tables import Warehouse, append, replace
from tests.rows import SAMPLE_LINES, T0, raw_rows

ROOT = "file:/mnt/landing/agent_runs/"


def land(folder, name, lines, crlf=False, bom=False):
    """Write a landing file; the lines passed in are made up for the tests."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\r\n" if crlf else "\n").join(lines) + ("\r\n" if crlf else "\n")
    raw = (b"\xef\xbb\xbf" if bom else b"") + data.encode()
    if name.endswith(".gz"):
        with gzip.open(path, "wb") as f:
            f.write(raw)
    else:
        with open(path, "wb") as f:
            f.write(raw)


def test_ingest_reads_plain_gzip_crlf_bom_and_skips_loaded_files(spark, tmp_path):
    landing = tmp_path / "landing"
    land(str(landing), "2026-09-01/a b.jsonl", ['{"agent":"x"}', "", "  "], crlf=True, bom=True)
    land(str(landing), "2026-09-01/c.jsonl.gz", ['{"agent":"y"}'], bom=True)
    land(str(landing), "2026-09-01/_hidden.jsonl", ["skip me"])
    wh = Warehouse(str(tmp_path / "wh"))
    prefix = "file:" + str(landing) + "/"
    added = jobs.ingest_landing(spark, str(landing), wh.raw, T0, "agent_runtime", prefix, ROOT)
    assert added == 4
    rows = sorted((r.source_file, r.raw_payload) for r in spark.read.parquet(wh.raw).collect())
    assert rows == [
        (ROOT + "2026-09-01/a%20b.jsonl", ""),
        (ROOT + "2026-09-01/a%20b.jsonl", "  "),
        (ROOT + "2026-09-01/a%20b.jsonl", '{"agent":"x"}'),
        (ROOT + "2026-09-01/c.jsonl.gz", '{"agent":"y"}'),
    ]
    assert jobs.ingest_landing(spark, str(landing), wh.raw, T0, "agent_runtime", prefix, ROOT) == 0
    land(str(landing), "2026-09-02/d.jsonl", ['{"agent":"z"}'])
    assert jobs.ingest_landing(spark, str(landing), wh.raw, T0, "agent_runtime", prefix, ROOT) == 1


def test_second_ingest_opens_no_landed_file(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(str(tmp_path / "wh"))
    land(str(landing), "d1/a [1]{x}.jsonl", ['{"agent":"x"}'])
    land(str(landing), "d1/b%20c.jsonl", ['{"agent":"y"}'])
    assert jobs.ingest_landing(spark, str(landing), wh.raw, T0) == 2
    assert landing_files.pending_files(spark, str(landing), jobs.loaded_files(spark, wh.raw)) == []
    land(str(landing), "d2/c.jsonl", ['{"agent":"z"}'])
    [new] = landing_files.pending_files(spark, str(landing), jobs.loaded_files(spark, wh.raw))
    assert new.endswith("/d2/c.jsonl")
    assert [f.rsplit("/", 1)[1] for f in landing_files.read_files(spark, [new]).inputFiles()] == ["c.jsonl"]
    assert jobs.ingest_landing(spark, str(landing), wh.raw, T0) == 1


def test_first_run_creates_named_tables_and_a_second_changes_nothing(spark, tmp_path):
    landing = str(tmp_path / "landing")
    land(landing, "a.jsonl", [*SAMPLE_LINES[:6], SAMPLE_LINES[6]])
    tables = named.TableNames(schemas=("t_raw", "t_clean", "t_kpi"), catalog="spark_catalog")
    for _ in range(2):
        assert named.first_run(spark, landing, tables, T0, location=str(tmp_path / "catalog"))
        got = {r.table_name: (r.column_names, r.row_count) for r in named.inventory(spark, tables).collect()}
        assert got["t_raw.agent_logs_raw"] == (RAW_COLUMNS, 7)
        assert got["t_clean.agent_logs_quarantine"] == (QUARANTINE_COLUMNS, 1 + spark.table(tables.raw).count() - 1 - spark.table(tables.clean).count())
        assert got["t_clean.agent_logs_clean"][0] == CLEAN_COLUMNS and got["t_kpi.agent_performance"][0] == KPI_COLUMNS
    land(landing, "b.jsonl", ["no json"] * 9)
    stopped = named.TableNames(schemas=("u_raw", "u_clean", "u_kpi"))
    assert not named.first_run(spark, landing, stopped, T0, location=str(tmp_path / "other"))
    assert {r.table_name for r in named.inventory(spark, stopped).collect()} == {"u_raw.agent_logs_raw", "u_clean.agent_logs_quarantine"}


def test_lines_in_single_quotes_are_no_json(spark):
    lines = ["{'agent': 'x'}", '{"agent": "x"}', "['a']", '["a"]', "'a'", '"a"', "null", "", '{"a": 1', "{}", "1, 2", None]
    rows = spark.createDataFrame([(x,) for x in lines], "raw_payload string")
    got = rows.select(payload.corrupt_record(), payload.is_json_object()).collect()
    assert [r[0] for r in got] == ["{'agent': 'x'}", None, "['a']", None, "'a'", None, None, None, '{"a": 1', None, "1, 2", None]
    assert [bool(r[1]) for r in got] == [x in ('{"agent": "x"}', "{}") for x in lines]


def test_compacted_quarantine_keeps_its_columns(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    rejects = split_quarantine(tagged(raw_rows(spark, ["no json", "no json", '{"agent": "a"}'])), T0).select(*QUARANTINE_COLUMNS)
    rejects.withColumn("dq_failed_rules", F.lit(None).cast("array<string>")).write.parquet(wh.quarantine)
    got = {r.raw_payload: r.times_quarantined for r in jobs.quarantine_compact(spark, wh).collect()}
    assert got == {"no json": 2, '{"agent": "a"}': 1}
    stored = spark.read.parquet(wh.quarantine)
    assert stored.columns == QUARANTINE_COLUMNS and stored.where("dq_failed_rules is null").count() == 0


def write_raw(spark, wh, lines, at=T0):
    raw_rows(spark, lines, at=at).write.mode("append").parquet(wh.raw)


def clean_rows(spark, wh):
    return sorted(tuple(r) for r in spark.read.schema(CLEAN_SCHEMA).parquet(wh.clean).collect())


def test_clean_stage_is_idempotent(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES + [SAMPLE_LINES[0]])
    first = jobs.clean_stage(spark, wh, T0)
    assert (first.total_rows, first.valid_rows, first.quarantined_rows, first.passed) == (9, 7, 2, True)
    once = clean_rows(spark, wh)
    assert len(once) == 6
    jobs.clean_stage(spark, wh, T0)
    assert clean_rows(spark, wh) == once
    assert spark.read.parquet(wh.quarantine).count() == 2


def test_tripped_gate_writes_quarantine_and_leaves_clean(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES[:6])
    jobs.clean_stage(spark, wh, T0)
    before = clean_rows(spark, wh)
    later = T0 + dt.timedelta(days=1)
    write_raw(spark, wh, ["bad one", "bad two", "bad three", "bad four"], at=later)
    with pytest.raises(QualityGateError):
        jobs.clean_stage(spark, wh, later)
    assert clean_rows(spark, wh) == before
    assert spark.read.parquet(wh.quarantine).count() == 4


def valid_rows_of(spark, lines, at):
    from runlake.plans.records import valid_rows

    return valid_rows(raw_rows(spark, lines, at=at)).select(*CLEAN_COLUMNS)


def test_incremental_refresh_equals_full_recompute(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES[:4])
    jobs.clean_stage(spark, wh, T0)
    jobs.kpi_overwrite(spark, wh, T0)
    batch = raw_rows(spark, SAMPLE_LINES[3:6] + ['{"agent": "zeta", "status": "failed", "duration_ms": 9}'],
                     at=T0 + dt.timedelta(days=1))
    refreshed = jobs.refresh_kpis(spark, wh, batch, T0 + dt.timedelta(days=1))
    full = kpis(latest_by_key(spark.read.schema(CLEAN_SCHEMA).parquet(wh.clean)), computed_at=False)
    assert without_stamp(refreshed) == without_stamp(full)
    stamps = {r.agent_id: r.computed_at for r in refreshed.collect()}
    assert stamps["nächtlich-sync"] == T0.replace(tzinfo=None)


def without_stamp(df):
    return sorted(tuple(r) for r in df.drop("computed_at").collect())


def test_replay_splits_all_keys_disjointly(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES)
    write_raw(spark, wh, SAMPLE_LINES, at=T0 + dt.timedelta(days=1))
    jobs.replay_from_raw(spark, wh, T0)
    clean = {r.record_id for r in spark.read.parquet(wh.clean).collect()}
    quarantine = {r.record_id for r in spark.read.parquet(wh.quarantine).collect()}
    assert len(clean) == 6 and len(quarantine) == 2 and not clean & quarantine
    assert spark.read.parquet(wh.clean).agg(F.max("ingested_at")).first()[0] == (T0 + dt.timedelta(days=1)).replace(
        tzinfo=None
    )


def test_recover_promotes_under_widened_vocabulary(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES[:6] + ['{"agent": "a", "status": "unknown", "duration_ms": 3}', "junk"])
    jobs.clean_stage(spark, wh, T0)
    promoted = jobs.quarantine_recover(spark, wh, ("success", "failed", "timeout", "unknown"))
    assert [r.execution_status for r in promoted.collect()] == ["unknown"]
    assert spark.read.parquet(wh.clean).count() == 7
    assert [r.raw_payload for r in spark.read.parquet(wh.quarantine).collect()] == ["junk"]


def test_compaction_keeps_rows_in_few_sorted_files(spark, tmp_path):
    path = str(tmp_path / "t")
    lines = [f'{{"agent": "a{i % 7}", "status": "success", "duration_ms": {i}}}' for i in range(500)]
    files = [f"file:/x/{i % 13}.jsonl" for i in range(500)]
    df = spark.createDataFrame([(l, f, T0, "s") for l, f in zip(lines, files)], "raw_payload string, "
                               "source_file string, ingested_at timestamp, source_system string")
    df.repartition(40).write.parquet(path)
    jobs.compact(spark.read.parquet(path), path, ["source_file", "ingested_at"], 4)
    out = spark.read.parquet(path)
    data_files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(data_files) <= 4 and out.count() == 500
    ranges = out.groupBy(F.input_file_name()).agg(F.min("source_file").alias("lo"), F.max("source_file").alias("hi"))
    spans = sorted((r.lo, r.hi) for r in ranges.collect())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_partitioned_write_prunes_other_dates(spark, tmp_path):
    path = str(tmp_path / "p")
    raw = raw_rows(spark, SAMPLE_LINES[:2], at=T0).unionByName(raw_rows(spark, SAMPLE_LINES[2:3], at=T0 + dt.timedelta(days=3)))
    jobs.partitioned_write(raw, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("load_date=")) == [
        "load_date=2026-09-02", "load_date=2026-09-05"]
    one = jobs.read_partitioned(spark, path).filter(F.col("load_date") == F.lit("2026-09-05").cast("date"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and one.count() == 1


def test_valid_records_collapse_copies_only_within_a_file(spark):
    line = SAMPLE_LINES[0]
    raw = raw_rows(spark, [line, line]).unionByName(raw_rows(spark, [line], source_file="file:/other.jsonl"))
    assert valid_records(raw).count() == 2


def test_quarantine_table_exists_after_a_clean_batch(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    write_raw(spark, wh, SAMPLE_LINES[:6])
    report = jobs.clean_stage(spark, wh, T0)
    assert report.quarantine_added == 0
    assert spark.read.parquet(wh.quarantine).count() == 0


def test_same_line_in_one_file_is_one_record_in_two_files_two(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    line = SAMPLE_LINES[0]
    raw_rows(spark, [line, line]).unionByName(raw_rows(spark, [line], source_file="file:/other.jsonl")).write.parquet(
        wh.raw
    )
    jobs.clean_stage(spark, wh, T0)
    assert spark.read.parquet(wh.clean).count() == 2


def clean_of(spark, wh):
    return sorted(tuple(r) for r in jobs.read_clean(spark, wh).collect())


def test_bucketed_clean_table_upserts_like_a_plain_one(spark, tmp_path):
    plain = Warehouse(str(tmp_path / "plain"))
    bucketed = Warehouse(str(tmp_path / "bucketed"), clean_buckets=4)
    files = [f"file:/mnt/landing/agent_runs/2026-09-0{i}/f.jsonl" for i in range(1, 6)]
    first = [raw_rows(spark, SAMPLE_LINES[:5], source_file=f) for f in files[:3]]
    second = [raw_rows(spark, SAMPLE_LINES[3:6], source_file=f, at=T0 + dt.timedelta(days=1)) for f in files[2:]]
    for wh in (plain, bucketed):
        for batch in (first, second):
            union = batch[0]
            for b in batch[1:]:
                union = union.unionByName(b)
            jobs.clean_batch(spark, wh, union, T0)
    assert clean_of(spark, plain) == clean_of(spark, bucketed) and len(clean_of(spark, plain)) == 22
    assert sorted(d for d in os.listdir(bucketed.clean) if d.startswith("file_bucket="))


def test_rows_of_new_files_are_appended_to_a_bucketed_clean_table(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"), clean_buckets=1)
    stored = lambda: {f for _, _, files in os.walk(wh.clean) for f in files if f.endswith(".parquet")}
    jobs.clean_batch(spark, wh, raw_rows(spark, SAMPLE_LINES[:5], source_file=ROOT + "a.jsonl"), T0)
    first = stored()
    jobs.clean_batch(spark, wh, raw_rows(spark, SAMPLE_LINES[:5], source_file=ROOT + "b.jsonl"), T0)
    assert first < stored() and len(clean_of(spark, wh)) == 10
    jobs.clean_batch(spark, wh, raw_rows(spark, SAMPLE_LINES[3:6], source_file=ROOT + "a.jsonl"), T0)
    assert not first & stored() and len(clean_of(spark, wh)) == 11


def test_ingest_adds_no_file_twice_whatever_the_run_times(spark, tmp_path):
    landing = tmp_path / "landing"
    wh = Warehouse(str(tmp_path / "wh"))
    prefix = "file:" + str(landing) + "/"
    added = []
    for name, at in (("a", T0), ("b", T0), ("c", T0 - dt.timedelta(days=2)), ("d", T0 + dt.timedelta(days=1))):
        land(str(landing), f"2026-09-01/{name}.jsonl", ['{"agent":"x"}'])
        for _ in range(2):
            added.append(jobs.ingest_landing(spark, str(landing), wh.raw, at, "agent_runtime", prefix, ROOT))
    assert added == [1, 0] * 4


@pytest.mark.parametrize("parts", [None, ["k"]])
def test_a_failed_replacement_keeps_the_old_rows(spark, tmp_path, parts):
    path = str(tmp_path / "t")
    spark.range(100).withColumn("k", F.col("id") % 3).write.partitionBy(*parts or []).parquet(path)
    broken = spark.read.parquet(path).withColumn("id", F.when(F.col("id") == 50, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made to fail"):
        replace(broken, path, partition_by=parts)
    assert spark.read.parquet(path).count() == 100


def test_a_replacement_stores_its_rows_once(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).write.parquet(path)
    for _ in range(2):
        replace(spark.read.parquet(path).union(spark.range(390)).repartition(40), path)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 40
    assert spark.read.parquet(path).count() == 790
    replace(spark.read.parquet(path).where("id < 0"), path)
    assert spark.read.parquet(path).schema.names == ["id"] and spark.read.parquet(path).count() == 0


def test_stored_tables_are_compressed_well(spark, tmp_path):
    flat, parts = str(tmp_path / "flat"), str(tmp_path / "parts")
    for path, by in ((flat, None), (parts, ["id"])):
        append(spark.range(3).selectExpr("id", "id as n"), path, by)
        replace(spark.read.parquet(path).where("id > 0").select("id", "n"), path, by)
        append(spark.range(3, 5).selectExpr("id", "id as n"), path, by)
        files = [f for _, _, names in os.walk(path) for f in names if f.startswith("part-")]
        assert files and all(f.endswith(".zstd.parquet") for f in files)
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
