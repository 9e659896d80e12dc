"""Parsing, keys, rules, tags, splits, summaries and the gate on small built rows."""

from __future__ import annotations

import hashlib

import pytest

from runlake.functions.rules import RULE_NAMES
from runlake.operators.metrics import kpis
from runlake.operators.quality import QualityGateError, enforce_gate, failure_counts, quality_gate, quality_summary
from runlake.plans.records import AGENT_LOGS, parsed, tagged, valid_records, valid_rows
from runlake.operators.parse import parse_with_corrupt_flag
from tests.rows import SAMPLE_LINES, FILE, raw_rows


def tags_of(spark, lines):
    return [r.dq_failed_rules for r in tagged(raw_rows(spark, lines)).select("dq_failed_rules").collect()]


def test_sample_lines(spark):
    raw = raw_rows(spark, SAMPLE_LINES)
    tags = tags_of(spark, SAMPLE_LINES)
    assert tags[:6] == [[]] * 6
    assert tags[6] == list(RULE_NAMES)
    assert tags[7] == ["status_in_vocabulary", "duration_non_negative"]
    s = quality_summary(tagged(raw)).first()
    assert (s.total_rows, s.valid_rows, s.quarantined_rows, s.quarantine_ratio) == (8, 6, 2, 0.25)
    assert quality_gate(quality_summary(tagged(raw)), 0.25).first().passed
    got = {r.agent_id: r for r in kpis(valid_records(raw)).collect()}
    sync, ledger = got["nächtlich-sync"], got["ledger"]
    assert (sync.total_runs, sync.success_rate, sync.avg_duration_ms, sync.max_duration_ms) == (2, 0.5, 22.5, 45)
    assert (ledger.success_runs, ledger.avg_duration_ms, ledger.p95_duration_ms) == (1, 1073741846.0, 2147483647)
    assert set(got) == {"nächtlich-sync", "ledger", " padded ", "7"}


def test_null_status_is_quarantined_not_lost(spark):
    lines = ['{"agent": "a", "duration_ms": 5}', '{"agent": "a", "status": null, "duration_ms": 5}']
    assert tags_of(spark, lines) == [["status_in_vocabulary"], ["status_in_vocabulary"]]
    raw = raw_rows(spark, lines)
    assert valid_rows(raw).count() + tagged(raw).filter("size(dq_failed_rules) > 0").count() == 2


@pytest.mark.parametrize(
    "line, expected",
    [
        ('{"agent": "a", "status": "success", "duration_ms": "12"}', ("a", "success", None)),
        ('{"agent": "a", "status": "success", "duration_ms": 1.5}', ("a", "success", None)),
        ('{"agent": "a", "status": "success", "duration_ms": 3000000000}', ("a", "success", None)),
        ('{"agent": 7, "status": "success", "duration_ms": 1}', ("7", "success", 1)),
        ('{"Agent": "a", "status": "success", "duration_ms": 1}', (None, "success", 1)),
        ('{"agent": "a", "agent": "b", "duration_ms": 1}', ("b", None, 1)),
        ('{"agent": "a", "status": "success", "duration_ms": 1} trailing', ("a", "success", 1)),
        ('{"agent": "a"', (None, None, None)),
        ('[{"agent": "a"}]', (None, None, None)),
        ("null", (None, None, None)),
        ("", (None, None, None)),
        ("   ", (None, None, None)),
        ("{}", (None, None, None)),
        ("{'agent': 'a', 'duration_ms': 1}", (None, None, None)),
        ('{"agent": "a", "duration_ms": NaN}', (None, None, None)),
    ],
)
def test_json_edge_cases(spark, line, expected):
    row = parsed(raw_rows(spark, [line])).first()
    assert (row.agent_id, row.execution_status, row.duration_ms) == expected


def test_agent_rules_trim_only_spaces(spark):
    lines = [
        '{"agent": "  ", "status": "success", "duration_ms": 1}',
        '{"agent": "\\t", "status": "success", "duration_ms": 1}',
        '{"agent": "a", "status": "SUCCESS", "duration_ms": 0}',
        "{}",
    ]
    assert tags_of(spark, lines) == [["agent_id_present"], [], ["status_in_vocabulary"], list(RULE_NAMES)]


def test_corrupt_flag_only_for_malformed_text(spark):
    lines = ["plain text", '{"agent": "a"', "{}", "[1, 2]", "null", "", "  ", '{"agent": 7}', '"just a string"']
    got = [r.corrupt_record for r in parse_with_corrupt_flag(raw_rows(spark, lines)).collect()]
    assert got == ["plain text", '{"agent": "a"', None, None, None, None, None, None, None]


def test_a_very_long_quoted_line_is_well_formed(spark):
    lines = ['"' + "x" * 300_000 + '"', '"a" "b"', '1, 2', "-1.5e3", "{'agent': 'a'}"]
    got = [r.corrupt_record for r in parse_with_corrupt_flag(raw_rows(spark, lines)).collect()]
    assert got[:4] == [None, '"a" "b"', "1, 2", None]


def test_a_number_is_no_start_time(spark):
    from pyspark.sql import functions as F

    from runlake.plans.records import started_at

    lines = ['{"started_at": 1790000000}', '{"started_at": "2026-09-01T10:00:00Z"}', '{"started_at": "1790000000"}']
    got = raw_rows(spark, lines).select(F.unix_seconds(started_at()).alias("s")).collect()
    assert [r.s for r in got] == [None, 1788256800, None]


def test_record_key_is_sha256_of_file_and_line(spark):
    line = '{"agent": "a"}'
    row = tagged(raw_rows(spark, [line])).first()
    assert row.record_id == hashlib.sha256(f"{FILE}||{line}".encode()).hexdigest()


def test_failure_counts_include_zero_rules(spark):
    counts = {r.rule_name: r.failures for r in failure_counts(tagged(raw_rows(spark, SAMPLE_LINES)), RULE_NAMES).collect()}
    assert counts == {"valid_json": 1, "agent_id_present": 1, "status_in_vocabulary": 2, "duration_non_negative": 2}
    empty = failure_counts(tagged(raw_rows(spark, SAMPLE_LINES[:6])), RULE_NAMES).collect()
    assert sorted(r.failures for r in empty) == [0, 0, 0, 0]


def test_empty_batch_ratio_is_zero_and_gate_passes(spark):
    s = quality_summary(tagged(raw_rows(spark, []))).first()
    assert (s.total_rows, s.quarantine_ratio) == (0, 0.0)
    enforce_gate(s.quarantine_ratio, AGENT_LOGS.limit)


def test_gate_is_strict(spark):
    enforce_gate(0.25, 0.25)
    with pytest.raises(QualityGateError):
        enforce_gate(0.2501, 0.25)


def test_rounding_is_half_up_from_exact_quotient(spark):
    from pyspark.sql import functions as F

    from runlake.functions.arith import ratio_half_up

    df = spark.createDataFrame([(201, 200), (1, 8), (3, 8), (2, 3), (1005, 1000), (0, 5)], "a long, b long")
    got = [r.v for r in df.select(ratio_half_up("a", "b").alias("v")).collect()]
    assert got == [1.01, 0.13, 0.38, 0.67, 1.01, 0.0]
    assert df.select(ratio_half_up(F.lit(1), F.lit(0)).alias("v")).first().v is None


def test_token_sums_beyond_64_bits(spark):
    from runlake.operators.metrics import token_usage

    most = 2**63 - 1
    rows = [("a", 1, "success", most, most), ("a", 1, "failed", most, None), ("b", 1, "success", None, None)]
    df = spark.createDataFrame(rows, "agent_id string, run_date int, execution_status string, tokens_in long, tokens_out long")
    got = {r.agent_id: (r.tokens_in, r.tokens_out, r.tokens_per_success) for r in token_usage(df).collect()}
    assert got == {"a": (2 * most, most, float(3 * most)), "b": (None, None, 0.0)}


def test_simple_lower_case(spark):
    from pyspark.sql import functions as F

    from runlake.plans.reports import simple_lower

    names = ["ΟΔΟΣ", "İx", "Agent-7\n", "\U00010400z", "", None]
    got = [r.v for r in spark.createDataFrame([(n,) for n in names], "n string").select(simple_lower(F.col("n")).alias("v")).collect()]
    assert got == ["οδοσ", "ix", "agent-7\n", "\U00010428z", "", None]


def test_extra_rules_from_sql_follow_the_built_in_ones(spark):
    from runlake.plans.records import LogSpec

    spec = LogSpec(extra_rules={"duration_under_hour": "duration_ms < 3600000"})
    lines = ['{"agent": "a", "status": "success", "duration_ms": 4000000}', '{"agent": "a", "status": "x"}']
    got = [r.dq_failed_rules for r in tagged(raw_rows(spark, lines), spec).collect()]
    assert got == [["duration_under_hour"], ["status_in_vocabulary", "duration_non_negative", "duration_under_hour"]]
