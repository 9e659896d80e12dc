"""The record views every report starts from: parsed, keyed, tagged and valid raw rows.

``LogSpec`` bundles what the pipeline is configured with: the payload schema and renames,
the rule set and the gate limit. ``AGENT_LOGS`` is the agent-run preset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlake.functions.payload import (
    AGENT_LOG_RENAMES,
    AGENT_LOG_SCHEMA,
    EXTENDED_LOG_SCHEMA,
    parse_json,
    utc_date,
)
from runlake.functions.rules import STATUS_VOCABULARY, TAG_COLUMN, agent_log_rules, all_pass
from runlake.operators.dedup import distinct_records
from runlake.operators.parse import LINEAGE, parse_payload, with_record_key
from runlake.operators.quality import tag_failed_rules


@dataclass(frozen=True)
class LogSpec:
    """How raw lines become clean records."""

    schema: StructType = AGENT_LOG_SCHEMA
    renames: Mapping[str, str] = field(default_factory=lambda: dict(AGENT_LOG_RENAMES))
    vocabulary: Sequence[str] = STATUS_VOCABULARY
    rules_factory: Callable[[Sequence[str]], dict[str, Column]] = agent_log_rules
    limit: float = 0.25
    extra_rules: Mapping[str, str | Column] = field(default_factory=dict)

    def rules(self) -> dict[str, Column]:
        """The built-in rules, then ``extra_rules`` (boolean Columns or SQL expressions) in order."""
        rules = self.rules_factory(self.vocabulary)
        for name, rule in self.extra_rules.items():
            rules[name] = F.expr(rule) if isinstance(rule, str) else rule
        return rules

    def rule_names(self) -> list[str]:
        return list(self.rules().keys())

    def widened(self, vocabulary: Sequence[str]) -> "LogSpec":
        return LogSpec(self.schema, self.renames, tuple(vocabulary), self.rules_factory, self.limit, self.extra_rules)


AGENT_LOGS = LogSpec()


def with_fields(*names: str, spec: LogSpec = AGENT_LOGS) -> LogSpec:
    """``spec`` with further fields of the wider payload, read in the same parse of the line."""
    more = [f for f in EXTENDED_LOG_SCHEMA.fields if f.name in names]
    return replace(spec, schema=StructType([*spec.schema.fields, *more]))


CLEAN_VALUES = ("agent_id", "execution_status", "duration_ms")


def parsed(raw: DataFrame, spec: LogSpec = AGENT_LOGS, keep: Sequence[str] = LINEAGE) -> DataFrame:
    return parse_payload(raw, spec.schema, spec.renames, keep=keep)


def tagged(raw: DataFrame, spec: LogSpec = AGENT_LOGS, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Parsed, keyed rows with their failed-rule list, one per raw row."""
    return tag_failed_rules(with_record_key(parsed(raw, spec, keep)), spec.rules())


def valid_rows(raw: DataFrame, spec: LogSpec = AGENT_LOGS, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Tagged rows that failed no rule, tag column dropped, repeats kept."""
    t = tagged(raw, spec, keep)
    return t.filter(all_pass(TAG_COLUMN)).drop(TAG_COLUMN)


def valid_records(
    raw: DataFrame,
    spec: LogSpec = AGENT_LOGS,
    extra: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per valid record: key, parsed values, ``extra`` columns computed from the line
    and ``carry`` columns among ``raw_payload`` and ``source_file``.

    The values are functions of the line and the key hashes file and line, so the distinct
    rows are exactly the records; no ordering by load time is needed.
    """
    t = tagged(raw, spec, keep=("raw_payload", "source_file"))
    extra = dict(extra or {})
    if extra:
        t = t.select("*", *[c.alias(n) for n, c in extra.items()])
    return distinct_records(t.filter(all_pass(TAG_COLUMN)), ["record_id", *CLEAN_VALUES, *extra, *carry])


def payload_field(name: str, line: str = "raw_payload") -> Column:
    """One field of the wider payload schema, parsed from the line with its declared type."""
    return payload_fields([name], line)[name]


def payload_fields(names: Sequence[str], line: str = "raw_payload") -> dict[str, Column]:
    """Fields of the wider payload schema from one shared parse of the line."""
    schema = StructType([f for f in EXTENDED_LOG_SCHEMA.fields if f.name in names])
    parsed_line = parse_json(line, schema)
    return {n: parsed_line.getField(n) for n in names}


def started_at(line: str = "raw_payload") -> Column:
    """The payload's start time, parsed from ISO-8601 text; NULL when unreadable."""
    return payload_field("started_at", line)


def run_date(line: str = "raw_payload") -> Column:
    """UTC calendar date on which the run started."""
    return utc_date(started_at(line))
