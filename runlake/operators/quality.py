"""Tag rows with the rules they fail, split them, summarise a batch and gate it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.functions.rules import TAG_COLUMN, all_pass, failed_rules, passes


class QualityGateError(ValueError):
    """Raised when a batch's quarantine ratio is above the allowed limit."""


def tag_failed_rules(df: DataFrame, rules: Mapping[str, Column], column: str = TAG_COLUMN) -> DataFrame:
    """Add the list of failed rule names, in declaration order; ``[]`` for a passing row."""
    return df.withColumn(column, failed_rules(rules))


def rule_results(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str]) -> DataFrame:
    """One never-NULL pass flag per rule, their conjunction ``all_pass``, then ``keep``."""
    flags = [passes(c).alias(name) for name, c in rules.items()]
    conj = F.lit(True)
    for name in rules:
        conj = conj & F.col(name)
    head = [c for c in df.columns if c not in keep]
    return df.select(*head, *flags, *keep).withColumn("all_pass", conj).select(
        *head, *rules.keys(), "all_pass", *keep
    )


def split_valid(tagged: DataFrame, column: str = TAG_COLUMN) -> DataFrame:
    """Rows that failed no rule, without the tag column."""
    return tagged.filter(all_pass(column)).drop(column)


def split_quarantine(
    tagged: DataFrame, quarantined_at: datetime | Column | None = None, column: str = TAG_COLUMN
) -> DataFrame:
    """Rows that failed at least one rule, with their tags and the quarantine time."""
    at = _time(quarantined_at)
    return tagged.filter(~all_pass(column)).withColumn("quarantined_at", at)


def quality_summary(tagged: DataFrame, column: str = TAG_COLUMN) -> DataFrame:
    """One row: total, valid and quarantined row counts and the quarantine ratio (0.0 if empty)."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(all_pass(column)).alias("valid_rows"),
        F.count_if(~all_pass(column)).alias("quarantined_rows"),
    ).withColumn(
        "quarantine_ratio",
        F.coalesce(F.try_divide(F.col("quarantined_rows").cast("double"), F.col("total_rows")), F.lit(0.0)),
    )


def quality_gate(summary: DataFrame, limit: float = 0.25) -> DataFrame:
    """The summary plus ``limit_ratio`` and ``passed``: the ratio is at most the limit."""
    return summary.withColumn("limit_ratio", F.lit(float(limit))).withColumn(
        "passed", F.col("quarantine_ratio") <= F.col("limit_ratio")
    )


def enforce_gate(ratio: float, limit: float) -> None:
    """Stop the job when the ratio is strictly above the limit."""
    if ratio > limit:
        raise QualityGateError(
            f"quarantine ratio {ratio:.4f} is above the limit {limit:.4f}; the clean table was not "
            "changed. Fix the input or widen the rules; re-running the same batch fails the same way."
        )


def failure_counts(
    tagged: DataFrame, rule_names: Sequence[str], by: Sequence[str] = (), column: str = TAG_COLUMN,
    keep_zero: bool = True,
) -> DataFrame:
    """Failures per rule (and per ``by`` group): rows whose tag list contains the rule.

    Each rule becomes one conditional count in a single aggregation, so the counts are
    combined map-side and no row is exploded; the result is then unpivoted to one row per rule.
    """
    counts = [F.count_if(F.array_contains(F.col(column), name)).alias(f"_n{i}") for i, name in enumerate(rule_names)]
    agg = tagged.groupBy(*by).agg(*counts) if by else tagged.agg(*counts)
    stack = ", ".join(f"'{name}', _n{i}" for i, name in enumerate(rule_names))
    out = agg.select(*by, F.expr(f"stack({len(rule_names)}, {stack}) as (rule_name, failures)"))
    return out if keep_zero else out.filter(F.col("failures") > 0)


def gate_by(tagged: DataFrame, by: Sequence[str], limit: float = 0.25, column: str = TAG_COLUMN) -> DataFrame:
    """Quarantine ratio and verdict per group, e.g. per ingest run or per file."""
    return (
        tagged.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(~all_pass(column)).alias("quarantined_rows"))
        .withColumn("quarantine_ratio", F.col("quarantined_rows").cast("double") / F.col("total_rows"))
        .withColumn("passed", F.col("quarantine_ratio") <= F.lit(float(limit)))
    )


def _time(at: datetime | Column | None) -> Column:
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
