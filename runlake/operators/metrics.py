"""Reliability measures over clean run records.

All per-group measures come from one ``groupBy().agg()``: Spark computes them in a partial
aggregation inside each map task and merges the partials after the shuffle, so a hot agent
costs no more shuffle volume than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.functions.arith import ceil_fraction, ratio_half_up

DEFAULT_ACCURACY = 10_000  # rank error of percentile_approx is at most n / accuracy
FAILURE_STATUSES = ("failed", "timeout")


def kpi_aggregates(
    status: str = "execution_status",
    measure: str = "duration_ms",
    success: str = "success",
    accuracy: int = DEFAULT_ACCURACY,
) -> list[Column]:
    """Aggregates behind the KPI columns; finished by ``kpi_columns``."""
    return [
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col(status) == F.lit(success)).alias("success_runs"),
        F.sum(F.col(measure).cast("long")).alias("_sum"),
        F.percentile_approx(measure, 0.95, accuracy).alias("p95_duration_ms"),
        F.max(measure).alias("max_duration_ms"),
    ]


def kpi_columns() -> list[Column]:
    return [
        F.col("total_runs"),
        F.col("success_runs"),
        ratio_half_up("success_runs", "total_runs").alias("success_rate"),
        ratio_half_up("_sum", "total_runs").alias("avg_duration_ms"),
        F.col("p95_duration_ms").cast("int").alias("p95_duration_ms"),
        F.col("max_duration_ms").cast("int").alias("max_duration_ms"),
    ]


def kpis(
    records: DataFrame,
    by: Sequence[str] = ("agent_id",),
    computed_at: datetime | Column | None = None,
    status: str = "execution_status",
    measure: str = "duration_ms",
    success: str = "success",
    accuracy: int = DEFAULT_ACCURACY,
    order: bool = True,
) -> DataFrame:
    """Per group: total_runs, success_runs, success_rate, avg/p95/max duration, computed_at.

    Rates and means are rounded half-up to 2 places from the exact quotient; p95 is an observed
    value within ``n / accuracy`` ranks of the exact one. Rows are ordered by total_runs
    descending, then by the group columns. With ``computed_at=False`` the stamp is left out.
    """
    out = records.groupBy(*by).agg(*kpi_aggregates(status, measure, success, accuracy)).select(*by, *kpi_columns())
    if computed_at is not False:
        out = out.withColumn("computed_at", _time(computed_at))
    if order:
        out = out.orderBy(F.col("total_runs").desc(), *[F.col(c).asc() for c in by])
    return out


def fleet_kpis(records: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The KPI measures over all records together, plus the number of distinct agents."""
    agg = records.agg(F.count_distinct("agent_id").alias("agents"), *kpi_aggregates(accuracy=accuracy))
    return agg.select(
        "agents",
        "total_runs",
        "success_runs",
        ratio_half_up("success_runs", "total_runs").alias("success_rate"),
        ratio_half_up("_sum", "total_runs").alias("avg_duration_ms"),
        F.col("p95_duration_ms").cast("int").alias("p95_duration_ms"),
        F.col("max_duration_ms").cast("int").alias("max_duration_ms"),
    )


def exact_percentile(
    records: DataFrame, by: Sequence[str], measure: str, numerator: int, denominator: int, name: str
) -> DataFrame:
    """Nearest-rank percentile ``numerator/denominator`` per group, exactly.

    The smallest value d such that at least that share of the group's rows are <= d. Rows are
    first counted per (group, value), combined map-side, so the running count per group runs
    over distinct values rather than rows.
    """
    per_value = records.groupBy(*by, measure).agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy(*by)
    w_run = Window.partitionBy(*by).orderBy(measure).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(
        *by,
        measure,
        F.sum("_c").over(w_run).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    return (
        ranked.filter(F.col("_cum") >= ceil_fraction("_n", numerator, denominator))
        .groupBy(*by)
        .agg(F.min(measure).alias(name), F.first("_n").alias("total_runs"))
        .select(*by, F.col("total_runs").cast("long"), F.col(name).cast("int"))
    )


def latency_quantiles(
    records: DataFrame, by: Sequence[str] = ("agent_id",), measure: str = "duration_ms",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate median, 90th and 99th percentiles per group, with the row count ``n``."""
    q = F.percentile_approx(measure, [0.5, 0.9, 0.99], accuracy)
    return (
        records.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            *by,
            "n",
            F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p90_ms"),
            F.col("_q")[2].cast("int").alias("p99_ms"),
        )
    )


def status_counts(records: DataFrame, agent: str = "agent_id", status: str = "execution_status") -> DataFrame:
    """Records per (agent, status) and their share of the agent's records."""
    per = records.groupBy(agent, status).agg(F.count(F.lit(1)).alias("runs"))
    total = F.sum("runs").over(Window.partitionBy(agent))
    return per.select(agent, status, "runs", ratio_half_up(F.col("runs"), total).alias("share"))


def failure_leaders(
    records: DataFrame, k: int = 10, agent: str = "agent_id", status: str = "execution_status"
) -> DataFrame:
    """The ``k`` agents with the most failed or timed-out records, ranked 1..k."""
    per = records.groupBy(agent).agg(
        F.count_if(F.col(status).isin(list(FAILURE_STATUSES))).alias("failures"),
        F.count(F.lit(1)).alias("total_runs"),
    )
    top = per.orderBy(F.col("failures").desc(), F.col(agent).asc()).limit(k)
    w = Window.orderBy(F.col("failures").desc(), F.col(agent).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), agent, "failures", "total_runs")


def top_per_group(
    records: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, columns: Sequence[str]
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based ``rank``.

    The ``row_number() <= k`` filter lets Spark keep only k rows per group inside each map
    task before the shuffle, so no group is ever gathered whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = records.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(*columns)


def rolling_success(
    records: DataFrame, days: int = 7, agent: str = "agent_id", day: str = "run_date", status: str = "execution_status"
) -> DataFrame:
    """Per agent and day with records: records and successes over the trailing ``days`` calendar days."""
    daily = records.groupBy(agent, day).agg(
        F.count(F.lit(1)).alias("_runs"), F.count_if(F.col(status) == "success").alias("_succ")
    )
    w = (
        Window.partitionBy(agent)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        agent,
        day,
        F.sum("_runs").over(w).cast("long").alias(f"runs_{days}d"),
        F.sum("_succ").over(w).cast("long").alias(f"success_{days}d"),
    ).withColumn(f"success_rate_{days}d", ratio_half_up(f"success_{days}d", f"runs_{days}d"))


def activity_sessions(
    records: DataFrame, gap_minutes: int = 30, agent: str = "agent_id", at: str = "started_at",
    status: str = "execution_status",
) -> DataFrame:
    """Sessions of each agent's run starts; a start more than ``gap_minutes`` after the previous
    one opens a new session (exactly the gap stays in it).

    Two phases, so that no agent's runs meet in one task:

    1. Time is cut into cells as wide as the gap. Starts in one cell always share a session, so a
       cell needs only its first and last start and its counts, which are combined map-side.
    2. The cells (one per gap of time at most, however many runs) are stitched per agent: one starts a new session
       when its first start is more than the gap after the previous cell's last start.
    """
    gap_us = gap_minutes * 60_000_000
    cell = F.floor(F.unix_micros(F.col(at)) / F.lit(gap_us))
    partial = (
        records.groupBy(agent, cell.alias("_cell"))
        .agg(
            F.min(at).alias("_start"),
            F.max(at).alias("_end"),
            F.count(F.lit(1)).alias("_runs"),
            F.count_if(F.col(status).isin(list(FAILURE_STATUSES))).alias("_fails"),
        )
    )
    w = Window.partitionBy(agent).orderBy("_start")
    gap_before = F.unix_micros(F.col("_start")) - F.unix_micros(F.lag("_end").over(w))
    opens = F.when(gap_before.isNull() | (gap_before > F.lit(gap_us)), 1).otherwise(0)
    numbered = partial.withColumn("_open", opens).withColumn(
        "_sid", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(agent, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_runs").cast("long").alias("runs"),
        F.sum("_fails").cast("long").alias("failures"),
    ).select(agent, "session_start", "session_end", "runs", "failures")


def token_usage(
    records: DataFrame, by: Sequence[str] = ("agent_id", "run_date"), status: str = "execution_status"
) -> DataFrame:
    """Runs, input and output tokens per group, and total tokens per successful run
    (rounded half-up to 2 places; NULL for a group without a successful run).

    Token sums are ``decimal(38,0)``, so a line with an absurd count cannot overflow them."""
    sent, received = (F.col(c).cast("decimal(20,0)") for c in ("tokens_in", "tokens_out"))
    agg = records.groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col(status) == "success").alias("success_runs"),
        F.sum(sent).cast("decimal(38,0)").alias("tokens_in"),
        F.sum(received).cast("decimal(38,0)").alias("tokens_out"),
    )
    tokens = F.coalesce("tokens_in", F.lit(0)) + F.coalesce("tokens_out", F.lit(0))
    return agg.withColumn("tokens_per_success", ratio_half_up(tokens, "success_runs"))


def error_signatures(
    records: DataFrame, agent: str = "agent_id", status: str = "execution_status", error: str = "error"
) -> DataFrame:
    """Failed or timed-out records per error signature: the error's first line, trimmed of
    spaces (NULL when the run reported no error)."""
    failed = records.filter(F.col(status).isin(list(FAILURE_STATUSES)))
    signature = F.trim(F.regexp_extract(F.col(error), r"^([^\n]*)", 1))
    keyed = failed.withColumn("error_signature", F.when(F.col(error).isNotNull(), signature))
    return keyed.groupBy("error_signature").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(agent).alias("agents")
    )


def _time(at: datetime | Column | None) -> Column:
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
