"""Measures over agent runs beyond the KPIs: tail load, regressions, concurrency, redeliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlake.functions.arith import ceil_fraction
from runlake.functions.rules import TAG_COLUMN, all_pass

HOUR_US = 3_600_000_000
_CELL_US = 1_000_000


def tail_tool_calls(records: DataFrame, by: Sequence[str] = ("agent_id", "run_date")) -> DataFrame:
    """Per group: tool calls of all runs and of the slowest ones, those at or above the exact p95.

    Runs are first summed up per duration, so the ordered pass over a group sees each duration once.
    """
    per_value = records.groupBy(*by, "duration_ms").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("tool_calls").alias("_calls")
    )
    group = Window.partitionBy(*by)
    up_to_here = group.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumns({"_below": F.sum("_n").over(up_to_here), "_all": F.sum("_n").over(group)})
    tail = F.col("_below") >= ceil_fraction("_all", 95, 100)
    return (
        ranked.groupBy(*by)
        .agg(
            F.sum("_n").alias("runs"),
            F.sum("_calls").alias("tool_calls"),
            F.sum(F.col("duration_ms").cast("long") * F.col("_n")).alias("_duration"),
            F.min(F.when(tail, F.col("duration_ms"))).alias("p95_duration_ms"),
            F.sum(F.when(tail, F.col("_n"))).alias("tail_runs"),
            F.sum(F.when(tail, F.col("_calls"))).alias("_tail_calls"),
        )
        .select(
            *by,
            "runs",
            "tool_calls",
            (F.col("tool_calls") / F.col("runs")).alias("avg_tool_calls"),
            (F.col("_duration") / F.col("runs")).alias("avg_duration_ms"),
            "p95_duration_ms",
            "tail_runs",
            (F.col("_tail_calls") / F.col("tail_runs")).alias("tail_avg_tool_calls"),
        )
    )


def regressions(records: DataFrame, last_day: date, recent_days: int = 7, earlier_days: int = 28) -> DataFrame:
    """Per agent with runs in both periods: success rate and exact p95 of the ``recent_days`` up to
    ``last_day`` beside those of the ``earlier_days`` before them."""
    recent_from = last_day - timedelta(days=recent_days - 1)
    earlier_from = recent_from - timedelta(days=earlier_days)
    rows = records.where(F.col("run_date").between(earlier_from, last_day)).select(
        "agent_id", "duration_ms", (F.col("execution_status") == "success").alias("_good"),
        (F.col("run_date") >= recent_from).alias("_recent"),
    )
    measures = []
    for period, inside in (("recent", "_recent"), ("earlier", "NOT _recent")):
        p95 = f"percentile_disc(0.95) WITHIN GROUP (ORDER BY CASE WHEN {inside} THEN duration_ms END)"
        measures += [
            F.expr(f"count_if({inside})").alias(f"{period}_runs"),
            F.expr(f"count_if(_good AND {inside})").alias(f"_{period}_good"),
            F.expr(p95).cast("int").alias(f"{period}_p95_ms"),
        ]
    both = rows.groupBy("agent_id").agg(*measures).where("recent_runs > 0 AND earlier_runs > 0")
    rated = both.withColumns(
        {f"{p}_success_rate": F.col(f"_{p}_good") / F.col(f"{p}_runs") for p in ("recent", "earlier")}
    )
    return rated.select(
        "agent_id", "recent_runs", "earlier_runs", "recent_success_rate", "earlier_success_rate",
        (F.col("recent_success_rate") - F.col("earlier_success_rate")).alias("success_rate_change"),
        "recent_p95_ms", "earlier_p95_ms",
        F.try_divide("recent_p95_ms", "earlier_p95_ms").alias("p95_ratio"),
    )


def peak_concurrency(records: DataFrame) -> DataFrame:
    """Per UTC hour with an active run: the most runs active at once, when first, and the mean.

    A run is cut at full hours, so each hour stands alone. Starts and ends are netted per instant,
    then followed within each second; the seconds of an hour (3,600 at most) are strung together
    last. So no task ever holds a busy hour's runs.
    """
    start = F.unix_micros("started_at")
    runs = records.where(F.col("started_at").isNotNull() & (F.col("duration_ms") > 0)).select(
        start.alias("_start"), (start + F.col("duration_ms").cast("long") * 1000).alias("_end")
    )
    first_hour = F.col("_start") - F.pmod("_start", F.lit(HOUR_US))
    parts = runs.select("_start", "_end", F.explode(F.sequence(first_hour, F.col("_end") - 1, F.lit(HOUR_US))).alias("_hour"))
    begin, end = F.greatest("_start", "_hour"), F.least(F.col("_end"), F.col("_hour") + HOUR_US)
    steps = parts.select(
        "_hour",
        F.inline(F.array(
            F.struct(begin.alias("_at"), F.lit(1).alias("_step"), (end - begin).alias("_active")),
            F.struct(end.alias("_at"), F.lit(-1).alias("_step"), F.lit(0).cast("long").alias("_active")),
        )),
    )
    second = F.floor((F.col("_at") - F.col("_hour")) / _CELL_US).alias("_second")
    netted = steps.groupBy("_hour", second, "_at").agg(F.sum("_step").alias("_step"), F.sum("_active").alias("_active"))
    within = Window.partitionBy("_hour", "_second").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = netted.withColumn("_running", F.sum("_step").over(within))
    seconds = followed.groupBy("_hour", "_second").agg(
        F.sum("_step").alias("_net"),
        F.sum("_active").alias("_active"),
        F.max(F.struct("_running", (-F.col("_at")).alias("_earliest"))).alias("_top"),
    )
    before = Window.partitionBy("_hour").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_net").over(before), F.lit(0))
    tops = seconds.select(
        "_hour", "_active", F.struct((carried + F.col("_top._running")).alias("runs"), F.col("_top._earliest").alias("earliest")).alias("_top")
    )
    return tops.groupBy("_hour").agg(F.max("_top").alias("_top"), F.sum("_active").alias("_active")).select(
        F.timestamp_micros("_hour").alias("hour_start"),
        F.col("_top.runs").alias("peak_runs"),
        F.timestamp_micros(-F.col("_top.earliest")).alias("peak_at"),
        (F.col("_active") / HOUR_US).alias("avg_runs"),
    )


def redelivered_runs(tagged: DataFrame) -> DataFrame:
    """Runs whose ``run_id`` stands in two or more different lines, from tagged rows with a ``run_id``.

    Repeats of a record go first, combined before the shuffle; lines are compared by SHA-256.
    """
    records = (
        tagged.where(F.col("run_id") != "")
        .select(
            "run_id", "record_id", "source_file", F.unhex(F.sha2("raw_payload", 256)).alias("_line"),
            F.struct("agent_id", "execution_status", "duration_ms").alias("_outcome"),
            all_pass(TAG_COLUMN).alias("_valid"),
        )
        .distinct()
    )
    return records.groupBy("run_id").agg(
        F.count_distinct("_line").alias("lines"),
        F.count_distinct("source_file").alias("files"),
        F.count_if("_valid").alias("counted_records"),
        F.count_distinct("_outcome").alias("outcomes"),
    ).where(F.col("lines") >= 2)


def latest_delivery(valid: DataFrame, key: str, columns: Sequence[str], name: str = "run_key") -> DataFrame:
    """One row per value of ``key``, its latest delivery whole, and how many records delivered it.

    A row without a key (null or empty) stands for itself under its record_id. Of deliveries loaded
    at the same time the one with the greatest record_id is taken. Both steps are aggregations that
    combine before the shuffle, so a key that very many rows share is never gathered.
    """
    others = [c for c in columns if c not in ("record_id", "ingested_at")]
    own = F.when(F.col(key) != "", F.col(key)).otherwise(F.col("record_id"))
    records = valid.groupBy(own.alias(name), "record_id", *others).agg(F.max("ingested_at").alias("ingested_at"))
    latest = F.max(F.struct("ingested_at", "record_id", *others)).alias("_latest")
    return records.groupBy(name).agg(latest, F.count(F.lit(1)).alias("deliveries")).select(
        name, *[F.col("_latest").getField(c).alias(c) for c in columns], "deliveries"
    )


def audit_by_file(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file: records that should be stored against those that are.

    ``expected`` has source_file, record_id and ``valid``; ``stored`` has source_file, record_id and
    ``altered``, one row for each stored row.
    """
    zero = F.lit(0).cast("long")
    wanted = expected.select("source_file", "record_id", F.col("valid").cast("int").alias("_due"), zero.alias("_rows"), zero.alias("_altered"))
    held = stored.select("source_file", "record_id", F.lit(0).alias("_due"), F.lit(1).cast("long").alias("_rows"), F.col("altered").cast("long").alias("_altered"))
    records = wanted.unionByName(held).groupBy("source_file", "record_id").agg(
        F.max("_due").alias("_due"), F.sum("_rows").alias("_rows"), F.sum("_altered").alias("_altered")
    )
    due, there = F.col("_due") == 1, F.col("_rows") > 0
    return records.groupBy("source_file").agg(
        F.count_if(due).alias("expected_records"),
        F.count_if(there).alias("stored_records"),
        F.count_if(due & ~there).alias("missing_records"),
        F.count_if(there & ~due).alias("surplus_records"),
        (F.sum("_rows") - F.count_if(there)).alias("repeated_rows"),
        F.sum("_altered").alias("altered_rows"),
    )


def restatements(arrivals: DataFrame, loads: DataFrame, by: str = "agent_id", day: str = "run_date") -> DataFrame:
    """Runs and successes per group and day, as first published and as they stand now.

    ``arrivals`` has one row per record with its first load, ``arrived``; ``loads`` has the distinct load
    times in ``at``. A day is published by the first load at or after its end (UTC), whatever that load
    held; the published columns are null for a day that is still open. The publishing load of each day is
    found in one ordered pass over load times and days, not by joining every day with every load.
    """
    end = F.timestamp_micros((F.unix_date(day) + 1).cast("long") * (24 * HOUR_US))
    days = arrivals.select(day).distinct().select(day, end.alias("at"), F.lit(None).cast("timestamp").alias("load"))
    times = loads.select(F.lit(None).cast("date").alias(day), "at", F.col("at").alias("load"))
    onwards = Window.orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    published = days.union(times).withColumn("published_at", F.min("load").over(onwards)).where(F.col(day).isNotNull())
    success, in_time = F.col("execution_status") == "success", F.col("arrived") <= F.col("published_at")
    then = lambda count: F.when(F.col("published_at").isNotNull(), count)
    return arrivals.join(published.select(day, "published_at"), day).groupBy(by, day, "published_at").agg(
        then(F.count_if(in_time)).alias("published_runs"),
        then(F.count_if(in_time & success)).alias("published_success_runs"),
        F.count(F.lit(1)).alias("current_runs"),
        F.count_if(success).alias("current_success_runs"),
        F.max("arrived").alias("settled_at"),
    )
