"""Measures as they stood after each load, and stretches of failures in each agent's past."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.functions.arith import ceil_fraction, ratio_half_up

_LEADING_BITS = 11


def kpi_history(arrivals: DataFrame, loads: DataFrame) -> DataFrame:
    """Every agent's KPIs after each load, from its first record on; the percentile is exact.

    ``arrivals`` has one row per record: agent_id, execution_status, duration_ms and ``arrived``, its
    first load. ``loads`` has the distinct load times in ``at``. Records are counted once per load and
    duration; totals then run on from load to load, and loads that brought an agent nothing repeat its
    last row. So the work follows the records and the rows returned, not loads times records.
    """
    duration = F.col("duration_ms").cast("long")
    cells = arrivals.groupBy("agent_id", F.col("arrived").alias("at"), "duration_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("execution_status") == "success").alias("good")
    )
    per_load = cells.groupBy("agent_id", "at").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum(duration * F.col("n")).alias("spent"), F.max("duration_ms").alias("top")
    )
    numbered = loads.select("at", F.row_number().over(Window.orderBy("at")).alias("load"), F.count(F.lit(1)).over(Window.partitionBy()).alias("loads"))
    in_turn = Window.partitionBy("agent_id").orderBy("at")
    running = per_load.join(numbered, "at").select(
        "agent_id", "at", "load",
        F.coalesce(F.lead("load").over(in_turn) - 1, "loads").alias("until"),
        F.sum("n").over(in_turn).alias("total_runs"),
        F.sum("good").over(in_turn).alias("success_runs"),
        F.sum("spent").over(in_turn).alias("spent"),
        F.max("top").over(in_turn).alias("max_duration_ms"),
    )
    ranks = running.select("agent_id", "at", ceil_fraction("total_runs", 95, 100).cast("long").alias("rank"))
    stood = running.join(running_percentile(cells, ranks), ["agent_id", "at"]).drop("at")
    every = stood.withColumn("load", F.explode(F.sequence("load", "until")))
    return every.join(numbered.select("load", F.col("at").alias("as_of")), "load").select(
        "as_of", "agent_id", "total_runs", "success_runs",
        ratio_half_up("success_runs", "total_runs").alias("success_rate"),
        ratio_half_up("spent", "total_runs").alias("avg_duration_ms"),
        F.col("value").cast("int").alias("p95_duration_ms"), "max_duration_ms",
    )


def running_percentile(cells: DataFrame, ranks: DataFrame) -> DataFrame:
    """``agent_id``, ``at`` and ``value``: the ``rank``-th least duration among those up to ``at``.

    Durations are first counted in steps about 0.1 % wide, which tells the steps that the answers lie in.
    Only those are then resolved into single durations. So a task holds the counts of one agent's steps,
    however many runs the agent has.
    """
    stepped = cells.select("agent_id", "at", "n", "duration_ms", _step_start("duration_ms").alias("start"))
    coarse = stepped.groupBy("agent_id", "at", F.col("start").alias("value")).agg(F.sum("n").alias("n"))
    hit = _at_rank(coarse, ranks).select("agent_id", F.col("value").alias("start"), F.lit(True).alias("hit")).distinct()
    value = F.when(F.col("hit"), F.col("duration_ms").cast("long")).otherwise(F.col("start"))
    fine = stepped.join(hit, ["agent_id", "start"], "left").groupBy("agent_id", "at", value.alias("value")).agg(F.sum("n").alias("n"))
    return _at_rank(fine, ranks)


def _step_start(duration: str) -> Column:
    """The least duration of the step that a duration lies in: its leading bits, the others cleared."""
    whole = F.col(duration).cast("long")
    cleared = F.greatest(F.length(F.bin(whole)) - _LEADING_BITS, F.lit(0))
    return whole - whole % F.pow(F.lit(2.0), cleared).cast("long")


def _at_rank(cells: DataFrame, ranks: DataFrame) -> DataFrame:
    """For each row of ``ranks`` the value at that rank among the agent's ``cells`` up to its time."""
    asked = ranks.select("agent_id", "at", F.lit(0).cast("long").alias("value"), F.lit(0).cast("long").alias("n"), "rank")
    counted = cells.select("agent_id", "at", "value", "n", F.lit(0).cast("long").alias("rank"))
    return counted.union(asked).groupBy("agent_id").applyInPandas(_follow, "agent_id string, at timestamp, value long")


def _follow(agent: pd.DataFrame) -> pd.DataFrame:
    """Adds an agent's counts load by load and looks up the asked rank after each."""
    agent = agent.sort_values("at")
    new, asked = agent[agent["rank"] == 0], agent[agent["rank"] > 0]
    values, slot = np.unique(new["value"].to_numpy(), return_inverse=True)
    counts, held = new["n"].to_numpy(), np.zeros(len(values), np.int64)
    found, done = [], 0
    ends = np.searchsorted(new["at"].to_numpy(), asked["at"].to_numpy(), side="right")
    for end, rank in zip(ends, asked["rank"], strict=True):
        np.add.at(held, slot[done:end], counts[done:end])
        found.append(values[np.searchsorted(held.cumsum(), rank)])
        done = end
    return asked[["agent_id", "at"]].assign(value=found)


def outages(records: DataFrame, least: int = 3) -> DataFrame:
    """Unbroken stretches of at least ``least`` failed runs per agent, in order of start and record_id.

    The failures of a stretch, and the success that ends it, have equally many successes before them.
    Successes are counted within each hour first and carried on from hour to hour, so no task holds all
    runs of a busy agent. Records without a start time are left out.
    """
    good = F.col("execution_status") == "success"
    hour = F.date_trunc("hour", "started_at")
    dated = records.where(F.col("started_at").isNotNull()).select(
        "agent_id", "record_id", "started_at", hour.alias("hour"), good.alias("good"), F.substring_index("error", "\n", 1).alias("error")
    )
    earlier = Window.partitionBy("agent_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = dated.groupBy("agent_id", "hour").agg(F.count_if("good").alias("successes"))
    hours = hours.select("agent_id", "hour", F.coalesce(F.sum("successes").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("agent_id", "hour").orderBy("started_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = dated.withColumn("before", F.coalesce(F.sum(F.col("good").cast("long")).over(within), F.lit(0)))
    stretch = (F.col("carried") + F.col("before")).alias("stretch")
    placed = counted.join(hours, ["agent_id", "hour"]).select("agent_id", stretch, "good", "started_at", "record_id", "error")
    failed = ~F.col("good")
    by_error = placed.groupBy("agent_id", "stretch", F.when(failed, F.col("error")).alias("error")).agg(
        F.count_if(failed).alias("failed"),
        F.min(F.when(failed, F.struct("started_at", "record_id"))).alias("first"),
        F.max(F.when(F.col("good"), F.col("started_at"))).alias("recovered_at"),
    )
    main = F.min(F.when(F.col("error").isNotNull(), F.struct((-F.col("failed")).alias("less"), "error")))
    found = by_error.groupBy("agent_id", "stretch").agg(
        F.sum("failed").alias("failed_runs"), F.min("first").alias("first"), F.max("recovered_at").alias("recovered_at"), main.alias("main")
    )
    return found.where(F.col("failed_runs") >= least).select(
        "agent_id", F.col("first.record_id").alias("first_record_id"), F.col("first.started_at").alias("outage_start"),
        "failed_runs", "recovered_at", F.col("main.error").alias("main_error"),
    )
