"""Where failures concentrate: rates of single attributes and of their pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.operators.metrics import FAILURE_STATUSES

ATTRIBUTES = ("agent_id", "model", "source_system", "run_date")


def failure_rates(records: DataFrame, attributes: Sequence[str] = ATTRIBUTES, status: str = "execution_status") -> DataFrame:
    """Runs, failures and failure rate per value of each attribute and per pair of values; null is a value.

    ``lift`` compares the rate with that of all records, ``pair_lift`` with the greater of the two values' own
    rates. Records are summed up over all attributes first, and the singles and pairs come from those sums.
    """
    failed = F.col(status).isin(list(FAILURE_STATUSES))
    cells = records.groupBy(*attributes).agg(F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"))
    sets = [[a] for a in attributes] + [list(pair) for pair in combinations(attributes, 2)]
    name = lambda a: F.lit(a).cast("string")
    groups = F.array(*[
        F.struct(name(s[0]).alias("attribute_1"), F.col(s[0]).alias("value_1"), name(s[1] if s[1:] else None).alias("attribute_2"),
                 (F.col(s[1]) if s[1:] else name(None)).alias("value_2"))
        for s in sets
    ])
    keys = ["attribute_1", "value_1", "attribute_2", "value_2"]
    summed = cells.select("runs", "failures", F.inline(groups)).groupBy(*keys).agg(F.sum("runs").alias("runs"), F.sum("failures").alias("failures"))
    rated = summed.withColumn("failure_rate", F.try_divide("failures", "runs"))
    overall = cells.agg(F.try_divide(F.sum("failures"), F.sum("runs")).alias("overall"))
    own = rated.where(F.col("attribute_2").isNull())
    for side in ("1", "2"):
        single = own.select(F.col("attribute_1").alias("_a"), F.col("value_1").alias("_v"), F.col("failure_rate").alias(f"_rate_{side}"))
        same = (F.col(f"attribute_{side}") == F.col("_a")) & F.col(f"value_{side}").eqNullSafe(F.col("_v"))
        rated = rated.join(single, same, "left").drop("_a", "_v")
    greater = F.when(F.col("attribute_2").isNotNull(), F.greatest("_rate_1", "_rate_2"))
    return rated.select(
        *keys, "runs", "failures", "failure_rate", F.try_divide("failure_rate", overall.scalar()).alias("lift"),
        F.try_divide("failure_rate", greater).alias("pair_lift"),
    )
