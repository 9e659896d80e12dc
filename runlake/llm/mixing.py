"""Mixing sources to target weights by iterative proportional fitting.

Token weights are summed by source, language and topic. The table of sums is raked: each dimension
in turn is scaled to its target shares, again and again, until all agree. A document is then kept
with the probability that its cell came out with, decided by a hash, so a repeated run keeps the
same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import checkpointed

#: What a null counts as.
OTHER = "(other)"

#: Largest table of cells that is raked on the driver and sent to every executor.
SMALL_TABLE = 200_000

#: Topics by marks that a text holds; the first that fits counts, other texts are "prose".
TOPIC_MARKS = {"licensing": ("license", "copyright"), "listing": (" | ",), "contact": ("@", "http")}


def topic(text: Column, marks: dict[str, tuple[str, ...]] = TOPIC_MARKS) -> Column:
    """A text's topic by ``marks``, which are compared in lower case; null texts are prose."""
    low, found = F.lower(F.coalesce(text, F.lit(""))), F
    for name, terms in marks.items():
        fits = F.lit(False)
        for term in terms:
            fits = fits | F.contains(low, F.lit(term))
        found = found.when(fits, name)
    return found.otherwise("prose") if marks else F.lit("prose")


def n_tokens(text: Column) -> Column:
    """A document's weight: its words, one at least."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def _value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(OTHER))


@dataclass(frozen=True)
class Mixture:
    """Keep probabilities by cell: ``cells`` has a column ``_name`` for each of ``names``, and ``probability``."""

    names: list[str]
    cells: DataFrame
    small: bool

    def apply(self, docs: DataFrame) -> DataFrame:
        """``docs`` (with the dimensions as columns) with ``probability`` and ``sampled`` added."""
        table = self.cells.toDF(*[f"_cell_{n}" for n in self.names], "probability")
        on = [_value(n) == F.col(f"_cell_{n}") for n in self.names]
        joined = docs.drop("probability", "sampled").join(F.broadcast(table) if self.small else table, on, "left")
        chance = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        return joined.withColumn("sampled", chance < F.coalesce("probability", F.lit(0.0))).drop(*[f"_cell_{n}" for n in self.names])


def rake(
    weights: np.ndarray, targets: list[np.ndarray], total: float, rounds: int = 500, places: list[np.ndarray] | None = None
) -> np.ndarray:
    """The tokens to keep in each cell: ``total`` in all, with the target shares in each dimension.

    ``weights`` is a full table, or a list of cells whose values in each dimension ``places``
    gives. No cell can give more than it has. Where the targets ask for more than there is, the
    scarce values are kept whole and the others come as near to their targets as they can.
    """
    places = [axis.ravel() for axis in np.indices(weights.shape)] if places is None else places
    most = weights.ravel()
    kept = most * min(1.0, total / max(most.sum(), 1.0))
    for _ in range(rounds):
        old = kept
        for at, share in zip(places, targets, strict=True):
            now = np.bincount(at, kept, len(share))
            factor = np.divide(share * total, now, out=np.ones(len(now)), where=now > 0)
            kept = np.minimum(most, kept * factor[at])
        if np.abs(kept - old).max(initial=0) <= 1e-9 * max(total, 1.0):
            break
    return kept.reshape(weights.shape)


def _rake_apart(cells: DataFrame, targets: dict[str, DataFrame], total: float, keep: float, rounds: int = 500) -> DataFrame:
    """``cells`` with ``kept``, as ``rake`` finds it, by grouped sums and joins.

    ``targets`` has the columns value and share for each dimension's column of ``cells``.
    """
    cells = cells.withColumn("kept", F.col("weight") * min(1.0, keep))
    for _ in range(rounds):
        cells = cells.withColumn("old", F.col("kept"))
        for name, shares in targets.items():
            now = cells.groupBy(F.col(name).alias("value")).agg(F.sum("kept").alias("now")).join(shares, "value")
            factor = F.when(F.col("now") > 0, F.col("share") * total / F.col("now")).otherwise(1.0)
            factors = now.select(F.col("value").alias(name), factor.alias("factor"))
            cells = cells.join(factors, name).withColumn("kept", F.least("weight", F.col("kept") * F.col("factor"))).drop("factor")
        cells = checkpointed(cells)
        if cells.agg(F.max(F.abs(F.col("kept") - F.col("old")))).first()[0] <= 1e-9 * max(total, 1.0):
            break
    return cells


def fit_mixture(
    docs: DataFrame,
    names: list[str],
    weight: str,
    keep: float = 0.5,
    targets: dict[str, dict[str, float]] | None = None,
    flatten: float = 0.7,
    small_table: int = SMALL_TABLE,
) -> Mixture:
    """Rakes ``docs`` to the target shares of each dimension in ``names``, keeping a share ``keep`` of the weight.

    A dimension without ``targets`` aims at its present shares to the power ``flatten``, which
    lifts small values; one with targets keeps nothing of the values that they leave out. Every
    value has a share of its own, and nulls together are ``(other)``. A table of more than
    ``small_table`` cells is raked by Spark and not on the driver, with the same result.
    """
    spark, columns = docs.sparkSession, [f"_{n}" for n in names]
    cells = docs.groupBy(*[_value(n).alias(c) for n, c in zip(names, columns, strict=True)]).agg(F.sum(weight).cast("double").alias("weight"))
    cells = checkpointed(cells)
    count, total = cells.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    asked = {c: (targets or {}).get(n) for n, c in zip(names, columns, strict=True)}
    rate = F.when(F.col("weight") > 0, F.col("kept") / F.col("weight")).otherwise(0.0)
    if count > small_table:
        shares = {}
        for c in columns:
            now = cells.groupBy(F.col(c).alias("value")).agg(F.sum("weight").alias("now"))
            if asked[c]:
                stated = spark.createDataFrame([(v, float(x)) for v, x in asked[c].items()], "value string, share double")
                now = now.join(stated, "value", "left").select("value", F.coalesce("share", F.lit(0.0)).alias("share"))
            else:
                now = now.select("value", F.pow(F.col("now") / max(total, 1.0), F.lit(flatten)).alias("share"))
            now = checkpointed(now)
            shares[c] = now.withColumn("share", F.col("share") / max(now.agg(F.sum("share")).first()[0], 1e-12))
        kept = _rake_apart(cells, shares, keep * total, keep)
        return Mixture(names, kept.select(*columns, rate.alias("probability")), False)
    table = pd.DataFrame(cells.collect(), columns=[*columns, "weight"])
    weights, places, shares = table["weight"].to_numpy(float), [], []
    for c in columns:
        at, values = pd.factorize(table[c])
        now = np.bincount(at, weights, len(values))
        share = np.array([asked[c].get(v, 0.0) for v in values]) if asked[c] else (now / max(total, 1.0)) ** flatten
        places.append(at)
        shares.append(share / max(share.sum(), 1e-12))
    kept = rake(weights, shares, keep * total, places=places)
    rates = np.divide(kept, weights, out=np.zeros_like(kept), where=weights > 0)
    rows = [(*key, float(p)) for key, p in zip(table[columns].itertuples(index=False, name=None), rates, strict=True)]
    return Mixture(names, spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns) + ", probability double"), True)
