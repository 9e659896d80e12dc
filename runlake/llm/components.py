"""Connected components of a large graph, from its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import checkpoint_folder, stored
from runlake.sources.tables import remove_own


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least connected node, for every node but the least ones.

    ``links`` has columns ``a`` and ``b``; loops, nulls and repeated links do no harm. Each round
    hangs all neighbours of a node on their least one (large stars, then small stars), which ends
    after about log n rounds with one star for each component. A round joins the links with the
    minima, so a node with very many links is never gathered in one task.
    """
    known = links.where((F.col("a") != F.col("b")))
    folder, step = checkpoint_folder(links.sparkSession), 0
    stars = stored(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{folder}/0")
    state = _state(stars)
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
        large = both.join(least, F.col("u") == F.col("of")).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        step += 1
        stars = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/{step}")
        remove_own(links.sparkSession, f"{folder}/{step - 1}")
        now = _state(stars)
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
