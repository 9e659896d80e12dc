"""Table layouts that let filters on any of several columns skip most files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interleaved(rows: DataFrame, columns: Mapping[str, Column], files: int) -> DataFrame:
    """``rows`` in at most ``files`` partitions, each a narrow range of every one of ``columns``.

    The rows are cut into equal slabs along the first column, each slab into equal slabs along the next
    one, and so on. With two columns and 64 files, a value of either lies in an eighth of the files or in
    files of its own rows, and in two more slabs at its ends. A value that fills more than a
    slab is spread over several by a hash of the row, so no file grows with it. ``columns`` maps names of
    new columns, which are dropped again, to what they hold.
    """
    each = max(1, int(files ** (1 / len(columns)) + 1e-9))
    placed = rows.withColumns({**columns, "_cell": F.lit(0)})
    for turn, name in enumerate(columns):
        place = F.pmod(F.xxhash64(F.lit(turn), *rows.columns), F.lit(1 << 30)) / float(1 << 30)
        cuts = F.broadcast(_cuts(placed, name, each).withColumnRenamed("_cell", "_of"))  # fewer rows than files
        value = F.struct(F.col(name).alias("value"), place.alias("place"))
        passed = F.size(F.filter("_cuts", lambda cut: cut <= value))
        placed = placed.join(cuts, F.col("_cell") == F.col("_of"), "left").withColumn(
            "_cell", F.col("_cell") * each + F.coalesce(F.when(F.col("_cuts").isNotNull(), passed), F.lit(0))
        ).drop("_of", "_cuts")
    return placed.repartitionById(each ** len(columns), "_cell").sortWithinPartitions(*columns).select(*rows.columns)


def _cuts(placed: DataFrame, name: str, parts: int) -> DataFrame:
    """``_cuts`` of each ``_cell``: where its rows, ordered by ``name``, are to be cut into ``parts``.

    A cut is a value and the share of that value's rows that lie before the cut.
    """
    counts = placed.groupBy("_cell", name).agg(F.count(F.lit(1)).alias("n"))
    cell = Window.partitionBy("_cell")
    upto = F.sum("n").over(cell.orderBy(name).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumns({"upto": upto, "all": F.sum("n").over(cell)})
    at = F.sequence(F.lit(1), F.lit(parts - 1)) if parts > 1 else F.array().cast("array<int>")
    inside = F.filter(at, lambda k: (k * F.col("all") > (F.col("upto") - F.col("n")) * parts) & (k * F.col("all") <= F.col("upto") * parts))
    cut = counts.select("_cell", name, "n", "upto", "all", F.explode(inside).alias("k"))
    share = (F.col("k") * F.col("all") / parts - F.col("upto") + F.col("n")) / F.col("n")
    return cut.groupBy("_cell").agg(F.collect_list(F.struct(F.col(name).alias("value"), share.alias("place"))).alias("_cuts"))
