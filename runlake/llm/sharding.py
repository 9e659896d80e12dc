"""Shards of equal size by a k-d tree over the documents' metadata.

The documents are split again and again at the weighted median of the dimension in which they lie
widest apart, so each shard holds documents that resemble each other in metadata, and all shards
hold nearly the same number of bytes. Medians are found from histograms that the executors sum:
each pass counts bytes in 4096 cells a node and opens the cell that holds the median, until the
place is exact. The driver sees only those cells.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.common import checkpointed, shuffle_width

_DIGITS, _BITS = 5, 12
_CELLS = 1 << _BITS


def size_in_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text plus one, so that an empty or null text has a size too."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _place(position: Column) -> Column:
    """Where a row stands in a dimension, as a 60-bit number.

    The leading digit is the position (0 to 1) in the dimension, two more are a hash of the text
    and the last two one of the row's id. So equal texts with equal metadata are neighbours.
    """
    cell = F.least(F.floor(position * _CELLS), F.lit(_CELLS - 1)).cast("long")
    half = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 2 * _BITS))
    return F.shiftleft(cell, 4 * _BITS) + F.shiftleft(half("text"), 2 * _BITS) + half("doc_id")


@dataclass
class _Node:
    leaves: int
    weight: int
    dimension: int = 0
    cut: int = 0
    below: list[_Node] = field(default_factory=list)


@dataclass
class ShardPlan:
    """The tree, and each dimension's position as an expression over the documents' columns."""

    dimensions: list[Column]
    root: _Node

    def assign(self, docs: DataFrame) -> DataFrame:
        """``docs`` with each row's ``shard``, a number from 0."""
        names = [f"_place{k}" for k in range(len(self.dimensions))]
        placed = docs.withColumns({n: _place(d) for n, d in zip(names, self.dimensions, strict=True)})
        shards = _ends(self.root)
        return placed.withColumn("shard", _end_of(self.root, [F.col(n) for n in names], shards)).drop(*names)


def _ends(node: _Node) -> list[_Node]:
    """The undivided nodes under ``node``, from low to high."""
    return [end for part in node.below for end in _ends(part)] or [node]


def _end_of(node: _Node, places: list[Column], level: list[_Node]) -> Column:
    """The number in ``level`` of the undivided node that a row lies in."""
    if not node.below:
        return F.lit(next(k for k, n in enumerate(level) if n is node))
    low, high = (_end_of(n, places, level) for n in node.below)
    return F.when(places[node.dimension] < node.cut, low).otherwise(high)


def _positions(docs: DataFrame, names: list[str]) -> list[Column]:
    """Each dimension's position from 0 to 1: numbers by value, other values by hash; null is 0."""
    numeric = [n for n in names if dict(docs.dtypes)[n] in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    ends = docs.agg(F.lit(0), *[f(n).cast("double") for n in numeric for f in (F.min, F.max)]).first()[1:]
    found = []
    for name in names:
        if name in numeric:
            low, high = ends[2 * numeric.index(name) :][:2]
            at = (F.col(name) - F.lit(low or 0.0)) / F.lit(max((high or 0.0) - (low or 0.0), 1e-9))
        else:
            at = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(1 << 20)) / F.lit(float(1 << 20))
        found.append(F.coalesce(F.when(F.col(name).isNotNull(), at), F.lit(0.0)))
    return found


def plan_shards(
    docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None, whole_groups: float = 0.03
) -> ShardPlan:
    """Splits ``docs`` (doc_id, text and the dimensions) into ``shards``, or by ``target_bytes``.

    A group of equal texts at a cut stays whole if it weighs at most ``whole_groups`` of a shard;
    a larger one is cut, as no shard could take it without growing past the others.
    """
    positions = _positions(docs, dimensions)
    names = [f"_place{k}" for k in range(len(dimensions))]
    rows = checkpointed(docs.select(size_in_bytes(F.col("text")).alias("_size"), *[_place(p).alias(n) for p, n in zip(positions, names, strict=True)]))
    total = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    leaves = shards or max(1, -(-total // (target_bytes or total or 1)))
    root = _Node(leaves, total)
    while max(n.leaves for n in _ends(root)) > 1:
        level = _ends(root)
        rows_now = checkpointed(rows.withColumn("_node", _end_of(root, [F.col(n) for n in names], level)))
        spread = {
            r["_node"]: [r[f"w{k}"] for k in range(len(names))]
            for r in rows_now.groupBy("_node").agg(*[(F.max(n) - F.min(n)).alias(f"w{k}") for k, n in enumerate(names)]).collect()
        }
        for k, node in enumerate(level):
            widths = spread.get(k, [0] * len(names))
            # In whole cells of the leading digit: less is a difference of hashes only.
            node.dimension = max(range(len(names)), key=lambda d: (widths[d] >> (_DIGITS - 1) * _BITS, -d))
        _find_cuts(rows_now, names, level, whole_groups * total / leaves)
    return ShardPlan(positions, root)


def _find_cuts(rows: DataFrame, names: list[str], level: list[_Node], small: float) -> None:
    """Sets the cut of each node of ``level``, one digit of its place at a time, for all at once."""
    by_node = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("_node"))
    place = F.get(F.array(*names), by_node([n.dimension for n in level]).cast("int"))
    rows = rows.select("_node", "_size", place.alias("place"))
    prefix = {k: 0 for k, n in enumerate(level) if n.leaves > 1}
    below = dict.fromkeys(prefix, 0)
    for digit in range(_DIGITS):
        shift = (_DIGITS - 1 - digit) * _BITS
        inside = F.shiftright("place", shift + _BITS) == by_node([prefix.get(k, -1) for k in range(len(level))])
        cell = F.shiftright("place", shift).bitwiseAND(_CELLS - 1).alias("cell")
        cells: dict[int, list[tuple[int, int]]] = {}
        for r in rows.where(inside).groupBy("_node", cell).agg(F.sum("_size").alias("w")).collect():
            cells.setdefault(r["_node"], []).append((r["cell"], r["w"]))
        for k in list(prefix):
            node = level[k]
            want = node.weight * (node.leaves // 2) / node.leaves
            at = 0
            for at, weight in sorted(cells.get(k, [])):
                if below[k] + weight > want:
                    break
                below[k] += weight
            else:
                at, weight = at + 1, 0
            prefix[k] = prefix[k] * _CELLS + at
            if weight <= small and digit >= 2 or not weight:  # the cell is one small group of texts, or nothing
                if 2 * (want - below[k]) > weight:
                    below[k], prefix[k] = below[k] + weight, prefix[k] + (weight > 0)
                node.cut = prefix.pop(k) << shift
    for k, p in prefix.items():
        level[k].cut = p
    for k, weight in below.items():
        node = level[k]
        node.below = [_Node(node.leaves // 2, weight), _Node(node.leaves - node.leaves // 2, node.weight - weight)]


def numbered(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``slot``, the row's number in its ``shard`` from 0 without gaps.

    Rows are numbered inside parts of a shard, as many as there are shuffle partitions, and each
    part starts where the one before it ends; so no task sorts a whole shard.
    """
    parts = shuffle_width(sharded.sparkSession)
    rows = sharded.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order))
    return (
        rows.withColumn("_own", own)
        .join(F.broadcast(starts), ["shard", "_part"])  # a row for each shard and part
        .withColumn("slot", (F.col("_start") + F.col("_own") - 1).cast("long"))
        .drop("_part", "_own", "_start")
    )
