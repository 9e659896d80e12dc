"""Exact duplicates, found by merging sorted runs of text digests up a tree.

Each partition sorts the digests of its texts into a run with one entry a text: how often it has
come up and the row with the smallest id. The partitions then exchange their runs in rounds. In
each round a partition passes the part of its run that belongs elsewhere by the next few bits of
the digests, and merges what it gets from its partners. Every merge leaves one entry a text again,
so a text that a third of all rows hold arrives at most once from each partner. After the last round
a partition holds a range of the digests, each with its final entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import SPACES, checkpointed, shuffle_width

#: Bits of the digest that one round settles: a partition merges the runs of ``2**BITS`` partners.
BITS = 3

_ENTRY = "holder int, digest binary, size long, doc_id long, row long, n long"


def normalised(text: Column) -> Column:
    """The text with each stretch of white space replaced by one space; empty for a null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def merged(entries: DataFrame) -> DataFrame:
    """``entries`` with one entry for each text and partition, in the order of the digests.

    Spark's sort merges the runs, on disk where they are large; neighbours with one digest and one
    length are one text and keep the smallest id.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the entry that may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
            if not rows.num_rows:
                continue
            rows = rows.combine_chunks()
            same = np.ones(rows.num_rows - 1, bool)
            for name in ("digest", "size"):
                column = rows[name].combine_chunks()
                same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.append(True, ~same))
            total = np.add.reduceat(rows["n"].to_numpy(), first)
            rows = rows.take(pa.array(first)).set_column(rows.schema.get_field_index("n"), rows.schema.field("n"), pa.array(total))
            last = rows.slice(rows.num_rows - 1)
            yield from rows.slice(0, rows.num_rows - 1).to_batches()
        if last is not None:
            yield from last.to_batches()

    ordered = entries.sortWithinPartitions("digest", "size", F.col("doc_id").asc_nulls_last(), "row")
    return ordered.mapInArrow(fold, _ENTRY)


def first_copies(rows: DataFrame) -> DataFrame:
    """``digest``, ``size``, the first ``doc_id`` and ``row``, and ``n`` rows, for each text.

    ``rows`` has the columns digest, size, doc_id and row, whose upper bits number the partition.
    """
    bits = max(shuffle_width(rows.sparkSession) - 1, 1).bit_length()
    at = F.shiftright("row", 33).cast("int") % (1 << bits)
    runs = merged(rows.select(at.alias("holder"), "digest", "size", "doc_id", "row", F.lit(1).cast("long").alias("n")))
    target = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")  # the digest's own partition, by its bits
    for low in range(0, bits, BITS):
        mask = (1 << min(low + BITS, bits)) - (1 << low)
        holder = F.col("holder").bitwiseAND(F.lit(~mask)).bitwiseOR(target.bitwiseAND(F.lit(mask)).cast("int"))
        runs = merged(runs.withColumn("holder", holder).repartitionById(1 << bits, F.col("holder")))
    return runs.drop("holder")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """A row for each document: its group of equal texts and whether it is the one that stays.

    Texts are equal if they are the same after each stretch of white space became one space; a null
    text counts as empty. Columns: doc_id, ``keep_id`` (the smallest id in the group), ``group_size``
    in rows, ``kept`` and ``text_sha256`` of the normalised text. One row of each group is kept, also
    where ids repeat; null ids come last. Equality is told by SHA-256 and length together.

    The answers go back to each partition's own run first and to its rows from there, so the rows of
    a common text never meet in one task.
    """
    text = normalised(F.col("text"))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.length("text").cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = checkpointed(rows)
    repeated = first_copies(rows).where("n > 1").select("digest", "size", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "n")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    answers = rows.select("digest", "size", "part").distinct().join(repeated, ["digest", "size"])
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True))
    return rows.join(answers, ["digest", "size", "part"], "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
