"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Sections are separated by blank lines. Paragraphs are lines, and a long line counts as several
paragraphs of at most ``PARAGRAPH_CHARS`` characters, so an edit inside a page-long line is still
located. A section's hash covers those of its paragraphs and the root those of the sections:
equal roots mean equal texts, and where roots differ, the branches that differ show the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.common import checkpointed, shuffle_width

PARAGRAPH_CHARS = 64
#: Hex digits of each paragraph hash that the printed fingerprint keeps; the root covers them all.
SHORT = 8


def tree(text: Column) -> Column:
    """The paragraph hashes of a text by section: an array of arrays of hex strings."""
    pieces = F.lit(rf"[^\n]{{1,{PARAGRAPH_CHARS}}}\n?|\n")
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.transform(F.regexp_extract_all(section, pieces, F.lit(0)), lambda p: F.md5(p.cast("binary"))),
    )


def fingerprint(hashes: Column) -> Column:
    """The tree as text: root, then each section's hash with its paragraphs' in brackets."""
    node = lambda section: F.md5(F.array_join(section, "").cast("binary"))
    root = F.sha2(F.array_join(F.transform(hashes, node), "").cast("binary"), 256)
    branch = lambda s: F.concat(
        F.substring(node(s), 1, SHORT), F.lit("("), F.array_join(F.transform(s, lambda p: F.substring(p, 1, SHORT)), " "), F.lit(")")
    )
    return F.concat(root, F.lit(":"), F.array_join(F.transform(hashes, branch), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of the different paragraphs of two trees that both hold, from 0 to 1; 1 for two empty ones."""
    a, b = F.flatten(a), F.flatten(b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(1.0))


def differing_branches(a: Column, b: Column) -> Column:
    """Where tree ``b`` departs from ``a``: structs of section and paragraph numbers (from 0).

    Only sections whose hashes differ are opened, and branches are compared by place.
    """
    at = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    within = lambda s: F.transform(
        F.filter(
            at(F.greatest(F.size(F.coalesce(F.get(a, s), F.array())), F.size(F.coalesce(F.get(b, s), F.array())))),
            lambda p: ~F.get(F.get(a, s), p).eqNullSafe(F.get(F.get(b, s), p)),
        ),
        lambda p: F.struct(s.alias("section"), p.alias("paragraph")),
    )
    changed = F.filter(at(F.greatest(F.size(a), F.size(b))), lambda s: ~F.get(a, s).eqNullSafe(F.get(b, s)))
    return F.flatten(F.transform(changed, within))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the ``tree`` of every row. A null text counts as empty."""
    return docs.select("doc_id", tree(F.col("text")).alias("tree")).select(
        "doc_id", fingerprint(F.col("tree")).alias("fingerprint"), "tree"
    )


def with_next_text(docs: DataFrame, buckets_per_partition: int = 4) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next row in descending ``doc_id``.

    The last row's next is the first. Null ids come last; rows of one id stand in the order of
    their texts' hashes. The ids are cut at quantiles into buckets, a window orders each bucket,
    and the first row of the following bucket, one text a bucket, completes its last row. So each
    text is shuffled once and no task sees more than a few buckets.
    """
    n = buckets_per_partition * shuffle_width(docs.sparkSession)
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = base.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 50 * n)).first()[0]
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    bucket = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))) + 1, F.lit(0))
    place = F.struct("doc_id", F.xxhash64("text").alias("h"))
    base = base.withColumn("bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket))
    firsts = base.groupBy("bucket").agg(F.max(place).alias("first"))
    around = Window.orderBy(F.desc("bucket"))  # one row a bucket
    firsts = firsts.select(
        "first", F.coalesce(F.lag("bucket").over(around), F.min("bucket").over(Window.partitionBy())).alias("before")
    )
    firsts = checkpointed(firsts)
    heads = (
        base.join(F.broadcast(firsts), (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))) & (F.xxhash64("text") == F.col("first.h")))
        .groupBy("before")
        .agg(F.first("text").alias("head"))
        .withColumnRenamed("before", "bucket")
    )
    order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("doc_id"), F.xxhash64("text").desc())
    return (
        base.withColumn("next_text", F.lead("text").over(order))
        .join(heads, "bucket", "left")
        .select("doc_id", "text", F.coalesce("next_text", "head").alias("next_text"))
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike the fingerprints are.

    The edited copy has the last third of the text (rounded down, in code points) replaced by the
    first as many code points of the next document's text. ``near_edited`` and ``near_next``
    compare the text's tree with those of the edited copy and of the next document.
    """
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    rows = with_next_text(docs).select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.concat(F.expr("substring(text, 1, length(text) - length(text) div 3)"), F.substring("next_text", F.lit(1), third)).alias("edited"),
        tree(F.col("text")).alias("tree"),
        tree(F.col("next_text")).alias("next_tree"),
    )
    rows = rows.withColumn("edited_tree", tree(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"),
        fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
    )
