"""Boilerplate lines: lines that stand on a large share of a host's pages.

The share is relative to the host, so a menu line of a small site is found as surely as that of
a large one. Lines are counted by their hashes with map-side sums, which spreads a hot host over
all tasks, and the texts themselves are never shuffled unless the boilerplate outgrows a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import SPACES, checkpointed, unused_name, words
from runlake.llm.components import components

#: Largest table of boilerplate lines, in lines, that is sent to every executor (8 bytes a line).
BROADCAST_LINES = 2_000_000


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n")


def word_sketch(text, size: int = 128):
    """The least ``size`` hashes of a text's words, all of them for a short text."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(words(text), lambda w: F.hash(w)))), 1, size)


def word_likeness(a, b, size: int = 128):
    """The share of their different words that two texts have in common, told from their sketches.

    With j of all words in both texts, that is 2j / (1 + j) of the words of either, on average.
    """
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    same = F.size(F.array_intersect(F.array_intersect(a, b), least))
    return 2 * same / (F.size(least) + same)


def page_classes(pages: DataFrame, least: float = 0.8, bands: int = 8) -> DataFrame:
    """``node`` and ``component``, the class of near copies, for pages that are a copy of another.

    ``pages`` has the columns host, page, lines (hashes of lines) and sketch. Pages of a host that
    agree in the least hashes of their lines are compared with one of them; they are copies if they
    share ``least`` of their words. So pages with words of their own under one long footer are no
    copies, and an edited page is one even if the edits touch many lines.
    """
    low = lambda k: F.array_min(F.transform("lines", lambda x: F.xxhash64(x, F.lit(k))))
    keys = F.array(*[F.xxhash64("host", F.lit(k), low(2 * k), low(2 * k + 1)) for k in range(bands)])
    keyed = checkpointed(pages.where(F.size("lines") > 0).select("page", F.explode(keys).alias("key")))
    first = keyed.groupBy("key").agg(F.min("page").alias("b"), F.max("page").alias("last")).where("b < last").drop("last")
    pairs = keyed.join(first, "key").where("page != b").select(F.col("page").alias("a"), "b").distinct()
    texts = pages.select("page", "sketch")
    both = pairs.join(texts.toDF("a", "sketch_a"), "a").join(texts.toDF("b", "sketch_b"), "b")
    return components(both.where(word_likeness(F.col("sketch_a"), F.col("sketch_b")) >= least).select("a", "b"))


def boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.05, min_pages: int = 4) -> DataFrame:
    """``host`` and ``lines``, the hashes of its boilerplate lines.

    A line is boilerplate when it stands on at least ``min_pages`` different pages of the host and
    on more than ``ratio`` of them. Pages of equal text count once, in the line's count and the
    host's total, and so do near copies (see ``page_classes``), so a page that was delivered many
    times, edited or not, does not condemn its own lines. Blank lines are never boilerplate. Rows
    with a null host form a host of their own.
    """
    full = F.filter(_lines(F.col("text")), lambda x: F.regexp_replace(x, SPACES, "") != "")
    pages = docs.select(
        F.col(host).alias("host"), F.xxhash64(host, "text").alias("page"),
        F.array_distinct(F.transform(full, lambda x: F.xxhash64(x))).alias("lines"), word_sketch(F.col("text")).alias("sketch"),
    )
    pages = checkpointed(pages.dropDuplicates(["page"]))
    classes = page_classes(pages).withColumnRenamed("node", "page")
    pages = pages.join(classes, "page", "left").withColumn("page", F.coalesce("component", "page"))
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    counts = (
        pages.select("host", "page", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("page").alias("n"))
        .where(F.col("n") >= min_pages)
    )
    common = counts.withColumnRenamed("host", "of").join(totals, F.col("of").eqNullSafe(F.col("host")))
    return common.where(F.col("n") > ratio * F.col("pages")).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.05, min_pages: int = 4) -> DataFrame:
    """``docs`` with the boilerplate lines of each host cut from its texts.

    Adds ``n_dropped_lines``; all other columns and every row stay, a text that was all
    boilerplate becomes empty, and a null text stays null. A host has at most
    (mean lines a page / ratio) boilerplate lines, so the table of them is small; it is broadcast
    only while it holds at most ``BROADCAST_LINES`` and joined by shuffle beyond that.
    """
    common = checkpointed(boilerplate(docs, host, ratio, min_pages))
    size = common.agg(F.coalesce(F.sum(F.size("lines") + 4), F.lit(0))).first()[0]
    common = common.select(F.struct("host", "lines").alias(held := unused_name(docs, "boilerplate")))
    if size <= BROADCAST_LINES:
        common = F.broadcast(common)
    joined = docs.join(common, docs[host].eqNullSafe(F.col(f"{held}.host")), "left")
    cut = F.col(f"{held}.lines")
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(cut, F.xxhash64(x)))
    lines = F.when(cut.isNotNull() & F.col("text").isNotNull(), kept)
    return (
        joined.withColumn(held, lines)
        .withColumn("n_dropped_lines", F.coalesce(F.size(_lines(F.col("text"))) - F.size(held), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join(held, "\n"), F.col("text")))
        .drop(held)
    )
