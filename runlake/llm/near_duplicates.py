"""Near-duplicate documents by order MinHash, verified by banded alignment.

A document's five-word shingles, each labelled with how often it has occurred before, are ordered
by a random hash; the least few, put back in the order of the text, make one sketch. Two texts
share a sketch only if they share those shingles and hold them in the same order, so the chance
follows their edit similarity rather than their bags of words.

Texts that share a sketch form a bucket. A bucket's members are compared with its most central
text, not with each other, so the work grows with the members. Longer sketches of the same hashes
split crowded buckets into groups of closer texts, each with a centre of its own. Each text is first
compared with the centre that it shares most buckets with; that settles most classes, and only
pairs from different classes are looked at again. Where a bucket still holds several classes, as with
copies edited step by step, every pair of its texts from different classes that can be similar at all
is compared: similar texts have one of their rarest words in common, and few words that the other one lacks. They
meet at the rarest word that they share, and not at each. Copies of one text share many buckets, so overlapping
buckets are joined first and a text's words are laid out once.

Texts are compared by 16 bits a word, computed once, so no text travels with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.alignment import aligned, shingles, split_words, word_codes, word_hashes
from runlake.llm.common import limit_batches, shuffle_width, stored, text_digest
from runlake.llm.components import components

_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, size=64, dtype=np.uint64) | np.uint64(1)

#: How many 64-bit numbers mark a text's words, and how many rarer words tell whether two texts met before.
_MARKS, _RARER = 8, 32


def sketch(words: np.ndarray, size: int, hashes: int, lengths: tuple[int, ...]) -> np.ndarray:
    """The order MinHash sketches of a text's word hashes, ``hashes`` for each length; none without words."""
    items = shingles(words, size)
    if not len(items):
        return np.empty(0, np.int64)
    order = np.argsort(items, kind="stable")
    again = np.concatenate([[False], items[order[1:]] == items[order[:-1]]])
    if again.any():
        place = np.arange(len(order))
        seen = place - np.maximum.accumulate(np.where(again, 0, place))
        labels = np.empty(len(order), np.uint64)
        labels[order] = seen.astype(np.uint64)
        items = (items + labels * np.uint64(0xD6E8FEB86659FD93)) ^ (labels << np.uint64(7))
    most = min(max(lengths), len(items))
    ranks = (items[None, :] ^ _SEEDS[:hashes, None]) * np.uint64(0xFF51AFD7ED558CCD)
    least = np.argpartition(ranks, most - 1, axis=1)[:, :most]
    least = np.take_along_axis(least, np.argsort(np.take_along_axis(ranks, least, 1), axis=1), 1)
    found = []
    for length in lengths:
        in_order = items[np.sort(least[:, :length], axis=1)]
        key = _SEEDS[:hashes] + np.uint64(length)
        for k in range(in_order.shape[1]):
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25) + in_order[:, k]
        found.append(key)
    return np.concatenate(found).astype(np.int64)


def similarity(x: np.ndarray, y: np.ndarray, least: float) -> float:
    """Words matched by a banded alignment, as a share of the longer text's; texts as word codes.

    0 where the lengths or the bags of words rule out ``least``. The band admits every alignment that
    reaches it.
    """
    most = max(len(x), len(y))
    if not most or min(len(x), len(y)) < least * most:
        return 0.0
    bins = 1 << min(most.bit_length() + 1, 16)
    if np.minimum(np.bincount(x & (bins - 1), minlength=bins), np.bincount(y & (bins - 1), minlength=bins)).sum() < least * most:
        return 0.0
    return aligned(x.tolist(), y.tolist(), int((1 - least) * most) + 1) / most


def _sketched(docs: DataFrame, words: int, hashes: int, lengths: tuple[int, ...]) -> DataFrame:
    """``row``, ``doc_id``, ``digest``, ``keys`` and ``codes`` of every document, stored once."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            split = [word_hashes(split_words(t)) for t in batch.pop("text")]
            yield batch.assign(keys=[sketch(w, words, hashes, lengths) for w in split], codes=[word_codes(w).tobytes() for w in split])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInPandas(sketches, f"row long, doc_id {kind}, digest binary, keys array<long>, codes binary"))


def buckets(sketched: DataFrame, firsts: DataFrame, hashes: int) -> DataFrame:
    """``key``, ``a``, ``wide`` and ``n``: buckets of ``n`` texts, two or more; equal texts count as the first one.

    The first ``hashes`` sketches of a text are its shortest. They give the ``wide`` buckets, which hold all others.
    """
    keys = F.transform("keys", lambda key, k: F.struct(key.alias("key"), (k < hashes).alias("wide")))
    texts = sketched.select(F.col("row").alias("a"), F.array_distinct(keys).alias("keys"))
    keys = stored(texts.join(firsts, "a", "left_semi")).select("a", F.inline("keys"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    return stored(keys.join(sizes, "key"))


def _codes_of(codes: DataFrame, members: DataFrame) -> DataFrame:
    """The word codes of the texts in ``members``, stored apart from the others."""
    return stored(codes.join(members.select(F.col("a").alias("row")).distinct(), "row", "left_semi"))


def _either_way(a: str = "a", b: str = "b") -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def central_pairs(crowded: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``best``: each bucket's members with its central one.

    ``best`` marks for each member the centre that it meets in most buckets.
    """
    central = crowded.groupBy("a").agg(F.sum("n").alias("shared"))
    # The centre has the largest sum; the sum and the id are compared as two maxima in turn.
    rated = crowded.join(central, "a").select("key", "a", "shared")
    most = rated.groupBy("key").agg(F.max("shared").alias("most"))
    centre = rated.join(most, "key").where(F.col("shared") == F.col("most")).groupBy("key").agg(F.min("a").alias("b"))
    pairs = crowded.join(centre, "key").where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count("*").alias("met"))
    order = Window.partitionBy("a").orderBy(F.desc("met"), "b")  # a member has at most a centre for each of its keys
    pairs = pairs.withColumn("best", F.row_number().over(order) == 1)
    return pairs.groupBy(*_either_way()).agg(F.max("best").alias("best"))


def links(codes: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose texts are similar by at least ``least``."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda data: np.frombuffer(data, np.uint16)
        for batch in batches:
            near = [similarity(read(x), read(y), least) >= least for x, y in zip(batch["codes_a"], batch["codes_b"], strict=True)]
            yield batch.loc[near, ["a", "b"]]

    # Lengths alone rule out many pairs, before any codes are fetched for them.
    sizes = codes.select("row", F.length("codes").alias("size"))
    sized = pairs.select("a", "b").join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
    sized = sized.where(F.least("n", "m") >= least * F.greatest("n", "m")).select("a", "b")
    # Pairs are tiny but slow to compare: dealt out by number, as by size they would meet in one task.
    # By "a" and "b" themselves Spark would take its earlier shuffle for this one and merge its partitions.
    sized = sized.repartition(shuffle_width(codes.sparkSession), F.xxhash64("a", "b"))
    both = sized.join(codes.toDF("a", "codes_a"), "a").join(codes.toDF("b", "codes_b"), "b")
    return both.mapInPandas(verify, "a long, b long")


def _with_class(rows: DataFrame, column: str, classes: DataFrame, name: str) -> DataFrame:
    """``rows`` with the class of the text in ``column``, itself where it has no links."""
    of = classes.toDF("_node", "_class")
    return rows.join(of, F.col(column) == F.col("_node"), "left").withColumn(name, F.coalesce("_class", column)).drop("_node", "_class")


def mixed_buckets(members: DataFrame) -> DataFrame:
    """``key``, ``a`` and ``class`` of the buckets that hold several classes."""
    mixed = members.groupBy("key").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).where("lo < hi")
    return stored(members.join(mixed.select("key"), "key"))


def joined_buckets(mixed: DataFrame) -> DataFrame:
    """``mixed`` with fewer and wider buckets: texts that share a bucket still do.

    A bucket goes into the one that is the largest for most of its texts. That is done once and not in turn, so
    buckets do not grow into each other without end.
    """
    sized = mixed.join(mixed.groupBy("key").agg(F.count("*").alias("n")), "key")
    largest = sized.groupBy("a").agg(F.max(F.struct("n", "key")).alias("largest"))
    votes = sized.join(largest, "a").groupBy("key", "largest").agg(F.count("*").alias("votes"))
    into = votes.groupBy("key").agg(F.max(F.struct("votes", "largest")).alias("into")).select("key", F.col("into.largest.key").alias("to"))
    return stored(mixed.join(into, "key").select(F.col("to").alias("key"), "a", "class").distinct())


def merged_classes(mixed: DataFrame, near: DataFrame) -> DataFrame:
    """``mixed`` where the classes that ``near`` links took the name of the least one they are linked to."""
    of = mixed.select("a", "class").distinct()
    both = near.join(of.toDF("a", "x"), "a").join(of.toDF("b", "y"), "b").where("x != y")
    moves = both.groupBy(F.greatest("x", "y").alias("class")).agg(F.min(F.least("x", "y")).alias("to"))
    return mixed.join(moves, "class", "left").select("key", "a", F.coalesce("to", "class").alias("class"))


def word_marks(codes: np.ndarray) -> np.ndarray:
    """The words of a text as ``64 * _MARKS`` bits, each set by some words.

    A bit that another text lacks stands for at least one word that no alignment with it can match.
    """
    bits = 64 * _MARKS
    return np.packbits(np.bincount(codes % bits, minlength=bits) > 0).view(np.int64)


def rare_words(codes: DataFrame, least: float) -> DataFrame:
    """``a``, its number of words ``n``, their ``marks`` and its rarest words ``rare``, each once, with their ``ranks``.

    A rank is the number of the text's words that are rarer. Of two texts that an alignment matches by ``least``,
    either leaves fewer words unmatched than are kept here. So the rarest word that they have in common is kept for both.
    """
    read = lambda data: np.frombuffer(data, np.uint16)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.bincount(read(b"".join(batch["codes"])), minlength=1 << 16)
            yield pd.DataFrame({"code": np.flatnonzero(counts), "n": counts[counts > 0]})

    # A table of 65,536 rows at most, however many texts there are.
    counts = codes.select("codes").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("n", "code")
    order = np.zeros(1 << 16, np.int32)
    common = np.array([r["code"] for r in counts.select("code").collect()], np.int64)
    order[common] = np.arange(len(common))

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [read(data) for data in batch["codes"]]
            kept = [x[np.argsort(order[x], kind="stable")[: int((1 - least) * len(x) + 1e-6) + 1]] for x in texts]
            ranks = [np.flatnonzero(np.append(True, x[1:] != x[:-1])[: len(x)]).astype(np.int32) for x in kept]
            rare = [x[at].view(np.int16) for x, at in zip(kept, ranks, strict=True)]
            marks = [word_marks(x) for x in texts]
            yield pd.DataFrame({"a": batch["row"], "n": [len(x) for x in texts], "marks": marks, "rare": rare, "ranks": ranks})

    return codes.select("row", "codes").mapInPandas(rarest, "a long, n int, marks array<long>, rare array<smallint>, ranks array<int>")


def meetings(mixed: DataFrame, codes: DataFrame, least: float) -> DataFrame:
    """``a`` and ``b`` as in ``further_pairs``, where a pair may repeat.

    A pair meets at its rarest common word. Where it also has one of the ``_RARER`` words before in common, it met there already.
    """
    sizes = mixed.groupBy("key", "class").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key").agg(F.max_by("class", "size").alias("largest"))
    rows = mixed.join(largest, "key").select("key", "a", "class", (F.col("class") == F.col("largest")).alias("main"))
    rows = rows.join(rare_words(codes, least), "a").select("*", F.posexplode("rare").alias("place", "code"))
    rarer = F.slice("rare", F.greatest(F.col("place") - _RARER, F.lit(0)) + 1, F.least("place", F.lit(_RARER)))
    met, rank = F.xxhash64("key", "code").alias("met"), F.get("ranks", "place").alias("rank")
    rows = rows.select(met, "a", "class", "main", "n", "marks", rank, rarer.alias("rarer"))
    x, y = rows.where("not main").alias("x"), rows.alias("y")
    lacking = lambda of, other: " + ".join(f"bit_count({of}.marks[{k}] & ~{other}.marks[{k}])" for k in range(_MARKS))
    # Words rarer than the common one, and words that the other text lacks, bound what an alignment can match.
    enough = least * F.greatest("x.n", "y.n") - 1e-6
    ranked = F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank")) >= enough
    marked = F.expr(f"least(x.n - ({lacking('x', 'y')}), y.n - ({lacking('y', 'x')}))") >= enough
    once = F.col("y.main") | (F.col("x.a") < F.col("y.a"))
    similar = once & ranked & marked & ~F.arrays_overlap("x.rarer", "y.rarer")
    pairs = x.join(y, (F.col("x.met") == F.col("y.met")) & (F.col("x.class") != F.col("y.class")) & similar)
    return pairs.select(*_either_way("x.a", "y.a"))


def further_pairs(mixed: DataFrame, codes: DataFrame, least: float) -> DataFrame:
    """``a`` and ``b``: all texts of different classes that share a bucket and may be similar by ``least``.

    The largest class of a bucket is only met by the others, so its members are not paired with each other.
    """
    return meetings(mixed, codes, least).distinct()


def all_links(sketched: DataFrame, crowded: DataFrame, least: float) -> DataFrame:
    """``node`` and ``component``: the classes that the similar texts of all buckets form.

    Texts whose buckets hold one class only are done after the comparison with centres; the codes of the others
    alone are fetched again.
    """
    codes = _codes_of(sketched.select("row", "codes"), crowded)
    pairs = stored(central_pairs(crowded))
    classes = components(links(codes, pairs.where("best"), least))
    rest = _with_class(_with_class(pairs.where("not best"), "a", classes, "of_a"), "b", classes, "of_b").where("of_a != of_b")
    near = stored(links(codes, rest, least))
    found = classes.toDF("a", "b").union(near)
    mixed = mixed_buckets(merged_classes(_with_class(crowded.where("wide").select("key", "a"), "a", classes, "class"), near))
    codes = _codes_of(codes, mixed)
    return components(found.union(links(codes, further_pairs(joined_buckets(mixed), codes, least), least)))


def _classes(docs: DataFrame, words: int, least: float, hashes: int, lengths: tuple[int, ...]) -> DataFrame:
    """``row``, ``doc_id``, ``digest`` and ``class`` of every document; a class is named by one of its rows."""
    limit_batches(docs.sparkSession)
    sketched = _sketched(docs, words, hashes, tuple(sorted(lengths)))
    ids = sketched.select("row", "doc_id", "digest")
    firsts = stored(ids.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("row").alias("a")))
    near = all_links(sketched, buckets(sketched, firsts, hashes), least)
    firsts = _with_class(firsts, "a", near, "class").select("digest", "class")
    return stored(ids.join(firsts, "digest", "left").select("row", "doc_id", "digest", F.coalesce("class", "row").alias("class")))


def duplicate_classes(
    docs: DataFrame, words: int = 5, least: float = 0.8, hashes: int = 16, lengths: tuple[int, ...] = (2, 6)
) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row: documents of one class are copies of each other.

    Equal texts are copies, and so are texts whose alignment matches at least the share ``least`` of
    the longer one's words, directly or through others. ``class_id`` is the least id in the class, null
    if it has none. Rows are told apart by their texts, not by their ids. A null text is in no class but its own.
    """
    rows = _classes(docs, words, least, hashes, lengths)
    names = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return rows.join(names, "class").select("doc_id", "class_id")


def without_duplicates(
    docs: DataFrame, words: int = 5, least: float = 0.8, hashes: int = 16, lengths: tuple[int, ...] = (2, 6)
) -> DataFrame:
    """``docs`` with one row of each class, one with the least id; classes as in ``duplicate_classes``.

    A row with an id that repeats stays if its text is no copy of another. Null ids come last.
    """
    rows = _classes(docs, words, least, hashes, lengths)
    key = lambda doc_id, digest: F.concat_ws(":", F.hex(digest), F.col(doc_id).cast("string"))
    best = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), "digest", "row")
    kept = rows.groupBy("class").agg(F.min(best).alias("best")).select(key("best.doc_id", F.col("best.digest")).alias("_kept"))
    marked = docs.withColumn("_kept", key("doc_id", text_digest(F.col("text"))))
    again = F.row_number().over(Window.partitionBy("_kept").orderBy("_kept"))
    once = marked.join(kept.distinct(), "_kept", "left_semi").withColumn("_again", again)
    # Null texts are no copies of each other, also where their ids repeat.
    return once.where((F.col("_again") == 1) | F.col("text").isNull()).select(docs.columns)
