"""Periodic runs: stretches of a text where a phrase repeats back to back, as in text that a
model or a broken template has looped.

A run ends where its period breaks, so its last two rounds, a square, share exactly one period of
words with each other: they meet in the interval of that depth in an enhanced suffix array (suffix
array, its inverse and the common prefixes of neighbours). For each such interval, the suffixes of
all children but the largest look up whether the suffix one depth before or after lies in the
interval too. Each square found is rotated left as far as the period holds, and squares of one
stretch merge into one run. No suffix tree is built.

A text is read by one task on its own, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import limit_batches

#: Words searched at once; a longer text is searched alone.
WORDS_AT_ONCE = 200_000


class SuffixArray:
    """The order of all suffixes of ``items``, the places in it and the neighbours' common prefixes.

    ``names[k][i]`` is equal for two places where the ``2**k`` items from there on are equal.
    """

    def __init__(self, items: np.ndarray):
        n = len(items)
        self.names = [np.append(np.unique(items, return_inverse=True)[1] + 1, 0)]
        step = 1
        while True:
            name = self.names[-1]
            later = np.zeros(n + 1, np.int64)
            later[: max(n + 1 - step, 0)] = name[step:]
            key = name * (n + 2) + later
            order = np.argsort(key[:n], kind="stable")
            new = np.append(True, np.diff(key[order]) != 0)
            following = np.zeros(n + 1, np.int64)
            following[order] = np.cumsum(new)
            if new.all():
                break
            self.names.append(following)
            step *= 2
        self.order, self.place = order, np.empty(n, np.int64)
        self.place[order] = np.arange(n)
        a, b, self.common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            same = (self.names[k][a] == self.names[k][b]) * (1 << k)
            a, b, self.common = a + same, b + same, self.common + same

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` items from ``a`` and from ``b`` on are equal, for each element."""
        level = np.minimum(np.frexp(length)[1] - 1, len(self.names) - 1)
        found = np.zeros(len(a), bool)
        for k in np.unique(level):
            at = level == k
            x, y, rest, name = a[at], b[at], length[at], self.names[k]
            same = np.ones(len(x), bool)
            while same.any() and (rest > 0).any():  # two steps, more only beyond the longest repeat
                back = np.minimum(rest - (1 << k), 0)
                same &= name[x + back] == name[y + back]
                x, y, rest = x + back + (1 << k), y + back + (1 << k), rest - (1 << k) - back
            found[at] = same
        return found


def smaller_children(common: np.ndarray) -> np.ndarray:
    """A row for each child but the largest of every interval of the suffix array.

    Columns: the child's first and last place, the interval's first and last place, and its depth.
    """
    rows: list[tuple] = []
    open_at: list[tuple[int, int, list[int]]] = [(0, 0, [])]
    for k, depth in enumerate([*common.tolist(), 0], 1):
        left = k - 1
        while open_at[-1][0] > depth:
            own, left, cuts = open_at.pop()
            ends = [left, *cuts, k]
            sizes = [b - a for a, b in zip(ends, ends[1:], strict=False)]
            largest = sizes.index(max(sizes))
            rows += [(a, a + size - 1, left, k - 1, own) for j, (a, size) in enumerate(zip(ends, sizes, strict=False)) if j != largest]
        if depth:
            if open_at[-1][0] == depth:
                open_at[-1][2].append(k)
            else:
                open_at.append((depth, left, [k]))
    return np.array(rows, np.int64).reshape(-1, 5)


def squares(index: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that does not go on to the right with the same period."""
    n = len(index.order)
    first, last, low, high, depth = smaller_children(index.common).T
    size = last - first + 1
    rank = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
    first, last, low, high, depth = (np.repeat(c, size) for c in (first, last, low, high, depth))
    at, found = index.order[rank], []
    for other, start in ((at + depth, at), (at - depth, at - depth)):
        there = index.place[np.clip(other, 0, n - 1)]
        hit = (other >= 0) & (other < n) & (there >= low) & (there <= high) & ((there < first) | (there > last))
        found.append(np.stack([start[hit], depth[hit]]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _rotated(items: np.ndarray, start: int, period: int) -> int:
    """How far left of ``start`` the period goes on."""
    far, step = 0, 64
    while far < start:
        low = max(start - far - step, 0)
        differ = np.flatnonzero(items[low : start - far] != items[low + period : start - far + period])
        if len(differ):
            return start - low - int(differ[-1]) - 1
        far, step = start - low, step * 4
    return far


def find_runs(items: np.ndarray, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of the runs in ``items``, in order.

    A run has at least ``min_words`` items and holds its period ``repeats`` times or more.
    """
    if len(items) < max(min_words, repeats):
        return []
    index = SuffixArray(items)
    start, period = squares(index)
    # Only squares that end a run of enough rounds: the rounds before are equal one period on.
    before = (repeats - 2) * period
    known = start >= before
    start, period, before = start[known], period[known], before[known]
    whole = index.equal(start - before, start - before + period, before)
    found: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for q, at in sorted(zip(period[whole].tolist(), start[whole].tolist(), strict=True)):
        of_end = found[at + 2 * q]
        if not any(s <= at for s, _ in of_end):  # else a square of two or more rounds of a known run
            of_end.append((at - _rotated(items, at, q), q))
    runs = [(s, end - s, q) for end, of_end in found.items() for s, q in of_end]
    return sorted((s, length, q) for s, length, q in runs if length >= max(min_words, repeats * q))


def repeated_stretches(items: np.ndarray, shingle: int) -> np.ndarray:
    """First and last+1 place of each stretch whose shingles all occur twice or more in ``items``."""
    if len(items) <= shingle:
        return np.empty((0, 2), np.int64)
    key = np.zeros(len(items) - shingle + 1, np.uint64)
    for k in range(shingle):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + items[k : len(key) + k].astype(np.uint64)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = np.zeros(len(key) + 2, np.int8)
    again[order[1:][same] + 1] = 1
    again[order[:-1][same] + 1] = 1
    edge = np.diff(again)
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + shingle - 1], axis=1)


def runs_of_texts(texts: list[list[bytes]], min_words: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words.

    All words of a run lie in shingles that the text repeats, so only stretches of these are
    searched, those of all texts at once. Each stretch has numbers of its own for its words.
    """
    shingle = min(max(min_words, repeats * q) - 2 * q + 1 for q in range(1, min_words + 1))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers = defaultdict(count(1).__next__)
    parts: list[np.ndarray] = []
    begins: list[tuple[int, int, int]] = []  # of each part: its place in the search, its text, its place there

    def search() -> None:
        if parts:
            at, places = 0, np.array([b[0] for b in begins])
            for start, length, period in find_runs(np.concatenate(parts), min_words, repeats):
                at, text, first = begins[np.searchsorted(places, start, "right") - 1]
                found[text].append((start - at + first, length, period))
        parts.clear()
        begins.clear()

    held = above = 0
    for k, words in enumerate(texts):
        numbers.clear()
        items = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        for first, end in repeated_stretches(items, shingle).tolist():
            part = items[first:end]
            part = part - part.min() + above + 1
            above = int(part.max())
            parts.append(part)
            begins.append((held, k, first))
            held += len(part)
        if held >= WORDS_AT_ONCE:
            search()
            held = above = 0
    search()
    return [sorted(runs) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that stay when each run keeps only its first period, joined by one space."""
    if runs:
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            drop[start + period] += 1
            drop[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` lists structs of start (word number from 0), length and period in words, by start and
    then period: stretches of at least ``min_words`` words that hold their smallest period
    ``repeats`` times or more (at least 2) and that no neighbouring word extends. ``collapsed`` is the text without the
    repeats: each run keeps its first period, and single spaces join the words. A null text counts
    as empty. Rows with null or repeated ids are answered like all others.
    """
    if repeats < 2:
        raise ValueError("a run holds its period at least twice")
    limit_batches(docs.sparkSession)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [(t or "").encode().split() for t in batch["text"]]  # bytes split at ASCII white space only
            runs = runs_of_texts(words, min_words, repeats)
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"]}
                | {name: [[r[k] for r in of_text] for of_text in runs] for k, name in enumerate(("start", "length", "period"))}
                | {"collapsed": [collapsed(w, r).decode() for w, r in zip(words, runs, strict=True)]}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInPandas(
        search, f"doc_id {kind}, start array<long>, length array<long>, period array<long>, collapsed string"
    )
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_report(docs: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """A row for every document: its number of runs, the run repeated most often, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 * length / period, rounded down)
    describe the run with the greatest exact length / period (ties: the first, then the shorter
    period); null without runs. ``runs_sha256`` covers a line ``start,length,period`` for each run
    and ``collapsed_sha256`` the collapsed text.
    """
    found = periodic_runs(docs, min_words, repeats)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more(r, best), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("top.length * 1000 div top.period")).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
