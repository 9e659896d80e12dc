"""Periodic runs against a search over all periods, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from runlake.llm import periodic_runs


def all_runs(words: list, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by trying every period at every place."""
    n, found = len(words), []
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            part = words[i : i + length]
            if length >= max(min_words, repeats * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def phrases(r: random.Random, most: int) -> list[str]:
    """Made-up text in which phrases of one to six words repeat."""
    text = []
    while len(text) < r.randint(0, most):
        text += r.choices("abcd"[: r.randint(1, 4)], k=r.randint(1, 6)) * r.randint(1, 7)
    return text


@pytest.mark.parametrize(("min_words", "repeats"), [(6, 4), (4, 2), (5, 3), (9, 2)])
def test_runs_are_those_of_a_search_over_all_periods(min_words, repeats):
    r = random.Random(repeats)
    for _ in range(300):
        texts = [phrases(r, 50) for _ in range(r.randint(1, 5))]
        got = periodic_runs.runs_of_texts([[w.encode() for w in t] for t in texts], min_words, repeats)
        assert got == [all_runs(t, min_words, repeats) for t in texts]


def test_report_covers_every_row_and_its_digests_are_those_of_the_runs(spark):
    r = random.Random(5)
    texts = [phrases(r, 80) for _ in range(40)] + [[], ["x"] * 30_000, ["a", "b", "c"] * 4 + ["b", "a"] * 4]
    rows = [(k % 40, " \n"[k % 2].join(t), "s", 1) for k, t in enumerate(texts)] + [(None, None, None, None), (7, "    a", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = sorted((tuple(x) for x in periodic_runs.run_report(docs).collect()), key=str)
    want = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = all_runs(words, 6, 4) if len(words) < 10_000 else [(0, len(words), 1)]
        top = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want.append((doc_id, len(runs), *top, top[1] and 1000 * top[1] // top[2], digest(lines), digest(" ".join(kept))))
    assert got == sorted(want, key=str)


def test_no_rows_and_no_single_period(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_report(empty).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(empty, repeats=1)
