"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from runlake.llm import exact_duplicates


def groups(rows):
    """doc_id, keep_id, group_size and digest of each row, by a dictionary; null ids come last."""
    same = defaultdict(list)
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, plain, strict=True):
        same[text].append(doc_id)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in same.items()}
    return [(i, first[t], len(same[t]), hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, plain, strict=True)]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_groups_are_those_of_a_dictionary_and_one_row_of_each_stays(spark, partitions):
    r = random.Random(partitions)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\nb", " a b", "a b", "long " * 50_000] + [f"text {k}" for k in range(60)]
    rows = [(r.choice([None, *range(500)]), r.choice(texts)) for _ in range(500)]
    rows += [(1000 + k, "a common text") for k in range(400)] + [(5, "twice"), (5, "twice"), (None, "no id"), (None, "no id")]
    r.shuffle(rows)
    docs = spark.createDataFrame([(*x, "z", 0) for x in rows], "doc_id long, text string, digest string, n int").repartition(partitions)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted((tuple(x[c] for c in ("doc_id", "keep_id", "group_size", "text_sha256")) for x in got), key=str) == sorted(groups(rows), key=str)
    kept = [x for x in got if x.kept]
    assert len(kept) == len({x.text_sha256 for x in got}) == len({x.text_sha256 for x in kept})
    assert all(x.doc_id == x.keep_id for x in kept)


def test_a_partition_of_many_batches(spark):
    docs = spark.range(0, 25_000, 1, 1).selectExpr("id AS doc_id", "concat('text ', id % 7000) AS text")
    got = exact_duplicates.exact_duplicates(docs).where("kept").select("doc_id", "group_size").collect()
    assert sorted(map(tuple, got)) == [(k, 4 if k < 4000 else 3) for k in range(7000)]


def test_no_rows(spark):
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
