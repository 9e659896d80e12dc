"""Language identification by rank-order profiles of character n-grams.

A profile is a list of the most frequent n-grams (one to three letters, with word edges), most
frequent first. A text belongs to the language from whose profile its own is least out of place:
the distance sums, over the text's n-grams, how far each stands from its rank in the language's
profile, and counts an n-gram that the profile lacks as a full profile length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlake.llm.common import limit_batches

NO_LANGUAGE = "und"
_GAPS = regex.compile(r"\P{L}+")


def _grams(text: str | None) -> np.ndarray:
    """The n-grams of a text as integers of three 21-bit characters; none without letters."""
    letters = _GAPS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.empty(0, np.uint64)
    c = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = (c[:-1] << np.uint64(21)) | c[1:]
    return np.concatenate([c[1:-1], pairs, (pairs[:-1] << np.uint64(21)) | c[2:]])


def _ranked(text: str | None, length: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first; ties in the order of their codes."""
    grams, counts = np.unique(_grams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn(labelled: DataFrame, length: int = 400, texts_per_language: int = 2000) -> dict[str, list[int]]:
    """The profile of each non-null ``lang`` in ``labelled`` (columns ``text`` and ``lang``).

    About ``texts_per_language`` texts of each language are read, chosen by a hash of the text;
    all of them where there are fewer. Only the profiles reach the driver.
    """
    limit_batches(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.get(F.array(share[F.col("lang")]), F.lit(0)) * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                grams, n = np.unique(_grams(text), return_counts=True)
                totals.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), n.tolist(), strict=True)))
        for lang, grams in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    counts = chosen.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= length).collect()
    profiles: dict[str, list[int]] = {lang: [] for lang in sorted({r["lang"] for r in rows})}
    for r in sorted(rows, key=lambda r: r["rank"]):
        profiles[r["lang"]].append(r["gram"])
    return profiles


def identified(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text.

    ``score`` is 1 for a text whose n-grams stand exactly as in the profile and 0 for one that
    shares none. ``und`` with score 0 goes to null texts, texts without letters, and every text
    when there are no profiles. Of equally near languages the first in the alphabet is taken.
    """
    names = sorted(profiles)
    length = max(map(len, profiles.values()), default=1)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.uint64)), k] = np.arange(len(profiles[name]))

    def one(value: str | None) -> tuple[str, float]:
        own = _ranked(value, length)
        if not len(own) or not names:
            return NO_LANGUAGE, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        place = ranks[np.where(known[at] == own, at, len(known))]
        off = np.where(place < 0, length, np.abs(place - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return names[best], float(1 - off[best] / (length * len(own)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(x) for x in texts], columns=["lang_pred", "score"])

    return predict(text)


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, or replaced where it has such columns."""
    found = docs.withColumn("_found", identified(F.col("text"), profiles))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
