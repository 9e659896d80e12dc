"""Heuristic quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the text, every rule a lower and an upper bound on a
ratio of measures, so the whole verdict is one projection over the scan without any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlake.llm.common import SPACES, words

SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that with for was on as are be this from at by or an "
    "der die das und in zu den von mit ist im für auf ein eine des dem nicht als sich "
    "le la les de des et en un une du est que dans pour par sur au qui pas plus "
    "el la los las de y que en un una por con para es se del al su como más"
).split()


@dataclass(frozen=True)
class Threshold:
    """A rule: ``measure`` (a name in ``ratios``) must not lie below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Threshold("word_length", "mean_word_length", 2.0, 14.0),
    Threshold("symbols", "symbols_per_word", high=0.1),
    Threshold("exclamation", "exclamations_per_word", high=0.2),
    Threshold("stop_words", "stop_word_share", low=0.02),
    Threshold("repeated_lines", "duplicate_line_share", high=0.3),
    Threshold("capitals", "capital_share", high=0.5),
)


def measured(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules use, over whole texts; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in three-word windows that the text holds twice
    or more). Where any window repeats, the windows are sorted by hash with their positions, so
    that repeats are neighbours and the work per text is n log n.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, SPACES, "") != "")
    base = docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
    at = lambda i: F.get(F.col("_hashes"), i)
    base = base.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    triples = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)))
    base = base.withColumn("_triples", F.when(F.size("_words") >= 3, triples))
    placed = F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    base = base.withColumn("_windows", F.when(F.size(F.array_distinct("_triples")) < F.size("_triples"), placed))
    same = lambda x, at: F.coalesce(F.get(F.col("_windows"), at)["h"] == x["h"], F.lit(False))
    repeated = F.filter(F.col("_windows"), lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    base = base.withColumn("_repeats", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform(
            F.col("_repeats"),
            lambda p, i: F.when(i == 0, F.lit(3)).otherwise(
                F.least(F.lit(3), p - F.get(F.col("_repeats"), F.greatest(i - 1, F.lit(0))))
            ),
        ),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return base.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "_n_lines": F.size("_lines"),
            "_n_exclamations": F.regexp_count(text, F.lit("!")),
            "_n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "_n_stop": F.size(F.filter(F.col("_words"), lambda w: F.lower(w).isin(sorted(set(STOP_WORDS))))),
        }
    ).drop("_words", "_lines", "_hashes", "_triples", "_windows", "_repeats")


def ratios() -> dict[str, Column]:
    """The measures that rules bound, by name. A ratio over nothing is null."""
    return {
        "mean_word_length": F.try_divide("word_chars", "n_words"),
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "exclamations_per_word": F.try_divide("_n_exclamations", "n_words"),
        "stop_word_share": F.try_divide("_n_stop", "n_words"),
        "duplicate_line_share": F.try_divide("n_dup_lines", "_n_lines"),
        "capital_share": F.try_divide("_n_capitals", "word_chars"),
    }


def compiled(rules: tuple[Threshold, ...] = RULES) -> Column:
    """The names of the rules that a row fails, in table order. A null ratio fails no rule."""
    measures = ratios()
    verdicts = []
    for rule in rules:
        value, bad = measures[rule.measure], F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        verdicts.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*verdicts)) if verdicts else F.array().cast("array<string>")


def judge(
    docs: DataFrame, rules: tuple[Threshold, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """One row per input row with its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    A text of fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of its
    words in repeated three-word windows, fails at once; so null and empty texts are never kept.
    Other input columns than ``doc_id`` and ``text`` do not pass through, so none can clash.
    Repeated rows are judged alike, each in its own output row.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        measured(docs.select("doc_id", "text"))
        .withColumns({"base_failed": base_failed, "failed_rules": compiled(rules)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "failed_rules",
        )
    )
