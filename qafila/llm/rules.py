"""Quality rules for texts, applied as a short-circuit cascade of column expressions.

Each rule's cost and the share of texts it rejects are measured on a sample; the
rules are then tried in the order of rejections per cost, and a text that fails
one is spared the rest. The order never changes which texts are kept. Everything
runs as built-in column expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows on which costs and selectivities are measured, about.
SAMPLE_ROWS = 2000

BLANK = r"[\x20\x09-\x0D]"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, BLANK + "+"), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text.

    Windows stand for themselves by hash. Most texts repeat none, which a count of
    distinct hashes shows; in the others the hashes are sorted, so that equal ones
    become neighbours. The work grows with the text's length, not with its square.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return F.size(F.array_distinct(F.flatten(
            F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def repeats(h: Column) -> Column:
        placed = F.arrays_zip(h.alias("h"), F.sequence(F.lit(0), F.size(h) - 1).alias("i"))
        placed = placed.cast("array<struct<h:bigint,i:int>>")
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_bound(F.sort_array(placed), covered))

    return F.when(F.size(words) < 4, 0).otherwise(_bound(words, lambda w: _bound(hashes(w), repeats))).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts on which the rules rest; a null text has none of anything."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\x0b\f\r", "    "))) > 0)
    return (docs.withColumn("_words", words_of(content))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_window_words(F.col("_words"))}))


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text: true where the text fails."""

    name: str
    fails: Column


def share(part: Column, whole: Column, percent: int) -> Column:
    """Whether ``part`` is more than ``percent`` of ``whole``."""
    return part * 100 > whole * percent


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose, over the columns of :func:`text_statistics`."""
    words, count = F.col("_words"), F.col("n_words")
    return [
        Rule("word_length", (F.col("word_chars") < 2 * count) | (F.col("word_chars") > 15 * count)),
        Rule("symbols", share(F.col("n_symbols"), count, 30)),
        Rule("repeated_lines", share(F.col("n_dup_lines"), F.size(F.split(F.col(text), "\n")), 50)),
        Rule("shouting", share(F.length(F.regexp_replace(F.col(text), r"[^\p{Lu}]+", "")), F.col("word_chars"), 40)),
        Rule("few_letters", share(F.length(F.regexp_replace(F.col(text), r"[\p{L}\x20\x09-\x0D]+", "")),
                                  F.col("word_chars"), 40)),
        Rule("few_distinct_words", share(count, F.size(F.array_distinct(words)), 2000)),
    ]


def order_by_yield(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per cost on ``sample``, best first; ties keep their order."""
    sample = sample.cache()
    try:
        sample.count()
        measured = []
        for rule in rules:
            began = time.perf_counter()
            failed = sample.where(rule.fails).count()
            measured.append((failed / max(time.perf_counter() - began, 1e-3), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(measured, key=lambda m: -m[0])]


def apply_rules(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None, min_words: int = 50,
                max_repeated: int = 50) -> DataFrame:
    """Add the text statistics, ``base_failed``, the first rule that fails (``failed_rule``) and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words, or with more than
    ``max_repeated`` percent of them in repeated three-word windows; these reach
    no further rule. ``failed_rule`` depends on the measured order, ``kept`` does
    not. A null text has no words and fails. Repeated rows are judged alike, an
    empty table stays empty, and input columns named like added ones are replaced.
    """
    def with_base(rows: DataFrame) -> DataFrame:
        repeated = share(F.col("n_repeat_words"), F.col("n_words"), max_repeated)
        return text_statistics(rows, text).withColumn("base_failed", (F.col("n_words") < min_words) | repeated)

    stats = with_base(docs)
    sample = with_base(docs.sample(min(1.0, SAMPLE_ROWS / max(1, docs.count())), seed=0)).where("not base_failed")
    first = F.when(F.col("base_failed"), F.lit("base"))
    for rule in order_by_yield(sample, rules or standard_rules(text)):
        first = first.when(rule.fails, F.lit(rule.name))
    return (stats.withColumn("failed_rule", first)
            .withColumn("kept", F.col("failed_rule").isNull()).drop("_words"))
