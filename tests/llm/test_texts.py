"""Per-document operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qafila.llm import language, quality, rules, tokens
from qafila.llm.features import hashed_ngrams

#: Made-up texts: null, empty, blank, one word, special strings, accents, repeats, very long.
TEXTS = [None, "", " \n\t", "word", "It's 42!! <|endoftext|> ΑΣ naïve “quotes” 漢字 \x85x", "a b c a b c\na b c\n\na b c",
         "the cat sat on the mat\n" * 9, "x" * 70_000, "one two three four " * 5000]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, kept string"


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en", "s", -1, "clash") for i, t in enumerate(texts)] + [(None, None, None, None, None, None)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA)


def test_token_counts_equal_the_library(spark):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = tokens.count_tokens(documents(spark), path, limit=4).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        expected = len(library.encode(r.text or "", add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (expected, len((r.text or "").encode()), expected > 4)


def brute_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_rule_statistics_and_order_independence(spark):
    docs = documents(spark, [*TEXTS, "good plain words here " * 3 + "#*$ | <b>"])
    rows = rules.apply_rules(docs, min_words=3).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_statistics(r.text)
    verdicts = sorted((r.text or "", r.kept) for r in rows)
    backwards = rules.apply_rules(docs, min_words=3, rules=rules.standard_rules()[::-1]).collect()
    assert verdicts == sorted((r.text or "", r.kept) for r in backwards)
    assert rules.apply_rules(docs.where("false")).count() == 0


def test_kth_largest(spark):
    values = spark.createDataFrame([(float(v),) for v in [5, 1, 1, 1, 9, 9, -3, 2.5]], "v double")
    assert [quality.kth_largest(values, "v", k) for k in (1, 2, 3, 4, 7, 8)] == [9, 9, 5, 2.5, 1, -3]
    assert quality.kth_largest(values.where("false"), "v", 3) == float("-inf")


def test_quality_on_held_out_labels(spark):
    prose = [f"the quiet river number {i} runs past old stone houses and green hills" * 3 for i in range(120)]
    noise = [f"$$$ {i} ### BUY!! {i * 7} ***%%%" * 6 for i in range(40)]
    docs = documents(spark, prose + noise)
    good = spark.createDataFrame([(i,) for i in range(60)], "doc_id long")  # the other half is held out
    kept = {r.doc_id for r in quality.resample(docs, good, prior=500).where("kept").collect()}
    assert len(kept & set(range(60, 120))) >= 57
    assert len(kept & set(range(120, 160))) <= 4
    assert quality.resample(docs, good, size=10).where("kept").count() >= 10


def test_importances_equal_brute_force(spark):
    texts = ["good old prose", "more good prose", None, "noise %%%", "good old prose and more", "good old prose"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def ngrams(text):
        data = b"  " + (text or "").encode() + b"  "
        return [int.from_bytes(data[i:i + 4], "little") * 2654435761 % 2 ** 32 >> 18 for i in range(len(data) - 3)]

    corpus, target = Counter(), Counter()
    for i, text in enumerate(texts):
        corpus.update(ngrams(text))
        target.update(ngrams(text) if i < 2 else [])
    total, good, prior = sum(corpus.values()), sum(target.values()), 50
    share = {g: (n + 1e-3) / (total + 1e-3 * quality.BUCKETS) for g, n in corpus.items()}
    ratio = {g: math.log((target[g] + prior * p) / (good + prior) / p) for g, p in share.items()}
    labelled = spark.createDataFrame([(0,), (1,), (99,)], "doc_id long")
    got = {r.doc_id: r for r in quality.resample(docs, labelled, size=2, prior=prior).collect()}
    want = {i: sum(ratio[g] for g in ngrams(text)) / 4 for i, text in enumerate(texts)}
    assert {i: r.log_importance for i, r in got.items()} == pytest.approx(want, abs=1e-3)
    assert max(want.values()) > 0  # importances above 1 are not cut
    keys = sorted((r.draw_key for r in got.values()), reverse=True)
    assert {i for i, r in got.items() if r.kept} == {i for i, r in got.items() if r.draw_key >= keys[1]}


def test_documents_are_drawn_in_proportion_to_their_importance(spark):
    ratio = np.zeros(quality.BUCKETS)
    own = hashed_ngrams(["abcdefgh"])[0]
    ratio[own] = 4 * np.log(3) / len(own)  # three times as important as a text of other n-grams
    docs = spark.createDataFrame(list(enumerate(["abcdefgh", "12345678"] * 20_000)), "doc_id long, text string")
    drawn = quality.with_importance(docs, ratio).orderBy(F.desc("draw_key")).limit(2000).groupBy("text").count().collect()
    assert dict(map(tuple, drawn))["abcdefgh"] == pytest.approx(1500, abs=90)


@pytest.fixture(scope="module")
def two_languages(spark):
    words = {"en": "the house and the garden with a river", "de": "das haus und der garten mit dem fluss"}
    rows = [(i, f"{w} {i}", lang, f"https://site{i % 3}.example.{lang}/x") for i in range(60) for lang, w in words.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, url string")


def test_languages(spark, two_languages):
    model = language.fit_languages(two_languages)
    asked = spark.createDataFrame(
        [(1, "the garden and a house", None, None), (2, "der garten und das haus", None, None),
         (3, "42 42", "de-AT", "https://a.example.de/"), (4, None, "en", None), (5, " ", None, None),
         (6, "漢字漢字漢字漢字漢字漢字漢字漢字漢字漢字", None, None)], "id long, text string, tag string, url string")
    found = {r.id: r for r in language.identify_languages(asked, model, declared="tag", url="url").collect()}
    assert [found[i].language for i in range(1, 7)] == ["en", "de", "de", "und", "und", "und"]
    assert [found[i].language_known for i in range(1, 7)] == [True, True, True, False, False, False]
    assert language.identify_languages(asked.where("false"), model).count() == 0


def test_rare_language_in_a_large_table(spark):
    """Made-up texts: three in a rare language among very many others, and one text repeated very often."""
    common = spark.range(400_000).select(
        F.concat(F.lit("the house and the garden number "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(100_000).select(F.lit("etxe zuria").alias("text"), F.lit("eu").alias("lang"))
    rare = spark.createDataFrame([(f"{w} eta lorategia ibaiaren ondoan daude " * 5, "eu") for w in
                                  ("etxea", "mendia", "zubia")], "text string, lang string")
    model = language.fit_languages(common.unionByName(copies).unionByName(rare))
    found = language.identify_languages(rare, model, declared="lang").collect()
    assert [(r.language, r.language_known) for r in found] == [("eu", True)] * 3
