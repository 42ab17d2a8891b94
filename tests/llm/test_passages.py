"""Repeated passages are removed as a comparison of all windows says."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qafila.llm import passages


def without_passages_by_brute_force(rows, window):
    first = {}
    texts = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, passages.LAST), passages.LAST if doc is None else doc)
    left = []
    for doc, words in texts:
        kept = [True] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (passages.LAST if doc is None else doc):
                kept[i:i + window] = [False] * window
        rest = b" ".join(w for w, k in zip(words, kept) if k).decode()
        left.append((doc, len(words), len(words) - sum(kept), rest))
    return sorted(left, key=repr)


@given(st.lists(st.lists(st.sampled_from([b"a", b"b"]), max_size=40), max_size=6), st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_trees_find_all_later_places(texts, window):
    places = [(i, j) for i, words in enumerate(texts) for j in range(len(words) - window + 1)]
    first = {}
    for i, j in reversed(places):
        first[tuple(texts[i][j:j + window])] = i
    want = {(i, j) for i, j in places if first[tuple(texts[i][j:j + window])] < i}
    found = zip(*passages.later_places(list(range(len(texts))), texts, window))
    assert {(i, j) for i, a, b in found for j in range(a, b + 1)} == want


def made_up_corpus():
    draw = random.Random(3)
    word = lambda: draw.choice(["één", "two", "3", "<4>", "five,"]) + str(draw.randrange(30))
    common = [word() for _ in range(70)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "too short"), (4, "too short"), (None, " ".join(common)),
            (None, " ".join(common)), (5, " ".join(word() for _ in range(60_000)))]
    for doc in range(10, 60):
        own = [word() for _ in range(draw.randrange(200))]
        at, a, b = draw.randrange(len(own) + 1), draw.randrange(30), draw.randrange(30, 71)
        rows.append((doc, "  ".join(own[:at] + common[a:b] + own[at:])))
    return rows + [(70, rows[-1][1]), (9, rows[-2][1]), (9, rows[-2][1]), (9, rows[-3][1]), (80, "x " * 300), (81, "y z " * 90), (82, "z y " * 99)]


@pytest.mark.parametrize("most_texts", [3, 4_000])
def test_documents_lose_the_passages_of_earlier_ones(spark, monkeypatch, most_texts):
    monkeypatch.setattr(passages, "MOST_TEXTS", most_texts)  # groups above it are split by the whole window
    rows = made_up_corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, text_key int, spans string")
    got = passages.remove_repeated_passages(docs, window=20)
    assert sorted(map(tuple, got.collect()), key=repr) == without_passages_by_brute_force(rows, 20)
    if most_texts > 3:
        assert passages.remove_repeated_passages(docs.where("false")).count() == 0
