"""Periodic runs equal those of a search over all periods."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from qafila.llm import queries, repetitions


def runs_by_brute_force(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)
TEXTS = st.lists(st.tuples(WORDS, WORDS, st.integers(0, 6), WORDS).map(lambda t: t[0] + t[1] * t[2] + t[3]), max_size=4)


@given(TEXTS, st.sampled_from([2, 5, 12]))
@settings(deadline=None, max_examples=500)
def test_runs_equal_brute_force(texts, shortest):
    assert repetitions.find_runs(texts, shortest) == [runs_by_brute_force(t, shortest) for t in texts]


def test_documents_collapse_to_first_periods(spark):
    texts = [None, "", " \n", "x  y " * 9 + "end", "é " * 200_000, "no run here", "no run here"]
    rows = [(i if i < 6 else None, t, "own", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = {r.doc_id: r for r in repetitions.collapse_runs(docs).collect()}
    assert [(got[i].n_words, got[i].runs, got[i].collapsed) for i in (0, 1, 2)] == [(0, [], "")] * 3
    assert (got[3].runs, got[3].collapsed) == ([(0, 18, 2)], "x y end")
    assert (got[4].runs, got[4].collapsed) == ([(0, 200_000, 1)], "é")
    assert got[5].collapsed == got[None].collapsed == "no run here"
    assert repetitions.collapse_runs(docs.where("false")).count() == 0


def test_digest_names_the_longest_run(spark):
    text = "a " * 12 + "| " + "b c " * 10 + "| " + "d " * 20  # two runs of 20 words: the earlier one counts
    row = queries.run_digests(spark.createDataFrame([(1, text), (2, "a")], "doc_id long, text string")).collect()
    assert row[0][1:6] == (3, 13, 20, 2, 10_000)
    assert row[1][1:6] == (0, None, None, None, None)
