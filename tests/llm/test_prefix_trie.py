"""Shared beginnings of conversations equal a count over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qafila.llm import prefix_trie
from qafila.llm.centroids import subtree_sums

TURNS = "conv_id long, turn int, role string, text string, node int, depth int"


@given(st.lists(st.integers(0, 40), max_size=60), st.integers(1, 60))
@settings(deadline=None, max_examples=300)
def test_subtree_sums_equal_a_walk_from_the_leaves(draws, reach):
    parent = [max(-1, i - 1 - d % reach) for i, d in enumerate(draws)]
    values = np.arange(2 * len(parent)).reshape(-1, 2)
    want = values.copy()
    for node in reversed(range(len(parent))):
        if parent[node] >= 0:
            want[parent[node]] += want[node]
    assert (subtree_sums(parent, values) == want).all()


def beginnings_by_brute_force(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, convs_of in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(convs_of), len(node), min(members[node[:-1]]) if node else None, len(convs_of), children[node],
                     sum(not children[n] for n in below), saved, digest))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("fragment", [3, 1 << 16])
def test_beginnings_equal_brute_force(spark, monkeypatch, fragment):
    monkeypatch.setattr(prefix_trie, "FRAGMENT", fragment)  # small fragments hang from larger ones
    draw = random.Random(5)
    says = [("user", "hé"), ("user", ""), ("assistant", "ok"), ("", "hé")]  # made-up turns
    convs = {c: [draw.choice(says[:2 + c % 3]) for _ in range(draw.randrange(7))] for c in range(-3, 40)}
    convs[90] = convs[91] = [("user", "again")] * 60  # a long conversation and its copy
    rows = [(c, i, r or None, t or None, 0, 0) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, 0, 0) for c in convs] + [(None, 1, "user", "lost", 0, 0)]
    draw.shuffle(rows)
    got = prefix_trie.shared_beginnings(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == beginnings_by_brute_force(convs)


def test_conversations_without_turns(spark):
    rows = spark.createDataFrame([(4, None, None, None, 0, 0), (3, None, None, None, 0, 0)], TURNS)
    assert [tuple(r) for r in prefix_trie.shared_beginnings(rows).collect()] == beginnings_by_brute_force({3: [], 4: []})
    assert prefix_trie.shared_beginnings(rows.where("false")).count() == 0
