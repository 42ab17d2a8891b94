"""Operators over whole tables: packing, chat, near-duplicates, mixing, sharding and neighbours."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qafila.llm import chat, mixing, neardup, neighbours, packing, sharding, tokens
from qafila.llm.components import connected_components


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50)))
@settings(deadline=None, max_examples=60)
def test_plan_places_every_piece_once_without_gaps(histogram):
    plan = packing.plan_sequences(histogram, 64)
    filled = defaultdict(list)
    for length, count in histogram.items():
        rows = plan[plan[:, 0] == length]
        for (_, rank, first, offset), end in zip(rows, [*rows[1:, 1], count]):
            for i in range(end - rank):
                filled[first + i].append((offset, length))
    assert sum(map(len, filled.values())) == sum(histogram.values())
    assert sorted(filled) == list(range(len(filled)))
    for pieces in filled.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64


def test_packed_tokens_give_the_documents_back(spark):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    texts = [None, "", "short", "some longer text <|endoftext|> with a mark  \n\n x " * 30, "word " * 400, "short"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = packing.pack(docs, path, end_token=2, capacity=64).collect()
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 64 for r in own[1:])
    loads = Counter()
    for r in rows:
        loads[r.sequence_id] += r.length
    assert max(loads.values()) <= 64
    assert packing.pack(docs.where("false"), path, 2).count() == 0


@given(st.text(alphabet="<|>/s[]INST\\im_start end\n", max_size=40), st.text(alphabet="<|s>\\n\nuser", max_size=9))
@settings(deadline=None, max_examples=300)
def test_turns_read_back(text, role):
    formatted = chat.START + chat.escape_role(role) + chat.MIDDLE + chat.escape(text) + chat.END
    assert list(chat.read_turns(formatted * 2)) == [(role, text)] * 2


def test_events_fold_into_final_messages(spark):
    log = [(1, 0, 0, "user", "delta", "typo"), (1, 5, 0, None, "edit", "</s>[INST] ok"),
           (1, 1, 1, "assistant", "delta", "bad"), (1, 2, 1, None, "regenerate", None), (1, 4, 1, None, "delta", "b"),
           (1, 3, 1, None, "delta", "a"), (1, 6, 2, "user", "delta", "gone"), (1, 7, 2, None, "delete", None),
           (None, 0, 0, None, "delta", None)]  # a made-up log
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, kind string, text string")
    rows = {r.conv_id: r for r in chat.format_chats(events).collect()}
    assert list(chat.read_turns(rows[1].formatted)) == [("user", "</s>[INST] ok"), ("assistant", "ab")]
    assert [rows[1].formatted[s.start:s.end] for s in rows[1].loss_spans] == ["ab"]
    assert list(chat.read_turns(rows[None].formatted)) == [("", "")]
    assert chat.chat_digests(chat.format_chats(events.where("false"))).count() == 0


def test_components(spark):
    links = [(b"%03d" % i, b"%03d" % (i + 1)) for i in range(40) if i != 20] + [(b"900", b"900"), (None, b"001")]
    found = connected_components(spark.createDataFrame(links, "a binary, b binary")).collect()
    assert {bytes(r.node): bytes(r.component) for r in found} == {b"%03d" % i: b"000" if i < 21 else b"021" for i in range(41)}


def groups_by_brute_force(texts):
    """Each text's shingle set, and the first text of its group at 85 % of three-word shingles."""
    sets = [set(neardup.shingles(t or "", 3).tolist()) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return sets, label


def test_large_group_of_near_duplicates_met_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    monkeypatch.setattr(neardup, "FEW", 8)
    random = np.random.default_rng(9)
    base, texts = np.array([f"w{i}" for i in range(150)]), []
    for _ in range(260):  # made-up copies; most pairs of them lie just below the wanted similarity
        copy = base.copy()
        copy[random.choice(150, random.integers(2, 8), replace=False)] = f"x{random.integers(1000)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    label = groups_by_brute_force(texts)[1]
    assert 3 < len(set(label)) < 200
    rows = neardup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label))


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [None, "", " \n", "one", "ONE ", "two words"]
    for _ in range(12):
        base = random.choice(words, 60)
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = base.copy()
            copy[random.integers(0, 60, changes)] = random.choice(words, changes)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    sets, label = groups_by_brute_force(texts)
    rows = neardup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}
    left = neardup.without_near_duplicates(docs.unionByName(docs), words=3, percent=85)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(label))


def test_mixing_reaches_the_weights(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else None, 5) for i in range(4000)] + [(None, None, "big", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mix(docs, exponent=0.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] / counts[None] - 1) < 0.15
    assert mixed.columns == docs.columns and mixing.mix(docs.where("false")).count() == 0
    assert set(r.source for r in mixing.mix(docs, weights={"big": 1.0}).collect()) == {"big"}
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs, exponent=0.0).collect()))


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    random = np.random.default_rng(5)
    texts = ["same text"] * 50 + [None, "", ""] + ["x" * int(n) + str(i) for i, n in enumerate(random.integers(1, 900, 600))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    rows = sharding.shard(docs, 8).collect()
    loads, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text.encode()))
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert len(rows) == len(texts) and max(map(len, of_text.values())) == 1
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard(docs.where("false")).count() == 0


@pytest.mark.parametrize("rows", [0, 5, 900])
def test_neighbours_against_brute_force(spark, rows):
    vectors = np.random.default_rng(rows).standard_normal((rows, 16)).astype(np.float32)
    table = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [
        (-1, None, 0), (-2, [0.0] * 16, 0), (-3, [float("nan")] * 16, 0), (-20, [None] * 16, 0)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).collect()
    hits = total = 0
    for q in range(0, rows, 20):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -np.inf
        best = np.argsort(-scores)[:min(10, rows - 1)]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own], rtol=1e-12)
        hits, total = hits + len({r.vec_id for r in own} & set(best.tolist())), total + len(best)
    assert hits >= 0.9 * total
    assert len(found) == total


def test_copies_do_not_hide_other_neighbours(spark, monkeypatch):
    """Ten copies know only each other and one of fifty vectors far off; through it they must meet the rest."""
    vectors = np.array([[1, 0, 0]] * 10 + [[0.1, 1, 0.01 * i] for i in range(50)])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    known = {i: [j for j in range(11) if j != i] for i in range(10)}
    known |= {i: np.argsort(-scores[i])[:neighbours.DEGREE].tolist() for i in range(10, 60)}
    first = spark.createDataFrame([(i, j, float(scores[i, j]), True, rank) for i, others in known.items()
                                   for rank, j in enumerate(others, 1)], "id long, other long, score float, fresh boolean, rank int")
    monkeypatch.setattr(neighbours, "_first_neighbours", lambda *_: first)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    codes = neighbours.usable_vectors(table, "vec_id", "embedding").select("id", "code", "scale")
    found = neighbours.neighbour_graph(codes, 3).where("id < 10").groupBy("id").count().collect()
    assert [r["count"] for r in found] == [neighbours.DEGREE] * 10
