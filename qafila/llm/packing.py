"""Packing tokenized documents into fixed-length training sequences with little padding.

A document longer than a sequence is cut into full sequences and one shorter
first piece; shorter documents stay whole. How the pieces share sequences is
planned on the histogram of their lengths, which has at most ``capacity`` rows
however large the corpus is:

1. lengths above an eighth of a sequence are sorted and dealt into groups of
   equal cardinality, each rounded up to its longest member (linear grouping);
2. combinations of these few sizes that fill a sequence best are chosen and
   repeated as often as the groups allow;
3. real lengths take the places of the rounded ones, which frees some room;
4. short pieces go, longest first, into the smallest room that holds them.

The plan says, for each length, which ranks among the pieces of that length go
to which sequences. Tasks number their own pieces per length, so that placing
the corpus needs no sort and no task that sees all pieces.
"""

from __future__ import annotations

import functools
import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from qafila.llm.shared import keep, short_batches
from qafila.llm.tokens import read_tokenizer

#: Groups of equal cardinality into which the long pieces are dealt.
SIZE_GROUPS = 2048
#: The split of byte-level BPE vocabularies, written without backtracking.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_encoding(text: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE tokenizer definition; its token ids are merge ranks."""
    definition = json.loads(text)
    if (definition.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or definition.get("normalizer"):
        raise ValueError("packing needs a byte-level BPE tokenizer without a normalizer")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in definition["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in definition["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1)
def _encoding(text: str) -> tiktoken.Encoding:
    return byte_encoding(text)


def _best_filling(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """The largest size left, with the sizes that fill the rest of a sequence best, large ones preferred.

    Sums that can be reached are the set bits of an integer.
    """
    seed = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[seed]
    reached, within = [1], (1 << room + 1) - 1
    steps: list[int] = []
    for i in range(seed, len(sizes)):
        for _ in range(min(left[i] - (i == seed), room // sizes[i])):
            steps.append(i)
            reached.append((reached[-1] | reached[-1] << sizes[i]) & within)
        if reached[-1] >> room:
            break
    target = reached[-1].bit_length() - 1
    chosen, k = Counter([seed]), len(steps)
    while target:
        while reached[k - 1] >> target & 1:
            k -= 1
        k -= 1
        chosen[steps[k]] += 1
        target -= sizes[steps[k]]
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``histogram[length]`` pieces of each length into sequences of ``capacity`` tokens.

    Returns rows (length, first rank, first sequence, offset): from that rank on,
    pieces of the length go one each to successive sequences, at the offset.
    """
    rows: list[tuple[int, int, int, int]] = []
    placed: Counter = Counter()
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    sequences = 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        rows.append((length, placed[length], first, offset))
        placed[length] += count

    if full := histogram.get(capacity, 0):
        place(capacity, full, 0, 0)
        sequences = full

    # 1. groups of equal cardinality; a group is a list of [length, count], longest first
    long = [(n, histogram[n]) for n in sorted(histogram, reverse=True) if capacity // 8 < n < capacity]
    each = max(1, -(-sum(c for _, c in long) // SIZE_GROUPS))
    groups: list[list[list[int]]] = []
    free = 0
    for length, count in long:
        while count:
            if not free:
                groups.append([])
                free = each
            took = min(free, count)
            groups[-1].append([length, took])
            free, count = free - took, count - took
    sizes = [g[0][0] for g in groups]
    left = [sum(c for _, c in g) for g in groups]

    while any(left):
        # 2. a combination of the rounded sizes, as often as they last
        chosen = _best_filling(sizes, left, capacity)
        times = min(left[i] // n for i, n in chosen.items())
        slots = [i for i, n in chosen.items() for _ in range(n)]
        for i in slots:
            left[i] -= times
        # 3. real pieces in these places, in runs of sequences with the same lengths
        drawn: list[list[list[int]]] = []
        for i in slots:
            need, own = times, []
            while need:
                took = min(need, groups[i][0][1])
                own.append([groups[i][0][0], took])
                groups[i][0][1] -= took
                need -= took
                if not groups[i][0][1]:
                    groups[i].pop(0)
            drawn.append(own)
        while drawn[0]:
            run, offset = min(own[0][1] for own in drawn), 0
            for own in drawn:
                place(own[0][0], run, sequences, offset)
                offset += own[0][0]
                own[0][1] -= run
                if not own[0][1]:
                    own.pop(0)
            rooms[capacity - offset].append((sequences, run))
            sequences += run

    # 4. short pieces, best fit
    sized = sorted(rooms)
    for length in sorted((n for n in histogram if n <= capacity // 8), reverse=True):
        count = histogram[length]
        while count:
            at = bisect_left(sized, length)
            if at == len(sized):  # no room: open as many sequences as the rest of this length fills
                opened = max(1, count * length // capacity)
                rooms[capacity].append((sequences, opened))
                sized.append(capacity)
                sequences += opened
            room = sized[at]
            first, run = rooms[room].pop()
            took = min(run, count)
            place(length, took, first, capacity - room)
            count -= took
            if took < run:
                rooms[room].append((first + took, run - took))
            if not rooms[room]:
                sized.pop(at)
            if rest := room - length:
                if not rooms[rest]:
                    sized.insert(bisect_left(sized, rest), rest)
                rooms[rest].append((first, took))
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


PIECES = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                    "token_ids": pa.binary(), "task": pa.int32(), "nth": pa.int64()})


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_token: int, capacity: int, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token ids per piece, with the piece's number among those of its length in the same task."""
    definition = read_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, task = _encoding(definition), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            out = []
            for doc, content in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(encoding.encode_to_numpy(content, allowed_special="all"), end_token).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    out.append((doc, piece, a, b - a, ids[a:b].tobytes(), task, seen[b - a]))
                    seen[b - a] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PIECES.types)],
                                             schema=PIECES)

    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).cast("long"), content).mapInArrow(cut, from_arrow_schema(PIECES))


def pack(docs: DataFrame, tokenizer_path: str, end_token: int, capacity: int = 1024, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0). Each document ends with ``end_token``, so an empty or null text
    is a piece of one token. Null and repeated ids are packed like any other row;
    an empty table gives an empty result; other input columns are not carried.
    """
    short_batches(docs.sparkSession)
    pieces = keep(tokenized_pieces(docs, tokenizer_path, end_token, capacity, doc_id, text), "pieces")
    counts = keep(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        # (length, rank) as one number: a rank stays far below 2 ** 48
        at = np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | rank, side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 2] + rank - plan[at, 1], "offset": plan[at, 3]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "token_ids", "place.sequence_id", "place.offset"))
