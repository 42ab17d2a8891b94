"""Stretches of text that repeat themselves periodically, found as maximal pairs.

Generated and scraped texts often end in a loop. Each document's suffixes are sorted, and
the tree of the intervals of equal prefixes is walked from the longest prefixes to the
shortest. An interval's places are kept in lists with the word to their left. Two places of
different children with different words to their left are a maximal pair: their common
prefix cannot be longer to either side. Where the places lie no further apart than the
prefix is long, the pair spans exactly one run, and their distance is its period.

Between the two occurrences that span a run with its smallest period no third one starts,
for the run would then have a smaller period. So each place is paired only with its
neighbours in the other child's list, and the smaller list is merged into the larger one.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from qafila.llm.shared import short_batches
from qafila.llm.suffixes import number_words, prefix_ranks, shared_prefix

#: Words of the texts that are sorted together.
TOGETHER = 500_000

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def maximal_pairs(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, distance)`` of pairs no further apart than their common prefix, of ``shortest`` words or more."""
    ranks = prefix_ranks(words)
    level = min(len(ranks), shortest.bit_length()) - 1
    sizes = np.bincount(ranks[level])
    places = np.flatnonzero(sizes[ranks[level]] > 1)
    places = places[np.argsort(ranks[-1][places])]
    if not len(places):
        return []
    common = shared_prefix(ranks, places[:-1], places[1:])
    left = dict(zip(places.tolist(), words[places - 1].tolist()))  # before the first word stands the last end mark
    found = []

    def join(one: list[int], other: list[int], length: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for place in small:
            at = bisect(large, place)
            for neighbour in large[max(at - 1, 0):at + 1]:
                distance = abs(place - neighbour)
                if distance <= length and left[place] != left[neighbour]:
                    found.append((min(place, neighbour), distance + length, distance))
        if 8 * len(small) < len(large):
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    intervals, between = [[int(places[0])]], []
    for place, length in zip(places[1:].tolist(), common.tolist()):
        while between and between[-1] >= length:
            last = intervals.pop()
            intervals[-1] = join(intervals[-1], last, between.pop())
        if length >= shortest:
            intervals.append([place])
            between.append(length)
        else:
            intervals = [[place]]
    while between:
        last = intervals.pop()
        intervals[-1] = join(intervals[-1], last, between.pop())
    return found


def find_runs(texts: list[list[bytes]], shortest: int) -> list[list[tuple[int, int, int]]]:
    """Per text, its runs ``(start, length, smallest period)`` of at least ``shortest`` words and two periods."""
    words, starts = number_words(texts, apart=True)
    runs: dict[tuple[int, int], int] = {}
    for start, length, distance in maximal_pairs(words, (shortest + 1) // 2):
        if length >= shortest:
            runs[start, length] = min(distance, runs.get((start, length), distance))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in sorted(runs.items(), key=lambda r: (r[0][0], r[1])):
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[text].append((start - int(starts[text]), length, period))
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside all runs or in a run's first period only."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, shortest: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of words in every document and reduce each to its first period.

    A run repeats with its smallest period at least twice, has ``shortest`` words or more, and cannot be
    extended. Returns ``doc_id, n_words, runs`` (``start, length, period`` in words, by start, then period) and
    ``collapsed``: the words outside the repeats, joined by single spaces. Words are separated by ASCII white
    space. Null, empty and blank texts have no words and no runs. Rows without or with equal ids are
    judged one by one; an empty table gives an empty result; other columns are not carried. Each text is
    handled whole within one task, with some 200 bytes a word for a long one.
    """
    short_batches(docs.sparkSession)
    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.binary()})

    def judge(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(texts, shortest)
        ends = np.cumsum([0] + [len(r) for r in runs])
        flat = np.array([run for r in runs for run in r], np.int64).reshape(-1, 3)
        spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUN))
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
            pa.array([b" ".join(without_repeats(t, r)) for t, r in zip(texts, runs)], pa.binary())], schema=schema)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(name)
                texts.append((content.as_py() or b"").split())
                size += len(texts[-1])
                if size > TOGETHER:
                    yield judge(ids, texts)
                    ids, texts, size = [], [], 0
            yield judge(ids, texts)

    found = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        collapse, from_arrow_schema(schema))
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
