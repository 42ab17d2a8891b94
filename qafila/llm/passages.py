"""Passages that documents share, found in suffix trees that are split by prefix.

Every place in a text starts a suffix, and two places start the same passage if their suffixes
hang below one deep node of the suffix tree. The tree of a whole corpus fits nowhere, so the
suffixes are dealt into groups by a prefix, and a tree is built for many small groups at once:

1. A suffix is filed under one short run of words from its first ``window`` words: the one with the smallest
   hash. Suffixes that start the same passage are filed alike, and neighbouring suffixes mostly
   are too, so that their text is sent once. Runs found in a single text are dropped there and then.
2. A group that fits in memory is sorted as a suffix tree. Its nodes at ``window`` words or deeper are
   the passages; all their places but those of the first document are marked.
3. A larger group is split by a longer prefix, the whole window. All suffixes of such a part are below
   one deep node, so an aggregate finds its first document without a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from qafila.llm.neardup import text_key
from qafila.llm.shared import keep, short_batches
from qafila.llm.suffixes import number_words, prefix_ranks, shared_prefix

#: Words of the run that a suffix is filed under.
RUN = 8
#: Texts that share a run up to which the group is sorted in memory.
MOST_TEXTS = 4_000
#: Words that are sorted together; a group may exceed them.
TOGETHER = 200_000
#: Stands for the id of a row without one: later than all others.
LAST = 2 ** 63 - 1

_FILED = pa.schema({"run": pa.int64(), "text_key": pa.binary(), "owner": pa.int64(), "places": pa.list_(pa.int64()),
                    "words": pa.binary()})
_SPANS = pa.schema({"text_key": pa.binary(), "start": pa.int64(), "end": pa.int64()})


def file_suffixes(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs that suffixes are filed under: their hashes, and the first and last suffix of each."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(RUN, window)
    runs = hashes[:len(words) - width + 1].copy()
    for i in range(1, width):
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(runs) + i]
    runs ^= runs >> np.uint64(32)
    smallest, reach = np.arange(len(runs)), 1
    while reach < window - width + 1:  # of equal runs the first counts
        step = min(reach, window - width + 1 - reach)
        one, other = smallest[:-step], smallest[step:]
        smallest, reach = np.where(runs[other] < runs[one], other, one), reach + step
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    last = np.concatenate([first[1:], [len(smallest)]]) - 1
    return runs[smallest[first]].view(np.int64), first, last


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """``text_key, run``: the runs under which the suffixes of each text are filed."""
    schema = pa.schema({"text_key": pa.binary(), "run": pa.int64()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = [], [np.empty(0, np.int64)]
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (content.as_py() or b"").split()
                if len(words) >= window:
                    runs.append(np.unique(file_suffixes(words, window)[0]))
                    keys += [key] * len(runs[-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(np.concatenate(runs))], schema=schema)

    return docs.select("text_key", F.col("text").cast("binary")).mapInArrow(find, from_arrow_schema(schema)).distinct()


def _filed(texts: DataFrame, window: int) -> DataFrame:
    """For each of a text's ``runs``, its suffixes filed there: the ``words`` that neighbouring ones span, and all ``places``
    of these words. A text that goes round in a loop has few such rows with many places.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, owner, content, wanted in zip(*(batch.column(i) for i in range(4))):
                words = content.as_py().split()
                runs, first, last = file_suffixes(words, window)
                places: dict[tuple[int, bytes], list[int]] = {}
                for i in np.flatnonzero(np.isin(runs, wanted.values.to_numpy())):
                    span = b" ".join(words[first[i]:last[i] + window])
                    places.setdefault((runs[i], span), []).append(first[i])
                rows += [(run, key.as_py(), owner.as_py(), at, span) for (run, span), at in places.items()]
            columns = zip(*rows) if rows else [()] * len(_FILED)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _FILED.types)],
                                             schema=_FILED)

    return texts.select("text_key", "owner", F.col("text").cast("binary"), "runs").mapInArrow(
        cut, from_arrow_schema(_FILED))


def later_places(owners: list[int], texts: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of suffixes whose first ``window`` words also start one of a smaller owner: text, first, last."""
    words, starts = number_words(texts)
    ranks = prefix_ranks(words, window)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(words))))
    long_enough = np.flatnonzero(np.arange(len(words)) + window < np.append(starts[1:], len(words))[text])
    leaves = long_enough[np.argsort(ranks[-1][long_enough], kind="stable")]
    if not len(leaves):
        return leaves, leaves, leaves
    node = np.concatenate([[0], np.flatnonzero(shared_prefix(ranks, leaves[:-1], leaves[1:]) < window) + 1])
    owner = np.array(owners, np.int64)[text[leaves]]
    first_owner = np.repeat(np.minimum.reduceat(owner, node), np.diff(np.append(node, len(leaves))))
    later = np.sort(leaves[owner > first_owner])
    cut = np.flatnonzero(np.diff(later) > 1) + 1  # the ends of texts hold no suffix that is long enough
    first, last = (later[np.append(at, end).astype(int)] if len(later) else later
                   for at, end in (([0, *cut], []), (cut - 1, [len(later) - 1])))
    return text[first], first - starts[text[first]], last - starts[text[first]]


def _in_trees(filed: DataFrame, window: int) -> DataFrame:
    """Words ``start`` to ``end`` of texts that repeat an earlier document, from a suffix tree of each group."""
    def sort(groups: list[tuple]) -> pa.RecordBatch:
        text, first, last = later_places([g[2] for g in groups], [g[4] for g in groups], window)
        spans = [(groups[i][1], a + at, b + at + window) for i, a, b in zip(text, first, last) for at in groups[i][3]]
        columns = zip(*spans) if spans else [()] * len(_SPANS)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _SPANS.types)], schema=_SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > TOGETHER and row[0] != groups[-1][0]:
                    yield sort(groups)
                    groups, size = [], 0
                groups.append((*row[:4], row[4].split()))
                size += len(groups[-1][4])
        if groups:
            yield sort(groups)

    return filed.repartition("run").sortWithinPartitions("run").mapInArrow(run, from_arrow_schema(_SPANS))


def _by_whole_window(filed: DataFrame, window: int) -> DataFrame:
    """The same for large groups, split by the whole window."""
    schema = pa.schema({"window": pa.binary(), "text_key": pa.binary(), "owner": pa.int64(),
                        "starts": pa.list_(pa.int64())})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, key, owner, places, content in zip(*(c.to_pylist() for c in batch.columns)):
                ends = [0, *accumulate(len(w) + 1 for w in content.split())]
                rows += [(xxhash.xxh3_128_digest(content[ends[i]:ends[i + window] - 1]), key, owner,
                          [at + i for at in places]) for i in range(len(ends) - window)]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    windows = keep(filed.mapInArrow(name, from_arrow_schema(schema)), "common-windows")
    first = windows.groupBy("window").agg(F.min("owner").alias("first_owner"))
    return (windows.join(first, "window").where("owner > first_owner")
            .select("text_key", F.explode("starts").alias("start")).withColumn("end", F.col("start") + window))


def shared_passages(docs: DataFrame, window: int) -> DataFrame:
    """``text_key, doc_id, spans``: where distinct texts repeat passages of texts that have a smaller id.

    ``docs`` has ``doc_id, text, text_key``. ``doc_id`` is the smallest id of the rows with the text.
    """
    owners = docs.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    runs = keep(_runs(docs, window), "runs")
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = keep(runs.join(shared, "run"), "shared-runs")
    wanted = shared.groupBy("text_key").agg(F.collect_list("run").alias("runs")).join(owners, "text_key")
    texts = docs.join(wanted.withColumnRenamed("text_key", "_key").withColumnRenamed("doc_id", "_id"),
                      (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    filed = keep(_filed(texts.withColumn("owner", F.coalesce("doc_id", F.lit(LAST))), window), "filed-suffixes")
    large = shared.where(F.col("texts") > MOST_TEXTS).select("run").distinct()
    spans = _in_trees(filed.join(large, "run", "left_anti"), window)
    if not large.isEmpty():
        spans = spans.unionByName(_by_whole_window(filed.join(large, "run", "left_semi").select(filed.columns), window))
    return (spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
            .join(owners, "text_key"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Take out every word in a passage of ``window`` words that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed`` and ``kept``: the other words, joined by single spaces. Passages are
    judged on the input, not on what is left. Words are separated by ASCII white space and compared
    exactly. Null, empty and blank texts have no words. Rows without an id come after all others and leave
    each other alone, as rows with equal ids do; an empty table gives an empty result; other
    columns are not carried. A text is held whole by one task at a time.
    """
    short_batches(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       text_key(F.col(text)).alias("text_key"))
    # copies of a text with a smaller id lose all their passages; they are told by id and name, without the text
    names = keep(docs.select("doc_id", "text_key"), "text-names")
    first = names.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = names.join(first, "text_key").where(
        "doc_id > first or (doc_id is null and first is not null)").select("doc_id", "text_key").distinct()
    none = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    marked = copies.select("text_key", "doc_id", none.alias("spans")).unionByName(shared_passages(docs, window))
    marked = keep(marked.select(F.col("text_key").alias("_key"), F.col("doc_id").alias("_id"), "spans",
                                F.col("spans").isNull().alias("copy")), "repeated-passages")
    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content, copy, starts, ends in zip(*(batch.column(i) for i in range(5))):
                words = (content.as_py() or b"").split()
                n = len(words)
                if copy.as_py() and n >= window:
                    words = []
                elif starts.is_valid:
                    kept = np.ones(n, bool)
                    for start, end in zip(starts.as_py(), ends.as_py()):
                        kept[start:end] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                rows.append((name.as_py(), n, n - len(words), b" ".join(words)))
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, schema.types)], schema=schema)

    joined = docs.join(marked, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return (joined.select("doc_id", F.col("text").cast("binary"), "copy", "spans.start", "spans.end")
            .mapInArrow(remove, from_arrow_schema(schema)).withColumn("kept", F.col("kept").cast("string")))
