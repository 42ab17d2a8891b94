"""Near-duplicate documents by sketches of exponentially spaced, truncated minima.

A document is the set of its word shingles. Each of its registers holds, for one
hash function, the logarithm of the smallest hash of the set, cut to one byte.
Registers of a union are the maxima of the registers, and equal registers are the
likelier the more two sets share. The search has these steps:

1. documents with the same set form one class, and only classes are compared;
2. bands of registers are hashed; every class is compared with one hub of each
   band value it has, which takes one pair per class and band;
3. a pair is first judged by the likelihood of its registers under the wanted
   similarity; pairs that may reach it are confirmed on their full shingle sets;
4. linked classes are joined to connected components;
5. where a band value still holds classes of different components, these are
   compared block by block within the tasks: few classes at once, many first with
   their likeliest partners, which joins most of a large group, then all still apart.

A pair at exactly the wanted similarity shares no band value, and is lost, with a
probability of ``(1 - similarity ** ROWS) ** BANDS``: under 1e-8 at 0.85, 3e-6 at 0.8.
The likelihood test of step 3 loses such a pair with a probability of about 3e-5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qafila.llm.components import connected_components
from qafila.llm.shared import arrow_rows, keep, nested, short_batches, unnested

BANDS, ROWS = 32, 5
#: Registers of a sketch; the first ``BANDS * ROWS`` form the bands, all serve to estimate.
REGISTERS = 512
#: Ratio between the minima that neighbouring register values stand for.
BASE = 1.1
#: A pair is dropped before confirmation if the wanted similarity is less likely
#: than the best-fitting one by more than this log ratio (4 standard deviations).
DOUBT = 8.0
#: Classes of one band value that are compared as one block, on average.
BLOCK = 1024
#: Classes on each side of a tile, a set of pairs that are confirmed together so that each of their texts is read once.
SIDE = 16
#: Up to so many classes of a band value are all compared at once, without looking for the likeliest partners first.
FEW = 64

_RANDOM = np.random.default_rng(20240229)
_ODD = (_RANDOM.integers(0, 2 ** 31, REGISTERS, dtype=np.uint64) * 2 + 1).astype(np.uint32)
_MASK = _RANDOM.integers(0, 2 ** 32, REGISTERS, dtype=np.uint64).astype(np.uint32)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z lower-cased; a shorter text is one run."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    runs = hashes[:len(hashes) - width + 1].copy()
    for i in range(1, width):
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - width + 1 + i]
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(runs ^ runs >> np.uint64(32))


def registers(sets: np.ndarray) -> bytes:
    """The sketch of a shingle set: truncated logarithms of its smallest hashes, larger for smaller minima."""
    low = np.full(REGISTERS, 2 ** 32 - 1, np.uint32)
    short = sets.astype(np.uint32)
    room = np.empty((min(128, len(short)), REGISTERS), np.uint32)  # small enough for a core's cache
    for at in range(0, len(short), 128):
        part = short[at:at + 128, None]
        hashed = np.bitwise_xor(part, _MASK, out=room[:len(part)])
        np.multiply(hashed, _ODD, out=hashed)
        np.minimum(low, hashed.min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2 ** 32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 20, 0, 255).astype(np.uint8).tobytes()


def may_reach(similarity: float, larger: np.ndarray, smaller: np.ndarray, equal: np.ndarray, size_a: np.ndarray,
              size_b: np.ndarray) -> np.ndarray:
    """Whether ``similarity`` is a likely one for pairs of sketches.

    ``larger``, ``smaller`` and ``equal`` count a pair's registers by comparison. With
    u and v the sets' shares of their summed sizes and J their similarity, a register of
    the first is larger with probability p(u - vJ), where p(x) = -log_b(1 - x (b-1) / b).
    """
    u = size_a / (size_a + size_b)
    v = 1 - u

    def likelihood(j: np.ndarray) -> np.ndarray:
        p = [-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j)]
        rest = 1 - p[0] - p[1]
        return sum(n * np.log(np.maximum(q, 1e-9)) for n, q in ((larger, p[0]), (smaller, p[1]), (equal, rest)))

    most = np.minimum(u / v, v / u)  # the similarity of sets of these sizes if one holds the other
    best = np.max([likelihood(most * x) for x in np.linspace(0, 1, 21)], axis=0)
    above = np.max([likelihood(similarity + (most - similarity) * x) for x in np.linspace(0, 1, 5)], axis=0)
    return (most >= similarity - 1e-9) & (above >= best - DOUBT)


def sketches(docs: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """Per document: id, hash of the text, set size, the set's 128-bit fingerprint (``node``) and registers."""
    @F.pandas_udf("n_shingles long, node binary, registers binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for content in texts:
                found = shingles(content, words)
                known = len(found) > 0
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()) if known else None,
                             registers(found) if known else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "registers"])

    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                       sketch(content).alias("s")).select("doc_id", "text_key", "s.*")


def text_key(text: Column) -> Column:
    """A 128-bit name of a text; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _bands(classes: DataFrame) -> DataFrame:
    """One row per class and band value; the value is a hash of the band's number and registers."""
    values = [F.struct(F.lit(i).alias("nr"), F.xxhash64(F.lit(i), F.substring("registers", i * ROWS + 1, ROWS))
                       .alias("band")) for i in range(BANDS)]
    return classes.select("node", F.explode(F.array(*values)).alias("v")).select("node", "v.*")


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose registers allow the similarity."""
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        first, second = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, REGISTERS) for x in (a, b))
        larger, smaller = (first > second).sum(axis=1), (first < second).sum(axis=1)
        return pd.Series(may_reach(similarity, larger, smaller, REGISTERS - larger - smaller, size_a.to_numpy(float),
                                   size_b.to_numpy(float)))

    for end in "ab":
        own = classes.select(F.col("node").alias(end), F.col("registers").alias(f"r_{end}"),
                             F.col("n_shingles").alias(f"n_{end}"))
        pairs = pairs.join(own, end)
    return pairs.where(likely("r_a", "r_b", "n_a", "n_b")).select("a", "b")


def _hub_tiles(pairs: DataFrame) -> DataFrame:
    """Pairs of classes with their hubs, in tiles: ``nodes``, and the places ``x`` and ``y`` in it of each pair."""
    sizes = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / (2 * SIDE)).alias("parts"))
    tiles = (pairs.join(sizes, "b").groupBy("b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
             .agg(F.collect_list("a").alias("others")))
    others = F.size("others")
    return tiles.select(F.concat(F.array("b"), "others").alias("nodes"), F.sequence(F.lit(1), others).alias("x"),
                        F.array_repeat(F.lit(0), others).alias("y"))


def _tiles(node: np.ndarray, p: np.ndarray, q: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The pairs of places ``p, q`` in ``node``, in tiles of at most :data:`SIDE` classes on each side."""
    rows, columns = (np.unique(end, return_inverse=True)[1] // SIDE for end in (p, q))
    order = np.lexsort((columns, rows))
    cuts = np.flatnonzero(np.diff(rows[order]) | np.diff(columns[order])) + 1
    for tile in np.split(order, cuts) if len(order) else []:
        places, at = np.unique(np.concatenate([p[tile], q[tile]]), return_inverse=True)
        yield [node[i] for i in places], at[:len(tile)], at[len(tile):]


def _confirmed(tiles: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str, words: int,
               percent: int) -> DataFrame:
    """The pairs (``a, b``) of the tiles whose full sets share at least ``percent`` of their union."""
    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for nodes, x, y, places, contents in batch.itertuples(index=False):
                sets = {at: shingles(content, words) for at, content in zip(places, contents)}
                for i, j in zip(x, y):
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                        found.append((nodes[i], nodes[j]))
            yield pd.DataFrame(found, columns=["a", "b"])

    tiles = keep(tiles.withColumn("tile", F.monotonically_increasing_id()), "tiles")
    ends = tiles.select("tile", F.posexplode("nodes").alias("at", "node"))
    wanted = classes.join(ends.select("node").distinct(), "node").select("node", "text_key", "text_of")
    # the text is taken from one document; a join by text alone would gather all its copies in one task
    own = docs.select(text_key(F.col(text)).alias("key"), F.col(doc_id).alias("of"),
                      F.coalesce(F.col(text), F.lit("")).alias("content"))
    texts = (own.join(wanted, (F.col("key") == F.col("text_key")) & F.col("of").eqNullSafe(F.col("text_of")))
             .dropDuplicates(["node"]).select("node", "content"))
    filled = (ends.join(keep(texts, "texts"), "node").groupBy("tile")
              .agg(F.collect_list(F.struct("at", "content")).alias("t")).join(tiles, "tile")
              .select("nodes", "x", "y", F.col("t.at").alias("places"), F.col("t.content").alias("contents")))
    with arrow_rows(docs.sparkSession, 16):  # a row holds the texts of a tile
        return keep(filled.mapInPandas(close, "a binary, b binary"), "links")


def _judge_block(values: np.ndarray, size: np.ndarray, component: np.ndarray, left: np.ndarray, right: np.ndarray,
                 nr: int, similarity: float, best_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Likely pairs between two blocks of one band value, across components, that share no earlier band."""
    banded = BANDS * ROWS
    # a register is equal at least as often as the sets are similar; six standard deviations of doubt
    least = banded * similarity - 6 * np.sqrt(banded * similarity * (1 - similarity))
    if len(left) * len(right) <= 4096:
        equal = (values[left, None, :banded] == values[None, right, :banded]).sum(axis=2)
    else:
        equal = np.zeros((len(left), len(right)), np.uint8)
        for one, other in zip(values[left, :banded].T.copy(), values[right, :banded].T.copy()):
            equal += one[:, None] == other[None, :]
    x, y = np.nonzero((equal >= least) & (component[left][:, None] != component[right][None, :]))
    x, y = left[x], right[y]
    bands = values[:, :banded].reshape(-1, BANDS, ROWS)
    for earlier in range(nr):  # such pairs are judged there
        value = (bands[:, earlier].astype(np.int64) << np.arange(0, 8 * ROWS, 8)).sum(axis=1)
        new = value[x] != value[y]
        x, y = x[new], y[new]
    found = []
    for at in range(0, len(x), 20_000):
        p, q = x[at:at + 20_000], y[at:at + 20_000]
        same, larger = (values[p] == values[q]).sum(axis=1), (values[p] > values[q]).sum(axis=1)
        likely = may_reach(similarity, larger, REGISTERS - larger - same, same, size[p], size[q])
        found.append(np.stack([p[likely], q[likely], same[likely]]))
    p, q, same = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    if best_only and len(p):
        order = np.argsort(-same, kind="stable")
        pick = np.union1d(*(order[np.unique(end[order], return_index=True)[1]] for end in (p, q)))
        p, q = p[pick], q[pick]
    return p, q


def _across(shared: DataFrame, classes: DataFrame, components: DataFrame, similarity: float,
            best_only: bool) -> DataFrame:
    """Tiles of likely pairs of classes that share a band value but not a component; or each class's likeliest only.

    A band value's classes are dealt into blocks, those of its largest component apart
    from the rest. Blocks meet in pairs, in rows of bounded size, within which the classes
    are judged; blocks of the largest component need not meet each other. Band values of
    at most :data:`FEW` classes give all their pairs in the call for the likeliest, and none after.
    """
    labelled = (shared.select("node", "nr", "band").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    mixed = (labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
             .groupBy("band").agg(F.sum("size").alias("n"), F.max(F.struct("size", "component")).alias("largest"))
             .where((F.col("n") > F.col("largest.size")) & (F.lit(best_only) | (F.col("n") > FEW)))
             .select("band", "n", F.col("largest.component").alias("largest"),
                     F.ceil(F.col("largest.size") / BLOCK).alias("first"),
                     F.ceil((F.col("n") - F.col("largest.size")) / BLOCK).alias("rest")))
    joined, drawn = F.col("component") == F.col("largest"), F.xxhash64("node")
    members = ["at", "node", "component", "registers", "n_shingles"]
    rows = (labelled.join(mixed, "band").join(classes.select("node", "registers", "n_shingles"), "node")
            .withColumn("at", F.when(joined, F.pmod(drawn, "first")).otherwise(F.col("first") + F.pmod(drawn, "rest")))
            .withColumn("other", F.explode(F.sequence(F.when(joined, F.col("first")).otherwise(F.lit(0)),
                                                      F.col("first") + F.col("rest") - 1)))
            .groupBy("band", "nr", "n", F.least("at", "other").alias("i"), F.greatest("at", "other").alias("j"))
            .agg(F.collect_list(F.struct(*members)).alias("m"))
            .select("nr", "n", "i", "j", *(F.col(f"m.{c}").alias(c) for c in members)))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for nr, n, i, j, at, node, component, sketch, size in batch.itertuples(index=False):
                at, values = np.asarray(at), np.frombuffer(b"".join(sketch), np.uint8).reshape(-1, REGISTERS)
                own = np.unique(np.array(component, dtype=object), return_inverse=True)[1]
                x, y = _judge_block(values, np.asarray(size, float), own, np.flatnonzero(at == i),
                                    np.flatnonzero(at == j), nr, similarity, best_only and n > FEW)
                if i == j and len(x):  # a block that meets itself finds its pairs both ways round
                    x, y = np.unique(np.sort(np.stack([x, y]), axis=0), axis=1)
                found += _tiles(node, x, y)
            yield pd.DataFrame(found, columns=["nodes", "x", "y"])

    return rows.mapInPandas(judge, "nodes array<binary>, x array<int>, y array<int>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct ``words``-word shingles.

    Returns one row per document: ``doc_id, text_key`` (name of its text),
    ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
    (whether that is its own). Groups are transitive. Texts of fewer words are one
    shingle; null, empty and blank texts have none and stay alone. Rows without an
    id take part; a group of only such rows has a null ``component_id`` and its rows
    are kept. Repeated rows fall into one group, an empty table gives an empty
    result, and other input columns are not carried.
    """
    short_batches(docs.sparkSession)
    rows = keep(sketches(docs, words, doc_id, text), "sketches")
    classes = keep(rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        F.min(F.struct("text_key", "doc_id")).alias("source"), F.min("doc_id").alias("low_id"))
        .select("node", "n_shingles", "registers", "low_id", "source.text_key", F.col("source.doc_id").alias("text_of")),
        "classes")

    bands = _bands(classes)
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keep(bands.join(hubs.drop("n"), "band"), "shared-bands")
    to_hub = shared.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    similarity = percent / 100
    likely = keep(_likely(to_hub, classes, similarity), "pairs")
    links = _confirmed(_hub_tiles(likely), classes, docs, doc_id, text, words, percent)
    components = keep(connected_components(links), "components")
    for best_only in (True, False):
        with arrow_rows(docs.sparkSession, 8):  # a row holds two blocks
            more = keep(_across(shared, classes, components, similarity, best_only), "tiles")
        if more.isEmpty():
            continue
        found = _confirmed(more, classes, docs, doc_id, text, words, percent)
        if not found.isEmpty():
            links = links.unionByName(found)
            components = keep(connected_components(links), "components")

    grouped = (classes.select("node", "low_id").join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lowest = grouped.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("node", "component_id")
    alone = F.col("node").isNull()
    return (rows.join(named, "node", "left")
            .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows equal in id and text count as one. Texts without words are all alike here
    only if their ids are too. Columns are unchanged.
    """
    groups = near_duplicates(docs, words, percent, doc_id, text)
    chosen = groups.where("kept").select("doc_id", "text_key").distinct()
    keyed = nested(docs, id=F.col(doc_id), key=text_key(F.col(text)))
    left = keyed.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_semi")
    return unnested(left.dropDuplicates(["id", "key"]), docs.columns)
