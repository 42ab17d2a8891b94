"""Approximate nearest neighbours by a neighbour graph (NN-descent) and greedy search in it.

A neighbour of a neighbour is likely a neighbour. Starting from neighbours found within
random cells, each round lets the neighbours of every node, in both directions, meet and
take each other as neighbours where they are nearer than the ones they have; only pairs of
which one is new meet. A search starts at a query's own neighbours and goes on to the
neighbours of the nearest nodes found, until no nearer one turns up.

Vectors travel as one byte per component. Final scores are computed from the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from qafila.llm.shared import keep

#: Neighbours kept per node.
DEGREE = 40
#: Rounds of neighbours of neighbours; fewer if nearly nothing changes any more.
ROUNDS = 6
#: Nearest nodes that a search remembers and goes on from. With :data:`DEGREE` it gets stuck among near ones too early.
REACH = 160
#: Random partitions of the vectors for the first neighbours, and vectors in a cell.
PARTITIONS, CELL = 4, 400
#: Nodes that come to a node's meeting from outside its own neighbours; if more name it, it holds several.
GUESTS = 60

FOUND = pa.schema({"id": pa.int64(), "other": pa.int64(), "score": pa.float32()})


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id, vector, code, scale``: finite, non-zero vectors, one for each id.

    Of an id's different vectors the smallest counts. Vectors of different lengths have no inner
    product and raise an error. ``code`` holds the components as signed bytes, in units of ``scale``.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    good = table.where(F.col(vec_id).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"))
    shortest, longest = good.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} components; all need the same number")

    @F.pandas_udf("code binary, scale float")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        values = np.stack(vectors.to_numpy()).astype(np.float64)
        scale = np.abs(values).max(axis=1) / 127
        codes = np.rint(values / scale[:, None]).astype(np.int8)
        return pd.DataFrame({"code": [c.tobytes() for c in codes], "scale": scale})

    return (good.groupBy("id").agg(F.min("vector").alias("vector"))
            .withColumn("c", encode("vector")).select("id", "vector", "c.*"))


def meet(members: DataFrame, codes: DataFrame) -> DataFrame:
    """Let the members of each group (``g, h``) find the nearest of the others: ``id, other, score``.

    Members that ``ask`` look among those that ``answer``; of a pair, one must be ``fresh``.
    Each takes the :data:`DEGREE` nearest that are nearer than ``low``. As a node keeps no more
    neighbours than that, whoever is passed over here could not have become one.
    """
    columns = ["g", "h", "id", "ask", "answer", "fresh", "low", "scale", "code"]

    def within(group: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = np.flatnonzero(group["ask"]), np.flatnonzero(group["answer"])
        values = group["code"].astype(np.float32) * group["scale"][:, None]
        scores = values[a] @ values[b].T
        ids, fresh = group["id"], group["fresh"]
        barred = (ids[a][:, None] == ids[b]) | ~(fresh[a][:, None] | fresh[b]) | (scores <= group["low"][a][:, None])
        scores[barred] = -np.inf
        n = min(DEGREE, len(b))
        best = np.argpartition(-scores, n - 1, axis=1)[:, :n] if n < len(b) else np.tile(np.arange(len(b)), (len(a), 1))
        row, column = np.nonzero(np.take_along_axis(scores, best, 1) > -np.inf)
        chosen = best[row, column]
        return ids[a][row], ids[b][chosen], scores[row, chosen]

    def arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        out = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns[:-1]}
        return out | {"code": np.frombuffer(b"".join(batch.column("code").to_pylist()), np.int8).reshape(len(batch), -1)}

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[dict[str, np.ndarray]] = []  # the last group may go on in the next batch

        def finish(parts: list[dict[str, np.ndarray]], whole: bool) -> Iterator[pa.RecordBatch]:
            data = {c: np.concatenate([p[c] for p in parts]) for c in columns}
            change = np.flatnonzero((np.diff(data["g"]) != 0) | (np.diff(data["h"]) != 0)) + 1
            bounds = [0, *change.tolist(), *([len(data["g"])] if whole else [])]
            found = []
            for start, end in zip(bounds, bounds[1:]):
                group = {c: v[start:end] for c, v in data.items()}
                if group["ask"].any() and group["answer"].any():
                    found.append(within(group))
            rest[:] = [] if whole else [{c: v[bounds[-1]:] for c, v in data.items()}]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x), t) for x, t in zip(zip(*found), FOUND.types)], schema=FOUND)

        for batch in batches:
            if len(batch):
                yield from finish([*rest, arrays(batch)], False)
        if rest:
            yield from finish(rest, True)

    placed = (members.join(codes.select("id", "code", "scale"), "id").select(*columns)
              .repartition("g", "h").sortWithinPartitions("g", "h"))
    return placed.mapInArrow(meetings, from_arrow_schema(FOUND))


def nearest(found: DataFrame, count: int) -> DataFrame:
    """Each id's ``count`` nearest; one found again stays no longer fresh if it was not."""
    once = found.repartition("id").groupBy("id", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "other"))
    return once.withColumn("rank", rank).where(F.col("rank") <= count)


def _members(everyone: Column | bool = True) -> list[Column]:
    flag = F.lit(True) if everyone is True else everyone
    return [flag.alias("ask"), flag.alias("answer")]


def _first_neighbours(codes: DataFrame, dimension: int, rows: int) -> DataFrame:
    """Neighbours within the cells of random partitions; a crowded cell is split at random."""
    bits = max(0, int(np.ceil(np.log2(max(1, rows / CELL)))))
    planes = np.random.default_rng(7).standard_normal((PARTITIONS, bits, dimension)).astype(np.float32)

    @F.pandas_udf("array<long>")
    def cells(code: pd.Series) -> pd.Series:
        values = np.frombuffer(b"".join(code), np.int8).reshape(len(code), -1).astype(np.float32)
        sides = np.einsum("tbd,nd->ntb", planes, values) > 0
        return pd.Series((sides * (1 << np.arange(bits))).sum(axis=2).astype(np.int64).tolist())

    placed = codes.select("id", F.posexplode(cells("code")).alias("t", "cell"))
    crowd = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("t", "cell")) / (2 * CELL))
    members = placed.select("id", (F.col("cell") * PARTITIONS + F.col("t")).alias("g"),
                            F.pmod(F.xxhash64("id", "t"), crowd).alias("h"), *_members(), F.lit(True).alias("fresh"),
                            F.lit(float("-inf")).cast("float").alias("low"))
    return nearest(meet(members, codes).withColumn("fresh", F.lit(True)), DEGREE)


def neighbour_graph(codes: DataFrame, dimension: int) -> DataFrame:
    """``id, other, score, fresh, rank``: about the :data:`DEGREE` nearest of every vector."""
    rows = codes.count()
    graph = keep(_first_neighbours(codes, dimension, rows), "graph")
    for _ in range(ROUNDS):
        named_by = (graph.select(F.col("other").alias("g"), F.col("id").alias("member"), "fresh")
                    .withColumn("h", F.floor((F.row_number().over(Window.partitionBy("g").orderBy("member")) - 1) / GUESTS)))
        meetings = named_by.groupBy("g").agg((F.max("h") + 1).alias("n"))
        own = (graph.select(F.col("id").alias("g"), F.col("other").alias("member"), "fresh").join(meetings, "g", "left")
               .withColumn("h", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("n", F.lit(1)) - 1))).drop("n"))
        low = graph.groupBy("id").agg(F.when(F.count(F.lit(1)) >= DEGREE, F.min("score"))
                                      .otherwise(F.lit(float("-inf"))).cast("float").alias("low"))
        members = (own.unionByName(named_by).groupBy("g", "h", F.col("member").alias("id"))
                   .agg(F.max("fresh").alias("fresh")).join(low, "id").select("*", *_members()))
        found = meet(members, codes).withColumn("fresh", F.lit(True))
        known = graph.select("id", "other", "score", F.lit(False).alias("fresh"))
        graph = keep(nearest(known.unionByName(found), DEGREE), "graph")
        if graph.where("fresh").count() < 0.01 * rows * DEGREE:
            break
    return graph


def search(graph: DataFrame, codes: DataFrame, queries: DataFrame, hops: int = 3) -> DataFrame:
    """Greedy search for the ``id`` rows of ``queries``: ``id, other, score, rank`` of the nearest found.

    In every hop a query asks the neighbours of the nodes that it has found and not yet visited.
    """
    found = keep(graph.join(queries, "id", "left_semi").select("id", "other", "score", F.lit(True).alias("fresh"),
                                                               "rank"), "found")
    flags = [F.lit(True).alias("fresh")]
    for _ in range(hops):
        low = found.groupBy("id").agg(F.when(F.count(F.lit(1)) >= REACH, F.min("score"))
                                      .otherwise(F.lit(float("-inf"))).cast("float").alias("low"))
        asking = found.where("fresh").join(low, "id").select(
            F.col("other").alias("g"), "id", F.lit(True).alias("ask"), F.lit(False).alias("answer"), *flags, "low")
        visited = asking.select("g").distinct()
        asked = graph.select(F.col("id").alias("g"), F.col("other").alias("id")).join(visited, "g", "left_semi").select(
            "g", "id", F.lit(False).alias("ask"), F.lit(True).alias("answer"), *flags, F.lit(0.0).cast("float").alias("low"))
        part = F.floor(F.row_number().over(Window.partitionBy("g").orderBy("id")) / 1000)
        asking = asking.withColumn("h", part)
        parts = asking.groupBy("g").agg(F.max("h").alias("n"))
        asked = (asked.join(parts, "g").withColumn("h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n")))).drop("n"))
        new = meet(asking.unionByName(asked), codes).withColumn("fresh", F.lit(True))
        known = found.select("id", "other", "score", F.lit(False).alias("fresh"))
        found = keep(nearest(known.unionByName(new), REACH), "found")
        if found.where("fresh").isEmpty():
            break
    return found.select("id", "other", "score", "rank")


def nearest_neighbours(table: DataFrame, queries: Column, count: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each row that ``queries`` selects.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: nearest first, ties to the smaller
    id, scores in double precision. All usable vectors but the query's own are candidates.
    Vectors that are null or zero, or hold null or non-finite components, take no part, nor do
    rows without an id; repeated ids count once. An empty table gives an empty result; vectors of different
    lengths raise an error. Neighbours
    can be missed: :data:`DEGREE`, :data:`ROUNDS` and :data:`REACH` trade time for recall.
    """
    vectors = keep(usable_vectors(table, vec_id, embedding), "vectors")
    dimension = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    codes = vectors.select("id", "code", "scale")
    asked = vectors.select(F.col("id").alias(vec_id)).where(queries).select(F.col(vec_id).alias("id"))
    found = search(neighbour_graph(codes, dimension), codes, asked).where(F.col("rank") <= max(DEGREE, 2 * count))
    pairs = (found.join(vectors.select("id", F.col("vector").alias("v")), "id")
             .join(vectors.select(F.col("id").alias("other"), F.col("vector").alias("w")), "other"))
    product = F.aggregate(F.zip_with("v", "w", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                          lambda total, x: total + x)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.select(F.col("id").alias("query_id"), F.col("other").alias("vec_id"), product.alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
