"""Connected components of a graph given by its links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.llm.shared import keep

#: Rounds after which the search is taken to be stuck; each round at least halves long chains.
MOST_ROUNDS = 60


def _nearest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a, b``) with the smallest node they reach: ``node, component``.

    Alternately every node's larger neighbours, then its smaller ones, are linked
    to its smallest neighbour, until only stars around the smallest nodes remain.
    The rows stay as many as the links; a node with very many of them is reduced
    to its minimum before the shuffle and joined in split parts. Links of a node
    to itself and repeated ones are harmless; links with a null end are ignored.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def size_and_sum(df: DataFrame) -> tuple:
        digest = F.xxhash64("a", "b").cast("decimal(38,0)")
        return tuple(df.agg(F.count(F.lit(1)), F.sum(digest)).first())

    oriented = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        links["a"].isNotNull() & links["b"].isNotNull())
    links = keep(distinct(oriented), "links")
    state = size_and_sum(links)
    for _ in range(MOST_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_nearest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = distinct(large)
        low = _nearest(large)
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))))
        links = keep(distinct(small), "links")
        before, state = state, size_and_sum(links)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
