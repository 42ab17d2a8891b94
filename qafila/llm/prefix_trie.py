"""The tree of beginnings that conversations share.

Regenerated and branched conversations repeat their first turns. Each distinct sequence
of first turns is a node; its parent is the sequence without its last turn. Sums over whole
subtrees, such as the tokens that could be saved by computing shared beginnings once, are
rolled up by centroid decomposition: the forest of parent edges is first split into
fragments of bounded size, the top of each being the highest node with few enough turns
below it. Fragments are summed within tasks, and the sums of their tops are added
to the nodes that they hang from, which belong to the next, larger kind of fragment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qafila.llm.centroids import subtree_sums
from qafila.llm.shared import keep

#: Turns below the top of a fragment, each shared one counted once a conversation; larger fragments allow the powers.
FRAGMENT = 1 << 16
NO_TURNS = bytes(16)


def _paths(turns: DataFrame) -> DataFrame:
    """Per conversation and turn: ``depth``, the name of the sequence up to there (``node``), ``bytes`` and ``length``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = (turns.where("turn is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c)
                                                                        for c in ("role", "text")))
            .withColumn("depth", F.row_number().over(order).cast("long")))

    def running(*columns: Column) -> Column:
        return F.hex(F.bit_xor(F.xxhash64(*columns)).over(order.rowsBetween(Window.unboundedPreceding, 0)))

    one = running(F.col("depth"), F.col("role"), F.col("text"))
    other = running(F.col("text"), F.col("role"), F.col("depth"))
    return said.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"),
                       F.unhex(F.concat(F.lpad(one, 16, "0"), F.lpad(other, 16, "0"))).alias("node"),
                       F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("length"))


def _digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in order; ids pass as a stream."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch["node"], batch["conv_id"]):
                if node != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(b"%d" % conv)
                else:
                    state.update(b",%d" % conv)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def _sum_fragments(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over subtrees, within each fragment (named by ``top``)."""
    def roll_up(fragments: pd.DataFrame) -> pd.DataFrame:
        place = {key: i for i, key in enumerate(zip(fragments["conv_id"], fragments["depth"]))}
        above = zip(fragments["parent_conv_id"], fragments["depth"] - 1)
        parent = [-1 if is_top else place[key] for is_top, key in zip(fragments["is_top"], above)]
        return fragments.assign(**dict(zip(columns, subtree_sums(parent, fragments[columns].to_numpy()).T)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            last = int(np.flatnonzero(waiting["is_top"])[-1])  # a fragment's rows start with its top
            if last:
                yield roll_up(waiting[:last].reset_index(drop=True))
                waiting = waiting[last:].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield roll_up(waiting)

    return (nodes.repartition("top").sortWithinPartitions("top", "depth").select(
        "conv_id", "depth", "parent_conv_id", (F.col("depth") == F.col("top.depth")).alias("is_top"), *columns)
        .mapInPandas(run, "conv_id long, depth long, parent_conv_id long, is_top boolean, "
                     + ", ".join(f"{c} long" for c in columns)))


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns in ``turns`` (``conv_id, turn, role, text``), from the empty one on.

    A node is named by the smallest conversation that starts with it and its ``depth``. Returned are
    ``conv_id, depth, parent_conv_id`` (null at the root), ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (summed over
    the subtree: the bytes of a node's last text for each conversation but one) and ``ends_sha256`` (of the
    ids of the conversations that end there, ascending, joined by commas).

    Turns go by ``turn``, then role and text; null roles and texts are empty. A row with a null ``turn`` only names
    its conversation, which may have no turns at all. Rows without ``conv_id`` are left out. Equal turns of
    one conversation are separate turns. An empty table has no nodes; other columns are not carried. The turns
    of one conversation are numbered in one task, which may spill them to disk.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id is not null")
    paths = keep(_paths(turns), "turn-paths")
    silent = turns.groupBy("conv_id").agg(F.count("turn").alias("n")).where("n = 0")
    ends = keep(paths.where("depth = length").select("node", "conv_id").unionByName(
        silent.select(F.lit(NO_TURNS).alias("node"), "conv_id")), "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()

    # equal conversations are counted once with their number
    distinct = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    rows = keep(paths.join(distinct.select("conv_id", "copies"), "conv_id"), "distinct-paths")
    owners = rows.groupBy("node").agg(F.min("conv_id").alias("owner"), F.sum("copies").alias("n_convs"),
                                      F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    along = Window.partitionBy("conv_id")
    tops, limit = [], 1
    while limit < 1 << 62:
        limit = min(limit * FRAGMENT, 1 << 62)
        tops.append((limit, F.min(F.when(F.col("below") < limit, F.struct("depth", "owner"))).over(along)))
    nodes = (rows.join(owners, "node")
             .withColumns({"parent_conv_id": F.lag("owner").over(along.orderBy("depth")),
                           **{f"top_{i}": top for i, (_, top) in enumerate(tops)}})
             .where("conv_id = owner")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(root["conv_id"]).cast("long"))))
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = keep(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}), "trie-nodes")

    sums = ["n_leaves", "saved_tokens"]
    summed, hanging, done = [], None, 0
    largest = nodes.agg(F.max("below")).first()[0] or 0
    for i, (limit, _) in enumerate(tops):
        part = nodes.where((F.col("below") >= done) & (F.col("below") < limit)).withColumn("top", F.col(f"top_{i}"))
        if hanging is not None:
            added = hanging.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
                *(F.sum(c).alias(f"more_{c}") for c in sums))
            part = part.join(added, ["conv_id", "depth"], "left").withColumns(
                {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums})
        summed.append(keep(_sum_fragments(part, sums), "subtree-sums"))
        own_tops = summed[-1].where("is_top")
        hanging = own_tops if hanging is None else hanging.unionByName(own_tops)
        if largest < limit:
            break
        done = limit
    totals = summed[0]
    for part in summed[1:]:
        totals = totals.unionByName(part)

    first = totals.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *(F.sum(c).alias(c) for c in sums))
    top = first.where(F.lit(root["n_convs"] > 0)).select(
        F.lit(root["conv_id"]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), F.lit(root["n_convs"]).cast("long").alias("n_convs"),
        "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"), F.lit(NO_TURNS).alias("node"))
    below = nodes.drop(*sums).join(totals.select("conv_id", "depth", *sums), ["conv_id", "depth"]).select(top.columns)
    return (top.unionByName(below).join(_digests(ends), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
