"""Sharding by longest-processing-time scheduling.

Rows that must stay together form a group. Groups are taken by size, largest first,
and each goes to the shard with the least load so far, which a heap yields. Only
groups above a fixed share of all bytes are scheduled one by one; the others are
bundled by hash first. Both kinds are few whatever the size of the table.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.llm.shared import keep, number_within

#: Bundles of small groups.
BUNDLES = 8192
#: A group larger than this part of all bytes is scheduled on its own.
LARGE = 1 / 8192


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each (name, size): largest first, always to the least-loaded shard; ties by name and number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = loads[0]
        placed[name] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def shard(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, equal texts together.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 1), ``text_crc32, shard`` and
    ``slot`` (place in the shard, from 0 without gaps, in a random order). A null text counts
    as an empty one and stays with those. Null and repeated ids are dealt like others, an empty
    table gives an empty result, and other input columns are not carried. A single text whose
    copies exceed an even share makes its shard larger; it is not split.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = keep(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                            F.crc32(content.cast("binary")).alias("text_crc32"),
                            F.unhex(F.md5(content.cast("binary"))).alias("group")), "shard-rows")
    groups = keep(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "shard-groups")
    total = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # a large group is named by a negative number; at most 1 / LARGE groups can be large
    large = groups.where(F.col("bytes") > total * LARGE).orderBy(F.desc("bytes"), "group").collect()
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES))
    small = groups.where(F.col("bytes") <= total * LARGE).groupBy(bundle.alias("b")).agg(F.sum("bytes").alias("bytes"))
    sizes = [(-1 - i, g["bytes"]) for i, g in enumerate(large)] + [(b["b"], b["bytes"]) for b in small.collect()]
    placed = schedule(sizes, shards)

    spark = docs.sparkSession
    of_bundle = spark.createDataFrame([(b, s) for b, s in placed.items() if b >= 0], "_bundle long, _shard int")
    of_large = spark.createDataFrame([(bytes(g["group"]), placed[-1 - i]) for i, g in enumerate(large)],
                                     "_group binary, _own int")
    dealt = (rows.join(F.broadcast(of_large), F.col("group") == F.col("_group"), "left")
             .join(F.broadcast(of_bundle), bundle == F.col("_bundle"), "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shard").alias("shard")))
    return number_within(dealt, "shard", [F.xxhash64("doc_id", "text_crc32"), F.col("doc_id"), F.col("text_crc32")],
                         "slot")
