"""Deduplication operators.

``latest_per_key`` keeps one row per key in batch: the row with the latest
ordering column, ties broken by the greatest remaining values. It is a single
aggregate of ``max(struct(...))``, so copies collapse map-side before the
shuffle and a key with millions of copies never lands whole in one task.

``mark_arrival_repeats`` reproduces, in batch, a stream that suppresses a key
while a kept row with that key arrived at most ``within`` earlier. The greedy
rule is sequential per key, but it only matters inside *clusters* of arrivals
whose consecutive gaps are all within the window; a cluster spanning no more
than the window keeps exactly its first arrival. Those are settled with window
functions and aggregates in the JVM. Only clusters spanning longer than the
window -- rare: a key re-sent again and again less than an hour apart -- run a
sequential scan over sorted rows in pandas, holding one cluster's last kept
time as its only state.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def latest_per_key(df: DataFrame, key, latest: str | None, columns) -> DataFrame:
    """One row per ``key`` value (NULL keys form one group).

    The survivor has the greatest ``latest`` (NULL lowest), then the greatest
    remaining ``columns`` in order. Output columns are ``columns``; the key
    columns come straight from the grouping, so the result stays
    hash-partitioned on them for later joins on the same key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = ([F.col(latest).alias("__latest")] if latest else []) + [
        F.col(c).alias(f"__c{i}") for i, c in enumerate(columns)]
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(F.max(F.struct(*order)).alias("__row"))
            .select(*[F.col(c) if c in keys else F.col(f"__row.__c{i}").alias(c)
                      for i, c in enumerate(columns)]))


def mark_arrival_repeats(df: DataFrame, keys, arrival: str, columns,
                         within_seconds: int = 3600, anchors: DataFrame | None = None,
                         keep_anchors: bool = False) -> DataFrame:
    """Per (key, arrival instant): the surviving row, its copy count and whether it is kept.

    Output: ``columns`` (the survivor among same-instant copies: greatest in
    column order), ``arrival``, ``_copies`` (rows collapsed into it) and
    ``_kept``. A row is kept unless a kept row with the same key arrived at
    most ``within_seconds`` earlier.

    ``anchors`` -- (keys, arrival) of rows kept before ``df`` arrived, as a
    stream carries from earlier micro-batches -- take part in the rule as kept
    rows but are not output unless ``keep_anchors`` (then flagged ``_anchor``).

    How it scales: arrivals fall into window-wide time buckets. Two arrivals
    in one bucket are less than a window apart, so only a bucket's first
    arrival can open a cluster, and the whole cluster structure follows from
    per-(key, bucket) minima and maxima -- an aggregate that combines
    map-side, then windows over each key's *buckets* (bounded by the time
    span, not by the rows). Rows meet that structure in one join on
    (key, bucket), which spreads even a key holding a third of all rows over
    its buckets. The key is a struct, so NULL key parts match as a group.
    """
    keys = list(keys)
    within_us = int(within_seconds) * 1_000_000
    rows = df.select(*columns, F.col(arrival), F.lit(0).alias("__anchor"))
    if anchors is not None:
        rows = rows.unionByName(anchors.select(*keys, F.col(arrival), F.lit(1).alias("__anchor")),
                                allowMissingColumns=True)
    rows = rows.withColumn("__k", F.struct(*[F.col(k) for k in keys]))
    # same-instant copies collapse map-side; an anchor wins its instant
    collapsed = (rows.groupBy("__k", arrival)
                 .agg(F.max(F.struct(F.col("__anchor"), *[F.col(c).alias(f"__c{i}") for i, c in enumerate(columns)]))
                      .alias("__row"),
                      F.sum(1 - F.col("__anchor")).cast("bigint").alias("_copies"))
                 .select("__k", *[F.col(f"__row.__c{i}").alias(c) for i, c in enumerate(columns)],
                         F.col(arrival), F.col("_copies"), F.col("__row.__anchor").alias("_anchor"))
                 .withColumn("__t", F.unix_micros(F.col(arrival)))
                 .withColumn("__b", F.floor(F.col("__t") / within_us)))

    buckets = collapsed.groupBy("__k", "__b").agg(F.min("__t").alias("__bmin"), F.max("__t").alias("__bmax"))
    by_bucket = Window.partitionBy("__k").orderBy("__b")
    prev = F.lag("__bmax").over(by_bucket)
    buckets = (buckets
               .withColumn("__opens", F.when(prev.isNull() | (F.col("__bmin") - prev > within_us), F.col("__bmin")))
               .withColumn("__start", F.max("__opens").over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    buckets = buckets.withColumn(
        "__span", F.max("__bmax").over(Window.partitionBy("__k", "__start")) - F.col("__start"))
    marked = collapsed.join(buckets.select("__k", "__b", "__start", "__span"), ["__k", "__b"])

    # a cluster spanning at most the window keeps only its start; longer ones need the sequential rule
    cols = list(columns) + [arrival, "_copies", "_anchor"]
    short = marked.where(F.col("__span") <= within_us).withColumn("_kept", F.col("__t") == F.col("__start"))
    long_ = marked.where(F.col("__span") > within_us)
    scan_input = long_.select(*cols, "__t", "__start")
    out_schema = StructType(scan_input.schema.fields + [StructField("_kept", BooleanType(), False)])

    def scan(batches):
        """Greedy pass over rows sorted by cluster, then time; a cluster's start row opens it."""
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            times = pdf["__t"].to_numpy(dtype=np.int64)
            opens = times == pdf["__start"].to_numpy(dtype=np.int64)
            kept = np.zeros(len(times), dtype=bool)
            for i, ts in enumerate(times):
                if opens[i] or last is None or ts - last > within_us:
                    kept[i] = True
                    last = ts
            pdf = pdf.copy()
            pdf["_kept"] = kept
            yield pdf

    resolved = (long_.repartition("__k", "__start").sortWithinPartitions("__k", "__start", "__t")
                .select(*cols, "__t", "__start").mapInPandas(scan, out_schema))
    out = short.select(*cols, "_kept").unionByName(resolved.select(*cols, "_kept"))
    out = out.select(*columns, arrival, "_copies", "_kept", "_anchor")
    if keep_anchors:
        return out
    return out.where(F.col("_anchor") == 0).drop("_anchor")


def dedup_by_arrival(df: DataFrame, keys, arrival: str, columns,
                     within_seconds: int = 3600) -> DataFrame:
    """Rows a within-the-hour repeat filter would emit, with ``columns`` and ``arrival``."""
    marked = mark_arrival_repeats(df, keys, arrival, columns, within_seconds)
    return marked.where(F.col("_kept")).select(*columns, arrival)
