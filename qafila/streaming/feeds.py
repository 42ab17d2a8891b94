"""Streaming feed jobs: landed files to bronze, bronze to silver.

Both run with ``availableNow``: process whatever has arrived, then stop; the
checkpoint makes a rerun resume where the last one ended, so no file is read
twice or skipped.

The silver job applies the within-the-hour repeat rule with its own state: a
small table of (key, last kept arrival) for keys kept within the last window.
Each micro-batch, in ``foreachBatch``, reads the state left by the previous
batch, marks its rows with the same window functions the batch path uses
(earlier kept rows act as anchors), writes its silver rows, its metrics and
the next state -- every output under a ``batch_id=<n>`` folder it replaces,
so a batch retried after a lost executor or a restart never appends twice.
The work stays in the JVM; state holds only keys seen in the last window.

Spark's ``dropDuplicatesWithinWatermark`` is not used: it keeps a key's state
until the watermark passes, so it can suppress a row arriving more than the
window after the kept one. Input must reach the stream in arrival order,
as a landing folder read oldest file first does.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.operators.cleaners import ARRIVAL, SILVER_TS, FeedSpec, prepare_feed
from qafila.operators.dedup import mark_arrival_repeats
from qafila.operators.quality import enforce, rule_counts
from qafila.sources.feeds import landed_table_schema, read_landed, stamp_bronze


AVAILABLE_NOW = {"availableNow": True}


def ingest_feed(spark: SparkSession, landing_path: str, spec: FeedSpec, bronze_path: str, checkpoint: str,
                now: _dt.datetime, fmt: str | None = None, max_files_per_trigger: int | None = None,
                trigger: dict | None = None):
    """Append newly landed files of one feed to its bronze table.

    By default processes what has arrived and stops (waiting for it); pass a
    ``trigger`` such as ``{"processingTime": "5 minutes"}`` to keep running,
    in which case the started query is returned without waiting.
    """
    stream = read_landed(spark, landing_path, fmt or spec.fmt, spec.ddl, stream=True,
                         partitions=_partitions(spec), max_files_per_trigger=max_files_per_trigger)
    query = (stamp_bronze(stream, now).writeStream.format("parquet").option("path", bronze_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(**(trigger or AVAILABLE_NOW)).start())
    if trigger is None:
        query.awaitTermination()
    return query


def table_pattern(path: str) -> str:
    """``path`` as a pattern that matches only it: a stream takes a single file by pattern, a plain path must be a folder."""
    return f"{path[:-1]}[{path[-1]}]"


def ingest_feed_table(spark: SparkSession, table_path: str, spec: FeedSpec, bronze_path: str, checkpoint: str,
                      now: _dt.datetime) -> None:
    """Append the new files of a landed Parquet feed table to its bronze table, then stop.

    Such a table has its rows' source file, arrival time and malformed-row marks
    as columns, and bronze keeps them as they are. It is read with the feed's declared schema, so that a file
    with a column of another type stops the stream instead of changing the table.
    """
    stream = stamp_bronze(spark.readStream.schema(landed_table_schema(spec.ddl, _partitions(spec))).parquet(table_pattern(table_path)), now)
    (stream.writeStream.format("parquet").option("path", bronze_path).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(**AVAILABLE_NOW).start().awaitTermination())


def _partitions(spec: FeedSpec) -> dict:
    if spec.name == "exchange_rates":
        return {"year": "INT", "month": "BIGINT", "day": "BIGINT"}
    return {"year": "INT", "month": "INT", "day": "INT"}


def _previous_state(spark: SparkSession, state_path: str, batch_id: int, schema) -> DataFrame | None:
    """The state written by the latest batch before ``batch_id``, if any.

    Batch 0 starts a fresh checkpoint, so it has none; every later batch
    follows one that wrote its state (a batch commits only after its
    writes), so a missing state folder is an error, not an empty state.
    """
    if batch_id == 0:
        return None
    return spark.read.schema(schema).parquet(f"{state_path}/batch_id={batch_id - 1}")


def start_silver_feed(spark: SparkSession, bronze_path: str, spec: FeedSpec, silver_path: str,
                      metrics_path: str, checkpoint: str, now: _dt.datetime, bronze_schema=None,
                      max_files_per_trigger: int | None = None, within_seconds: int = 3600,
                      trigger: dict | None = None):
    """Start the silver stream of one feed; returns the running query.

    The default trigger processes what has arrived and stops; pass e.g.
    ``{"processingTime": "5 minutes"}`` to keep it running.
    """
    schema = bronze_schema if bronze_schema is not None else spark.read.parquet(bronze_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    prepared = prepare_feed(reader.parquet(bronze_path), spec)
    rules = spec.rules(now)
    run_at = F.lit(now).cast("timestamp")
    keys = list(spec.key)
    state_path = f"{metrics_path}/state"
    state_schema = prepared.select(*keys, ARRIVAL).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        anchors = _previous_state(batch.sparkSession, state_path, batch_id, state_schema)
        marked = mark_arrival_repeats(batch, keys, ARRIVAL, spec.columns, within_seconds, anchors,
                                      keep_anchors=True).persist()
        try:
            fresh = marked.where(F.col("_anchor") == 0)
            kept = fresh.where(F.col("_kept")).select(*spec.columns)
            table = enforce(kept, rules).withColumn(SILVER_TS, run_at)
            table.write.mode("overwrite").parquet(f"{silver_path}/batch_id={batch_id}")
            counts = rule_counts(kept, spec.silver, rules, "silver").withColumns(
                {"batch_id": F.lit(batch_id), "run_at": run_at})
            counts.write.mode("overwrite").parquet(f"{metrics_path}/rules/batch_id={batch_id}")
            repeats = fresh.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
                                F.count_if(F.col("_kept")).cast("bigint").alias("rows_kept"))
            repeats = repeats.select(F.lit(spec.silver).alias("dataset"), "rows_in", "rows_kept",
                                     (F.col("rows_in") - F.col("rows_kept")).alias("repeats_dropped"))
            repeats.write.mode("overwrite").parquet(f"{metrics_path}/repeats/batch_id={batch_id}")
            # next state: each key's last kept arrival, dropping keys that can no longer suppress a row
            horizon = marked.agg(F.max(ARRIVAL).alias("_latest"))
            last_kept = marked.where(F.col("_kept")).groupBy(*keys).agg(F.max(ARRIVAL).alias(ARRIVAL))
            state = last_kept if anchors is None else anchors.unionByName(last_kept).groupBy(*keys).agg(
                F.max(ARRIVAL).alias(ARRIVAL))
            live = state.crossJoin(F.broadcast(horizon)).where(
                F.unix_micros(F.col(ARRIVAL)) >= F.unix_micros(F.col("_latest")) - int(within_seconds) * 1_000_000)
            live.select(*keys, ARRIVAL).write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}")
        finally:
            marked.unpersist()

    return (prepared.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_silver_feed(spark: SparkSession, bronze_path: str, spec: FeedSpec, silver_path: str,
                       metrics_path: str, checkpoint: str, now: _dt.datetime, bronze_schema=None,
                       max_files_per_trigger: int | None = None, within_seconds: int = 3600):
    """Clean newly arrived bronze rows of one feed into its silver table, then stop."""
    query = start_silver_feed(spark, bronze_path, spec, silver_path, metrics_path, checkpoint, now,
                              bronze_schema, max_files_per_trigger, within_seconds)
    query.awaitTermination()
    return query


def read_silver_feed(spark: SparkSession, silver_path: str) -> DataFrame:
    """The silver table written by :func:`stream_silver_feed`, without its batch folders."""
    return spark.read.parquet(silver_path).drop("batch_id")
