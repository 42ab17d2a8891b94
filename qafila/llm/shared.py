"""Helpers shared by the corpus operators: durable intermediate tables, array sums across tasks, dense numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qafila.session import shared_dir

#: Rows per Arrow batch sent to Python. Texts can be long, so a batch holds few of them.
BATCH_ROWS = 1000
#: Parts into which a group is split while its rows are numbered.
NUMBERING_PARTS = 4096
#: Groups of tasks whose arrays are summed first, before the groups' sums are.
SUMMING_GROUPS = 256


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to :data:`BATCH_ROWS` so that long texts fit a Python worker."""
    if int(spark.conf.get(ARROW_ROWS)) > BATCH_ROWS:
        spark.conf.set(ARROW_ROWS, BATCH_ROWS)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send batches of ``rows`` rows to Python in the jobs that run inside this context."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The written table cuts the lineage, survives lost executors, and gives the
    planner exact sizes for its choice of joins.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def nested(df: DataFrame, **beside: Column) -> DataFrame:
    """``df``'s rows as one column ``row`` next to the columns ``beside``, so that no names clash."""
    return df.select(F.struct(*df.columns).alias("row"), *(c.alias(name) for name, c in beside.items()))


def unnested(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The ``columns`` of ``row`` again, with the ``added`` ones; these replace any of the same name."""
    out = {c: F.col("row")[c] for c in columns} | added
    return df.select(*(c.alias(name) for name, c in out.items()))


def sum_arrays(df: DataFrame, per_batch: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, int],
               block: int = 4096) -> np.ndarray:
    """Sum ``per_batch`` (float arrays of ``shape``) over all rows of ``df``.

    Every task adds up its own batches, blocks of columns are then summed on the
    executors, within groups of tasks and across the groups, and only the one finished
    array reaches the driver; its size is fixed by ``shape`` whatever the number of rows.
    """
    rows, width = shape
    starts = list(range(0, width, block))

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            total += per_batch(batch)
        yield pd.DataFrame({"start": starts, "sums": [total[:, s:s + block].tobytes() for s in starts]})

    def across_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch["start"], batch["sums"]):
                array = np.frombuffer(sums)
                totals[start] = totals[start] + array if start in totals else array
        yield pd.DataFrame({"start": list(totals), "sums": [a.tobytes() for a in totals.values()]})

    schema = "start int, sums binary"
    of_task = df.mapInPandas(within_task, schema).withColumn("group", F.spark_partition_id() % SUMMING_GROUPS)
    of_group = of_task.repartition("start", "group").drop("group").mapInPandas(across_tasks, schema)
    parts = of_group.repartition(len(starts), "start").mapInPandas(across_tasks, schema)
    out = np.zeros(shape)
    for start, sums in parts.collect():
        out[:, start:start + block] = np.frombuffer(sums).reshape(rows, -1)
    return out


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: positions 0, 1, 2, ... without gaps inside each ``group``.

    A group may hold most of the table, so each is split by a hash of ``order``
    into parts that are numbered on their own and then shifted by the sizes of
    the parts before them. Rows equal in ``order`` take neighbouring numbers.
    """
    part, first = f"{name}__part", f"{name}__first"
    split = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    sizes = split.groupBy(group, part).agg(F.count(F.lit(1)).alias(first))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(group).alias(f"{name}__group"), F.col(part).alias(f"{name}__of"),
                         F.coalesce(F.sum(first).over(before), F.lit(0)).alias(first))
    local = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return (split.withColumn(name, local)
            .join(sizes, F.col(group).eqNullSafe(F.col(f"{name}__group")) & (F.col(part) == F.col(f"{name}__of")))
            .withColumn(name, (F.col(name) + F.col(first)).cast("long"))
            .drop(part, first, f"{name}__group", f"{name}__of"))
