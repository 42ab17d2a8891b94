"""Database snapshots: read whole tables and stamp bronze lineage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE_TS = "_bronze_timestamp"
SOURCE_SYSTEM = "_source_system"


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Full snapshot of a database table.

    Without a partition column one task reads the table over one connection;
    give an integer id column with bounds and a partition count to read it in
    parallel ranges instead.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of an integer id column, from one small aggregate query run by the database.

    The column is quoted the ANSI way, so its case is matched exactly.
    """
    quoted = '"' + column.replace('"', '""') + '"'
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    row = reader.load().first()
    return (row[0], row[1]) if row is not None else (None, None)


def jdbc_snapshots(spark: SparkSession, url: str, id_columns: dict, properties: dict | None = None,
                   partitions: int = 8, exported=None):
    """A ``name -> DataFrame`` source reading snapshot tables over JDBC in parallel id ranges.

    ``id_columns`` maps each database table to its integer id; tables not in
    it come from ``exported`` (e.g. landed feeds as Parquet) when given.
    Range bounds are looked up per table; an empty table is read in one piece.
    """
    def source(name: str) -> DataFrame:
        if name not in id_columns:
            if exported is None:
                raise KeyError(name)
            return exported(name)
        column = id_columns[name]
        lo, hi = id_bounds(spark, url, name, column, properties)
        if lo is None or hi is None or hi <= lo:
            return read_jdbc(spark, url, name, properties)
        return read_jdbc(spark, url, name, properties, partition_column=column, lower_bound=int(lo),
                         upper_bound=int(hi) + 1, num_partitions=partitions)
    return source


def read_exported(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A snapshot exported as ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stamp_bronze(df: DataFrame, now: _dt.datetime, source_system: str = "postgresql") -> DataFrame:
    """Every row and column unchanged, plus load time and source system."""
    return df.select("*", F.lit(now).cast("timestamp").alias(BRONZE_TS),
                     F.lit(source_system).alias(SOURCE_SYSTEM))


def read_table(spark: SparkSession, root: str, layer: str, name: str, stream: bool = False,
               schema=None) -> DataFrame:
    """A table written under ``<root>/<layer>/<name>`` as Parquet, in batch or as a stream of new files.

    A stream needs the table's schema; it is taken from the current files unless given.
    """
    path = f"{root.rstrip('/')}/{layer}/{name}"
    if not stream:
        return spark.read.parquet(path)
    return spark.readStream.schema(schema or spark.read.parquet(path).schema).parquet(path)
