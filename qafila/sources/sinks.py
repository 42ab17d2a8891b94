"""Table writes: full refreshes and date-partitioned file outputs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def folders_side_by_side(spark: SparkSession, folders: int):
    """Within the block, a task writes up to ``folders`` folders at once instead of sorting its rows by folder.

    For large outputs over few folders; with more, a task sorts what is left. Each open folder takes a
    write buffer in memory.
    """
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(folders))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def refresh(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Replace the data set at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def add_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """INT ``year``, ``month``, ``day`` of a date column, for folder partitioning."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def cluster_for_folders(df: DataFrame, parts) -> DataFrame:
    """Range-partition rows by the folder columns, then by a row hash.

    Each task then writes a contiguous run of folders, so folders get few
    files, and a folder holding a large share of the rows is split over
    several tasks by the hash instead of landing in one.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(p) for p in parts], spread)


def write_by_date(df: DataFrame, path: str, fmt: str, date_col: str | None = None,
                  parts=("year", "month", "day")) -> None:
    """Overwrite ``path`` with one folder per date part."""
    if date_col is not None:
        df = add_date_parts(df, date_col)
    refresh(cluster_for_folders(df, parts), path, fmt, partition_by=parts)
