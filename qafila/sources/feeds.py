"""Landed file feeds: CSV, JSON lines or Parquet files in date folders.

Files are read with their declared schema (never inferred). A line that does
not fit the schema -- a bad number, an overflow, too few or too many fields --
is kept with typed fields as parsed and its raw text in ``_rescued_data``;
well-formed lines have NULL there. Every row carries the file it came from
(``_source_file``) and when that file landed (``_arrived_at``, the file's
modification time). ``year``/``month``/``day`` come from the folder names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RESCUED = "_rescued_data"
SOURCE_FILE = "_source_file"
ARRIVAL = "_arrived_at"
BRONZE_TS = "_bronze_timestamp"
_CORRUPT = "_corrupt_line"

PARTITION_DDL = {"year": "INT", "month": "INT", "day": "INT"}


def _schema(ddl: str, partitions: dict) -> StructType:
    declared = {f.name for f in StructType.fromDDL(ddl).fields}
    parts = "".join(f", {k} {v}" for k, v in partitions.items() if k not in declared)
    return StructType.fromDDL(f"{ddl}{parts}, {_CORRUPT} STRING")


def landed_table_schema(ddl: str, partitions: dict) -> StructType:
    """Schema of a feed kept as a table: the declared columns, the folder's date parts and the lineage of each row."""
    declared = {f.name for f in StructType.fromDDL(ddl).fields}
    parts = "".join(f", {k} {v}" for k, v in partitions.items() if k not in declared)
    return StructType.fromDDL(f"{ddl}{parts}, {RESCUED} STRING, {SOURCE_FILE} STRING, {ARRIVAL} TIMESTAMP")


def read_landed(spark: SparkSession, path: str, fmt: str, ddl: str, stream: bool = False,
                partitions: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of ``fmt`` files with the declared ``ddl`` schema.

    ``stream=True`` returns a streaming DataFrame that picks up new files
    oldest first; otherwise a batch DataFrame over every file present.
    """
    partitions = PARTITION_DDL if partitions is None else partitions
    schema = _schema(ddl, partitions)
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schema)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stream:
        reader = reader.option("latestFirst", "false")
    if fmt == "csv":
        df = reader.options(header="true", mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT,
                            multiLine="false", enforceSchema="false").csv(path)
    elif fmt == "json":
        df = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT).json(path)
    elif fmt == "parquet":
        declared = {f.name for f in StructType.fromDDL(ddl).fields}
        parts = "".join(f", {k} {v}" for k, v in partitions.items() if k not in declared)
        df = reader.schema(StructType.fromDDL(f"{ddl}{parts}")).parquet(path)
        return df.select("*", F.lit(None).cast("string").alias(RESCUED),
                         F.col("_metadata.file_path").alias(SOURCE_FILE),
                         F.col("_metadata.file_modification_time").alias(ARRIVAL))
    else:
        raise ValueError(f"unsupported feed format {fmt!r}")
    cols = [c for c in df.columns if c != _CORRUPT]
    rescued = F.when(F.col(_CORRUPT).isNotNull(), F.to_json(F.struct(F.col(_CORRUPT).alias("raw_line"))))
    return df.select(*cols, rescued.alias(RESCUED), F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.file_modification_time").alias(ARRIVAL))


def stamp_bronze(df: DataFrame, now: _dt.datetime) -> DataFrame:
    return df.withColumn(BRONZE_TS, F.lit(now).cast("timestamp"))
