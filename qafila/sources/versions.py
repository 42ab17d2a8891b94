"""Stored tables that change in parts and switch versions together.

A table is split into parts by ranges of its integer id, so that a change rewrites
only the parts that hold changed rows. Each run writes its parts to a folder of its own
and then commits: one small file lists, for every table, which folder holds each part and up to
where its source was read. Readers follow the latest commit, so they see all of a run's tables or none.
A run that stops before its commit leaves nothing visible, and its repetition writes anew.

Folders of earlier versions stay, so that readers who started before a commit can finish;
expire them with the storage's own rules.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from qafila.sources.sinks import cluster_for_folders

#: Ids in one part, by default.
PART_IDS = 10_000_000
#: Up to so many parts are written as their rows come; more are first gathered by part, so that files stay few.
PARTS_AT_ONCE = 16
PART = "part"
_COMMIT = "number bigint, table_name string, read_up_to timestamp, schema string, parts map<bigint, bigint>"


@dataclass(frozen=True)
class StoredTable:
    """One table as committed: its schema, the version that holds each part, and how far its source was read."""
    schema: StructType
    parts: dict = field(default_factory=dict)
    read_up_to: _dt.datetime | None = None


class VersionedTables:
    """The tables below ``root``; ``committed`` holds them as of the latest commit when this object was made."""

    def __init__(self, spark: SparkSession, root: str, part_ids: int = PART_IDS):
        self.spark, self.root, self.part_ids = spark, root.rstrip("/"), part_ids
        self.number, self.committed = 0, {}
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            commits = spark.read.schema(_COMMIT).parquet(f"{self.root}/_commits")
            self.number = commits.agg(F.max("number")).first()[0] or 0
            utc = lambda t: None if t is None else t.astimezone(_dt.timezone.utc)
            self.committed = {r["table_name"]: StoredTable(StructType.fromJson(json.loads(r["schema"])), r["parts"],
                                                           utc(r["read_up_to"]))
                              for r in commits.where(F.col("number") == self.number).collect()}

    def part_of(self, key: str) -> Column:
        return F.floor(F.col(key).cast("bigint") / self.part_ids)

    def parts_of(self, df: DataFrame, key: str) -> set:
        """The parts that the ids in ``df`` fall into."""
        return {r[0] for r in df.select(self.part_of(key)).distinct().collect()}

    def read(self, name: str, table: StoredTable | None = None, parts=None) -> DataFrame:
        """A table, or some of its ``parts``: as committed, or as described by ``table``."""
        table = table or self.committed[name]
        paths = [f"{self.root}/{name}/version={version}/{PART}={part}" for part, version in sorted(table.parts.items())
                 if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def replace(self, name: str, df: DataFrame, key: str, parts, read_up_to=None) -> StoredTable:
        """Write ``df`` as the new content of ``parts``; visible to others only after :meth:`commit`."""
        version = self.number + 1
        folder = f"{self.root}/{name}/version={version}"
        rows = df.withColumn(PART, self.part_of(key))
        if len(parts) > PARTS_AT_ONCE:
            rows = cluster_for_folders(rows, (PART,))
        rows.write.mode("overwrite").partitionBy(PART).parquet(folder)
        schema = StructType.fromJson(df.schema.jsonValue())
        written = self.spark.read.schema(StructType([*schema.fields, StructField(PART, LongType())])).parquet(folder)
        old = self.committed[name].parts if name in self.committed else {}
        kept = {part: v for part, v in old.items() if part not in parts}
        new = {r[PART]: version for r in written.select(PART).distinct().collect()}
        return StoredTable(schema, kept | new, read_up_to)

    def commit(self, tables: dict) -> None:
        """Switch to ``tables`` (name -> :class:`StoredTable`) at once; tables not named stay as they are."""
        self.committed = self.committed | tables
        self.number += 1
        rows = [(self.number, name, t.read_up_to, json.dumps(t.schema.jsonValue()), t.parts)
                for name, t in self.committed.items()]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
