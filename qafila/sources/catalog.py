"""Tables published in the session's catalog, written and read by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Write ``df`` and point the catalog's ``schema.name`` at it; returns the table as read back by name.

    The rows go to a folder of their own first, so that readers find the earlier table until the new one is
    complete, and a stopped run leaves it in place. The earlier rows' folder stays until the storage
    expires it. A managed table of other columns is not replaced, because dropping it would delete its data.
    """
    spark, full = df.sparkSession, f"`{schema}`.`{name}`"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    path = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    if spark.catalog.tableExists(f"{schema}.{name}"):
        if _columns(spark.table(full)) == _columns(spark.read.parquet(path)):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
            return spark.table(full)
        if spark.catalog.getTable(f"{schema}.{name}").tableType != "EXTERNAL":
            raise ValueError(f"{schema}.{name} is a managed table with other columns; drop or rename it first")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")
    return spark.table(full)


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def published(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """The catalog's ``schema.name``."""
    return spark.table(f"`{schema}`.`{name}`")
