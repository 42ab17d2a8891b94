"""Tables published by name, and the rows that cleaning rejects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from qafila.sources.catalog import publish_table


def test_a_managed_table_of_other_columns_is_not_dropped(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS s2")
    spark.range(3).write.saveAsTable("s2.kept")
    with pytest.raises(ValueError):
        publish_table(spark.range(3).withColumn("more", F.lit(1)), "s2", "kept")
    assert publish_table(spark.range(5), "s2", "kept").count() == spark.table("s2.kept").count() == 5
    publish_table(spark.range(2), "s2", "grown")
    assert publish_table(spark.range(2).withColumn("more", F.lit(1)), "s2", "grown").columns == ["id", "more"]
