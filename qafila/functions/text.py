"""Text normalisation applied by every cleaner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing U+0020 from every top-level string column.

    One projection keeps the plan flat; ``trim`` removes spaces only, so tabs,
    inner white space and empty strings survive.
    """
    return df.select([
        F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def fold_case(df: DataFrame, lower=(), upper=()) -> DataFrame:
    """Lower-case the ``lower`` columns and upper-case the ``upper`` columns."""
    lower, upper = set(lower), set(upper)
    return df.select([
        F.lower(F.col(c)).alias(c) if c in lower else
        F.upper(F.col(c)).alias(c) if c in upper else F.col(c)
        for c in df.columns
    ])


def id_string(col) -> Column:
    """An integer id as its decimal string; NULL stays NULL."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
