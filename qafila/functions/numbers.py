"""Division and rounding that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den, NULL when den is NULL or 0."""
    d = _col(den)
    return F.when(d != 0, F.try_divide(_col(num), d))


def round_half_up(col, places: int) -> Column:
    """Round half away from zero (Spark's ``round``) to ``places`` decimals."""
    return F.round(_col(col), places)


def to_double(col) -> Column:
    return _col(col).cast("double")
