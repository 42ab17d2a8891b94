"""First-match classification into bands and labelled sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases, default) -> Column:
    """CASE WHEN over ``(condition, value)`` pairs; the first true condition wins.

    NULL conditions are not true, so NULL inputs fall through to ``default``.
    """
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def band_desc(col, thresholds, scores, default) -> Column:
    """Score by the first threshold with ``col >= threshold`` (thresholds descending)."""
    c = F.col(col) if isinstance(col, str) else col
    return first_match([(c >= t, s) for t, s in zip(thresholds, scores)], default)


def band_asc(col, thresholds, scores, default) -> Column:
    """Score by the first threshold with ``col <= threshold`` (thresholds ascending)."""
    c = F.col(col) if isinstance(col, str) else col
    return first_match([(c <= t, s) for t, s in zip(thresholds, scores)], default)
