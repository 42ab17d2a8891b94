"""Surrogate keys and keyed sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(*cols) -> Column:
    """Lower-case hex md5 of one value, or of several joined by ``|``.

    With several parts NULLs are skipped by ``concat_ws``, so different tuples
    can share a key; md5 of a single NULL is NULL.
    """
    if len(cols) == 1:
        return F.md5(_col(cols[0]).cast("string"))
    return F.md5(F.concat_ws("|", *[_col(c).cast("string") for c in cols]))


def md5_prefix_below(col, fraction: float) -> Column:
    """True when the first 8 hex digits of md5(col), read unsigned, are < fraction * 2^32.

    The test is a pure function of the key, so a sample is repeatable on every
    run and engine, nested for smaller fractions, and needs no shuffle.
    """
    threshold = int(fraction * (1 << 32)) if fraction < 1 else (1 << 32)
    bucket = F.conv(F.substring(F.md5(_col(col).cast("string")), 1, 8), 16, 10).cast("bigint")
    exact = float(fraction) * (1 << 32)
    if threshold == exact:
        return bucket < F.lit(threshold)
    return bucket.cast("double") < F.lit(exact)
