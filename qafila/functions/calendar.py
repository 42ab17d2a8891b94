"""Calendar expressions. Jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp (session time zone is UTC)."""
    return F.to_date(_col(ts))


def date_key(d) -> Column:
    """yyyyMMdd of a date as an INT."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def year_month(d) -> Column:
    """yyyy-MM label of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def is_fri_sat(d) -> Column:
    """True on Friday and Saturday (``dayofweek``: Sunday = 1 ... Saturday = 7)."""
    return F.dayofweek(_col(d)).isin(6, 7)
