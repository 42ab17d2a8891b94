"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], df.columns


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def diff(a, b, limit=5, tol=0.0100001):
    """Rows only in ``a`` and only in ``b``.

    Rows left over after an exact multiset match may still pair up when they
    differ only in floats by at most ``tol``: a rounding tie that two engines'
    floating-point sums resolve to neighbouring cents.
    """
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    unmatched_a = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if _close(row, other, tol):
                del only_b[i]
                break
        else:
            unmatched_a.append(row)
    return unmatched_a[:limit], only_b[:limit]
