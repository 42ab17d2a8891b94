"""Row sampling: Bernoulli by seed, or repeatable by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from qafila.functions import md5_prefix_below


def sample_rows(df: DataFrame, fraction: float, key: str | None = None, seed: int | None = None) -> DataFrame:
    """Keep about ``fraction`` of the rows, without replacement.

    With ``key`` the choice is a pure function of the key (md5 prefix below
    the fraction): the same on every run and engine, nested for smaller
    fractions, and all rows of a key go together. Without it, a seeded
    Bernoulli sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is not None:
        return df.where(md5_prefix_below(key, fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
