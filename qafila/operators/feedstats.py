"""Landed-feed accounting: repeats and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import first_match, utc_date
from qafila.operators.cleaners import ARRIVAL, RESCUED, FeedSpec, feed_repeats


def repeat_counts(bronze: DataFrame, spec: FeedSpec, within_seconds: int = 3600) -> DataFrame:
    """One row: rows, malformed, repeats dropped within the window and repeats re-emitted later."""
    totals = bronze.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(RESCUED).isNotNull()).alias("malformed"))
    marked = feed_repeats(bronze, spec, within_seconds)
    per_key = marked.groupBy(*spec.key).agg(F.sum("_copies").alias("_rows"),
                                            F.count_if(F.col("_kept")).alias("_kept"))
    repeats = per_key.agg(
        F.coalesce(F.sum(F.col("_rows") - F.col("_kept")), F.lit(0)).cast("bigint").alias("repeats_dropped"),
        F.coalesce(F.sum(F.greatest(F.col("_kept") - 1, F.lit(0))), F.lit(0)).cast("bigint").alias("repeats_kept"))
    return (totals.crossJoin(repeats)
            .select(F.lit(spec.name).alias("feed"), "rows", "malformed", "repeats_dropped", "repeats_kept"))


#: Arrival lag bands in days (inclusive bounds); lags above the last are stale, below 0 early.
LAG_BANDS = (("on_time", 0, 1), ("late", 2, 7), ("very_late", 8, 30))


def lag_bands(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows and largest lag per arrival band for one feed."""
    business = spec.business_date()
    lag = F.datediff(utc_date(ARRIVAL), business)
    cases = [(business.isNull(), "unknown"), (lag < 0, "early")]
    cases += [(lag.between(lo, hi), name) for name, lo, hi in LAG_BANDS]
    df = bronze.select(first_match(cases, "stale").alias("band"),
                       F.when(business.isNotNull(), lag).alias("lag_days"))
    return (df.groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.max("lag_days").cast("int").alias("max_lag_days"))
            .select(F.lit(spec.name).alias("feed"), "band", "rows", "max_lag_days"))
