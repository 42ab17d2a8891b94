"""Demand history, the dense forecasting grid and the seasonal forecast with intervals."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import first_match, is_fri_sat, ratio, utc_date

DEFAULT_START = _dt.date(2025, 1, 1)
DEFAULT_DAYS = 90
PEAK = (_dt.date(2025, 2, 28), _dt.date(2025, 3, 29))
#: Demand assumed for a product and store without usable history.
DEFAULT_DEMAND = 1.5
PEAK_FACTOR = 1.75
WEEKEND_FACTOR = 0.75
#: Category boosts; other categories get 1.0.
CATEGORY_BOOSTS = {"Food": 1.3, "Grocery": 1.3, "Personal Care": 1.3, "Electronics": 1.1, "Fashion": 1.1}
EXCLUDED_STATUSES = ("cancelled",)


def demand_history(orders: DataFrame, excluded=EXCLUDED_STATUSES) -> DataFrame:
    """Per (product, store): order rows, observed span in days and rows per day."""
    live = orders.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*excluded))
    d = utc_date("order_date")
    agg = live.groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.datediff(F.max(d), F.min(d)).cast("int").alias("span_days"))
    return agg.withColumn("avg_daily_demand",
                          F.round(ratio(F.col("order_rows").cast("double"), F.col("span_days")), 2))


def demand_grid(products: DataFrame, stores: DataFrame, history: DataFrame, start=DEFAULT_START,
                days: int = DEFAULT_DAYS, default_demand: float = DEFAULT_DEMAND,
                product_cols=("category",), store_cols=(), alike=None) -> DataFrame:
    """Every product x store x day of the horizon, with the pair's daily demand.

    The grid is by definition the product of the product catalogue, the store
    list and the horizon -- reference tables of fixed size, so its size is
    bounded whatever the order volume. Pairs come from the streamed product
    list crossed with the broadcast store list (fixed size); each pair takes
    its history in one join, and only then is it expanded into its days with
    ``explode``, so the join sees pairs, not pair-days.

    With ``alike``, the bounds of the peak season, days of one season factor stay one row:
    ``forecast_date`` is the first of them and ``alike_days`` holds all. A forecast made on these rows
    is computed once for all such days; :func:`each_day` then gives the full grid.
    """
    # The product list is small, so adaptive execution would leave it in one partition and one
    # task would emit the whole grid; spread it over the cluster's cores before crossing.
    spread = products.sparkSession.sparkContext.defaultParallelism
    pairs = (products.select("product_id", *product_cols).repartition(spread, "product_id")
             .crossJoin(F.broadcast(stores.select("store_id", *store_cols))))
    hist = history.select("product_id", "store_id", F.col("avg_daily_demand").alias("_hist"))
    pairs = (pairs.join(hist, ["product_id", "store_id"], "left")
             .withColumn("historical_avg_demand",
                         F.coalesce(F.col("_hist"), F.lit(float(default_demand))).cast("double"))
             .drop("_hist"))
    first = F.lit(start).cast("date")
    dates = F.explode(F.sequence(first, F.date_add(first, int(days) - 1))).alias("forecast_date")
    if alike is None:
        return pairs.select("*", dates)
    groups = (products.sparkSession.range(1).select(dates).groupBy(season_expr("forecast_date", alike).alias("_season"))
              .agg(F.min("forecast_date").alias("forecast_date"),
                   F.sort_array(F.collect_list("forecast_date")).alias("alike_days")).drop("_season"))
    return pairs.crossJoin(F.broadcast(groups))


def each_day(df: DataFrame) -> DataFrame:
    """One row per day from rows that stand for all their ``alike_days``."""
    return df.withColumn("forecast_date", F.explode("alike_days")).drop("alike_days")


def season_expr(date_col="forecast_date", peak=PEAK):
    d = F.col(date_col)
    return first_match([
        (d.between(F.lit(peak[0]).cast("date"), F.lit(peak[1]).cast("date")), PEAK_FACTOR),
        (is_fri_sat(d), WEEKEND_FACTOR),
    ], 1.0).cast("double")


def boost_expr(col="category", boosts=CATEGORY_BOOSTS):
    groups: dict[float, list] = {}
    for cat, b in boosts.items():
        groups.setdefault(b, []).append(cat)
    return first_match([(F.col(col).isin(*cats), b) for b, cats in groups.items()], 1.0).cast("double")


def with_forecast(grid: DataFrame, peak=PEAK) -> DataFrame:
    df = grid.withColumns({"season_factor": season_expr("forecast_date", peak),
                           "category_boost": boost_expr("category")})
    raw = F.round(F.col("historical_avg_demand") * F.col("season_factor") * F.col("category_boost"), 1)
    return df.withColumn("predicted_demand", F.greatest(F.lit(0.0), raw))


def with_interval(forecast: DataFrame, cv: float = 0.25, z: float = 1.96,
                  confidence: float = 0.95) -> DataFrame:
    p = F.col("predicted_demand")
    df = forecast.withColumn("prediction_std", F.round(F.lit(cv) * p, 1))
    spread = F.lit(z) * F.col("prediction_std")
    return df.withColumns({
        "lower_bound": F.greatest(F.lit(0.0), F.round(p - spread, 1)),
        "upper_bound": F.round(p + spread, 1),
        "confidence_level": F.lit(confidence).cast("double")})
