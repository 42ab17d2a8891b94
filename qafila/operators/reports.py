"""Reports over the star schema and silver tables.

Star-schema reports attribute facts through dimension keys with plain
equi-joins (the dimensions are small and adaptive execution broadcasts them
once measured). Month labels come straight from the calendar key: a non-NULL
``date_key`` is always a calendar member, so its ``yyyy-MM`` is the calendar's
``year_month``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import ratio, utc_date, year_month


def month_of_key(col: str = "date_key"):
    """yyyy-MM of an INT yyyyMMdd key."""
    k = F.col(col).cast("string")
    return F.when(F.col(col).isNotNull(), F.concat(F.substring(k, 1, 4), F.lit("-"), F.substring(k, 5, 2)))


def _sum_dec(col: str):
    return F.sum(col).cast("decimal(38,2)")


def profit_by_month_tier(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    tiers = dim_products.select("product_key", "price_tier")
    j = fact.join(tiers, "product_key", "left").withColumn("year_month", month_of_key())
    return j.groupBy("year_month", "price_tier").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("order_id").alias("orders"),
        _sum_dec("final_amount").alias("final_amount"), _sum_dec("estimated_profit").alias("estimated_profit"))


def sales_by_zone_month(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    zones = dim_customers.select("customer_key", "region_zone")
    j = fact.join(zones, "customer_key", "left").withColumn("year_month", month_of_key())
    # an order has one customer and one month: counting orders, then customers, needs no distinct sets
    cell = ["region_zone", "year_month"]
    per_order = j.groupBy(*cell, "customer_key", "order_id").agg(
        F.sum("final_amount").alias("final_amount"), F.max("is_refund").alias("is_refund"))
    per_customer = per_order.groupBy(*cell, "customer_key").agg(
        F.count("order_id").alias("orders"), F.sum("final_amount").alias("final_amount"),
        F.sum("is_refund").alias("refunds"))
    return per_customer.groupBy(*cell).agg(
        F.sum("orders").alias("orders"), F.count("customer_key").alias("customers"),
        _sum_dec("final_amount").alias("final_amount"), F.sum("refunds").alias("refunds"))


def payment_method_mix(fact: DataFrame, dim_payment_method: DataFrame) -> DataFrame:
    types = dim_payment_method.where(F.col("payment_method_key").isNotNull()).select(
        "payment_method_key", "payment_type")
    j = fact.join(types, "payment_method_key", "left").withColumn("year_month", month_of_key())
    return j.groupBy("year_month", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"), _sum_dec("gateway_fee").alias("gateway_fee"),
        _sum_dec("final_amount").alias("final_amount"))


def carrier_delivery_performance(shipping: DataFrame) -> DataFrame:
    agg = shipping.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"), F.count("actual_delivery").alias("delivered"),
        F.round(F.avg("delivery_days"), 2).alias("avg_delivery_days"),
        F.count_if(F.col("is_late_delivery")).alias("late"))
    return agg.withColumn("late_pct", F.round(ratio(F.col("late") * 100.0, F.col("delivered")), 2))


def ad_platform_monthly(fact_ads: DataFrame) -> DataFrame:
    agg = fact_ads.withColumn("year_month", year_month("date")).groupBy("platform", "year_month").agg(
        F.sum("spend_sar").alias("spend_sar"), F.sum("revenue_sar").alias("revenue_sar"),
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"))
    return agg.withColumns({
        "roas": F.round(ratio("revenue_sar", "spend_sar"), 2),
        "ctr_pct": F.round(ratio(F.col("clicks") * 100.0, F.col("impressions")), 4)})


def competitor_position_summary(fact_prices: DataFrame) -> DataFrame:
    return fact_prices.groupBy("competitor_name", "product_category", "competitive_position").agg(
        F.count(F.lit(1)).alias("offers"), F.count("product_key").alias("matched"),
        F.round(F.avg("price_diff_pct"), 2).alias("avg_price_diff_pct"))


def stock_balance(movements: DataFrame) -> DataFrame:
    q = F.col("quantity")
    return movements.groupBy("product_id", "store_id").agg(
        F.count(F.lit(1)).alias("movements"), F.sum(q).cast("bigint").alias("net_quantity"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("inbound"),
        F.coalesce(F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("outbound"),
        F.max("movement_date").alias("last_movement_date"))


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    r = F.col("rating")
    valid = reviews.where(r.between(1, 5) & F.col("product_id").isNotNull())
    return valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.round(F.avg(r), 2).alias("avg_rating"),
        F.count_if(F.col("verified_purchase")).alias("verified"),
        F.count_if(r == 5).alias("five_star"), F.count_if(r == 1).alias("one_star"))


def approx_buyers_per_store_month(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact order counts and HyperLogLog++ distinct buyers per store and month.

    The sketch is fixed-size per group and merges map-side, so a store with a
    tenth of all orders costs the same as any other.
    """
    return (orders.withColumn("year_month", year_month(utc_date("order_date")))
            .groupBy("store_id", "year_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_buyers")))


def delivery_days_quantiles(shipping: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile delivery days per carrier from mergeable quantile sketches."""
    d = shipping.where(F.col("delivery_days").isNotNull())
    return d.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delivery_days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("delivery_days", 0.9, accuracy).cast("int").alias("p90_days"))


ORPHAN_SOURCES = (
    ("customer", "customer_id", "customer_key"),
    ("product", "product_id", "product_key"),
    ("store", "store_id", "store_key"),
    ("payment_method", "payment_method", "payment_method_key"),
    ("date", "order_date", "date_key"),
)


def orphan_key_report(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Per dimension: fact rows whose source value is present but found no member."""
    src = orders.select("order_id", "customer_id", "product_id", "store_id")
    j = fact.join(src, "order_id", "left")
    aggs, rows = [], []
    for i, (dim, source, key) in enumerate(ORPHAN_SOURCES):
        orphan = F.col(key).isNull() & F.col(source).isNotNull()
        aggs += [F.count_if(orphan).alias(f"r{i}"),
                 F.count_distinct(F.when(orphan, F.col(source))).alias(f"v{i}"),
                 F.count_if(F.col(source).isNull()).alias(f"n{i}")]
        rows.append(F.struct(F.lit(dim).alias("dimension"), F.col(f"r{i}").alias("orphan_rows"),
                             F.col(f"v{i}").alias("orphan_values"), F.col(f"n{i}").alias("null_source_rows")))
    return j.agg(*aggs).select(F.inline(F.array(*rows)))


def stock_cover(products: DataFrame, orders: DataFrame, as_of, window_days: int = 90,
                excluded=("cancelled",)) -> DataFrame:
    """Per product: stock against recent demand -- units sold per day over the window and days of cover.

    Demand counts quantity on orders (any store, status not excluded) placed in
    the ``window_days`` before ``as_of``; it is aggregated per product first, so
    a best seller costs no more than any other product.
    """
    end = F.lit(as_of).cast("date")
    d = utc_date("order_date")
    recent = orders.where((d >= F.date_sub(end, window_days)) & (d < end) & F.col("order_status").isNotNull()
                          & ~F.col("order_status").isin(*excluded))
    sold = recent.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    j = products.select("product_id", "product_name", "current_stock", "reorder_level").join(sold, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    daily = F.round(units / F.lit(float(window_days)), 4)
    return j.select("product_id", "product_name", "current_stock", "reorder_level", units.alias("units_sold"),
                    daily.alias("daily_demand"),
                    F.round(ratio(F.col("current_stock").cast("double"), units / F.lit(float(window_days))), 1)
                    .alias("days_of_cover"),
                    (F.col("current_stock") <= F.col("reorder_level")).alias("below_reorder_level"))


def daily_fx_rates(rates: DataFrame) -> DataFrame:
    """One rate per day and currency pair across sources: mean of valid quotes, range and spread.

    Of a source's quotes for a day, re-sent copies included, the last fetched counts.
    """
    day = ["date", "base_currency", "target_currency", "source"]
    valid = rates.where(F.col("exchange_rate") > 0).groupBy(*day).agg(
        F.max(F.struct("fetch_timestamp", "exchange_rate")).alias("q")).select(*day, "q.exchange_rate")
    agg = valid.groupBy("date", "base_currency", "target_currency").agg(
        F.count_distinct("source").alias("sources"), F.count(F.lit(1)).alias("quotes"),
        F.avg("exchange_rate").alias("_mean"), F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"))
    return agg.select("date", "base_currency", "target_currency", "sources", "quotes",
                      F.round("_mean", 6).alias("rate"), "min_rate", "max_rate",
                      F.round((F.col("max_rate") - F.col("min_rate")) / F.col("_mean") * 100, 4).alias("spread_pct"))
