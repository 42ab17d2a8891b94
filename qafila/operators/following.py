"""Customers and forecasts followed through time: record history, retention of cohorts, accuracy by lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qafila.functions import fold_case, trim_strings, utc_date
from qafila.operators.dedup import latest_per_key

#: What makes a customer's version differ from the one before.
CUSTOMER_DETAILS = ("customer_name", "email", "phone", "city", "region")


def customer_history(customers: DataFrame) -> DataFrame:
    """Validity periods of each customer's details; versions that change none of them are merged into the earlier one."""
    clean = fold_case(trim_strings(customers.select("customer_id", *CUSTOMER_DETAILS, "updated_at")), lower=("email",))
    clean = clean.withColumn("customer_id", F.col("customer_id").cast("string"))
    versions = latest_per_key(clean, ["customer_id", "updated_at"], None, ["customer_id", "updated_at", *CUSTOMER_DETAILS])
    in_time = Window.partitionBy("customer_id").orderBy("updated_at")
    details = F.struct(*CUSTOMER_DETAILS)  # structs are equal if all parts are, NULLs included
    changes = (versions.withColumn("_before", F.lag(details).over(in_time))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(details)))
    until = F.lead("updated_at").over(in_time)
    return changes.select("customer_id", *CUSTOMER_DETAILS, F.col("updated_at").alias("valid_from"), until.alias("valid_to"),
                          until.isNull().alias("is_current"))


def customer_retention(orders: DataFrame, excluded=("cancelled",)) -> DataFrame:
    """Per month of first order and months since: how many customers still order, and for how much."""
    status, day = F.col("order_status"), utc_date("order_date")
    active = (orders.where((status.isNull() | ~status.isin(*excluded)) & F.col("customer_id").isNotNull()
                           & F.col("order_date").isNotNull())
              .groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .agg(F.sum("final_amount").alias("sales")))
    # one row per customer and month is left, so a customer's rows are few
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    month = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return cells.withColumn("cohort_size", size).select(
        month.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers",
        F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("sales"),
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"))


def forecast_accuracy(forecasts: DataFrame, orders: DataFrame, excluded=("cancelled",)) -> DataFrame:
    """Per forecasting model and whole weeks of lead time: forecast against actual daily orders, error and coverage."""
    keys = ["model", "product_id", "store_id", "forecast_date", "training_date"]
    bounds = ["predicted_demand", "lower_bound", "upper_bound"]
    usable = (forecasts.where(F.col("_rescued_data").isNull()).dropna(subset=[*keys[1:], "predicted_demand"])
              .withColumns({"model": F.lower(F.trim("model_algorithm")), "product_id": F.col("product_id").cast("string"),
                            "store_id": F.col("store_id").cast("string")}))
    last = latest_per_key(usable, keys, "_arrived_at", [*keys, *bounds])
    status = F.col("order_status")
    actual = (orders.where(status.isNotNull() & ~status.isin(*excluded))
              .groupBy("product_id", "store_id", utc_date("order_date").alias("forecast_date"))
              .agg(F.count(F.lit(1)).alias("actual")))
    j = last.join(actual, keys[1:4], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    error = F.sum(F.abs(F.col("predicted_demand") - F.col("actual")))
    covered = F.count_if((F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound")))
    weeks = F.floor(F.datediff("forecast_date", "training_date") / 7).cast("int")
    return j.groupBy("model", weeks.alias("lead_weeks")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.sum("predicted_demand").alias("predicted"), F.sum("actual").alias("actual"),
        F.try_divide(error, F.sum("actual")).alias("wape"), (100.0 * covered / F.count(F.lit(1))).alias("covered_pct"))


def category_marketing_return(ads: DataFrame, orders: DataFrame, products: DataFrame,
                              excluded=("cancelled", "refunded")) -> DataFrame:
    """Per month and product category: advertising spend against sales.

    Both sides are added up first and then stacked, so that a month or category found on one side only stays,
    and those without a value meet each other.
    """
    cell = ["month", "category"]
    spent = (ads.drop("_silver_timestamp").distinct()
             .groupBy(F.date_format("date", "yyyy-MM").alias("month"), F.lower("campaign_category").alias("category"))
             .agg(F.sum("spend_sar").alias("spend"), F.sum("revenue_sar").alias("claimed_revenue")))
    status = F.col("order_status")
    sold = (orders.where(status.isNull() | ~status.isin(*excluded))
            .groupBy(F.date_format(utc_date("order_date"), "yyyy-MM").alias("month"), "product_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_amount").alias("sales"))
            .join(products.select("product_id", F.lower("category").alias("category")), "product_id", "left")
            .drop("product_id"))
    both = spent.unionByName(sold, allowMissingColumns=True)
    sums = both.groupBy(*cell).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
        ("spend", "double"), ("claimed_revenue", "double"), ("orders", "bigint"), ("sales", "decimal(38,2)"))))
    return sums.withColumn("sales_per_spend", F.when(F.col("spend") != 0, F.col("sales").cast("double") / F.col("spend")))
