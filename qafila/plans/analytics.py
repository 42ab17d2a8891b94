"""Analytics and reports of one run, each over the cleaned and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.operators import baskets, commerce, customers, demand, following, matching, models, reports, settling
from qafila.plans.model import RetailModel
from qafila.session import resolve_now


def _model(spark, source_dir, now=None) -> RetailModel:
    return RetailModel.from_folder(spark, source_dir, now)


# ---------------------------------------------------------------- customers
def rfm_metrics(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.rfm_metrics(m.silver("customers"), m.silver("sales_orders"), as_of)


def rfm_scores(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.rfm_scores(m.silver("customers"), m.silver("sales_orders"), as_of)


def rfm_segments(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.rfm_segments(m.silver("customers"), m.silver("sales_orders"), as_of)


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.customer_lifetime_value(m.silver("customers"), m.silver("sales_orders"), as_of)


def churn_risk(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.churn_risk(m.silver("customers"), m.silver("sales_orders"), as_of)


def segment_distribution(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir)
    return customers.segment_distribution(m.silver("customers"), m.silver("sales_orders"), as_of)


def customer_segmentation(spark: SparkSession, source_dir: str, now=None,
                          as_of=customers.DEFAULT_AS_OF) -> DataFrame:
    """The full per-customer segmentation as published."""
    m = _model(spark, source_dir, now)
    return customers.segmentation_export(m.silver("customers"), m.silver("sales_orders"), m.now, as_of)


# ---------------------------------------------------------------- demand
def demand_history(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return demand.demand_history(m.silver("sales_orders")).select(
        "product_id", "store_id", "order_rows", "span_days", "avg_daily_demand")


def _grid(m: RetailModel, start, days, product_cols=("category",), store_cols=()):
    return demand.demand_grid(m.silver("products"), m.silver("stores"), demand.demand_history(m.silver("sales_orders")),
                              start, days, product_cols=product_cols, store_cols=store_cols)


def demand_grid(spark: SparkSession, source_dir: str, start=demand.DEFAULT_START,
                days: int = demand.DEFAULT_DAYS) -> DataFrame:
    m = _model(spark, source_dir)
    return _grid(m, start, days).select("product_id", "store_id", "forecast_date", "category",
                                        "historical_avg_demand")


def demand_forecast(spark: SparkSession, source_dir: str, start=demand.DEFAULT_START,
                    days: int = demand.DEFAULT_DAYS, peak=demand.PEAK) -> DataFrame:
    m = _model(spark, source_dir)
    return demand.with_forecast(_grid(m, start, days), peak).select(
        "product_id", "store_id", "forecast_date", "historical_avg_demand", "season_factor",
        "category_boost", "predicted_demand")


def forecast_interval(spark: SparkSession, source_dir: str, start=demand.DEFAULT_START,
                      days: int = demand.DEFAULT_DAYS, peak=demand.PEAK, cv: float = 0.25,
                      z: float = 1.96) -> DataFrame:
    m = _model(spark, source_dir)
    return demand.with_interval(demand.with_forecast(_grid(m, start, days), peak), cv, z).select(
        "product_id", "store_id", "forecast_date", "predicted_demand", "prediction_std", "lower_bound",
        "upper_bound", "confidence_level")


FORECAST_EXPORT_COLUMNS = [
    "product_id", "product_name", "category", "store_id", "store_name", "store_city", "store_region",
    "forecast_date", "historical_avg_demand", "season_factor", "category_boost", "predicted_demand",
    "prediction_std", "lower_bound", "upper_bound", "confidence_level", "forecast_generated_at", "year", "month"]


def demand_forecast_table(spark: SparkSession, source_dir: str, now=None, start=demand.DEFAULT_START,
                          days: int = demand.DEFAULT_DAYS, peak=demand.PEAK, cv: float = 0.25,
                          z: float = 1.96) -> DataFrame:
    """The forecast grid with product and store attributes, factors and intervals, as published."""
    m = _model(spark, source_dir, now)
    stores = m.silver("stores").select("store_id", "store_name", F.col("city").alias("store_city"),
                                       F.col("region").alias("store_region"))
    grid = demand.demand_grid(m.silver("products"), stores, demand.demand_history(m.silver("sales_orders")),
                              start, days, product_cols=("product_name", "category"),
                              store_cols=("store_name", "store_city", "store_region"), alike=peak)
    out = demand.each_day(demand.with_interval(demand.with_forecast(grid, peak), cv, z))
    d = F.col("forecast_date")
    return out.withColumns({"forecast_generated_at": F.lit(m.now).cast("timestamp"),
                            "year": F.year(d), "month": F.month(d)}).select(*FORECAST_EXPORT_COLUMNS)


# ---------------------------------------------------------------- commerce
def ad_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.ad_kpis(_model(spark, source_dir).silver("ad_spend"))


def ad_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.ad_seasonality(_model(spark, source_dir).silver("ad_spend"))


def competitor_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.competitor_discount(_model(spark, source_dir).silver("competitor_pricing"))


def inverse_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce.inverse_rates(_model(spark, source_dir).silver("exchange_rates"))


def expected_settlements(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    m = _model(spark, source_dir)
    return commerce.expected_settlements(m.silver("sales_orders"), m.silver("payment_transactions"), **params)


def invoice_totals(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    m = _model(spark, source_dir)
    return commerce.invoice_totals(m.silver("inventory_movements"), m.silver("products"), **params)


def shipment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return commerce.shipment_milestones(m.silver("sales_orders"), m.silver("customers"))


def return_candidates(spark: SparkSession, source_dir: str, **params) -> DataFrame:
    return commerce.return_candidates(_model(spark, source_dir).silver("sales_orders"), **params)


def settlement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return commerce.settlement_reconciliation(m.silver("payment_settlements"), m.silver("payment_transactions"))


def sample_orders(spark: SparkSession, source_dir: str, fraction: float = 0.25) -> DataFrame:
    return commerce.sample_orders(_model(spark, source_dir).silver("sales_orders"), fraction)


# ---------------------------------------------------------------- reports
def profit_by_month_tier(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = _model(spark, source_dir, now)
    return reports.profit_by_month_tier(m.fact_sales, m.dim_products)


def sales_by_zone_month(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = _model(spark, source_dir, now)
    return reports.sales_by_zone_month(m.fact_sales, m.dim_customers)


def payment_method_mix(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = _model(spark, source_dir, now)
    return reports.payment_method_mix(m.fact_sales, m.dim_payment_method)


def carrier_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.carrier_delivery_performance(_model(spark, source_dir).silver("shipping_details", "is_late_delivery"))


def ad_platform_monthly(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    return reports.ad_platform_monthly(_model(spark, source_dir, now).fact_ad_spend)


def competitor_position_summary(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    return reports.competitor_position_summary(_model(spark, source_dir, now).fact_competitor_pricing)


def stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_balance(_model(spark, source_dir).silver("inventory_movements", "movement_date"))


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_rating_summary(_model(spark, source_dir).silver("product_reviews"))


def approx_buyers_per_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_buyers_per_store_month(_model(spark, source_dir).silver("sales_orders"))


def delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delivery_days_quantiles(_model(spark, source_dir).silver("shipping_details", "is_late_delivery"))


def orphan_key_report(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = _model(spark, source_dir, now)
    return reports.orphan_key_report(m.fact_sales, m.silver("sales_orders"))


# ---------------------------------------------------------------- models
def churn_model(spark: SparkSession, source_dir: str, as_of=customers.DEFAULT_AS_OF,
                horizon_days: int = 180) -> DataFrame:
    """Logistic-regression churn scores for every customer."""
    m = _model(spark, source_dir)
    return models.churn_model(m.silver("customers"), m.silver("sales_orders"), as_of, horizon_days)


def demand_model(spark: SparkSession, source_dir: str, start=demand.DEFAULT_START,
                 days: int = demand.DEFAULT_DAYS) -> DataFrame:
    """Per product and store: a fitted daily trend forecast over the horizon with intervals."""
    return models.demand_model(_model(spark, source_dir).silver("sales_orders"), start, days)


def stock_cover(spark: SparkSession, source_dir: str, as_of=None, window_days: int = 90) -> DataFrame:
    """Per product: stock, units sold per day over the window before ``as_of`` (default: the run's day), days of cover."""
    as_of = as_of or resolve_now().date()
    m = _model(spark, source_dir)
    return reports.stock_cover(m.silver("products"), m.silver("sales_orders"), as_of, window_days)


def daily_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One consolidated rate per day and currency pair across rate sources."""
    return reports.daily_fx_rates(_model(spark, source_dir).silver("exchange_rates"))


# ---------------------------------------------------------------- across sources
def similar_competitor_products(spark: SparkSession, source_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """Competitors' product names with our products of the most similar names."""
    m = _model(spark, source_dir)
    return matching.similar_products(m.silver("competitor_pricing"), m.silver("products"), min_similarity)


def product_affinity(spark: SparkSession, source_dir: str, min_customers: int = 5) -> DataFrame:
    """Pairs of products that the same customers buy."""
    return baskets.product_affinity(_model(spark, source_dir).silver("sales_orders", "order_status"), min_customers)


def gateway_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money paid out, pending and charged back per gateway and month, converted at the rate of the day."""
    m = _model(spark, source_dir)
    return settling.gateway_payouts(m.silver("payment_settlements"), m.silver("exchange_rates"))


def order_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments or shipments contradict their status."""
    m = _model(spark, source_dir)
    return settling.order_exceptions(m.silver("sales_orders", "final_amount"), m.silver("payment_transactions", "payment_status"),
                                     m.silver("shipping_details", "is_late_delivery"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's details with the period in which they held."""
    return following.customer_history(_model(spark, source_dir).bronze("customers"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each month's new customers still buy in later months."""
    return following.customer_retention(_model(spark, source_dir).silver("sales_orders", "final_amount"))


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed demand forecasts against the orders that came, by model and lead time."""
    m = _model(spark, source_dir)
    return following.forecast_accuracy(m.bronze("demand_forecasts"), m.silver("sales_orders", "order_status"))


def category_marketing_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advertising spend against the sales of the advertised category, by month."""
    m = _model(spark, source_dir)
    return following.category_marketing_return(m.silver("ad_spend"), m.silver("sales_orders", "final_amount"),
                                               m.silver("products", "category"))
