"""Gold dimensions: calendar, customers, products, stores and payment methods.

Every dimension is current-state (no history) with an md5 surrogate key of its
natural id. Zone maps, tiers and types are arguments whose defaults are the
retail model's own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import date_key, first_match, is_fri_sat, md5_key, utc_date
from qafila.operators.quality import warn

GOLD_TS = "_gold_timestamp"

#: Customer regions to zones; any other region, NULL included, is the default.
CUSTOMER_ZONES = {
    "Riyadh Region": "Central",
    "Makkah Region": "Western", "Madinah Region": "Western",
    "Eastern Region": "Eastern",
    "Asir Region": "Southern", "Jizan Region": "Southern", "Najran Region": "Southern",
}
CUSTOMER_ZONE_DEFAULT = "Northern"

#: Store regions to zones; stores use a coarser map than customers.
STORE_ZONES = {
    "Riyadh Region": "Central",
    "Makkah Region": "Western", "Madinah Region": "Western",
    "Eastern Region": "Eastern",
}
STORE_ZONE_DEFAULT = "Other"

#: Upper bounds (exclusive) of unit-price tiers; higher or NULL prices are the default tier.
PRICE_TIERS = ((100, "Budget"), (500, "Mid-Range"), (2000, "Premium"))
PRICE_TIER_DEFAULT = "Luxury"

#: Payment methods by type; anything else is Other.
PAYMENT_TYPES = {
    "visa": "Card", "mastercard": "Card", "mada": "Card",
    "tamara": "BNPL", "tabby": "BNPL",
    "stc pay": "Digital Wallet",
    "cash on delivery": "Cash",
}
NON_DIGITAL_METHODS = ("cash on delivery",)
BNPL_METHODS = ("tamara", "tabby")

#: Calendar padding around the order history, in days.
DAYS_BEFORE = 30
DAYS_AFTER = 730


def _zone(col: str, zones: dict, default: str):
    groups: dict[str, list] = {}
    for region, zone in zones.items():
        groups.setdefault(zone, []).append(region)
    return first_match([(F.col(col).isin(*regions), zone) for zone, regions in groups.items()], default)


def _stamp(df: DataFrame, now: _dt.datetime) -> DataFrame:
    return df.withColumn(GOLD_TS, F.lit(now).cast("timestamp"))


def calendar_bounds(orders: DataFrame, before: int = DAYS_BEFORE, after: int = DAYS_AFTER) -> DataFrame:
    """One row: first and last calendar day (``first_day``, ``last_day``); NULLs with no dates."""
    d = utc_date("order_date")
    return orders.agg(F.date_sub(F.min(d), before).alias("first_day"),
                      F.date_add(F.max(d), after).alias("last_day"))


def dim_date(orders: DataFrame, now: _dt.datetime, before: int = DAYS_BEFORE,
             after: int = DAYS_AFTER, first_day: _dt.date | None = None,
             last_day: _dt.date | None = None) -> DataFrame:
    """One row per day from ``before`` days ahead of the first order to ``after`` past the last.

    ``first_day``/``last_day`` pin the span instead, so one wild order date
    cannot stretch the calendar. The weekend is Friday and Saturday; fiscal
    year equals calendar year.
    """
    bounds = calendar_bounds(orders, before, after)
    if first_day is not None:
        bounds = bounds.withColumn("first_day", F.lit(first_day).cast("date"))
    if last_day is not None:
        bounds = bounds.withColumn("last_day", F.lit(last_day).cast("date"))
    bounds = bounds.where(F.col("first_day").isNotNull() & F.col("last_day").isNotNull())
    days = bounds.select(F.explode(F.sequence("first_day", "last_day")).alias("full_date"))
    d = F.col("full_date")
    weekend = F.when(is_fri_sat(d), 1).otherwise(0)
    out = days.select(
        date_key(d).alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"), F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "EEE").alias("day_short"),
        F.concat(F.lit("Q"), F.quarter(d), F.lit("-"), F.year(d)).alias("quarter_label"),
        F.date_format(d, "yyyy-MM").alias("year_month"), F.year(d).alias("fiscal_year"),
        weekend.alias("is_weekend"), (1 - weekend).alias("is_weekday"))
    return _stamp(out, now)


DIM_DATE_RULES = [warn("date_key_not_null", "date_key IS NOT NULL"),
                  warn("full_date_not_null", "full_date IS NOT NULL")]


def dim_customers(customers: DataFrame, now: _dt.datetime, zones: dict = CUSTOMER_ZONES,
                  default_zone: str = CUSTOMER_ZONE_DEFAULT) -> DataFrame:
    out = customers.select(
        md5_key("customer_id").alias("customer_key"), "customer_id", "customer_name", "email", "phone",
        "city", "region", _zone("region", zones, default_zone).alias("region_zone"),
        F.col("created_at").alias("customer_since"), F.col("updated_at").alias("last_updated"))
    return _stamp(out, now)


DIM_CUSTOMER_RULES = [warn("customer_key_not_null", "customer_key IS NOT NULL"),
                      warn("customer_id_not_null", "customer_id IS NOT NULL")]


def price_tier(col: str = "unit_price", tiers=PRICE_TIERS, default: str = PRICE_TIER_DEFAULT):
    return first_match([(F.col(col) < bound, label) for bound, label in tiers], default)


def dim_products(products: DataFrame, now: _dt.datetime, tiers=PRICE_TIERS,
                 default_tier: str = PRICE_TIER_DEFAULT) -> DataFrame:
    unit, cost = F.col("unit_price"), F.col("cost_price")
    margin = F.round(F.when(unit != 0, F.try_divide(unit - cost, unit)) * 100, 2).cast("double")
    stock = first_match([(F.col("current_stock") <= 0, "Out of Stock"),
                         (F.col("current_stock") <= F.col("reorder_level"), "Low Stock")], "In Stock")
    out = products.select(
        md5_key("product_id").alias("product_key"), "product_id", "product_name", "category",
        "subcategory", "brand", "product_status", "unit_price", "cost_price", margin.alias("margin_pct"),
        price_tier("unit_price", tiers, default_tier).alias("price_tier"), "current_stock",
        "reserved_stock", "reorder_level", stock.alias("stock_status"),
        F.col("created_at").alias("listed_at"), F.col("updated_at").alias("last_updated"))
    return _stamp(out, now)


DIM_PRODUCT_RULES = [warn("product_key_not_null", "product_key IS NOT NULL"),
                     warn("price_non_negative", "unit_price >= 0"),
                     warn("cost_non_negative", "cost_price >= 0")]


def dim_stores(stores: DataFrame, now: _dt.datetime, zones: dict = STORE_ZONES,
               default_zone: str = STORE_ZONE_DEFAULT) -> DataFrame:
    out = stores.select(
        md5_key("store_id").alias("store_key"), "store_id", "store_name", "city", "region", "store_type",
        _zone("region", zones, default_zone).alias("region_zone"),
        F.col("created_at").alias("opened_at"), F.col("updated_at").alias("last_updated"))
    return _stamp(out, now)


DIM_STORE_RULES = [warn("store_key_not_null", "store_key IS NOT NULL")]


def payment_type(col: str = "payment_method", types: dict = PAYMENT_TYPES):
    groups: dict[str, list] = {}
    for method, kind in types.items():
        groups.setdefault(kind, []).append(method)
    return first_match([(F.col(col).isin(*m), kind) for kind, m in groups.items()], "Other")


def dim_payment_method(payments: DataFrame, now: _dt.datetime, types: dict = PAYMENT_TYPES) -> DataFrame:
    """One row per distinct method (NULL included) with its smallest gateway."""
    methods = payments.groupBy("payment_method").agg(F.min("payment_gateway").alias("payment_gateway"))
    m = F.col("payment_method")
    out = methods.select(
        md5_key("payment_method").alias("payment_method_key"), "payment_method", "payment_gateway",
        payment_type("payment_method", types).alias("payment_type"),
        F.when(m.isin(*NON_DIGITAL_METHODS), 0).otherwise(1).alias("is_digital"),
        F.when(m.isin(*BNPL_METHODS), 1).otherwise(0).alias("is_bnpl"))
    return _stamp(out, now)


DIM_PAYMENT_RULES = [warn("payment_method_key_not_null", "payment_method_key IS NOT NULL")]


#: Natural id of the member that stands for "no match" when unknown members are wanted.
UNKNOWN_ID = "-1"


def with_unknown_member(dim: DataFrame, key_col: str, id_col: str, labels: dict | None = None) -> DataFrame:
    """The dimension plus one "Unknown" member: id ``-1``, key md5('-1'), given labels, NULLs elsewhere."""
    spark = dim.sparkSession
    values = {id_col: UNKNOWN_ID, **(labels or {})}
    row = spark.range(1).select(*[
        (F.md5(F.lit(UNKNOWN_ID)) if f.name == key_col else
         F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    return dim.unionByName(row)


def fill_unknown_keys(fact: DataFrame, key_cols) -> DataFrame:
    """Point NULL dimension keys of a fact at the Unknown member instead."""
    unknown = F.md5(F.lit(UNKNOWN_ID))
    return fact.withColumns({k: F.coalesce(F.col(k), unknown) for k in key_cols})
