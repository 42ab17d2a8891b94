"""Silver cleaners: one validated, deduplicated row per entity.

Snapshots (customers ... product_reviews) are cleaned in batch: trim every
string, fold case, turn ids into decimal strings, keep one row per id (latest
version first), derive measures and apply the table's rules. Feeds (ad spend,
competitor prices, exchange rates, settlements) drop malformed rows, trim and
fold case, then drop repeats that arrive within an hour of a kept row with the
same key -- exactly what the streaming job emits -- and apply their rules.

Each table is described once by a spec; :func:`clean_snapshot` and
:func:`clean_feed` interpret it. Case folding runs before deduplication so
``Meta`` and ``meta`` are one key.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qafila.functions import fold_case, ratio, trim_strings, utc_date
from qafila.operators.dedup import dedup_by_arrival, latest_per_key, mark_arrival_repeats
from qafila.operators.quality import Rule, drop, enforce, sql_date, sql_ts, warn

SILVER_TS = "_silver_timestamp"
ARRIVAL = "_arrived_at"
RESCUED = "_rescued_data"


@dataclass(frozen=True)
class SnapshotSpec:
    """How one database snapshot becomes its silver table."""
    name: str
    key: str
    columns: tuple                      # output columns in order, without _silver_timestamp
    ids: tuple                          # BIGINT ids output as decimal strings
    latest: str | None                  # newest version wins on this column
    lower: tuple = ()
    upper: tuple = ()
    derived: dict = field(default_factory=dict)   # column -> expression over the deduplicated row
    rules: Callable = lambda now: []

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"


@dataclass(frozen=True)
class FeedSpec:
    """How one landed feed becomes its silver table."""
    name: str
    fmt: str
    ddl: str                            # declared schema of the landed files
    key: tuple
    columns: tuple                      # output columns in order, without _silver_timestamp
    exprs: dict                         # output column -> expression over the trimmed, folded row
    business_date: Callable             # expression for the row's business date (bronze columns)
    id_rule: tuple                      # (rule name, column) of the bronze not-NULL warn rule
    lower: tuple = ()
    upper: tuple = ()
    rules: Callable = lambda now: []

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"


def _email_ok() -> str:
    # \z, not $: the whole value must match, with no trailing line break let through
    return r"email RLIKE '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\z'"


def _customer_rules(now):
    return [
        drop("valid_email", _email_ok()),
        warn("valid_phone", "phone IS NOT NULL AND length(phone) >= 7"),
        warn("name_not_null", "customer_name IS NOT NULL"),
        warn("city_not_null", "city IS NOT NULL"),
        warn("region_not_null", "region IS NOT NULL"),
        warn("created_not_future", f"created_at IS NULL OR created_at <= {sql_ts(now)}"),
    ]


def _product_rules(now):
    return [
        warn("name_not_null", "product_name IS NOT NULL"),
        warn("price_positive", "unit_price IS NOT NULL AND unit_price > 0"),
        warn("cost_positive", "cost_price IS NOT NULL AND cost_price > 0"),
        warn("price_gte_cost", "unit_price IS NOT NULL AND cost_price IS NOT NULL AND unit_price >= cost_price"),
        warn("stock_non_negative", "current_stock IS NOT NULL AND current_stock >= 0"),
        warn("category_not_null", "category IS NOT NULL"),
        warn("brand_not_null", "brand IS NOT NULL"),
    ]


def _store_rules(now):
    return [
        warn("name_not_null", "store_name IS NOT NULL"),
        warn("city_not_null", "city IS NOT NULL"),
        warn("region_not_null", "region IS NOT NULL"),
        warn("type_not_null", "store_type IS NOT NULL"),
    ]


ORDER_STATUSES = ("delivered", "confirmed", "cancelled", "returned", "pending",
                  "ship_pending", "processing", "shipped", "refunded")
PAYMENT_STATUSES = ("paid", "refunded", "failed", "processing", "pending", "completed")
SHIPPING_STATUSES = ("delivered", "out_for_delivery", "pending", "in_transit",
                     "cancelled", "returned", "shipped", "unknown")
MOVEMENT_TYPES = ("stock_out", "stock_in", "return", "transfer", "sale", "restock", "adjustment")


def _in_list(col: str, values) -> str:
    return f"{col} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


def _order_rules(now):
    return [
        warn("customer_not_null", "customer_id IS NOT NULL"),
        warn("store_not_null", "store_id IS NOT NULL"),
        warn("product_not_null", "product_id IS NOT NULL"),
        warn("date_not_null", "order_date IS NOT NULL"),
        warn("date_not_future", f"order_date <= {sql_ts(now)}"),
        warn("date_after_2020", "order_date >= TIMESTAMP'2020-01-01 00:00:00+00:00'"),
        warn("quantity_positive", "quantity IS NOT NULL AND quantity > 0"),
        warn("price_positive", "unit_price IS NOT NULL AND unit_price > 0"),
        warn("discount_non_negative", "discount_amount IS NOT NULL AND discount_amount >= 0"),
        warn("total_positive", "total_amount IS NOT NULL AND total_amount > 0"),
        warn("valid_status", _in_list("order_status", ORDER_STATUSES)),
        warn("total_consistent",
             "abs(total_amount - (quantity * unit_price - discount_amount)) <= 0.05 * total_amount"),
    ]


def _payment_rules(now):
    return [
        warn("order_not_null", "order_id IS NOT NULL"),
        warn("amount_positive", "amount IS NOT NULL AND amount > 0"),
        warn("method_not_null", "payment_method IS NOT NULL"),
        warn("valid_status", _in_list("payment_status", PAYMENT_STATUSES)),
        warn("fee_non_negative", "gateway_fee IS NOT NULL AND gateway_fee >= 0"),
        warn("net_positive", "net_amount IS NOT NULL AND net_amount > 0"),
        warn("net_consistent", "abs(net_amount - (amount - gateway_fee)) <= 0.02"),
        warn("transaction_not_future",
             f"transaction_date IS NOT NULL AND transaction_date <= {sql_ts(now)}"),
        warn("settlement_after_transaction",
             "settlement_date IS NULL OR settlement_date >= transaction_date"),
    ]


def _shipping_rules(now):
    return [
        warn("order_not_null", "order_id IS NOT NULL"),
        warn("cost_non_negative", "shipping_cost IS NOT NULL AND shipping_cost >= 0"),
        warn("valid_status", _in_list("shipping_status", SHIPPING_STATUSES)),
        warn("shipped_not_future", f"shipped_date IS NULL OR shipped_date <= {sql_ts(now)}"),
        warn("delivery_after_shipping",
             "actual_delivery IS NULL OR shipped_date IS NULL OR actual_delivery >= shipped_date"),
    ]


def _movement_rules(now):
    return [
        warn("product_not_null", "product_id IS NOT NULL"),
        warn("quantity_non_zero", "quantity IS NOT NULL AND quantity != 0"),
        warn("valid_type", _in_list("movement_type", MOVEMENT_TYPES)),
        warn("date_not_future", f"movement_date IS NOT NULL AND movement_date <= {sql_ts(now)}"),
    ]


def _review_rules(now):
    return [
        warn("product_not_null", "product_id IS NOT NULL"),
        warn("customer_not_null", "customer_id IS NOT NULL"),
        warn("order_not_null", "order_id IS NOT NULL"),
        warn("rating_in_range", "rating IS NOT NULL AND rating BETWEEN 1 AND 5"),
        warn("date_not_future", f"review_date IS NOT NULL AND review_date <= {sql_ts(now)}"),
    ]


def _profit_margin() -> Column:
    unit = F.col("unit_price").cast("double")
    cost = F.col("cost_price").cast("double")
    return (ratio(unit - cost, unit) * 100).cast("double")


def _delivery_days() -> Column:
    return F.datediff(utc_date("actual_delivery"), utc_date("shipped_date")).cast("int")


def _late() -> Column:
    return F.coalesce(F.col("actual_delivery") > F.col("estimated_delivery"), F.lit(False))


SNAPSHOTS = {
    "customers": SnapshotSpec(
        "customers", "customer_id",
        ("customer_id", "customer_name", "email", "phone", "city", "region", "created_at", "updated_at"),
        ids=("customer_id",), latest="updated_at", lower=("email",), rules=_customer_rules),
    "products": SnapshotSpec(
        "products", "product_id",
        ("product_id", "product_name", "category", "subcategory", "brand", "unit_price", "cost_price",
         "profit_margin_pct", "current_stock", "reorder_level", "reserved_stock", "product_status",
         "created_at", "updated_at"),
        ids=("product_id",), latest="updated_at", lower=("product_status",),
        derived={"profit_margin_pct": _profit_margin}, rules=_product_rules),
    "stores": SnapshotSpec(
        "stores", "store_id",
        ("store_id", "store_name", "city", "region", "store_type", "created_at", "updated_at"),
        ids=("store_id",), latest="updated_at", lower=("store_type",), rules=_store_rules),
    "sales_orders": SnapshotSpec(
        "sales_orders", "order_id",
        ("order_id", "customer_id", "store_id", "product_id", "order_date", "order_status", "quantity",
         "unit_price", "discount_amount", "total_amount", "vat_amount", "final_amount", "shipping_method",
         "created_at", "updated_at"),
        ids=("order_id", "customer_id", "store_id", "product_id"), latest="updated_at",
        lower=("order_status", "shipping_method"), rules=_order_rules),
    "payment_transactions": SnapshotSpec(
        "payment_transactions", "payment_id",
        ("payment_id", "order_id", "payment_method", "payment_gateway", "amount", "gateway_fee",
         "net_amount", "currency", "payment_status", "settlement_status", "transaction_id",
         "transaction_date", "settlement_date", "created_at", "updated_at"),
        ids=("payment_id", "order_id"), latest="updated_at",
        lower=("payment_method", "payment_gateway", "payment_status", "settlement_status"),
        upper=("currency",), rules=_payment_rules),
    "shipping_details": SnapshotSpec(
        "shipping_details", "shipping_id",
        ("shipping_id", "order_id", "carrier", "tracking_number", "shipping_cost", "shipping_status",
         "shipped_date", "estimated_delivery", "actual_delivery", "delivery_days", "is_late_delivery",
         "delivery_address", "delivery_city", "delivery_region", "created_at", "updated_at"),
        ids=("shipping_id", "order_id"), latest="updated_at", lower=("carrier", "shipping_status"),
        derived={"delivery_days": _delivery_days, "is_late_delivery": _late}, rules=_shipping_rules),
    "inventory_movements": SnapshotSpec(
        "inventory_movements", "movement_id",
        ("movement_id", "product_id", "store_id", "movement_type", "quantity", "movement_date",
         "reference_id", "notes"),
        ids=("movement_id", "product_id", "store_id", "reference_id"), latest="movement_date",
        lower=("movement_type",), rules=_movement_rules),
    "product_reviews": SnapshotSpec(
        "product_reviews", "review_id",
        ("review_id", "product_id", "customer_id", "order_id", "rating", "review_text", "review_date",
         "verified_purchase"),
        ids=("review_id", "product_id", "customer_id", "order_id"), latest="review_date",
        rules=_review_rules),
}


@dataclass
class Cleaned:
    """A silver table, the rows its rules are counted over, and the rules."""
    table: DataFrame
    checked: DataFrame
    rules: list


def clean_snapshot(raw: DataFrame, spec: SnapshotSpec, now: _dt.datetime) -> Cleaned:
    """Trim, fold case, stringify ids, keep the newest row per id, derive, validate."""
    df = fold_case(trim_strings(raw), lower=spec.lower, upper=spec.upper)
    df = df.select([F.col(c).cast("string").alias(c) if c in spec.ids else F.col(c) for c in df.columns])
    df = df.where(F.col(spec.key).isNotNull())
    stored = [c for c in spec.columns if c not in spec.derived]
    one = latest_per_key(df, spec.key, spec.latest, stored)
    checked = one.select([spec.derived[c]().alias(c) if c in spec.derived else F.col(c)
                          for c in spec.columns])
    rules = spec.rules(now)
    table = enforce(checked, rules).withColumn(SILVER_TS, F.lit(now).cast("timestamp"))
    return Cleaned(table, checked, rules)


def id_rule(spec: SnapshotSpec) -> Rule:
    """The bronze layer's own-id-not-NULL warn rule."""
    return warn(f"{spec.key}_not_null", f"{spec.key} IS NOT NULL")


def id_drop_rule(spec: SnapshotSpec) -> Rule:
    """The silver rule by which :func:`clean_snapshot` drops rows without an id; counted over the raw rows."""
    return drop(f"{spec.key}_not_null", f"{spec.key} IS NOT NULL")


# ---------------------------------------------------------------- landed feeds

def _ad_rules(now):
    return [
        drop("date_not_null", "date IS NOT NULL"),
        drop("spend_positive", "spend_sar IS NOT NULL AND spend_sar > 0"),
        warn("date_not_future", f"date <= {sql_date(now)}"),
        warn("impressions_valid", "impressions IS NOT NULL AND impressions >= 0"),
        warn("clicks_valid", "clicks IS NOT NULL AND clicks >= 0"),
        warn("clicks_lte_impressions", "impressions IS NULL OR clicks <= impressions"),
        warn("conversions_valid", "conversions IS NOT NULL AND conversions >= 0"),
        warn("platform_not_null", "platform IS NOT NULL"),
        warn("campaign_not_null", "campaign_name IS NOT NULL"),
    ]


def _pricing_rules(now):
    return [
        drop("scrape_id_not_null", "scrape_id IS NOT NULL"),
        warn("price_positive", "current_price IS NOT NULL AND current_price > 0"),
        warn("original_price_valid", "original_price IS NULL OR original_price > 0"),
        warn("discount_valid",
             "discount_percentage IS NULL OR (discount_percentage >= 0 AND discount_percentage <= 100)"),
        warn("competitor_not_null", "competitor_name IS NOT NULL"),
        warn("product_not_null", "product_name IS NOT NULL"),
        warn("date_not_future", f"scrape_date IS NOT NULL AND scrape_date <= {sql_date(now)}"),
        warn("rating_valid", "rating IS NULL OR (rating >= 0 AND rating <= 5)"),
    ]


def _rate_rules(now):
    return [
        drop("date_not_null", "date IS NOT NULL"),
        warn("rate_positive", "exchange_rate IS NOT NULL AND exchange_rate > 0"),
        warn("inverse_valid", "inverse_rate IS NULL OR inverse_rate > 0"),
        warn("base_not_null", "base_currency IS NOT NULL"),
        warn("target_not_null", "target_currency IS NOT NULL"),
        warn("date_not_future", f"date <= {sql_date(now)}"),
    ]


def _settlement_rules(now):
    return [
        drop("id_not_null", "gateway_transaction_id IS NOT NULL"),
        warn("amount_positive", "amount IS NOT NULL AND amount > 0"),
        warn("fee_non_negative", "gateway_fee IS NOT NULL AND gateway_fee >= 0"),
        warn("net_positive", "net_amount IS NOT NULL AND net_amount > 0"),
        warn("net_consistent", "abs(net_amount - (amount - gateway_fee)) <= 0.02"),
        warn("status_not_null", "status IS NOT NULL"),
        warn("transaction_not_future",
             f"transaction_date IS NOT NULL AND transaction_date <= {sql_date(now)}"),
        warn("settlement_after_transaction",
             "settlement_date IS NULL OR settlement_date >= transaction_date"),
        warn("method_not_null", "payment_method IS NOT NULL"),
        warn("gateway_not_null", "gateway IS NOT NULL"),
    ]


def _passthrough(*cols):
    return {c: (lambda c=c: F.col(c)) for c in cols}


def _int_parts():
    return {c: (lambda c=c: F.col(c).cast("int")) for c in ("year", "month", "day")}


#: Date text in the rates feed is ISO ``yyyy-MM-dd``; anything else is unparsable.
RATE_DATE_FORMAT = "yyyy-MM-dd"


def _rate_date() -> Column:
    return F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_timestamp(F.col("date"), F.lit(RATE_DATE_FORMAT))).cast("date")


def _fetch_ts() -> Column:
    text = F.col("fetch_timestamp")
    # an ISO-8601 UTC instant with up to six digits of fraction
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$")
    return F.when(iso, F.try_to_timestamp(F.regexp_replace(text, "Z$", "+00:00"))).cast("timestamp")


FEEDS = {
    "ad_spend": FeedSpec(
        "ad_spend", "csv",
        "date DATE, campaign_name STRING, campaign_type STRING, campaign_category STRING, platform STRING, "
        "impressions INT, clicks INT, spend_sar DOUBLE, conversions INT, revenue_sar DOUBLE, roas DOUBLE, "
        "cpc DOUBLE, cpm DOUBLE, currency STRING, country STRING",
        key=("date", "campaign_name", "platform", "country"),
        columns=("date", "campaign_name", "campaign_type", "campaign_category", "platform", "impressions",
                 "clicks", "spend_sar", "conversions", "revenue_sar", "roas", "cpc", "cpm", "currency",
                 "country", "year", "month", "day"),
        exprs={**_passthrough("date", "campaign_name", "campaign_type", "campaign_category", "platform",
                              "impressions", "clicks", "spend_sar", "conversions", "revenue_sar", "roas",
                              "cpc", "cpm", "currency", "country"), **_int_parts()},
        business_date=lambda: F.col("date"),
        id_rule=("date_not_null", "date"),
        lower=("campaign_type", "campaign_category", "platform"), upper=("currency", "country"),
        rules=_ad_rules),
    "competitor_pricing": FeedSpec(
        "competitor_pricing", "csv",
        "scrape_id BIGINT, scrape_timestamp TIMESTAMP, scrape_date DATE, competitor_id STRING, "
        "competitor_name STRING, competitor_country STRING, product_name STRING, product_category STRING, "
        "product_subcategory STRING, current_price DOUBLE, original_price DOUBLE, discount_percentage DOUBLE, "
        "currency STRING, in_stock BOOLEAN, rating DOUBLE, review_count INT",
        key=("scrape_id",),
        columns=("scrape_id", "scrape_timestamp", "scrape_date", "competitor_id", "competitor_name",
                 "competitor_country", "product_name", "product_category", "product_subcategory",
                 "current_price", "original_price", "discount_percentage", "currency", "in_stock", "rating",
                 "review_count", "year", "month", "day"),
        exprs={"scrape_id": lambda: F.col("scrape_id").cast("string"),
               **_passthrough("scrape_timestamp", "scrape_date", "competitor_id", "competitor_name",
                              "competitor_country", "product_name", "product_category", "product_subcategory",
                              "current_price", "original_price", "discount_percentage", "currency", "in_stock",
                              "rating", "review_count"), **_int_parts()},
        business_date=lambda: F.col("scrape_date"),
        id_rule=("scrape_id_not_null", "scrape_id"),
        upper=("competitor_country", "currency"), rules=_pricing_rules),
    "exchange_rates": FeedSpec(
        "exchange_rates", "json",
        "api_url STRING, base_currency STRING, date STRING, day BIGINT, exchange_rate DOUBLE, "
        "fetch_timestamp STRING, inverse_rate DOUBLE, month BIGINT, source STRING, target_currency STRING, "
        "year INT",
        key=("date", "base_currency", "target_currency", "source"),
        columns=("date", "base_currency", "target_currency", "exchange_rate", "inverse_rate", "source",
                 "fetch_timestamp", "year", "month", "day"),
        exprs={"date": _rate_date, "fetch_timestamp": _fetch_ts,
               **_passthrough("base_currency", "target_currency", "exchange_rate", "inverse_rate", "source"),
               **_int_parts()},
        business_date=_rate_date,
        id_rule=("base_currency_not_null", "base_currency"),
        upper=("base_currency", "target_currency"), rules=_rate_rules),
    "payment_settlements": FeedSpec(
        "payment_settlements", "csv",
        "gateway_transaction_id STRING, merchant_order_id BIGINT, payment_method STRING, "
        "transaction_date DATE, amount DOUBLE, currency STRING, gateway_fee DOUBLE, net_amount DOUBLE, "
        "status STRING, settlement_date DATE, gateway STRING, country STRING",
        key=("gateway_transaction_id",),
        columns=("gateway_transaction_id", "merchant_order_id", "payment_method", "transaction_date", "amount",
                 "currency", "gateway_fee", "net_amount", "status", "settlement_date", "gateway", "country",
                 "year", "month", "day"),
        exprs={"merchant_order_id": lambda: F.col("merchant_order_id").cast("string"),
               **_passthrough("gateway_transaction_id", "payment_method", "transaction_date", "amount",
                              "currency", "gateway_fee", "net_amount", "status", "settlement_date", "gateway",
                              "country"), **_int_parts()},
        business_date=lambda: F.col("transaction_date"),
        id_rule=("id_not_null", "gateway_transaction_id"),
        lower=("payment_method", "status", "gateway"), upper=("currency", "country"),
        rules=_settlement_rules),
}


def prepare_feed(bronze: DataFrame, spec: FeedSpec) -> DataFrame:
    """Well-formed rows, trimmed, case-folded and projected to the output columns plus arrival."""
    df = bronze
    if RESCUED in df.columns:
        df = df.where(F.col(RESCUED).isNull())
    df = fold_case(trim_strings(df), lower=spec.lower, upper=spec.upper)
    return df.select(*[spec.exprs[c]().alias(c) for c in spec.columns], F.col(ARRIVAL))


def feed_repeats(bronze: DataFrame, spec: FeedSpec, within_seconds: int = 3600) -> DataFrame:
    """Per (key, arrival instant) the surviving row with ``_copies`` and ``_kept`` flags."""
    return mark_arrival_repeats(prepare_feed(bronze, spec), spec.key, ARRIVAL, spec.columns, within_seconds)


def clean_feed(bronze: DataFrame, spec: FeedSpec, now: _dt.datetime,
               within_seconds: int = 3600) -> Cleaned:
    """The silver table a within-the-hour repeat filter produces over all arrived rows."""
    kept = dedup_by_arrival(prepare_feed(bronze, spec), spec.key, ARRIVAL, spec.columns, within_seconds)
    checked = kept.select(*spec.columns)
    rules = spec.rules(now)
    table = enforce(checked, rules).withColumn(SILVER_TS, F.lit(now).cast("timestamp"))
    return Cleaned(table, checked, rules)


def feed_id_rule(spec: FeedSpec) -> Rule:
    name, col = spec.id_rule
    return warn(name, f"{col} IS NOT NULL")
