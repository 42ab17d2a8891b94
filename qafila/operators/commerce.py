"""Commerce analytics over cleaned tables: ad KPIs and seasons, competitor
discounts, inverse rates, expected settlements, invoice pricing, shipment
milestones, return candidates, settlement reconciliation and keyed samples."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qafila.functions import first_match, is_fri_sat, ratio, utc_date
from qafila.operators.sampling import sample_rows


def _kpi(num, den, scale=1.0):
    """round(num / den * scale, 2); 0 unless den > 0; NULL when den > 0 and num is NULL."""
    n, d = F.col(num).cast("double"), F.col(den).cast("double")
    return F.when(d > 0, F.round(n / d * F.lit(scale), 2)).otherwise(F.lit(0.0))


def ad_kpis(ads: DataFrame) -> DataFrame:
    """ROAS, cost per click and cost per mille recomputed from raw counts and money."""
    return ads.select("date", "campaign_name", "platform", "country",
                      _kpi("revenue_sar", "spend_sar").alias("roas"),
                      _kpi("spend_sar", "clicks").alias("cpc"),
                      _kpi("spend_sar", "impressions", 1000.0).alias("cpm"))


#: Seasonal demand factors for ad days, first match wins: dated campaign windows,
#: then 23 September of any year, then July and August.
AD_SEASONS = (
    ((_dt.date(2024, 3, 10), _dt.date(2024, 4, 9)), 2.0),
    ((_dt.date(2024, 11, 25), _dt.date(2024, 11, 30)), 3.0),
)
NATIONAL_DAY = ((9, 23), 1.8)
SUMMER = ((7, 8), 0.8)
AD_WEEKEND_FACTOR = 0.7


def season_factor(date_col: str = "date"):
    d = F.col(date_col)
    cases = [(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")), f) for (lo, hi), f in AD_SEASONS]
    (month, day), nd = NATIONAL_DAY
    cases.append(((F.month(d) == month) & (F.dayofmonth(d) == day), nd))
    months, summer = SUMMER
    cases.append((F.month(d).isin(*months), summer))
    return first_match(cases, 1.0).cast("double")


def ad_seasonality(ads: DataFrame) -> DataFrame:
    """One row per ad day: seasonal factor, weekend factor and total spend."""
    days = ads.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum("spend_sar").alias("spend_sar"))
    return days.select("date", season_factor("date").alias("season_factor"),
                       F.when(is_fri_sat(F.col("date")), AD_WEEKEND_FACTOR).otherwise(1.0)
                       .cast("double").alias("weekend_factor"), "spend_sar")


def competitor_discount(prices: DataFrame) -> DataFrame:
    disc = F.round((F.lit(1.0) - ratio("current_price", "original_price")) * 100, 1)
    return prices.select("scrape_id", "competitor_id", "product_name", "current_price", "original_price",
                         disc.alias("discount_pct"))


def inverse_rates(rates: DataFrame) -> DataFrame:
    d = F.col("date")
    return rates.select("date", "base_currency", "target_currency", "source", "exchange_rate",
                        F.round(ratio(F.lit(1.0), F.col("exchange_rate")), 6).alias("inverse"),
                        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


#: Payment methods routed to each gateway class; anything else is "other".
GATEWAY_CLASSES = {"card": ("visa", "mastercard", "mada"), "bnpl": ("tamara", "tabby")}
#: Expected settlement outcome by order status; anything else settles.
SETTLEMENT_OUTCOMES = {"cancelled": "failed", "refunded": "chargeback"}


def expected_settlements(orders: DataFrame, payments: DataFrame, start=_dt.date(2024, 1, 1),
                         end=_dt.date(2025, 1, 1), fee_rate=Decimal("0.0225"), lag_days: int = 3) -> DataFrame:
    """Per payment of an order placed in [start, end): gateway class, fee, net, due date, outcome."""
    o = orders.where((F.col("order_date") >= F.lit(start).cast("timestamp"))
                     & (F.col("order_date") < F.lit(end).cast("timestamp")))
    o = o.select("order_id", "order_date", "order_status", "final_amount")
    p = payments.select("order_id", "payment_id", "payment_method")
    j = o.join(p, "order_id")
    rate = F.lit(Decimal(str(fee_rate)))
    fee = F.round(F.col("final_amount") * rate, 2).cast("decimal(18,2)")
    gclass = first_match([(F.col("payment_method").isin(*m), c) for c, m in GATEWAY_CLASSES.items()], "other")
    status = first_match([(F.col("order_status") == s, o_) for s, o_ in SETTLEMENT_OUTCOMES.items()], "settled")
    tx = utc_date("order_date")
    return (j.select("order_id", "payment_id", "payment_method", gclass.alias("gateway_class"),
                     tx.alias("transaction_date"), F.date_add(tx, int(lag_days)).alias("due_date"),
                     F.col("final_amount").alias("amount"), fee.alias("expected_fee"), status.alias("expected_status"))
            .withColumn("expected_net", (F.col("amount") - F.col("expected_fee")).cast("decimal(38,2)"))
            .select("order_id", "payment_id", "payment_method", "gateway_class", "transaction_date", "due_date",
                    "amount", "expected_fee", "expected_net", "expected_status"))


#: Payment terms to days until due; other terms are due in 90 days.
TERM_DAYS = {"Net30": 30, "Net60": 60}
RECEIPT_TYPES = ("restock", "stock_in")


def invoice_totals(movements: DataFrame, products: DataFrame, vat=Decimal("0.15"), terms: str = "Net30") -> DataFrame:
    """Invoice lines priced from stock receipts: line total, VAT, total and due date."""
    m = movements.where(F.col("movement_type").isin(*RECEIPT_TYPES) & (F.col("quantity") > 0))
    p = products.select("product_id", F.col("cost_price").alias("unit_cost"))
    j = m.join(p, "product_id")
    line = F.round(F.col("quantity") * F.col("unit_cost"), 2).cast("decimal(38,2)")
    due = TERM_DAYS.get(terms, 90)
    inv_date = utc_date("movement_date")
    return (j.select("movement_id", F.col("reference_id").alias("invoice_number"), "product_id",
                     inv_date.alias("invoice_date"), "quantity", "unit_cost", line.alias("line_total"))
            .withColumn("vat_amount", F.round(F.col("line_total") * F.lit(Decimal(str(vat))), 2).cast("decimal(38,2)"))
            .withColumn("total_amount", (F.col("line_total") + F.col("vat_amount")).cast("decimal(38,2)"))
            .withColumn("due_date", F.date_add("invoice_date", due)))


#: Transit days by customer region; other or unknown regions take the default.
TRANSIT_DAYS = {"Riyadh Region": 2, "Makkah Region": 3, "Eastern Region": 3, "Madinah Region": 5, "Asir Region": 5}
TRANSIT_DEFAULT = 7


def shipment_milestones(orders: DataFrame, customers: DataFrame, transit=TRANSIT_DAYS,
                        default_days: int = TRANSIT_DEFAULT) -> DataFrame:
    """Four planned tracking events per non-cancelled order."""
    o = orders.where(F.col("order_status").isNotNull() & (F.col("order_status") != "cancelled"))
    o = o.select("order_id", "customer_id", "order_date")
    c = customers.select("customer_id", F.col("region").alias("customer_region"))
    j = o.join(c, "customer_id", "left")
    groups: dict[int, list] = {}
    for region, days in transit.items():
        groups.setdefault(days, []).append(region)
    d = first_match([(F.col("customer_region").isin(*r), days) for days, r in groups.items()], default_days)
    j = j.withColumn("transit_days", d.cast("int")).withColumn("_ship", F.date_add(utc_date("order_date"), 1))
    t = F.col("transit_days")
    events = F.array(
        F.struct(F.lit("picked_up").alias("event_type"), F.col("_ship").alias("event_date")),
        F.struct(F.lit("in_transit").alias("event_type"), F.date_add("_ship", 1).alias("event_date")),
        F.struct(F.lit("out_for_delivery").alias("event_type"), F.date_add("_ship", t - 1).alias("event_date")),
        F.struct(F.lit("delivered").alias("event_type"), F.date_add("_ship", t).alias("event_date")))
    return j.select("order_id", "transit_days", "customer_region", F.inline(events)).select(
        "order_id", "event_type", "event_date", "transit_days", "customer_region")


RETURN_STATUSES = ("completed", "refunded", "cancelled")
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "store_id", "order_date", "order_status", "quantity",
                 "final_amount")


def select_orders(orders: DataFrame, start=None, end=None, statuses=None, exclude=None) -> DataFrame:
    """Orders with start <= order_date < end and a status in ``statuses`` (or not in ``exclude``).

    Either list drops NULL statuses; a NULL date fails any bound. The filter is
    a plain predicate, so it reaches the scan of a stored table.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("order_date") < F.lit(end).cast("timestamp"))
    if statuses is not None:
        cond = cond & F.col("order_status").isin(*statuses)
    if exclude is not None:
        cond = cond & F.col("order_status").isNotNull() & ~F.col("order_status").isin(*exclude)
    return orders.where(cond)


def return_candidates(orders: DataFrame, start=_dt.date(2024, 1, 1), end=_dt.date(2025, 1, 1),
                      statuses=RETURN_STATUSES) -> DataFrame:
    return select_orders(orders, start, end, statuses).select(*ORDER_COLUMNS)


def settlement_reconciliation(settlements: DataFrame, payments: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Each settlement against our payments for its order: matched, mismatched or unmatched.

    Payments are summed per order before the join, so an order with many
    payments contributes one row and settlements are never multiplied.
    """
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("paid_amount"))
    j = settlements.join(paid, settlements["merchant_order_id"] == paid["order_id"], "left")
    diff = F.round(F.col("amount") - F.col("paid_amount").cast("double"), 2)
    n = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    out = j.select("gateway_transaction_id", "merchant_order_id", "status", "amount", n.alias("payments"),
                   "paid_amount", diff.alias("amount_diff"))
    outcome = (F.when(F.col("payments") == 0, "unmatched")
               .when(F.abs(F.col("amount_diff")) <= tolerance, "match").otherwise("mismatch"))
    return out.withColumn("outcome", outcome)


def sample_orders(orders: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Orders whose md5(order_id) prefix falls below the fraction: repeatable and nested."""
    return (sample_rows(orders, fraction, key="order_id")
            .select("order_id", "customer_id", "store_id", "product_id", "order_date", "order_status",
                    "final_amount"))
