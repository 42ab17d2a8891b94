"""Money that gateways pay out, and orders whose payments or shipments contradict them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qafila.operators.cleaners import FEEDS
from qafila.operators.dedup import latest_per_key

HOME_CURRENCY = "SAR"


def latest_quotes(days: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add to each (``currency, date``) of ``days`` the ``rate`` of its latest quote up to that day, if any.

    Days and quotes of a currency are walked once in order of date, so no day meets all earlier quotes. Both hold
    at most one row a day and currency.
    """
    steps = days.select("currency", "date", F.lit(None).cast("double").alias("quote"), F.lit(1).alias("asked")).unionByName(
        quotes.select("currency", "date", F.col("rate").alias("quote"), F.lit(0).alias("asked")))
    so_far = Window.partitionBy("currency").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("rate", F.last("quote", ignorenulls=True).over(so_far)).where("asked = 1")
            .select("currency", "date", "rate"))


def gateway_payouts(settlements: DataFrame, rates: DataFrame) -> DataFrame:
    """Per gateway and month: settlements, fees, and money paid, pending and charged back, in the home currency.

    A settlement is converted at the latest rate quoted up to its day: the mean over sources of each source's
    greatest quote. Those without a rate are counted apart and enter no sum.
    """
    one = latest_per_key(settlements, "gateway_transaction_id", None, FEEDS["payment_settlements"].columns)
    quotes = (rates.where((F.col("base_currency") == HOME_CURRENCY) & (F.col("exchange_rate") > 0) & F.col("date").isNotNull())
              .groupBy(F.col("target_currency").alias("currency"), "date", "source")
              .agg(F.max("exchange_rate").alias("rate")).groupBy("currency", "date").agg(F.avg("rate").alias("rate")))
    days = one.select("currency", F.col("transaction_date").alias("date")).where(
        F.col("date").isNotNull() & (F.col("currency") != HOME_CURRENCY)).distinct()
    quoted = latest_quotes(days, quotes).withColumnRenamed("date", "transaction_date")
    rated = one.join(quoted, ["currency", "transaction_date"], "left").withColumn(
        "rate", F.when(F.col("currency") == HOME_CURRENCY, 1.0).otherwise(F.col("rate")))

    def total(money: str, *statuses: str):
        value = F.col(money) / F.col("rate")
        return F.coalesce(F.sum(F.when(F.col("status").isin(*statuses), value) if statuses else value), F.lit(0.0))

    return rated.groupBy("gateway", F.date_format("transaction_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("settlements"), F.count_if(F.col("rate").isNull()).alias("unconverted"),
        total("gateway_fee").alias("fees_sar"), total("net_amount", "settled").alias("paid_sar"),
        total("net_amount", "pending").alias("pending_sar"), total("amount", "chargeback").alias("chargeback_sar"))


RECEIVED_STATUSES = ("paid", "completed")
VOID_STATUSES = ("cancelled", "refunded")
MOVING_STATUSES = ("shipped", "in_transit", "out_for_delivery", "delivered")
TOLERANCE = Decimal("0.02")


def order_exceptions(orders: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders that are delivered but unpaid, void but paid, overpaid, or shipped although cancelled, with the money at stake."""
    received = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status").isin(*RECEIVED_STATUSES), F.col("amount"))).alias("received"))
    moving = shipments.where(F.col("shipping_status").isin(*MOVING_STATUSES)).select("order_id").distinct()
    j = (orders.select("order_id", "order_status", "final_amount").join(received, "order_id", "left")
         .join(moving.withColumn("moving", F.lit(True)), "order_id", "left")
         .withColumn("received", F.coalesce("received", F.lit(0))))
    status, got, due = F.coalesce("order_status", F.lit("")), F.col("received"), F.col("final_amount")
    void = status.isin(*VOID_STATUSES)
    found = [("unpaid", (status == "delivered") & (got == 0), due), ("not_refunded", void & (got > 0), got),
             ("overpaid", ~void & (got > due + TOLERANCE), got - due),
             ("shipped_cancelled", (status == "cancelled") & F.col("moving"), due)]
    cases = F.array(*(F.when(case, F.struct(F.lit(name).alias("exception"), money.cast("decimal(38,2)").alias("at_stake")))
                      for name, case, money in found))
    return j.select("order_id", "order_status", F.inline(F.array_compact(cases))).select(
        "order_id", "exception", "order_status", "at_stake")
