"""Approximate aggregates within their stated error against exact counts, and rule-metric laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from qafila.plans import analytics, monitoring, tables
from tests.conftest import data_dir


def test_approx_buyers_within_allowed_error(spark):
    folder = data_dir("sf0.01")
    approx = analytics.approx_buyers_per_store_month(spark, folder)
    orders = tables.silver_sales_orders(spark, folder)
    exact = (orders.withColumn("year_month", F.date_format(F.to_date("order_date"), "yyyy-MM"))
             .groupBy("store_id", "year_month")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact")))
    a, e = approx.alias("a"), exact.alias("e")
    cond = (F.col("a.store_id").eqNullSafe(F.col("e.store_id"))
            & F.col("a.year_month").eqNullSafe(F.col("e.year_month")))
    rows = a.join(e, cond, "full").collect()
    assert all(r["orders"] == r["n"] for r in rows)
    within_tight = sum(abs(r["approx_buyers"] - r["exact"]) <= max(1, 0.1 * r["exact"]) for r in rows)
    assert within_tight >= 0.95 * len(rows)
    assert all(abs(r["approx_buyers"] - r["exact"]) <= max(3, 0.3 * r["exact"]) for r in rows)
    assert all((r["approx_buyers"] == 0) == (r["exact"] == 0) for r in rows)


def test_delivery_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    got = {r["carrier"]: r for r in analytics.delivery_days_quantiles(spark, folder).collect()}
    ship = tables.silver_shipping_details(spark, folder).where("delivery_days IS NOT NULL")
    values: dict = {}
    for r in ship.select("carrier", "delivery_days").collect():
        values.setdefault(r["carrier"], []).append(r["delivery_days"])
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[carrier]
        assert row["n"] == n and row["p50_days"] <= row["p90_days"]
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            rank = math.ceil(q * n)
            lo, hi = max(1, rank - slack), min(n, rank + slack)
            assert vals[lo - 1] <= row[col] <= vals[hi - 1]


def test_rule_metrics_laws_and_failure_report(spark):
    folder = data_dir("sf0.01")
    metrics = monitoring.rule_metrics(spark, folder).collect()
    assert all(r["passed_records"] + r["failed_records"] == r["total_records"] for r in metrics)
    assert {r["layer"] for r in metrics} == {"bronze", "silver", "gold"}
    assert len({(r["dataset"], r["rule_name"]) for r in metrics}) == len(metrics)
    report = monitoring.rule_failure_report(spark, folder).collect()
    failing = {(r["dataset"], r["rule_name"]) for r in metrics if r["failed_records"] > 0}
    assert {(r["table_name"], r["rule_name"]) for r in report} == failing
    for r in report:
        assert r["status"] == ("ALERT" if r["failure_pct"] > 5 else "WARNING")
