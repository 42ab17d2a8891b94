"""Boundary and odd-row cases on small tables built here (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from qafila.operators import demand, dimensions, health, models
from qafila.operators.cleaners import SNAPSHOTS, clean_snapshot
from qafila.operators.commerce import sample_orders
from qafila.operators.dedup import dedup_by_arrival, latest_per_key
from qafila.session import DEFAULT_NOW

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_latest_per_key_prefers_newest_then_greatest(spark):
    df = spark.createDataFrame(
        [("a", ts(2024, 1, 1), "x"), ("a", ts(2024, 1, 2), "b"), ("a", ts(2024, 1, 2), "c"),
         ("b", None, "z"), ("b", ts(2023, 1, 1), "y"), (None, ts(2024, 1, 1), "n1"), (None, ts(2024, 1, 1), "n2")],
        "k STRING, u TIMESTAMP, v STRING")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", "u", ["k", "u", "v"]).collect()}
    assert got == {"a": "c", "b": "y", None: "n2"}


def _greedy(rows, window):
    kept, last = [], {}
    for key, t in sorted(rows, key=lambda r: (r[1], r[0] or "")):
        if key not in last or (t - last[key]).total_seconds() > window:
            if not kept or (key, t) not in kept:
                kept.append((key, t))
            last[key] = t
    return sorted(set(kept), key=repr)


def test_arrival_dedup_matches_brute_force(spark):
    base = ts(2024, 1, 1)
    # made-up arrivals: same-instant copies, chains under and over an hour, late re-sends, a NULL key
    rows = [("a", base), ("a", base), ("a", base + dt.timedelta(minutes=20)),
            ("a", base + dt.timedelta(minutes=50)), ("a", base + dt.timedelta(minutes=100)),
            ("a", base + dt.timedelta(minutes=150)), ("b", base + dt.timedelta(hours=5)),
            ("c", base + dt.timedelta(hours=5, minutes=1)), ("a", base + dt.timedelta(hours=5, minutes=10)),
            (None, base), (None, base + dt.timedelta(minutes=30))]
    rnd = random.Random(7)
    for _ in range(300):
        rows.append((rnd.choice(["p", "q", "r"]), base + dt.timedelta(minutes=rnd.randrange(0, 900))))
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP")
    got = sorted(((r["k"], r["t"].replace(tzinfo=UTC)) for r in dedup_by_arrival(df, ["k"], "t", ["k"]).collect()),
                 key=repr)
    assert got == _greedy(rows, 3600)
    # the chain a@0, a@50, a@100: 0 kept, 50 dropped, 100 kept (more than an hour after 0)
    assert ("a", base + dt.timedelta(minutes=100)) in got
    assert ("a", base + dt.timedelta(minutes=50)) not in got


def test_delivery_days_cross_midnight_and_missing(spark):
    raw = spark.createDataFrame(
        [(1, 10, "Carrier ", "T1", Decimal("5.00"), "DELIVERED", ts(2024, 1, 1, 23, 59), ts(2024, 1, 3),
          ts(2024, 1, 2, 0, 1), "addr", "city", "region", ts(2024, 1, 1), ts(2024, 1, 1)),
         (2, 11, "x", "T2", Decimal("5.00"), "pending", ts(2024, 1, 1), ts(2024, 1, 3), None, "a", "c", "r",
          ts(2024, 1, 1), ts(2024, 1, 1))],
        "shipping_id BIGINT, order_id BIGINT, carrier STRING, tracking_number STRING, shipping_cost DECIMAL(18,2), "
        "shipping_status STRING, shipped_date TIMESTAMP, estimated_delivery TIMESTAMP, actual_delivery TIMESTAMP, "
        "delivery_address STRING, delivery_city STRING, delivery_region STRING, created_at TIMESTAMP, updated_at TIMESTAMP")
    out = {r["shipping_id"]: r for r in clean_snapshot(raw, SNAPSHOTS["shipping_details"], DEFAULT_NOW).table.collect()}
    assert out["1"]["delivery_days"] == 1 and out["1"]["is_late_delivery"] is False
    assert out["1"]["carrier"] == "carrier" and out["1"]["shipping_status"] == "delivered"
    assert out["2"]["delivery_days"] is None and out["2"]["is_late_delivery"] is False


def test_price_tiers_and_margin(spark):
    prices = [Decimal("99.99"), Decimal("100"), Decimal("500"), Decimal("2000"), None, Decimal("0")]
    df = spark.createDataFrame([(str(i), p, Decimal("50"), 5, 1) for i, p in enumerate(prices)],
                               "product_id STRING, unit_price DECIMAL(18,2), cost_price DECIMAL(18,2), "
                               "current_stock INT, reorder_level INT")
    for c in ("product_name", "category", "subcategory", "brand", "product_status"):
        df = df.withColumn(c, F.lit("x"))
    df = df.withColumns({"reserved_stock": F.lit(0), "created_at": F.current_timestamp(),
                         "updated_at": F.current_timestamp()})
    out = {r["product_id"]: r for r in dimensions.dim_products(df, DEFAULT_NOW).collect()}
    assert [out[str(i)]["price_tier"] for i in range(6)] == ["Budget", "Mid-Range", "Premium", "Luxury", "Luxury",
                                                             "Budget"]
    assert out["5"]["margin_pct"] is None and out["1"]["margin_pct"] == 50.0
    assert out["0"]["stock_status"] == "In Stock"


def test_row_count_and_freshness_statuses(spark):
    counts = spark.createDataFrame([("gold", "dim_date", n) for n in (0,)] +
                                   [("gold", "fact_sales", 0)], "layer STRING, table_name STRING, row_count BIGINT")
    mins = {("gold", "t0"): 100, ("gold", "t49"): 100, ("gold", "t50"): 100, ("gold", "t100"): 100}
    counts = spark.createDataFrame([("gold", f"t{n}", n) for n in (0, 49, 50, 100)],
                                   "layer STRING, table_name STRING, row_count BIGINT")
    got = {r["table_name"]: r["status"] for r in health.row_count_report(counts, mins).collect()}
    assert got == {"t0": "ALERT", "t49": "ALERT", "t50": "WARNING", "t100": "PASS"}
    now = ts(2025, 7, 1, 6)
    arr = spark.createDataFrame([("a", now - dt.timedelta(hours=24)), ("b", now - dt.timedelta(hours=48)),
                                 ("c", now - dt.timedelta(hours=49)), ("d", None)],
                                "table_name STRING, last_arrival TIMESTAMP")
    got = {r["table_name"]: r["status"] for r in health.freshness_report(arr, now).collect()}
    assert got == {"a": "FRESH", "b": "WARNING", "c": "ALERT", "d": "ALERT"}


def test_keyed_sample_is_nested(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("order_id")).withColumns(
        {c: F.lit(None).cast("string") for c in ("customer_id", "store_id", "product_id", "order_status")}).withColumns(
        {"order_date": F.lit(None).cast("timestamp"), "final_amount": F.lit(None).cast("decimal(18,2)")})
    small = {r[0] for r in sample_orders(df, 0.1).select("order_id").collect()}
    large = {r[0] for r in sample_orders(df, 0.3).select("order_id").collect()}
    assert small <= large and 100 < len(small) < 300 and 450 < len(large) < 750


def test_demand_history_one_day_span_defaults_in_grid(spark):
    orders = spark.createDataFrame([("p", "s", "delivered", ts(2024, 1, 1, 8)), ("p", "s", "shipped", ts(2024, 1, 1, 9)),
                                    ("p", "s", "cancelled", ts(2024, 3, 1))],
                                   "product_id STRING, store_id STRING, order_status STRING, order_date TIMESTAMP")
    hist = demand.demand_history(orders)
    r = hist.first()
    assert r["order_rows"] == 2 and r["span_days"] == 0 and r["avg_daily_demand"] is None
    prods = spark.createDataFrame([("p", "Food")], "product_id STRING, category STRING")
    stores = spark.createDataFrame([("s",)], "store_id STRING")
    grid = demand.demand_grid(prods, stores, hist, dt.date(2025, 1, 1), 3)
    assert [g["historical_avg_demand"] for g in grid.collect()] == [1.5, 1.5, 1.5]


def test_demand_model_matches_numpy_least_squares(spark):
    rnd = random.Random(3)
    rows, day0 = [], dt.date(2024, 1, 1)
    for i in range(60):
        for _ in range(rnd.randrange(0, 4) + i // 20):
            rows.append(("p", "s", "delivered", dt.datetime.combine(day0 + dt.timedelta(days=i), dt.time(12), UTC)))
    orders = spark.createDataFrame(rows, "product_id STRING, store_id STRING, order_status STRING, order_date TIMESTAMP")
    out = models.demand_model(orders, dt.date(2024, 3, 1), 2).orderBy("forecast_date").collect()
    counts = {}
    for r in rows:
        counts[r[3].date()] = counts.get(r[3].date(), 0) + 1
    first, last = min(counts), max(counts)
    xs = np.array([(first + dt.timedelta(days=k) - dt.date(2000, 1, 1)).days for k in range((last - first).days + 1)],
                  dtype=float)
    ys = np.array([counts.get(first + dt.timedelta(days=k), 0) for k in range(len(xs))], dtype=float)
    slope, intercept = np.polyfit(xs, ys, 1)
    x_next = (dt.date(2024, 3, 1) - dt.date(2000, 1, 1)).days
    assert abs(out[0]["predicted_demand"] - max(0.0, intercept + slope * x_next)) < 1e-3
    assert abs(out[0]["trend_per_day"] - slope) < 1e-6


def test_arrival_marks_with_anchors_from_an_earlier_batch(spark):
    from qafila.operators.dedup import mark_arrival_repeats
    base = ts(2024, 1, 1)
    rnd = random.Random(11)
    rows = sorted(((rnd.choice(["p", "q", None]), base + dt.timedelta(minutes=rnd.randrange(0, 600)))
                   for _ in range(200)), key=lambda r: r[1])
    cut = base + dt.timedelta(minutes=300)
    first = [r for r in rows if r[1] < cut]
    second = [r for r in rows if r[1] >= cut]
    kept_first = _greedy(first, 3600)
    anchors = spark.createDataFrame(kept_first, "k STRING, t TIMESTAMP")
    df = spark.createDataFrame(second, "k STRING, t TIMESTAMP")
    got = sorted(((r["k"], r["t"].replace(tzinfo=UTC)) for r in
                  mark_arrival_repeats(df, ["k"], "t", ["k"], anchors=anchors).where("_kept").collect()), key=repr)
    want = [r for r in _greedy(rows, 3600) if r[1] >= cut]
    assert got == sorted(want, key=repr)


def test_email_rule_needs_the_whole_value(spark):
    from qafila.operators.cleaners import _customer_rules
    rule = next(r for r in _customer_rules(DEFAULT_NOW) if r.name == "valid_email")
    # made-up addresses
    df = spark.createDataFrame([("a.b@x.com",), ("a@b",), ("a@b.com\n",), ("a b@x.com",), (None,), ("x_1+y@m-2.co",)],
                               "email STRING")
    got = [r[0] for r in df.select(rule.passes()).collect()]
    assert got == [True, False, False, False, False, True]
