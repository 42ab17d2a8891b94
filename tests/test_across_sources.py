"""Small made-up tables whose results are worked out by hand, for queries that combine sources."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from qafila.operators import baskets, following, matching, settling
from qafila.operators.cleaners import FEEDS

DAY = dt.date
ORDERS = ("order_id string, customer_id string, product_id string, store_id string, order_date timestamp, order_status string, "
          "final_amount decimal(18,2)")


def at(year, month, day=1):
    return dt.datetime(year, month, day, 12, tzinfo=dt.timezone.utc)


def orders(spark, rows):
    """Orders from (customer, product, date, status, amount)."""
    from decimal import Decimal
    return spark.createDataFrame([(str(i), c, p, "s", d, s, None if a is None else Decimal(a))
                                  for i, (c, p, d, s, a) in enumerate(rows)], ORDERS)


@pytest.mark.parametrize("block", [4, 500])
def test_heavy_buyers_count_in_every_pair(spark, block):
    bought = [("heavy", str(p)) for p in range(1, 61)] + [(f"c{c}", str(p)) for c in range(9) for p in range(1, 12 - c)]
    rows = [(c, p, at(2024, 1), None, 1) for c, p in bought + bought[:30]] + [("c0", "60", at(2024, 1), "cancelled", 1)]
    got = baskets.product_affinity(orders(spark, rows), min_customers=3, block=block).collect()
    by_customer = {}
    for c, p in bought:
        by_customer.setdefault(c, set()).add(int(p))
    both = Counter(pair for products in by_customer.values() for pair in combinations(sorted(products), 2))
    buyers = Counter(p for products in by_customer.values() for p in products)
    want = {(str(a), str(b)): (buyers[a], buyers[b], n, n * 10 / (buyers[a] * buyers[b])) for (a, b), n in both.items() if n >= 3}
    assert {(r.product_a, r.product_b): tuple(r)[2:] for r in got} == want and len(got) == len(want) > 20


def test_names_match_by_their_words(spark):
    ours = [("1", "Red Lamp 100"), ("2", "lamp, RED 100!"), ("3", "Blue Lamp"), ("4", None), ("5", "!!"), ("6", "مصباح ١٢")]
    theirs = ["red lamp 100 deluxe", "RED Lamp 100 Deluxe", "lamp", "nothing alike", "--", None, "١٢ مصباح"]
    got = matching.similar_products(spark.createDataFrame([(t,) for t in theirs], "product_name string"),
                                    spark.createDataFrame(ours, "product_id string, product_name string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("red lamp 100 deluxe", "1", 0.75, 2), ("red lamp 100 deluxe", "2", 0.75, 2), ("lamp", "3", 0.5, 1),
        ("nothing alike", None, None, 1), ("--", None, None, 1), ("١٢ مصباح", "6", 1.0, 1)], key=str)


def test_payouts_use_the_latest_earlier_quote(spark):
    columns = FEEDS["payment_settlements"].columns
    def row(name, day, amount, currency, status, gateway="g"):
        values = dict(gateway_transaction_id=name, transaction_date=day, amount=amount, net_amount=amount - 1, gateway_fee=1.0,
                      currency=currency, status=status, gateway=gateway)
        return tuple(values.get(c) for c in columns)
    types = dict(transaction_date="date", settlement_date="date", amount="double", gateway_fee="double", net_amount="double",
                 year="int", month="int", day="int")
    settlements = spark.createDataFrame([
        row("a", DAY(2024, 1, 5), 11.0, "USD", "settled"), row("a", DAY(2024, 1, 5), 9.0, "USD", "settled"),
        row("b", DAY(2024, 1, 31), 21.0, "USD", "pending"), row("c", DAY(2024, 1, 1), 5.0, "USD", "settled"),
        row("d", DAY(2024, 1, 2), 8.0, "SAR", "chargeback")], ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))
    rates = spark.createDataFrame([("SAR", "USD", DAY(2024, 1, 3), s, r) for s, r in (("x", 0.4), ("x", 0.1), ("y", 0.6))]
                                  + [("SAR", "USD", DAY(2024, 1, 9), "x", 0.25), ("SAR", "USD", DAY(2024, 1, 9), "y", 0.0)],
                                  "base_currency string, target_currency string, date date, source string, exchange_rate double")
    # a: 10 / 0.5 paid; b: 20 / 0.25 pending; c: no quote yet; d: 8 charged back
    assert [tuple(r) for r in settling.gateway_payouts(settlements, rates).collect()] == [
        ("g", "2024-01", 4, 1, pytest.approx(2 + 4 + 1), pytest.approx(20), pytest.approx(80), 8.0)]


def test_history_merges_versions_without_a_change(spark):
    rows = [(1, "Ann", "a@x.example", "Riyadh", at(2024, 1)), (1, " Ann ", "A@X.example", "Riyadh", at(2024, 2)),
            (1, "Ann", "a@x.example", None, at(2024, 3)), (1, "Ann", "a@x.example", "Abha", at(2024, 3)),
            (1, "Ann", "a@x.example", "Riyadh", at(2024, 4)), (2, None, None, None, at(2024, 1)), (2, None, None, None, at(2024, 5))]
    customers = spark.createDataFrame([(i, n, e, None, c, None, t) for i, n, e, c, t in rows],
                                      "customer_id long, customer_name string, email string, phone string, city string, "
                                      "region string, updated_at timestamp")
    got = following.customer_history(customers).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.city, r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in got] == [
        ("1", "Riyadh", 1, 3, False), ("1", "Abha", 3, 4, False), ("1", "Riyadh", 4, None, True), ("2", None, 1, None, True)]


def test_cohorts_are_followed_from_their_first_month(spark):
    rows = [("a", "p", at(2023, 12), None, 5), ("a", "p", at(2024, 2), "delivered", None), ("b", "p", at(2023, 12), "paid", 7),
            ("b", "p", at(2023, 11), "cancelled", 9), ("c", "p", at(2024, 2), "returned", 1), (None, "p", at(2024, 2), None, 1)]
    got = following.customer_retention(orders(spark, rows)).collect()
    assert sorted((r[0], r[1], r[2], r[3], float(r[4]), r[5]) for r in got) == [
        ("2023-12", 0, 2, 2, 12.0, 100.0), ("2023-12", 2, 2, 1, 0.0, 50.0), ("2024-02", 0, 1, 1, 1.0, 100.0)]


def test_forecasts_meet_days_without_orders(spark):
    day, early, late = DAY(2024, 3, 1), at(2024, 2, 1), at(2024, 2, 2)
    rows = [(" M ", 1, 1, day, DAY(2024, 2, 20), 3.0, 0.0, 2.0, early, None), ("m", 1, 1, day, DAY(2024, 2, 20), 1.0, None, 2.0, late, None),
            ("m", 2, 1, day, DAY(2024, 2, 20), 4.0, 0.0, 5.0, early, None), ("m", 2, 1, day, DAY(2024, 3, 2), 4.0, 0.0, 5.0, early, None),
            ("m", 3, 1, day, DAY(2024, 2, 20), 9.0, 0.0, 5.0, early, "{}")]
    forecasts = spark.createDataFrame(rows, "model_algorithm string, product_id long, store_id long, forecast_date date, "
                                            "training_date date, predicted_demand double, lower_bound double, upper_bound double, "
                                            "_arrived_at timestamp, _rescued_data string")
    sold = spark.createDataFrame([("1", "1", at(2024, 3, 1), s) for s in ("paid", "paid", "cancelled", None)],
                                 "product_id string, store_id string, order_date timestamp, order_status string")
    # product 1 sold 2 and was forecast 1 without a lower bound; product 2 sold nothing
    assert sorted(map(tuple, following.forecast_accuracy(forecasts, sold).collect())) == [
        ("m", -1, 1, 4.0, 0, None, 100.0), ("m", 1, 2, 5.0, 2, 2.5, 50.0)]


def test_spend_and_sales_without_a_category_meet(spark):
    ads = spark.createDataFrame([(DAY(2024, 1, 1), None, 10.0, 1.0, at(2024, 1)), (DAY(2024, 1, 1), None, 10.0, 1.0, at(2024, 2)),
                                 (DAY(2024, 2, 1), "Toys", 4.0, None, at(2024, 2))],
                                "date date, campaign_category string, spend_sar double, revenue_sar double, _silver_timestamp timestamp")
    sold = orders(spark, [("a", "gone", at(2024, 1), None, 5), ("a", None, at(2024, 1), "paid", 15), ("a", "1", at(2024, 1), "refunded", 9),
                          ("a", "1", at(2024, 3), "paid", 9)])
    products = spark.createDataFrame([("1", "TOYS")], "product_id string, category string")
    got = following.category_marketing_return(ads, sold, products).collect()
    assert sorted((r[0], r[1] or "", r[2], r[3], r[4], float(r[5]), r[6]) for r in got) == [
        ("2024-01", "", 10.0, 1.0, 2, 20.0, 2.0), ("2024-02", "toys", 4.0, 0.0, 0, 0.0, 0.0), ("2024-03", "toys", 0.0, 0.0, 1, 9.0, None)]
