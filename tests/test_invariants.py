"""Laws the tables keep on any input: idempotent cleaning, unique keys, a gap-free calendar, no lost facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qafila.operators.cleaners import SNAPSHOTS, clean_snapshot
from qafila.plans.model import RetailModel
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(request, spark):
    return RetailModel.from_folder(spark, data_dir(request.param))


@pytest.mark.parametrize("name", sorted(SNAPSHOTS))
def test_cleaning_twice_changes_nothing(model, name):
    once = model.silver(name).drop("_silver_timestamp")
    twice = clean_snapshot(model.silver(name), SNAPSHOTS[name], model.now).table.drop("_silver_timestamp")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("dim,key", [("dim_customers", "customer_key"), ("dim_products", "product_key"),
                                     ("dim_stores", "store_key"), ("dim_date", "date_key")])
def test_dimension_keys_unique_and_present(model, dim, key):
    df = model.gold(dim)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("d"), F.count(key).alias("k")).first()
    assert row["n"] == row["d"] == row["k"]


def test_calendar_has_no_gaps(model):
    row = model.dim_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"),
                             F.count(F.lit(1)).alias("n")).first()
    assert (row["hi"] - row["lo"]).days + 1 == row["n"]


def test_facts_keep_every_driving_row(model):
    assert model.fact_sales.select("order_id").distinct().count() == model.silver("sales_orders").count()
    assert model.fact_ad_spend.count() == model.silver("ad_spend").count()
    assert (model.fact_competitor_pricing.select("scrape_id").distinct().count()
            == model.silver("competitor_pricing").select("scrape_id").distinct().count())
