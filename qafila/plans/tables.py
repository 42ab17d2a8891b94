"""Jobs that build one silver or gold table each.

Every job takes the session, the folder holding the source tables as
``<table>.parquet``, the run time and a folder to write to (by default a fresh
one below the checkpoint folder). It writes its table, records how many rows
passed and failed each of the table's rules, and returns the table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qafila.operators.cleaners import FEEDS
from qafila.plans.model import RetailModel
from qafila.plans.refresh import RunLayout, feed_rule_counts, record_rules, write_gold, write_silver_snapshot
from qafila.session import prepare, resolve_now, shared_dir
from qafila.sources.snapshots import read_exported
from qafila.streaming.feeds import read_silver_feed, stream_silver_feed, table_pattern


def _layout(spark: SparkSession, root: str | None, name: str) -> RunLayout:
    prepare(spark)
    return RunLayout((root or shared_dir(spark, name)).rstrip("/"))


def _silver_snapshot(name: str):
    def build(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
        layout, now = _layout(spark, root, f"silver_{name}"), resolve_now(now)
        rows = write_silver_snapshot(read_exported(spark, source_dir, name), layout, now, name)
        record_rules(spark, rows, layout, now)
        return spark.read.parquet(layout.table("silver", f"silver_{name}"))
    build.__name__ = f"silver_{name}"
    build.__doc__ = f"Clean the {name} snapshot and replace its silver table."
    return build


def _silver_feed(name: str):
    def build(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
        layout, now = _layout(spark, root, f"silver_{name}"), resolve_now(now)
        table, metrics = layout.table("silver", f"silver_{name}"), f"{layout.root}/_metrics/silver_{name}"
        bronze = f"{source_dir}/{name}.parquet"
        stream_silver_feed(spark, table_pattern(bronze), FEEDS[name], table, metrics,
                           f"{layout.root}/_checkpoints/silver_{name}", now, bronze_schema=spark.read.parquet(bronze).schema)
        record_rules(spark, feed_rule_counts(spark, metrics, name, now), layout, now)
        return read_silver_feed(spark, table)
    build.__name__ = f"silver_{name}"
    build.__doc__ = (f"Stream what has newly landed of the {name} feed into its silver table. With the same ``root`` it "
                     f"resumes; repeats dropped are counted in ``_metrics/silver_{name}/repeats``.")
    return build


def _gold(name: str):
    def build(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
        layout, model = _layout(spark, root, name), RetailModel.from_folder(spark, source_dir, now)
        record_rules(spark, write_gold(model, layout, name), layout, model.now)
        return spark.read.parquet(layout.table("gold", name))
    build.__name__ = name
    build.__doc__ = f"Build the gold {name} table and replace the previous one."
    return build


silver_customers = _silver_snapshot("customers")
silver_products = _silver_snapshot("products")
silver_stores = _silver_snapshot("stores")
silver_sales_orders = _silver_snapshot("sales_orders")
silver_payment_transactions = _silver_snapshot("payment_transactions")
silver_shipping_details = _silver_snapshot("shipping_details")
silver_inventory_movements = _silver_snapshot("inventory_movements")
silver_product_reviews = _silver_snapshot("product_reviews")
silver_ad_spend = _silver_feed("ad_spend")
silver_competitor_pricing = _silver_feed("competitor_pricing")
silver_exchange_rates = _silver_feed("exchange_rates")
silver_payment_settlements = _silver_feed("payment_settlements")

dim_date = _gold("dim_date")
dim_customers = _gold("dim_customers")
dim_products = _gold("dim_products")
dim_stores = _gold("dim_stores")
dim_payment_method = _gold("dim_payment_method")
fact_sales = _gold("fact_sales")
fact_ad_spend = _gold("fact_ad_spend")
fact_competitor_pricing = _gold("fact_competitor_pricing")
