"""Jobs write what they promise: tables, rule counts, resumed streams; and reports span several runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from qafila.cli import landing_folders
from qafila.operators import health, models, reports
from qafila.operators.quality import METRIC_COLUMNS
from qafila.plans import refresh, tables
from tests.conftest import data_dir


def test_snapshot_job_replaces_its_table_and_counts_every_rule(spark, scratch_dir):
    folder = data_dir("odd")
    first = tables.silver_sales_orders(spark, folder, root=scratch_dir).count()
    again = tables.silver_sales_orders(spark, folder, root=scratch_dir).count()
    assert first == again == spark.read.parquet(f"{scratch_dir}/silver/silver_sales_orders").count()
    counts = {r.rule_name: r for r in spark.read.parquet(f"{scratch_dir}/_metrics/rule_metrics").collect()}
    raw = spark.read.parquet(f"{folder}/sales_orders.parquet")
    missing = counts["order_id_not_null"]
    assert (missing.action, missing.total_records) == ("drop", raw.count())
    assert missing.failed_records == raw.where("order_id is null").count() > 0


def test_feed_job_resumes_without_new_rows(spark, scratch_dir):
    folder = data_dir("sf0.01")
    first = tables.silver_payment_settlements(spark, folder, root=scratch_dir).count()
    assert tables.silver_payment_settlements(spark, folder, "2025-07-02T06:00:00Z", scratch_dir).count() == first
    counted = spark.read.parquet(f"{scratch_dir}/_metrics/rule_metrics").where("rule_name = 'id_not_null'").orderBy("run_at")
    rows = [r.total_records for r in counted.collect()]
    assert rows[0] >= first and rows[1:] == [0]  # each run counts its own rows only
    assert spark.read.parquet(f"{scratch_dir}/_metrics/silver_payment_settlements/repeats").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/_metrics/rule_metrics").count() > 5


def test_feeds_keep_their_files_and_marks(spark, scratch_dir):
    folder = data_dir("sf0.01")
    for _ in range(2):  # the second run finds nothing new
        for r in refresh.bronze_feed_ingest(spark, folder, root=scratch_dir).collect():
            source = spark.read.parquet(f"{folder}/{r.feed}.parquet")
            assert r.rows_appended == source.count()
            assert r.files == source.select("_source_file").distinct().count()
            assert r.rescued_rows == source.where("_rescued_data is not null").count()


def test_a_file_of_another_type_does_not_change_a_landed_table(spark, scratch_dir):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/ad_spend.parquet").limit(20)
    feed.write.parquet(f"{scratch_dir}/ad_spend.parquet")
    assert refresh.parquet_feed_ingest(spark, scratch_dir, root=f"{scratch_dir}/out").count() == 20
    feed.withColumn("clicks", F.lit("many")).write.mode("append").parquet(f"{scratch_dir}/ad_spend.parquet")
    with pytest.raises(Exception, match="clicks"):
        refresh.parquet_feed_ingest(spark, scratch_dir, root=f"{scratch_dir}/out")
    bronze = spark.read.parquet(f"{scratch_dir}/out/bronze_ad_spend")
    assert (bronze.count(), dict(bronze.dtypes)["clicks"]) == (20, "int")


def test_failures_of_the_last_day_are_added_up_and_judged_unrounded(spark):
    now = dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)
    runs = [("a", 1, 50_000, 2502), ("b", 20, 50_000, 2502), ("c", 30, 50_000, 50_000)]  # 5.004 % within the day
    rows = [(run, now - dt.timedelta(hours=h), "silver", "t", "r", "warn", n, n - f, f) for run, h, n, f in runs]
    types = ["string", "timestamp", *["string"] * 4, *["bigint"] * 3]
    metrics = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(METRIC_COLUMNS, types)))
    report = health.rule_failure_report(metrics, now).collect()
    assert [(r.total_records, r.failed_records, r.failure_pct, r.status) for r in report] == [
        (100_000, 5004, 5.0, "ALERT")]


def test_landing_folders_are_looked_up_on_their_file_system(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/ad_spend")
    url = f"file:{scratch_dir}"
    assert landing_folders(spark, url, "ad_spend") == {"ad_spend": f"{url}/ad_spend"}
    with pytest.raises(FileNotFoundError):
        landing_folders(spark, url)


ORDER = "order_id string, customer_id string, product_id string, store_id string, order_date timestamp, " \
        "order_status string, final_amount double"


def test_demand_model_ignores_the_days_it_forecasts(spark):
    past = [(str(i), "c", "p", "s", dt.datetime(2024, 1, 1 + i), "delivered", 1.0) for i in range(20)]
    later = [("x", "c", "p", "s", dt.datetime(2024, 3, 1), "delivered", 1.0),
             ("y", "c", "p", "s", dt.datetime(1999, 3, 1), "delivered", 1.0)]
    got = [models.demand_model(spark.createDataFrame(rows, ORDER), "2024-02-01", 5).collect()
           for rows in (past, past + later)]
    assert got[0] == got[1] and got[0][0].history_days == 20


def test_never_buyers_do_not_flatter_the_churn_model(spark):
    day = dt.datetime(2024, 1, 1)
    orders = [(f"{i}-{k}", str(i), "p", "s", day + dt.timedelta(days=k * (9 + i % 40)), "delivered", 10.0 + i % 7)
              for i in range(200) for k in range(12)]
    buyers = [(str(i),) for i in range(200)]
    aucs = []
    for customers in (buyers, buyers + [(f"never{i}",) for i in range(200)]):
        scored = models.churn_model(spark.createDataFrame(customers, "customer_id string"),
                                    spark.createDataFrame(orders, ORDER), "2025-01-01")
        assert scored.count() == len(customers)
        aucs.append(scored.first().holdout_auc)
    assert aucs[0] == pytest.approx(aucs[1], abs=1e-6)


def test_a_resent_quote_counts_once(spark):
    day, early, late = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 9)
    rates = spark.createDataFrame(
        [(day, "SAR", "USD", "a", early, 0.2), (day, "SAR", "USD", "a", late, 0.2), (day, "SAR", "USD", "b", early, 0.4)],
        "date date, base_currency string, target_currency string, source string, fetch_timestamp timestamp, "
        "exchange_rate double")
    row = reports.daily_fx_rates(rates).first()
    assert (row.sources, row.quotes, row.rate, row.min_rate, row.max_rate) == (2, 2, 0.3, 0.2, 0.4)
