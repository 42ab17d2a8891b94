"""End-to-end jobs over the sample tables: the daily refresh and the churn model."""

from __future__ import annotations

import os

from qafila.plans import analytics, monitoring, tables
from qafila.plans.refresh import daily_refresh
from tests.conftest import data_dir


def test_daily_refresh_verdict_matches_lazy_monitor(spark, scratch_dir):
    folder = data_dir("sf0.001")
    verdict = daily_refresh(spark, folder, root=os.path.join(scratch_dir, "run")).first()
    lazy = monitoring.health_verdict(spark, folder).first()
    assert verdict.asDict() == lazy.asDict()
    written = spark.read.parquet(os.path.join(scratch_dir, "run", "gold", "fact_sales"))
    assert written.count() == tables.fact_sales(spark, folder).count()


def test_daily_refresh_rerun_replaces_tables(spark, scratch_dir):
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "again")
    daily_refresh(spark, folder, root=root)
    first = {t: spark.read.parquet(os.path.join(root, layer, t)).count()
             for layer, t in (("silver", "silver_ad_spend"), ("silver", "silver_customers"), ("gold", "fact_sales"))}
    daily_refresh(spark, folder, root=root)
    again = {t: spark.read.parquet(os.path.join(root, layer, t)).count()
             for layer, t in (("silver", "silver_ad_spend"), ("silver", "silver_customers"), ("gold", "fact_sales"))}
    assert first == again
    metrics = spark.read.parquet(os.path.join(root, "_metrics", "rule_metrics"))
    assert metrics.select("run_id").distinct().count() == 1
    assert metrics.groupBy("dataset", "rule_name").count().where("count > 1").count() == 0


def test_churn_model_scores_every_customer(spark):
    folder = data_dir("sf0.01")
    scored = analytics.churn_model(spark, folder)
    rows = scored.collect()
    assert len(rows) == tables.silver_customers(spark, folder).count()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert rows[0]["training_auc"] > 0.6
    assert rows[0]["holdout_auc"] > 0.6


def test_command_line_exits_nonzero_on_fail_after_writing(spark, scratch_dir):
    from qafila.cli import main
    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "cli")
    status = main(["daily-refresh", "--source", folder, "--root", root, "--now", "2025-07-01T06:00:00Z"])
    verdict = spark.read.parquet(os.path.join(root, "reports", "health_verdict")).first()
    assert status == (1 if verdict["status"] == "FAIL" else 0)
    assert os.path.isdir(os.path.join(root, "gold", "fact_sales"))
