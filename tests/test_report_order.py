"""Health reports list the most urgent rows first, in a fixed order."""

from __future__ import annotations

import datetime as dt

from qafila.operators import health

NOW = dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)


def test_freshness_lists_the_oldest_first_and_tables_without_rows_last(spark):
    ages = {"d": 1, "c": 30, "b": 30, "a": None, "e": 100}
    rows = [(name, None if hours is None else NOW - dt.timedelta(hours=hours)) for name, hours in ages.items()]
    report = health.freshness_report(spark.createDataFrame(rows, "table_name string, last_arrival timestamp"), NOW)
    assert [(r.table_name, r.hours_since, r.status) for r in report.collect()] == [
        ("e", 100.0, "ALERT"), ("b", 30.0, "WARNING"), ("c", 30.0, "WARNING"), ("d", 1.0, "FRESH"), ("a", None, "ALERT")]


def test_row_counts_list_empty_tables_first(spark):
    counts = [("gold", "full", 100), ("gold", "few", 70), ("gold", "half", 49), ("gold", "none", 0), ("gold", "also", 70)]
    minimums = {("gold", name): 100 for _, name, _ in counts}
    report = health.row_count_report(spark.createDataFrame(counts, "layer string, table_name string, row_count bigint"),
                                     minimums)
    assert [(r.table_name, r.pct_of_expected, r.status) for r in report.collect()] == [
        ("none", 0.0, "ALERT"), ("half", 49.0, "ALERT"), ("also", 70.0, "WARNING"), ("few", 70.0, "WARNING"),
        ("full", 100.0, "PASS")]


def test_filter_rates_list_the_largest_loss_first(spark):
    pairs = [("little", 100, 95), ("most", 100, 10), ("some", 100, 75), ("nothing", 0, 0), ("again", 100, 75)]
    report = health.filter_rate_report(spark.createDataFrame(pairs, "source string, bronze_rows bigint, silver_rows bigint"))
    assert [(r.source, r.filter_pct, r.status) for r in report.collect()] == [
        ("most", 90.0, "ALERT"), ("again", 25.0, "WARNING"), ("some", 25.0, "WARNING"), ("little", 5.0, "NORMAL"),
        ("nothing", None, "ALERT")]


def test_rule_failures_list_the_highest_share_first(spark):
    rows = [(NOW, "silver", "b", "r", 100, 3), (NOW, "silver", "a", "r", 100, 3), (NOW, "gold", "z", "r", 100, 3),
            (NOW, "silver", "c", "r", 100, 50), (NOW, "silver", "d", "r", 100, 0), (NOW, "silver", "c", "q", 100, 50)]
    metrics = spark.createDataFrame(rows, "run_at timestamp, layer string, dataset string, rule_name string, "
                                          "total_records bigint, failed_records bigint")
    assert [(r.layer, r.table_name, r.rule_name) for r in health.rule_failure_report(metrics, NOW).collect()] == [
        ("silver", "c", "q"), ("silver", "c", "r"), ("gold", "z", "r"), ("silver", "a", "r"), ("silver", "b", "r")]
