"""Health checks: freshness, row counts, bronze-to-silver loss, rule failures,
the issue list and the PASS/FAIL verdict.

Each report is a small DataFrame (one row per table); inputs are per-table
aggregates, so the reports cost one pass per table and never move data rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.functions import first_match

FRESH_WARN_HOURS = 24
FRESH_ALERT_HOURS = 48
RULE_ALERT_PCT = 5
LOSS_WARN_PCT = 20
LOSS_ALERT_PCT = 50

#: Expected minimum rows per table (layer, table) at production volume.
EXPECTED_MINIMUMS = {
    **{(layer, f"{layer}_{t}"): n for layer in ("bronze", "silver") for t, n in (
        ("customers", 9_000), ("products", 30), ("stores", 40), ("sales_orders", 1_000_000),
        ("payment_transactions", 1_000_000), ("shipping_details", 1_000_000),
        ("inventory_movements", 400_000), ("product_reviews", 80_000))},
    ("bronze", "bronze_ad_spend"): 30_000, ("silver", "silver_ad_spend"): 25_000,
    ("bronze", "bronze_competitor_pricing"): 40_000, ("silver", "silver_competitor_pricing"): 4_000,
    ("bronze", "bronze_exchange_rates"): 4_000, ("silver", "silver_exchange_rates"): 3_500,
    ("bronze", "bronze_payment_settlements"): 80_000, ("silver", "silver_payment_settlements"): 75_000,
    ("gold", "dim_date"): 2_000, ("gold", "dim_customers"): 9_000, ("gold", "dim_products"): 30,
    ("gold", "dim_stores"): 40, ("gold", "dim_payment_method"): 5, ("gold", "fact_sales"): 1_000_000,
    ("gold", "fact_ad_spend"): 25_000, ("gold", "fact_competitor_pricing"): 4_000,
}


def _hours_between(now: _dt.datetime, ts_col: str):
    return (F.lit(int(now.timestamp() * 1_000_000)) - F.unix_micros(F.col(ts_col))) / 3.6e9


def last_arrival(df: DataFrame, table_name: str, ts_col: str = "_arrived_at") -> DataFrame:
    return df.agg(F.max(ts_col).alias("last_arrival")).select(F.lit(table_name).alias("table_name"),
                                                              "last_arrival")


def freshness_report(arrivals: DataFrame, now: _dt.datetime, warn_hours=FRESH_WARN_HOURS,
                     alert_hours=FRESH_ALERT_HOURS) -> DataFrame:
    """``arrivals``: (table_name, last_arrival). Hours since the last arrival and a status."""
    hours = _hours_between(now, "last_arrival")
    status = first_match([(F.col("last_arrival").isNull(), "ALERT"), (hours > alert_hours, "ALERT"),
                          (hours > warn_hours, "WARNING")], "FRESH")
    return (arrivals.select("table_name", "last_arrival", F.round(hours, 1).alias("hours_since"),
                            status.alias("status"))
            .orderBy(F.desc_nulls_last("hours_since"), "table_name"))


def table_count(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"), "row_count")


def row_count_report(counts: DataFrame, minimums: dict = EXPECTED_MINIMUMS) -> DataFrame:
    """``counts``: (layer, table_name, row_count). Percent of the expected minimum and a status."""
    spark = counts.sparkSession
    mins = spark.createDataFrame([(layer, t, int(n)) for (layer, t), n in minimums.items()],
                                 "layer STRING, table_name STRING, expected_min BIGINT")
    j = counts.join(F.broadcast(mins), ["layer", "table_name"], "left")
    rc, mn = F.col("row_count"), F.col("expected_min")
    pct = F.round(rc * 100.0 / mn, 1)
    status = first_match([(rc == 0, "ALERT"), (rc * 2 < mn, "ALERT"), (rc < mn, "WARNING")], "PASS")
    rank = first_match([(rc == 0, 0), (rc * 2 < mn, 1)], 2)
    return (j.select("layer", "table_name", "row_count", "expected_min", pct.alias("pct_of_expected"),
                     status.alias("status"), rank.alias("_rank"))
            .orderBy("_rank", "pct_of_expected", "table_name").drop("_rank"))


def bronze_silver_pairs(counts: DataFrame) -> DataFrame:
    """(source, bronze_rows, silver_rows) from layer counts named ``bronze_<source>`` and ``silver_<source>``."""
    b = counts.where(F.col("layer") == "bronze").select(
        F.regexp_replace("table_name", "^bronze_", "").alias("source"), F.col("row_count").alias("bronze_rows"))
    s = counts.where(F.col("layer") == "silver").select(
        F.regexp_replace("table_name", "^silver_", "").alias("source"), F.col("row_count").alias("silver_rows"))
    return b.join(s, "source")


def filter_rate_report(pairs: DataFrame, warn_pct=LOSS_WARN_PCT, alert_pct=LOSS_ALERT_PCT) -> DataFrame:
    """``pairs``: (source, bronze_rows, silver_rows). Share of rows lost from bronze to silver."""
    b, s = F.col("bronze_rows"), F.col("silver_rows")
    pct = F.when(b != 0, (b - s) * 100.0 / b)
    status = first_match([(b == 0, "ALERT"), (pct > alert_pct, "ALERT"), (pct > warn_pct, "WARNING")], "NORMAL")
    return (pairs.select("source", "bronze_rows", "silver_rows", (b - s).alias("rows_filtered"),
                         F.round(pct, 1).alias("filter_pct"), status.alias("status"))
            .orderBy(F.desc_nulls_last("filter_pct"), "source"))


def health_issues(freshness: DataFrame, row_counts: DataFrame, filter_rates: DataFrame,
                  warn_hours=FRESH_WARN_HOURS, alert_hours=FRESH_ALERT_HOURS,
                  alert_pct=LOSS_ALERT_PCT) -> DataFrame:
    """One row per critical issue or warning across the three reports."""
    def issue(df, severity, check, value):
        return df.select(F.lit(severity).alias("severity"), F.lit(check).alias("check"),
                         F.col("table_name"), value.cast("double").alias("value"))

    rc, mn = F.col("row_count"), F.col("expected_min")
    h = F.col("hours_since")
    parts = [
        issue(row_counts.where(rc == 0), "CRITICAL", "empty", F.lit(0)),
        issue(row_counts.where((rc > 0) & (rc * 2 < mn)), "CRITICAL", "low_row_count", rc),
        issue(freshness.where(F.col("last_arrival").isNull() | (h > alert_hours)), "CRITICAL", "stale", h),
        issue(filter_rates.withColumnRenamed("source", "table_name").where(F.col("filter_pct") > alert_pct),
              "CRITICAL", "excessive_filtering", F.col("filter_pct")),
        issue(freshness.where((h > warn_hours) & (h <= alert_hours)), "WARNING", "stale", h),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def health_verdict(issues: DataFrame, now: _dt.datetime) -> DataFrame:
    """One row: FAIL when any issue is critical, else PASS, with counts and sorted issue lists."""
    label = F.concat(F.col("check"), F.lit(":"), F.col("table_name"))
    crit = F.col("severity") == "CRITICAL"
    warn_ = F.col("severity") == "WARNING"
    agg = issues.agg(
        F.count_if(crit).alias("critical_count"), F.count_if(warn_).alias("warning_count"),
        F.sort_array(F.collect_list(F.when(crit, label))).alias("critical_issues"),
        F.sort_array(F.collect_list(F.when(warn_, label))).alias("warnings"))
    return agg.select(F.when(F.col("critical_count") > 0, "FAIL").otherwise("PASS").alias("status"),
                      F.lit(now).cast("timestamp").alias("checked_at"),
                      F.col("critical_count").cast("bigint").alias("critical_count"),
                      F.col("warning_count").cast("bigint").alias("warning_count"),
                      "critical_issues", "warnings")


def rule_failure_report(metrics: DataFrame, now: _dt.datetime, hours: int = 24,
                        alert_pct: float = RULE_ALERT_PCT) -> DataFrame:
    """Per layer, table and rule over runs in the last ``hours``: failures and failure percent.

    Rules without failures are omitted; above ``alert_pct`` percent, before rounding, is ALERT, else WARNING.
    """
    since = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = metrics.where((F.col("run_at") >= since) & (F.col("run_at") <= F.lit(now).cast("timestamp")))
    agg = recent.groupBy("layer", F.col("dataset").alias("table_name"), "rule_name").agg(
        F.sum("total_records").cast("bigint").alias("total_records"),
        F.sum("failed_records").cast("bigint").alias("failed_records"))
    pct = F.round(F.col("failed_records") * 100.0 / F.when(F.col("total_records") != 0, F.col("total_records")), 2)
    return (agg.where(F.col("failed_records") > 0)
            .withColumn("failure_pct", pct)
            .withColumn("status", F.when(F.col("failed_records") * 100.0 > F.col("total_records") * alert_pct, "ALERT")
                        .otherwise("WARNING"))
            .orderBy(F.desc_nulls_last("failure_pct"), "layer", "table_name", "rule_name"))
