"""Health monitoring of one run: rule metrics, freshness, volumes, loss, issues, verdict."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.operators import health
from qafila.operators.cleaners import FEEDS, SNAPSHOTS, feed_id_rule, id_drop_rule, id_rule
from qafila.operators.feedstats import lag_bands, repeat_counts
from qafila.operators.quality import METRIC_COLUMNS, rule_counts
from qafila.plans.model import DIMENSIONS, FACTS, FEED_TABLES, SOURCE_TABLES, RetailModel
from qafila.plans.parallel import collect_small
from qafila.plans.refresh import run_name, write_metrics
from qafila.session import resolve_now, shared_dir


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def model_rule_metrics(model: RetailModel) -> DataFrame:
    """Passed and failed counts of every bronze, silver and gold rule for this run."""
    frames = []
    for name in SOURCE_TABLES:
        rule = id_rule(SNAPSHOTS[name]) if name in SNAPSHOTS else feed_id_rule(FEEDS[name])
        frames.append(rule_counts(model.bronze(name), f"bronze_{name}", [rule], "bronze"))
        if name in SNAPSHOTS:
            frames.append(rule_counts(model.bronze(name), f"silver_{name}", [id_drop_rule(SNAPSHOTS[name])], "silver"))
        c = model.cleaned(name)
        frames.append(rule_counts(c.checked, f"silver_{name}", c.rules, "silver"))
    for name in DIMENSIONS + FACTS:
        frames.append(rule_counts(model.gold(name), name, model.gold_rules(name), "gold"))
    return collect_small(frames).select(F.lit(run_name(model.now)).alias("run_id"),
                                 F.lit(model.now).cast("timestamp").alias("run_at"), "*")


def model_layer_counts(model: RetailModel, gold: bool = True) -> DataFrame:
    """Rows of every bronze and silver table and, unless left out, every gold one."""
    frames = [health.table_count(model.bronze(n), "bronze", f"bronze_{n}") for n in SOURCE_TABLES]
    frames += [health.table_count(model.silver(n), "silver", f"silver_{n}") for n in SOURCE_TABLES]
    if gold:
        frames += [health.table_count(model.gold(n), "gold", n) for n in DIMENSIONS + FACTS]
    return collect_small(frames)


def model_arrivals(model: RetailModel) -> DataFrame:
    return _union([health.last_arrival(model.bronze(n), n) for n in FEED_TABLES])


def model_filter_pairs(model: RetailModel, counts: DataFrame | None = None) -> DataFrame:
    """Per source: bronze rows and silver rows, from the layer counts."""
    return health.bronze_silver_pairs(counts if counts is not None else model_layer_counts(model))


def rule_metrics(spark: SparkSession, source_dir: str, now=None, metrics: str | None = None) -> DataFrame:
    """Append this run's rule counts to the table at ``metrics``; returns the counts of all runs in it."""
    m = RetailModel.from_folder(spark, source_dir, now)
    path = metrics or shared_dir(spark, "rule-metrics")
    with m.cached():
        write_metrics(model_rule_metrics(m), path)
    return spark.read.parquet(path).select(*METRIC_COLUMNS)


def rule_failure_report(spark: SparkSession, source_dir: str, now=None, metrics: str | None = None) -> DataFrame:
    """Record this run's rule counts, then report the failures of all runs of the last 24 hours."""
    return health.rule_failure_report(rule_metrics(spark, source_dir, now, metrics), resolve_now(now))


def freshness_report(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir, now)
    return health.freshness_report(model_arrivals(m), m.now)


def row_count_report(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir, now)
    with m.cached():
        counts = model_layer_counts(m)
    return health.row_count_report(counts)


def filter_rate_report(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir, now)
    return health.filter_rate_report(model_filter_pairs(m, model_layer_counts(m, gold=False)))


def model_issues(m: RetailModel) -> DataFrame:
    with m.cached():
        counts = model_layer_counts(m)
    return health.health_issues(health.freshness_report(model_arrivals(m), m.now),
                                health.row_count_report(counts),
                                health.filter_rate_report(model_filter_pairs(m, counts)))


def health_issues(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    return model_issues(RetailModel.from_folder(spark, source_dir, now))


def health_verdict(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir, now)
    return health.health_verdict(model_issues(m), m.now)


def feed_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir)
    return _union([repeat_counts(m.bronze(n), FEEDS[n]) for n in FEED_TABLES])


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = RetailModel.from_folder(spark, source_dir)
    return _union([lag_bands(m.bronze(n), FEEDS[n]) for n in FEED_TABLES])
