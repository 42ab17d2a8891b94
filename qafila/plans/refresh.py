"""The daily refresh: bronze, silver, gold and the health monitor, end to end.

Stages run in order and hand data over only through written tables, which
also cuts each stage's lineage: a lost executor costs at most the stage it
ran in. Rule counts are gathered by observations on the writes themselves,
so validating a table never scans it a second time. Streaming silver tables
are replayed from all of bronze on a fresh checkpoint.

Layout under the run folder: ``bronze/<table>``, ``silver/<table>``,
``gold/<table>``, ``reports/<report>`` and ``_metrics/rule_metrics``
(one ``run_id=<run>`` folder per run; a rerun replaces its own). Stream replays run in a fresh staging folder under the
checkpoint directory (checkpoint, per-batch output, state and metrics); the
replayed rows then replace the silver table like every other table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.operators import health
from qafila.operators.cleaners import (FEEDS, SILVER_TS, SNAPSHOTS, clean_snapshot, feed_id_rule, id_drop_rule,
                                       id_rule)
from qafila.operators.quality import METRIC_COLUMNS, enforce, observe_rules, observed_counts
from qafila.plans.model import DIMENSIONS, FACTS, FEED_TABLES, SNAPSHOT_TABLES, RetailModel
from qafila.plans.parallel import collect_small, in_parallel
from qafila.session import prepare, resolve_now, shared_dir
from qafila.sources.feeds import BRONZE_TS
from qafila.sources.feeds import stamp_bronze as stamp_feed
from qafila.sources.snapshots import read_exported, stamp_bronze
from qafila.streaming.feeds import ingest_feed, ingest_feed_table, read_silver_feed, stream_silver_feed


@dataclass(frozen=True)
class RunLayout:
    """Where a run's tables lie; the rule metrics can be kept elsewhere, across runs."""
    root: str
    metrics_path: str | None = None

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    @property
    def metrics(self) -> str:
        return self.metrics_path or f"{self.root}/_metrics/rule_metrics"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


class RunFailed(RuntimeError):
    """Raised after all tables are written when the verdict is FAIL and failing is requested."""


def _metrics_frame(spark: SparkSession, rows, run_id: str, now: _dt.datetime) -> DataFrame:
    data = [(run_id, now, *r) for r in rows]
    return spark.createDataFrame(data, "run_id STRING, run_at TIMESTAMP, layer STRING, dataset STRING, "
                                       "rule_name STRING, action STRING, total_records BIGINT, "
                                       "passed_records BIGINT, failed_records BIGINT").select(*METRIC_COLUMNS)


def run_name(now: _dt.datetime) -> str:
    return "run-" + now.strftime("%Y%m%dT%H%M%SZ")


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Append a run's rule counts; repeating a run replaces only its own tables' rows."""
    (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "dataset").parquet(path))


def record_rules(spark: SparkSession, rows, layout: RunLayout, now: _dt.datetime) -> None:
    write_metrics(_metrics_frame(spark, rows, run_name(now), now), layout.metrics)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flatten(parts):
    return [row for part in parts for row in part]


def _ingest_landed(spark: SparkSession, landing_path: str, name: str, now: _dt.datetime) -> DataFrame:
    """Replay one feed's landing folder, or landed Parquet table, through the incremental ingest."""
    stage = shared_dir(spark, f"ingest-{name}")
    if landing_path.endswith(".parquet"):
        ingest_feed_table(spark, landing_path, FEEDS[name], f"{stage}/table", f"{stage}/checkpoint", now)
    else:
        ingest_feed(spark, landing_path, FEEDS[name], f"{stage}/table", f"{stage}/checkpoint", now)
    return spark.read.parquet(f"{stage}/table").drop(BRONZE_TS)


def run_bronze(spark: SparkSession, source: Callable[[str], DataFrame], layout: RunLayout, now: _dt.datetime,
               landing: dict | None = None):
    """Full snapshots and feed replays into bronze; returns the own-id rule counts.

    Feeds named in ``landing`` (feed -> landing folder) are ingested from their
    landed files; the others come from ``source`` as tables.
    """
    landing = landing or {}

    def load(name):
        rule = id_rule(SNAPSHOTS[name]) if name in SNAPSHOTS else feed_id_rule(FEEDS[name])
        stamp = stamp_bronze if name in SNAPSHOTS else stamp_feed
        raw = _ingest_landed(spark, landing[name], name, now) if name in landing else source(name)
        observed, obs = observe_rules(stamp(raw, now), [rule], f"bronze_{name}")
        observed.write.mode("overwrite").parquet(layout.table("bronze", f"bronze_{name}"))
        return observed_counts(obs, [rule], "bronze", f"bronze_{name}")

    return _flatten(in_parallel([lambda n=n: load(n) for n in SNAPSHOT_TABLES + FEED_TABLES]))


def write_silver_snapshot(raw: DataFrame, layout: RunLayout, now: _dt.datetime, name: str):
    """Clean a snapshot and replace its silver table; returns the counts of every rule, that on the id included."""
    spec, missing_id = SNAPSHOTS[name], [id_drop_rule(SNAPSHOTS[name])]
    raw, raw_obs = observe_rules(raw, missing_id, f"{spec.silver}_ids")
    cleaned = clean_snapshot(raw, spec, now)
    observed, obs = observe_rules(cleaned.checked, cleaned.rules, spec.silver)
    table = enforce(observed, cleaned.rules).withColumn(SILVER_TS, F.lit(now).cast("timestamp"))
    table.write.mode("overwrite").parquet(layout.table("silver", spec.silver))
    return (observed_counts(raw_obs, missing_id, "silver", spec.silver)
            + observed_counts(obs, cleaned.rules, "silver", spec.silver))


def _clean_snapshot_table(spark: SparkSession, layout: RunLayout, now: _dt.datetime, name: str):
    return write_silver_snapshot(spark.read.parquet(layout.table("bronze", f"bronze_{name}")), layout, now, name)


def feed_rule_counts(spark: SparkSession, metrics_path: str, name: str, now: _dt.datetime):
    """A feed stream's rule counts, added up over the micro-batches of the run at ``now``."""
    spec = FEEDS[name]
    this_run = F.col("run_at") == F.lit(now).cast("timestamp")
    totals = spark.read.parquet(f"{metrics_path}/rules").where(this_run).groupBy("rule_name").agg(
        F.sum("total_records").alias("t"), F.sum("failed_records").alias("f")).collect()
    by_rule = {r["rule_name"]: (int(r["t"]), int(r["f"])) for r in totals}
    counts = [(rule, *by_rule.get(rule.name, (0, 0))) for rule in spec.rules(now)]
    return [("silver", spec.silver, rule.name, rule.action, t, t - f, f) for rule, t, f in counts]


def _replay_feed(spark: SparkSession, layout: RunLayout, now: _dt.datetime, name: str):
    """Replay one feed's silver stream over all of bronze on a fresh checkpoint, then publish it."""
    spec = FEEDS[name]
    bronze = layout.table("bronze", f"bronze_{name}")
    stage = shared_dir(spark, f"replay-{spec.silver}")
    stream_silver_feed(spark, bronze, spec, f"{stage}/table", f"{stage}/metrics", f"{stage}/checkpoint", now,
                       bronze_schema=spark.read.parquet(bronze).schema)
    read_silver_feed(spark, f"{stage}/table").write.mode("overwrite").parquet(layout.table("silver", spec.silver))
    return feed_rule_counts(spark, f"{stage}/metrics", name, now)


def run_silver(spark: SparkSession, layout: RunLayout, now: _dt.datetime):
    tasks = [lambda n=n: _clean_snapshot_table(spark, layout, now, n) for n in SNAPSHOT_TABLES]
    tasks += [lambda n=n: _replay_feed(spark, layout, now, n) for n in FEED_TABLES]
    return _flatten(in_parallel(tasks))


def _gold_model(spark: SparkSession, layout: RunLayout, now: _dt.datetime,
                written_dimensions: bool = False) -> RetailModel:
    """The model over this run's written silver tables (and, for facts, its written dimensions)."""
    dims = (lambda d: spark.read.parquet(layout.table("gold", d))) if written_dimensions else None
    return RetailModel(lambda n: spark.read.parquet(layout.table("bronze", f"bronze_{n}")), now,
                       silver_source=lambda n: _read_silver(spark, layout, n), dimension_source=dims)


def write_gold(model: RetailModel, layout: RunLayout, name: str):
    rules = model.gold_rules(name)
    observed, obs = observe_rules(model.gold(name), rules, name)
    observed.write.mode("overwrite").parquet(layout.table("gold", name))
    return observed_counts(obs, rules, "gold", name)


def run_gold(spark: SparkSession, layout: RunLayout, now: _dt.datetime):
    """Dimensions first, then facts over the dimensions as written."""
    model = _gold_model(spark, layout, now)
    rows = _flatten(in_parallel([lambda n=n: write_gold(model, layout, n) for n in DIMENSIONS]))
    written = _gold_model(spark, layout, now, written_dimensions=True)
    rows += _flatten(in_parallel([lambda n=n: write_gold(written, layout, n) for n in FACTS]))
    return rows


def _read_silver(spark: SparkSession, layout: RunLayout, name: str) -> DataFrame:
    return spark.read.parquet(layout.table("silver", f"silver_{name}"))


def run_monitor(spark: SparkSession, layout: RunLayout, now: _dt.datetime) -> DataFrame:
    """The four health reports, written; returns the verdict."""
    arrivals = _union([health.last_arrival(spark.read.parquet(layout.table("bronze", f"bronze_{n}")), n)
                       for n in FEED_TABLES])
    tables = [("bronze", f"bronze_{n}") for n in SNAPSHOT_TABLES + FEED_TABLES]
    tables += [("silver", f"silver_{n}") for n in SNAPSHOT_TABLES + FEED_TABLES]
    tables += [("gold", n) for n in DIMENSIONS + FACTS]
    # one small count job per table, run side by side; every report reuses the 32 numbers
    counts = collect_small([health.table_count(spark.read.parquet(layout.table(layer, t)), layer, t)
                            for layer, t in tables])
    freshness = health.freshness_report(arrivals, now)
    row_counts = health.row_count_report(counts)
    filter_rates = health.filter_rate_report(health.bronze_silver_pairs(counts))
    metrics = spark.read.parquet(layout.metrics)
    failures = health.rule_failure_report(metrics, now)
    reports = (("freshness_report", freshness), ("row_count_report", row_counts),
               ("filter_rate_report", filter_rates), ("rule_failure_report", failures))
    in_parallel([lambda n=n, df=df: df.write.mode("overwrite").parquet(layout.report(n)) for n, df in reports])
    issues = health.health_issues(spark.read.parquet(layout.report("freshness_report")),
                                  spark.read.parquet(layout.report("row_count_report")),
                                  spark.read.parquet(layout.report("filter_rate_report")))
    issues.write.mode("overwrite").parquet(layout.report("health_issues"))
    verdict = health.health_verdict(spark.read.parquet(layout.report("health_issues")), now)
    verdict.write.mode("overwrite").parquet(layout.report("health_verdict"))
    return spark.read.parquet(layout.report("health_verdict"))


def run_daily(spark: SparkSession, source: Callable[[str], DataFrame], root: str, now=None,
              fail_on_critical: bool = False, landing: dict | None = None, metrics: str | None = None) -> DataFrame:
    """Run every stage into ``root``; return the verdict (and raise on FAIL when asked).

    ``source`` yields each snapshot (and each feed not in ``landing``) by name;
    ``landing`` maps feeds to landing folders of CSV/JSON files or to landed Parquet tables.
    ``metrics`` keeps the rule counts of all runs in one place; without it they stay in ``root``.
    How the run ended is written to ``reports/run_status``.
    """
    prepare(spark)
    now = resolve_now(now)
    layout = RunLayout(root.rstrip("/"), metrics)
    run = run_name(now)
    rows = run_bronze(spark, source, layout, now, landing)
    rows += run_silver(spark, layout, now)
    rows += run_gold(spark, layout, now)
    record_rules(spark, rows, layout, now)
    verdict = run_monitor(spark, layout, now)
    ended = F.when(F.col("status") == "FAIL", "FAILED").otherwise("SUCCEEDED")
    (verdict.select(F.lit(run).alias("run_id"), ended.alias("status"), "checked_at")
     .write.mode("overwrite").parquet(layout.report("run_status")))
    if fail_on_critical and verdict.first()["status"] == "FAIL":
        raise RunFailed(f"health verdict FAIL for {run}; tables are written under {layout.root}")
    return verdict


def daily_refresh(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
    """The daily job over snapshots and feeds exported to ``source_dir``; returns the verdict row."""
    root = root or shared_dir(spark, "daily-refresh")
    feeds = {name: f"{source_dir}/{name}.parquet" for name in FEEDS}
    return run_daily(spark, lambda name: read_exported(spark, source_dir, name), root, now, landing=feeds)


def summarise_bronze(spark: SparkSession, bronze_paths: dict) -> DataFrame:
    """Per ingested feed: rows, malformed rows, landed files and rows without their id."""
    return _union([spark.read.parquet(path).agg(
        F.count(F.lit(1)).alias("rows_appended"),
        F.count_if(F.col("_rescued_data").isNotNull()).alias("rescued_rows"),
        F.count_distinct("_source_file").alias("files"),
        F.count_if(F.col(FEEDS[feed].id_rule[1]).isNull()).alias("null_rule_failures"))
        .select(F.lit(feed).alias("feed"), "rows_appended", "rescued_rows", "files", "null_rule_failures")
        for feed, path in bronze_paths.items()])


def bronze_feed_ingest(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
    """Append what has newly landed of the four feeds to their bronze tables; one summary row each.

    Called again with the same ``root``, it goes on where it stopped.
    """
    prepare(spark)
    now = resolve_now(now)
    layout = RunLayout((root or shared_dir(spark, "bronze-feeds")).rstrip("/"))
    paths = {name: layout.table("bronze", f"bronze_{name}") for name in FEEDS}
    in_parallel([lambda n=n, p=p: ingest_feed_table(spark, f"{source_dir}/{n}.parquet", FEEDS[n], p,
                                                    f"{layout.root}/_checkpoints/bronze_{n}", now)
                 for n, p in paths.items()])
    return summarise_bronze(spark, paths)


def parquet_feed_ingest(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
    """Ad spend landed as Parquet, appended to bronze with its lineage and malformed-row marks; returns the table."""
    prepare(spark)
    root = (root or shared_dir(spark, "parquet-feed")).rstrip("/")
    ingest_feed_table(spark, f"{source_dir}/ad_spend.parquet", FEEDS["ad_spend"], f"{root}/bronze_ad_spend", f"{root}/_checkpoint",
                      resolve_now(now))
    return spark.read.parquet(f"{root}/bronze_ad_spend")


def bronze_database_snapshot(spark: SparkSession, source_dir: str, now=None, root: str | None = None) -> DataFrame:
    """Load the eight snapshots into bronze tables; per table, rows and rows missing their own id."""
    prepare(spark)
    now = resolve_now(now)
    layout = RunLayout((root or shared_dir(spark, "bronze-snapshot")).rstrip("/"))

    def load(name):
        path = layout.table("bronze", f"bronze_{name}")
        stamp_bronze(read_exported(spark, source_dir, name), now).write.mode("overwrite").parquet(path)
        key = SNAPSHOTS[name].key
        return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"),
                                             F.count_if(F.col(key).isNull()).alias("null_id_rows"))
                .select(F.lit(name).alias("table_name"), "row_count", "null_id_rows"))

    return collect_small(in_parallel([lambda n=n: load(n) for n in SNAPSHOT_TABLES]))
