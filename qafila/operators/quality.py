"""Declared data-quality rules.

A rule is a name, a Spark SQL predicate over a dataset's output columns and an
action. ``warn`` rules keep every row and only count failures; ``drop`` rules
remove failing rows. A rule passes only when its predicate is TRUE, so a NULL
result fails -- predicates spell out ``x IS NULL OR ...`` where NULL may pass.

Counting never needs a second scan of the data when a job writes its output:
:func:`observe_rules` attaches the counters to the write as an ``Observation``.
:func:`rule_counts` gives the same numbers as a DataFrame (one aggregate with
partial, map-side counting) for ad-hoc reporting.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"

#: Columns of the per-rule metrics table.
METRIC_COLUMNS = ["run_id", "run_at", "layer", "dataset", "rule_name", "action",
                  "total_records", "passed_records", "failed_records"]


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def warn(name: str, predicate: str) -> Rule:
    return Rule(name, predicate, WARN)


def drop(name: str, predicate: str) -> Rule:
    return Rule(name, predicate, DROP)


def sql_ts(now: _dt.datetime) -> str:
    """A timestamp literal for rule text."""
    return "TIMESTAMP'" + now.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00'"


def sql_date(now: _dt.datetime) -> str:
    """The UTC date of ``now`` as a date literal for rule text."""
    return "DATE'" + now.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d") + "'"


def enforce(df: DataFrame, rules) -> DataFrame:
    """Keep the rows that pass every drop rule."""
    cond = None
    for r in rules:
        if r.action == DROP:
            cond = r.passes() if cond is None else cond & r.passes()
    return df if cond is None else df.where(cond)


def _failed_expr(rule: Rule) -> Column:
    return F.count_if(~rule.passes())


def rule_counts(df: DataFrame, dataset: str, rules, layer: str) -> DataFrame:
    """One row per rule: layer, dataset, rule_name, action, total, passed and failed records.

    All rules are counted over the same rows (the dataset before drop rules
    apply) in a single aggregate, then turned into rows with ``inline``.
    """
    rules = list(rules)
    if not rules:
        raise ValueError("no rules to count")
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        _failed_expr(r).alias(f"_f{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.action).alias("action"),
                 F.col(f"_f{i}").alias("failed_records"))
        for i, r in enumerate(rules)])
    return (counts.select(F.col("_total").alias("total_records"), F.inline(rows))
            .select(F.lit(layer).alias("layer"), F.lit(dataset).alias("dataset"),
                    "rule_name", "action", "total_records",
                    (F.col("total_records") - F.col("failed_records")).alias("passed_records"),
                    "failed_records"))


def observe_rules(df: DataFrame, rules, name: str):
    """Attach rule counters to ``df``; they fill when an action (a write) runs.

    Returns the observed DataFrame and the ``Observation``. Feed the observation's
    result to :func:`observed_counts` after the action.
    """
    obs = Observation(name)
    rules = list(rules)
    exprs = [F.count(F.lit(1)).alias("_total")] + [
        _failed_expr(r).alias(f"_f{i}") for i, r in enumerate(rules)]
    return df.observe(obs, *exprs), obs


def observed_counts(obs: Observation, rules, layer: str, dataset: str):
    """Rows (layer, dataset, rule_name, action, total, passed, failed) from an observation."""
    got = obs.get
    total = int(got.get("_total", 0) or 0)
    out = []
    for i, r in enumerate(rules):
        failed = int(got.get(f"_f{i}", 0) or 0)
        out.append((layer, dataset, r.name, r.action, total, total - failed, failed))
    return out


#: JSON path of the rule counts inside a progress event's details.
EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"
EXPECTATION_SCHEMA = ("ARRAY<STRUCT<name: STRING, dataset: STRING, passed_records: BIGINT, "
                      "failed_records: BIGINT>>")


def rule_events(metrics: DataFrame) -> DataFrame:
    """Rule metrics as an event log: one ``flow_progress`` event per run and dataset.

    ``details`` is JSON text holding the array of per-rule counts under
    ``flow_progress.data_quality.expectations`` -- the shape pipeline event
    logs use, so one parser serves both.
    """
    per_rule = F.struct(F.col("rule_name").alias("name"), F.col("dataset"),
                        F.col("passed_records"), F.col("failed_records"))
    grouped = metrics.groupBy("run_id", "run_at", "layer", "dataset").agg(
        F.sort_array(F.collect_list(per_rule)).alias("_rules"),
        F.sum("total_records").alias("_rows"))
    details = F.to_json(F.struct(F.struct(
        F.struct(F.col("_rules").alias("expectations")).alias("data_quality"),
        F.struct(F.col("_rows").alias("num_output_rows")).alias("metrics")).alias("flow_progress")))
    return grouped.select(F.col("run_at").alias("timestamp"), F.lit("flow_progress").alias("event_type"),
                          "layer", details.alias("details"))


def parse_rule_events(events: DataFrame, now: _dt.datetime, hours: int = 24) -> DataFrame:
    """Recent ``flow_progress`` events exploded to one row per rule.

    ``events`` carries ``timestamp``, ``event_type``, ``layer`` and JSON
    ``details``; several layers' logs can simply be unioned first. Output:
    layer, dataset, rule_name, passed_records, failed_records, total_records
    and the event time as run_at.
    """
    since = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = events.where((F.col("event_type") == "flow_progress") & (F.col("timestamp") >= since))
    rules = F.from_json(F.get_json_object(F.col("details"), EXPECTATIONS_PATH), EXPECTATION_SCHEMA)
    exploded = recent.select(F.col("timestamp").alias("run_at"), "layer", F.explode(rules).alias("r"))
    return exploded.select("run_at", "layer", F.col("r.dataset").alias("dataset"),
                           F.col("r.name").alias("rule_name"), F.col("r.passed_records").alias("passed_records"),
                           F.col("r.failed_records").alias("failed_records"),
                           (F.col("r.passed_records") + F.col("r.failed_records")).alias("total_records"))
