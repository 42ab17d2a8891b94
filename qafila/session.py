"""Spark session settings and run-time helpers shared by every job."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Run time used when a job is called without an explicit ``now``: the daily
#: 06:00 UTC run that follows the last business day of the sample history.
#: Production callers pass the real start time of the run.
DEFAULT_NOW = _dt.datetime(2025, 7, 1, 6, 0, 0, tzinfo=_dt.timezone.utc)

#: Settings every job relies on: UTC calendar arithmetic, ANSI semantics and
#: adaptive execution (runtime broadcast choice, partition coalescing, skew
#: splitting of sort-merge joins).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "qafila",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the retail jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings jobs depend on to an existing session; one that cannot be set is an error."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def resolve_now(now=None) -> _dt.datetime:
    """The run time as an aware UTC datetime, truncated to microseconds."""
    if now is None:
        return DEFAULT_NOW
    if isinstance(now, str):
        text = now.strip().replace("Z", "+00:00")
        now = _dt.datetime.fromisoformat(text)
    if isinstance(now, _dt.date) and not isinstance(now, _dt.datetime):
        now = _dt.datetime(now.year, now.month, now.day)
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return now.astimezone(_dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, registered with the context.

    The folder named by ``spark.checkpoint.dir`` is the shared,
    executor-visible location for checkpoints and intermediate tables. Only a
    local-mode session without that setting gets a private temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
                "checkpoints and intermediate tables")
        base = tempfile.mkdtemp(prefix="qafila-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


__all__ = ["DEFAULT_NOW", "JOB_CONF", "build_session", "prepare", "resolve_now",
           "checkpoint_root", "shared_dir"]
