"""Concurrent Spark jobs for independent tables.

A stage of a job often handles many small, independent tables. Submitting
their actions from a thread pool lets the scheduler run them side by side
instead of leaving most of the cluster idle behind one table at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

#: Actions submitted at once.
PARALLEL_JOBS = 8


def in_parallel(tasks, workers: int = PARALLEL_JOBS):
    """Run the zero-argument callables concurrently; results in order, first error re-raised."""
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def collect_small(frames, spark: SparkSession | None = None) -> DataFrame:
    """Union of small aggregate frames (a few rows each), computed concurrently.

    Each frame is computed by its own job and only its handful of result rows
    reach the driver; the union is rebuilt from those rows.
    """
    frames = list(frames)
    spark = spark or frames[0].sparkSession
    parts = in_parallel([lambda f=f: f.collect() for f in frames])
    return spark.createDataFrame([r for part in parts for r in part], frames[0].schema)
