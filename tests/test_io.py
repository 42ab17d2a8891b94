"""I/O round trips in fresh folders: JDBC (embedded, in-memory Derby), landed CSV and JSON with
malformed lines, date-partitioned outputs, and the rule event log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from qafila.operators.quality import parse_rule_events, rule_counts, rule_events, warn
from qafila.sources.feeds import read_landed
from qafila.sources.snapshots import read_jdbc, read_table
from qafila.sources.sinks import write_by_date


def test_jdbc_snapshot_round_trip_in_parallel_ranges(spark):
    url = "jdbc:derby:memory:qafila_test;create=true"
    df = spark.range(1, 1001).select(F.col("id").alias("customer_id"),
                                     F.concat(F.lit("c"), F.col("id")).alias("customer_name"))
    df.write.format("jdbc").option("url", url).option("dbtable", "customers").option(
        "driver", "org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save()
    back = read_jdbc(spark, url, "customers", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                     partition_column="customer_id", lower_bound=1, upper_bound=1000, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in back.select("CUSTOMER_ID").collect()) == list(range(1, 1001))


def test_landed_csv_marks_malformed_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "year=2024", "month=1", "day=2")
    os.makedirs(folder)
    # made-up feed lines: good, a bad number, an INT overflow, too few and too many fields
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("gateway_transaction_id,merchant_order_id,amount\n")
        f.write("g1,10,5.5\ng2,11,abc\ng3,99999999999999999999,1.0\ng4,12\ng5,13,1.0,extra\n")
    df = read_landed(spark, os.path.join(scratch_dir, "landing"), "csv",
                     "gateway_transaction_id STRING, merchant_order_id BIGINT, amount DOUBLE")
    rows = {r["gateway_transaction_id"]: r for r in df.collect()}
    assert rows["g1"]["_rescued_data"] is None and rows["g1"]["amount"] == 5.5
    assert all(rows[g]["_rescued_data"] is not None for g in ("g2", "g3", "g4", "g5"))
    assert rows["g1"]["year"] == 2024 and rows["g1"]["_source_file"].endswith("part-0.csv")
    assert rows["g1"]["_arrived_at"] is not None


def test_landed_json_marks_malformed_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing", "year=2024", "month=1", "day=2")
    os.makedirs(folder)
    # made-up feed lines: good, a missing field, a value of another type, a cut line, no object
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"spend_id": "a1", "clicks": 5}\n{"spend_id": "a2"}\n{"spend_id": "a3", "clicks": "many"}\n'
                '{"spend_id": "a4", "cli\nplain text\n')
    rows = read_landed(spark, os.path.join(scratch_dir, "landing"), "json", "spend_id STRING, clicks BIGINT").collect()
    assert len(rows) == 5
    good = {r["spend_id"]: r["clicks"] for r in rows if r["_rescued_data"] is None}
    assert good == {"a1": 5, "a2": None}
    marked = " ".join(r["_rescued_data"] for r in rows if r["_rescued_data"] is not None)
    assert all(part in marked for part in ("a3", "a4", "plain text"))


def test_write_by_date_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 2, 3), 2.0), (None, 3.0)],
                               "d DATE, v DOUBLE")
    out = os.path.join(scratch_dir, "out")
    write_by_date(df, out, "json", date_col="d")
    back = spark.read.schema("d DATE, v DOUBLE").json(out)
    assert sorted(r["v"] for r in back.collect()) == [1.0, 2.0, 3.0]
    assert os.path.isdir(os.path.join(out, "year=2024", "month=2", "day=3"))
    layer_root = os.path.join(scratch_dir, "wh")
    df.write.parquet(os.path.join(layer_root, "gold", "t"))
    assert read_table(spark, layer_root, "gold", "t").count() == 3


def test_rule_event_log_round_trip(spark):
    now = dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1,), (None,), (3,)], "x INT")
    counts = rule_counts(df, "t", [warn("x_not_null", "x IS NOT NULL"), warn("x_big", "x > 2")], "silver")
    metrics = counts.select(F.lit("r1").alias("run_id"), F.lit(now).cast("timestamp").alias("run_at"), "*")
    old = metrics.withColumn("run_at", F.lit(now - dt.timedelta(days=3)).cast("timestamp")).withColumn(
        "run_id", F.lit("r0"))
    parsed = parse_rule_events(rule_events(metrics.unionByName(old)), now)
    got = sorted((r["rule_name"], r["passed_records"], r["failed_records"]) for r in parsed.collect())
    assert got == [("x_big", 1, 2), ("x_not_null", 2, 1)]


def test_jdbc_snapshot_source_reads_in_ranges_and_falls_back(spark):
    from qafila.sources.snapshots import jdbc_snapshots
    url = "jdbc:derby:memory:qafila_src;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.range(10, 510).select(F.col("id").alias("store_id"), F.lit("s").alias("store_name")).write.format(
        "jdbc").option("url", url).option("dbtable", "stores").options(**props).mode("overwrite").save()
    spark.range(0).select(F.col("id").alias("product_id")).write.format("jdbc").option("url", url).option(
        "dbtable", "products").options(**props).mode("overwrite").save()
    feeds = {"ad_spend": spark.range(3)}
    source = jdbc_snapshots(spark, url, {"stores": "store_id", "products": "product_id"}, props, 4, feeds.get)
    stores = source("stores")
    assert stores.rdd.getNumPartitions() == 4 and stores.count() == 500
    assert source("products").count() == 0
    assert source("ad_spend").count() == 3
