"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

SOURCE_TABLES = ["customers", "products", "stores", "sales_orders", "payment_transactions", "shipping_details",
                 "inventory_movements", "product_reviews", "ad_spend", "competitor_pricing", "exchange_rates",
                 "payment_settlements", "demand_forecasts"]


def data_dir(name: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    from qafila.session import build_session
    scratch = tempfile.mkdtemp(prefix="qafila-test-")
    session = build_session("local[4]", app_name="qafila-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="qafila-run-")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
