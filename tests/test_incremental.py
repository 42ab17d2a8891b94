"""Applying changes gives the tables of a full rebuild, in one go, in portions and after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from qafila.plans import incremental
from qafila.plans.model import RetailModel
from qafila.session import DEFAULT_NOW
from qafila.sources.snapshots import read_exported
from qafila.sources.versions import VersionedTables
from tests.conftest import data_dir

LOAD_TIMES = ("_silver_timestamp", "_gold_timestamp")


def rows(df):
    return sorted((tuple(r) for r in df.drop(*LOAD_TIMES).collect()), key=repr)


def rebuilt(source):
    model = RetailModel(source, DEFAULT_NOW)
    return {f"silver_{n}": rows(model.silver(n)) for n in incremental.SOURCES} | {"fact_sales": rows(model.fact_sales)}


def stored(spark, root):
    store = VersionedTables(spark, root)
    return {name: rows(store.read(name)) for name in store.committed}


def changed(before, after, key):
    """Number of ids with other rows, from two lists of rows whose column ``key`` is the id."""
    by_id = [{}, {}]
    for side, table in zip(by_id, (before, after)):
        for row in table:
            side.setdefault(row[key], []).append(row)
    return sum(by_id[0].get(i) != by_id[1].get(i) for i in by_id[0].keys() | by_id[1].keys())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_lead_to_a_full_rebuild(spark, scratch_dir, monkeypatch, name):
    source = lambda table: read_exported(spark, data_dir(name), table)
    since = "2025-01-01T00:00:00Z"
    before = rebuilt(lambda t: source(t).where(f"updated_at <= timestamp'{since}'"))
    after = rebuilt(source)

    real = VersionedTables.commit
    calls = []

    def stops_once(store, tables):
        calls.append(store.number)
        if len(calls) == 2:
            raise ConnectionError("stopped before the commit")
        real(store, tables)

    monkeypatch.setattr(VersionedTables, "commit", stops_once)
    with pytest.raises(ConnectionError):
        incremental.incremental_refresh(spark, data_dir(name), since=since, root=scratch_dir, part_ids=3000)
    assert stored(spark, scratch_dir) == before
    report = incremental.incremental_refresh(spark, data_dir(name), since=since, root=scratch_dir, part_ids=3000)
    assert stored(spark, scratch_dir) == after
    position = {"fact_sales": RetailModel(source).fact_sales.columns.index("order_id")}
    assert {r.table_name: tuple(r)[1:] for r in report.collect()} == {
        t: (len(before[t]), len(after[t]), changed(before[t], after[t], position.get(t, 0))) for t in after}

    again = incremental.incremental_refresh(spark, data_dir(name), root=scratch_dir, part_ids=3000)
    assert {(r.rows_before == r.rows_after, r.changed_ids) for r in again.collect()} == {(True, 0)}
    assert stored(spark, scratch_dir) == after


def test_portions_lead_to_the_same_tables(spark, scratch_dir):
    source = lambda table: read_exported(spark, data_dir("sf0.001"), table)
    store = VersionedTables(spark, scratch_dir, part_ids=300)
    for day in (dt.datetime(2024, 6, 1), dt.datetime(2025, 2, 1), None):
        incremental.apply_changes(store, source, DEFAULT_NOW, day and day.replace(tzinfo=dt.timezone.utc))
    assert stored(spark, scratch_dir) == rebuilt(source)


@pytest.mark.parametrize("everywhere", [0, 10])
def test_an_id_set_chooses_exactly_its_ids(spark, scratch_dir, monkeypatch, everywhere):
    monkeypatch.setattr(incremental, "SET_ROWS_EVERYWHERE", everywhere)
    wanted = {-65, -64, -1, 0, 63, 64, 7_000_000_000_127}
    ids = incremental.id_set(spark.createDataFrame([(str(i),) for i in wanted], "k string"), "k", scratch_dir)
    near = sorted({i + d for i in wanted for d in (-1, 0, 1, 64)})
    table = spark.createDataFrame([(str(i), "x") for i in near] * 2 + [(None, "y")], "k string, v string")
    assert sorted(int(r.k) for r in incremental.rows_of(table, "k", ids).collect()) == sorted([*wanted] * 2)
    rest = incremental.rows_of(table, "k", ids, others=True).collect()
    assert sorted(r.k or "" for r in rest) == sorted(["", *(str(i) for i in near if i not in wanted)] + [
        str(i) for i in near if i not in wanted])


def test_unchanged_rows_are_rewritten_without_a_shuffle(spark, scratch_dir, monkeypatch):
    written = {}
    real = VersionedTables.replace

    def noted(store, name, df, *rest):
        written[name, store.number] = df._jdf.queryExecution().executedPlan().toString()
        return real(store, name, df, *rest)

    monkeypatch.setattr(VersionedTables, "replace", noted)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be sent to each task
    try:
        incremental.incremental_refresh(spark, data_dir("sf0.001"), root=scratch_dir)
    finally:
        spark.conf.set(threshold, before)
    for name in ("silver_sales_orders", "silver_payment_transactions", "silver_shipping_details"):
        assert "hashpartitioning" not in written[name, 1] and "SortMergeJoin" not in written[name, 1]
