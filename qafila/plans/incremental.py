"""Bring silver tables and the sales fact up to date from changed source rows alone.

Each run takes the source rows whose ``updated_at`` lies after the point that the last run reached.
They are newer than all rows applied before, so their cleaned versions simply replace the
stored ones of the same ids. The sales fact is rebuilt for the orders that a change can touch:
changed orders, the orders of changed payments and shipments, and orders whose customer, product or
store appeared, vanished or changed its cost. All tables switch to their new versions in one commit.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qafila.operators.cleaners import SILVER_TS, SNAPSHOTS, clean_snapshot
from qafila.operators.dimensions import GOLD_TS
from qafila.operators.quality import enforce
from qafila.plans.model import RetailModel
from qafila.plans.parallel import in_parallel
from qafila.session import prepare, resolve_now, shared_dir
from qafila.sources.sinks import folders_side_by_side
from qafila.sources.snapshots import read_exported
from qafila.sources.versions import PART_IDS, PARTS_AT_ONCE, StoredTable, VersionedTables

SOURCES = ("customers", "products", "stores", "sales_orders", "payment_transactions", "shipping_details")
#: What the sales fact takes from the rows of each table that it looks up by id.
LOOKED_UP = {"customers": (), "products": ("cost_price",), "stores": ()}
CHANGED_AT = "updated_at"
FACT, ORDER = "fact_sales", "order_id"
#: Tables handled side by side. Each holds several plans and broadcast tables on the driver.
TABLES_AT_ONCE = 2
#: Rows of an id set that every task may hold: some 50 MB, for up to 64 million neighbouring ids.
SET_ROWS_EVERYWHERE = 1_000_000


@dataclass
class Change:
    """A table's new version, its rows before and after for the ids that the run touched, and the ids that differ."""
    table: StoredTable
    before: DataFrame
    after: DataFrame
    differing: DataFrame


def differing(before: DataFrame, after: DataFrame, key: str, columns) -> DataFrame:
    """The ids (``key``) whose rows differ before and after in any of ``columns`` or in number."""
    content = F.xxhash64(F.lit(0), *columns).cast("decimal(38,0)")
    signed = after.select(key, content.alias("h"), F.lit(1).alias("n")).unionByName(
        before.select(key, (-content).alias("h"), F.lit(-1).alias("n")))
    return (signed.groupBy(key).agg(F.sum("h").alias("h"), F.sum("n").alias("n"))
            .where("h <> 0 or n <> 0").select(key))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_set(ids: DataFrame, key: str, path: str) -> DataFrame:
    """Integer ids as one row per 64 neighbouring ids with a bit for each, kept at ``path``.

    A set of neighbouring ids is so small that each task can hold it, and the rows of a large table are chosen
    where they are read instead of being shuffled. A set beyond ``SET_ROWS_EVERYWHERE`` is joined as any table.
    """
    bits = _written(ids.select(F.col(key).cast("bigint").alias("id")).groupBy(F.shiftright("id", 6).alias("_word"))
                    .agg(F.expr("bit_or(shiftleft(1L, CAST(id & 63 AS INT)))").alias("_bits")), path)
    return F.broadcast(bits) if bits.count() <= SET_ROWS_EVERYWHERE else bits


def rows_of(df: DataFrame, key: str, ids: DataFrame, others: bool = False) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the :func:`id_set` ``ids``, or with ``others`` all the rest."""
    id_ = F.col(key).cast("bigint")
    found = F.coalesce(F.getbit("_bits", id_.bitwiseAND(63).cast("int")), F.lit(0)) == 1
    return (df.withColumn("_word", F.shiftright(id_, 6)).join(ids, "_word", "left" if others else "inner")
            .where(~found if others else found).select(df.columns))


def _fill(store: VersionedTables, name: str, key: str, ids: DataFrame, rows: DataFrame, read_up_to=None) -> Change:
    """Store ``rows`` as a new table; ``ids`` holds at least their ids. Nothing was there before, so nothing is compared."""
    table = store.replace(name, rows, key, store.parts_of(ids, key), read_up_to)
    after = store.read(name, table)
    return Change(table, store.spark.createDataFrame([], rows.schema), after, after.select(key))


def _replace_rows(store: VersionedTables, name: str, key: str, ids: DataFrame, rows: DataFrame, read_up_to,
                  stage: str) -> Change:
    """Replace the rows of ``ids`` in a stored table by ``rows``, rewriting only the parts that hold them."""
    parts = store.parts_of(ids, key)
    old = store.read(name, parts=parts)
    touched = id_set(ids, key, f"{stage}/{name}-ids")
    table = store.replace(name, rows_of(old, key, touched, others=True).select(rows.columns).unionByName(rows), key, parts,
                          read_up_to)
    before, after = (rows_of(df, key, touched) for df in (old, store.read(name, table, parts)))
    content = [c for c in rows.columns if c not in (SILVER_TS, GOLD_TS)]
    return Change(table, before, after, _written(differing(before, after, key, content), f"{stage}/{name}-differing"))


def _apply_source(store: VersionedTables, raw: DataFrame, name: str, now: _dt.datetime, up_to, stage: str) -> Change:
    spec, stored = SNAPSHOTS[name], store.committed.get(f"silver_{name}")
    since = stored.read_up_to if stored else None
    if up_to is None:  # fixed first, so that rows arriving during the run wait for the next one
        up_to = raw.agg(F.max(CHANGED_AT)).first()[0]
        up_to = since if up_to is None else up_to.astimezone(_dt.timezone.utc)
    fresh = raw.where(F.col(CHANGED_AT) <= F.lit(up_to).cast("timestamp"))
    if since is not None:
        fresh = fresh.where(F.col(CHANGED_AT) > F.lit(since).cast("timestamp"))
        up_to = max(since, up_to)
    cleaned = clean_snapshot(fresh, spec, now)
    if stored is None:
        return _fill(store, spec.silver, spec.key, fresh.where(F.col(spec.key).isNotNull()), cleaned.table, up_to)
    changed = _written(cleaned.checked, f"{stage}/{name}")
    rows = enforce(changed, cleaned.rules).withColumn(SILVER_TS, F.lit(now).cast("timestamp"))
    return _replace_rows(store, spec.silver, spec.key, changed.select(spec.key), rows, up_to, stage)


def _touched_orders(store: VersionedTables, changes: dict, stage: str) -> DataFrame:
    """Ids of orders whose fact rows may differ after the changes."""
    orders = store.read("silver_sales_orders", changes["sales_orders"].table)
    touched = [changes["sales_orders"].differing]
    for name in ("payment_transactions", "shipping_details"):
        change, key = changes[name], SNAPSHOTS[name].key
        both = change.before.select(key, ORDER).unionByName(change.after.select(key, ORDER))
        touched.append(rows_of(both, key, id_set(change.differing, key, f"{stage}/{name}-differing-ids")).select(ORDER))
    for name, columns in LOOKED_UP.items():
        change, key = changes[name], SNAPSHOTS[name].key
        ids = differing(change.before, change.after, key, columns)
        touched.append(rows_of(orders, key, id_set(ids, key, f"{stage}/{name}-looked-up-ids")).select(ORDER))
    return reduce(DataFrame.unionByName, touched).where(F.col(ORDER).isNotNull()).distinct()


def apply_changes(store: VersionedTables, source: Callable[[str], DataFrame], now: _dt.datetime,
                  up_to: _dt.datetime | None = None) -> DataFrame:
    """Apply the source rows changed since the last run (and not after ``up_to``) to the stored tables.

    Returns per table ``table_name, rows_before, rows_after`` and ``changed_ids``: the ids whose rows
    differ, load times aside. An empty store is filled. A row must carry a later ``updated_at`` than all rows of
    its table that were there in earlier runs; one that is backdated needs a rebuild.
    """
    with folders_side_by_side(store.spark, PARTS_AT_ONCE):
        return _apply_changes(store, source, now, up_to)


def _apply_changes(store: VersionedTables, source: Callable[[str], DataFrame], now: _dt.datetime, up_to) -> DataFrame:
    spark = store.spark
    stage = f"{store.root}/_changes/version={store.number + 1}"
    applied = in_parallel([lambda n=n: _apply_source(store, source(n), n, now, up_to, stage) for n in SOURCES], TABLES_AT_ONCE)
    changes = dict(zip(SOURCES, applied))

    filled = FACT in store.committed
    if filled:
        ids = _written(_touched_orders(store, changes, stage), f"{stage}/orders")
        touched = id_set(ids, ORDER, f"{stage}/orders-ids")
    else:
        ids = changes["sales_orders"].differing

    def silver(name: str) -> DataFrame:
        table = store.read(f"silver_{name}", changes[name].table)
        return rows_of(table, ORDER, touched) if filled and name not in LOOKED_UP else table

    fact = RetailModel(source, now, silver_source=silver).fact_sales
    if filled:
        fact_change = _replace_rows(store, FACT, ORDER, ids, fact, None, stage)
    else:  # each order has at least one row in the fact
        fact_change = replace(_fill(store, FACT, ORDER, ids, fact), differing=ids)

    made = {f"silver_{n}": changes[n] for n in SOURCES} | {FACT: fact_change}

    def report(name: str, change: Change) -> tuple:
        before = store.read(name).count() if name in store.committed else 0
        return name, before, store.read(name, change.table).count(), change.differing.count()

    rows = in_parallel([lambda n=n, c=c: report(n, c) for n, c in made.items()], TABLES_AT_ONCE)
    store.commit({name: change.table for name, change in made.items()})
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, changed_ids bigint")


def incremental_refresh(spark: SparkSession, source_dir: str, now=None, since="2025-01-01T00:00:00Z",
                        root: str | None = None, part_ids: int = PART_IDS) -> DataFrame:
    """Bring the tables stored in ``root`` up to date; a new ``root`` is first filled with the state of ``since``."""
    prepare(spark)
    now = resolve_now(now)
    source = lambda name: read_exported(spark, source_dir, name)
    store = VersionedTables(spark, root or shared_dir(spark, "incremental-tables"), part_ids)
    if not store.committed:
        apply_changes(store, source, now, resolve_now(since))
    return apply_changes(store, source, now)
