"""The retail model: bronze, silver and gold tables built lazily from sources.

``RetailModel`` takes a function that yields each source table by name (an
exported snapshot, a JDBC read, a bronze table) and the run time ``now``.
Every silver table, dimension and fact is a lazily built DataFrame, memoised
so one plan reuses the same definition; nothing runs until an action.
"""

from __future__ import annotations

import datetime as _dt
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from qafila.operators import dimensions as dims
from qafila.operators import facts
from pyspark.sql import functions as F

from qafila.operators.cleaners import FEEDS, SILVER_TS, SNAPSHOTS, Cleaned, clean_feed, clean_snapshot
from qafila.operators.quality import enforce
from qafila.plans.parallel import in_parallel
from qafila.session import prepare, resolve_now
from qafila.sources.snapshots import read_exported

SNAPSHOT_TABLES = tuple(SNAPSHOTS)
FEED_TABLES = tuple(FEEDS)
SOURCE_TABLES = SNAPSHOT_TABLES + FEED_TABLES
DIMENSIONS = ("dim_date", "dim_customers", "dim_products", "dim_stores", "dim_payment_method")
FACTS = ("fact_sales", "fact_ad_spend", "fact_competitor_pricing")


class RetailModel:
    """Lazily built bronze, silver and gold DataFrames over one set of sources."""

    def __init__(self, source: Callable[[str], DataFrame], now=None,
                 silver_source: Callable[[str], DataFrame] | None = None,
                 dimension_source: Callable[[str], DataFrame] | None = None):
        self._source = source
        self._silver_source = silver_source
        self._dimension_source = dimension_source
        self.now: _dt.datetime = resolve_now(now)
        self._cleaned: dict[str, Cleaned] = {}
        self._bronze: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, now=None) -> "RetailModel":
        """Sources exported as ``<folder>/<table>.parquet``."""
        prepare(spark)
        return cls(lambda name: read_exported(spark, folder, name), now)

    # ------------------------------------------------------------ bronze / silver
    def bronze(self, name: str) -> DataFrame:
        """The source table as landed: every row and column."""
        if name not in self._bronze:
            self._bronze[name] = self._source(name)
        return self._bronze[name]

    def cleaned(self, name: str) -> Cleaned:
        if name not in self._cleaned:
            if name in SNAPSHOTS:
                self._cleaned[name] = clean_snapshot(self.bronze(name), SNAPSHOTS[name], self.now)
            elif name in FEEDS:
                self._cleaned[name] = clean_feed(self.bronze(name), FEEDS[name], self.now)
            else:
                raise KeyError(name)
            if self._persisted is not None:
                c = self._cleaned[name]
                checked = c.checked.persist()
                self._persisted.append(checked)
                table = enforce(checked, c.rules).withColumn(SILVER_TS, F.lit(self.now).cast("timestamp"))
                self._cleaned[name] = Cleaned(table, checked, c.rules)
        return self._cleaned[name]

    @contextmanager
    def cached(self):
        """Within the block, each cleaned table is computed once and kept (memory, spilling to disk).

        For eager work that reads every table several times -- counts, rule
        counts and the star schema built on them. The tables are filled up
        front, one concurrent job each, so later jobs read them instead of
        racing to compute them. The cache is released on exit, so only
        results already collected may outlive the block.
        """
        self._persisted = []
        try:
            in_parallel([lambda n=n: self.cleaned(n).checked.count() for n in SOURCE_TABLES])
            yield self
        finally:
            for df in self._persisted:
                df.unpersist()
            self._persisted = None

    def silver(self, name: str, through: str | None = None) -> DataFrame:
        """The silver table: as written by an earlier stage when given, else cleaned here.

        ``through`` names the last column, in the table's order, that the caller needs of a
        snapshot. Its versions are then told apart by the columns up to there, which gives
        the same values and keeps long texts after it out of the shuffle.
        """
        if self._silver_source is not None:
            return self._silver_source(name)
        if through is None or self._persisted is not None:
            return self.cleaned(name).table
        spec = SNAPSHOTS[name]
        columns = spec.columns[:spec.columns.index(through) + 1]
        derived = {c: expression for c, expression in spec.derived.items() if c in columns}
        return clean_snapshot(self.bronze(name), replace(spec, columns=columns, derived=derived), self.now).table

    # ------------------------------------------------------------ dimensions
    def _dimension(self, name: str, build):
        """A dimension as already written (when a dimension source is given), else built here."""
        if self._dimension_source is not None:
            return self._dimension_source(name)
        return build()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dimension("dim_date", lambda: dims.dim_date(self.silver("sales_orders"), self.now))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._dimension("dim_customers", lambda: dims.dim_customers(self.silver("customers"), self.now))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._dimension("dim_products", lambda: dims.dim_products(self.silver("products"), self.now))

    @cached_property
    def dim_stores(self) -> DataFrame:
        return self._dimension("dim_stores", lambda: dims.dim_stores(self.silver("stores"), self.now))

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return self._dimension("dim_payment_method",
                               lambda: dims.dim_payment_method(self.silver("payment_transactions"), self.now))

    # ------------------------------------------------------------ facts
    @cached_property
    def fact_sales(self) -> DataFrame:
        return facts.fact_sales(self.silver("sales_orders", "final_amount"),
                                self.silver("payment_transactions", "settlement_status"),
                                self.silver("shipping_details", "is_late_delivery"), self.dim_customers, self.dim_products,
                                self.dim_stores, self.now)

    @cached_property
    def fact_ad_spend(self) -> DataFrame:
        return facts.fact_ad_spend(self.silver("ad_spend"), self.dim_date, self.now)

    @cached_property
    def fact_competitor_pricing(self) -> DataFrame:
        return facts.fact_competitor_pricing(self.silver("competitor_pricing"), self.dim_products,
                                             self.dim_date, self.now)

    def gold(self, name: str) -> DataFrame:
        if name not in DIMENSIONS + FACTS:
            raise KeyError(name)
        return getattr(self, name)

    def gold_rules(self, name: str):
        return {
            "dim_date": dims.DIM_DATE_RULES, "dim_customers": dims.DIM_CUSTOMER_RULES,
            "dim_products": dims.DIM_PRODUCT_RULES, "dim_stores": dims.DIM_STORE_RULES,
            "dim_payment_method": dims.DIM_PAYMENT_RULES, "fact_sales": facts.FACT_SALES_RULES,
            "fact_ad_spend": facts.FACT_AD_RULES, "fact_competitor_pricing": facts.FACT_PRICING_RULES,
        }[name]
