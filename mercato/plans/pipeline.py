"""The daily job: load the day's CSV drops, build the star schema, run the checks.

Storage layout under one root folder:

* ``raw``: the eight raw tables with their load log (``RawStore``);
* ``facts/fct_orders`` and ``facts/fct_order_items``: ``TableStore`` facts;
* ``history/products``: validity-dated product versions, merged on each load;
* ``reports/row_counts`` and ``reports/checks``: one block of rows per run.

A load shows whole or not at all, and takes each landed file once, so running
a day again, or resuming a run that stopped, never appends a drop twice.  A
drop that was delivered anew replaces its old rows, and the facts follow.  A
run looks only at its own day's drop folders, so the cost of a daily run does
not grow with the number of days already landed.  Facts are refreshed
incrementally and committed only after each new version is fully written, so a
run stopped before its facts leaves the previous versions current and their
watermarks behind the uncommitted rows.  Checks run after the facts are
written; a failing check marks the run failed and nothing is rolled back.

``backfill`` brings a new store up to a given day in one pass: all drops up
to that day load in one job and both facts are computed with the one-pass
replay of the daily refreshes, equal to running every day in turn.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import quality
from mercato.operators.incremental import (
    FACT_MONTH,
    high_water_mark,
    lines_for_facts,
    new_line_details,
    orders_of,
    refresh_fct_order_items,
    refresh_fct_orders,
    repair_facts,
)
from mercato.operators.orders import fct_order_items, fct_orders
from mercato.operators.replay import replayed_lines
from mercato.operators.audits import merge_product_history, product_versions
from mercato.operators.staging import stg_customers, stg_order_items, stg_orders, stg_products
from mercato.plans.models import VIEW_NAMES, Models
from mercato.plans.store import TableStore, if_found
from mercato.schemas import ALL_TABLES, LOADED_AT, ORDERS, PRODUCTS, TableSpec
from mercato.sources.raw_store import Change, RawStore

log = logging.getLogger(__name__)


class ChecksFailed(RuntimeError):
    """Raised after a run whose declared checks found violations."""


@dataclass
class RunReport:
    run_date: _dt.date
    status: str = "running"
    row_counts: dict = field(default_factory=dict)
    failed_checks: int = 0


class DailyJob:
    """Loads drops landed under ``landing/<table>/loaded_at=<stamp>/`` into a store at ``root``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, tables: Iterable[TableSpec] = ALL_TABLES):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.root = root.rstrip("/")
        self.tables = tuple(tables)
        self.store = RawStore(spark, f"{self.root}/raw", self.tables)
        self.orders_fact = TableStore(spark, f"{self.root}/facts/fct_orders", month_of=FACT_MONTH)
        self.lines_fact = TableStore(spark, f"{self.root}/facts/fct_order_items", month_of=FACT_MONTH)
        self.product_history = TableStore(spark, f"{self.root}/history/products")

    # raw tables
    def raw(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec.name)

    def raw_tables(self) -> dict[str, DataFrame]:
        return self.store.read_all()

    def load(self, on: _dt.date | None = None, until: _dt.date | None = None) -> dict[str, int]:
        """Load the drops of one day (``on``) or of every day up to ``until``; returns each table's rows.

        Files that were loaded before are left out.  A drop that was delivered
        anew replaces its old rows, however they were loaded.
        """
        folders = f"{LOADED_AT}={on.isoformat()}*" if on is not None else ""
        self._apply(self.store.prepare_load(self.landing, folders, until))
        counts = self.store.row_counts()
        for name, n in counts.items():
            log.info("raw table %s holds %d rows", name, n)
        return counts

    def _apply(self, change: Change) -> None:
        """Commit a change of the raw tables; where it takes rows back, the stored tables built on them follow first.

        Stopped in between, the raw tables are as before, and the same change
        can be made again.
        """
        if change.gone and self.orders_fact.exists():
            after = self.store.read_all(change)
            repair_facts(self.orders_fact, self.lines_fact, after, orders_of(change.rows, self.store.read(ORDERS.name)))
            if self.product_history.exists() and PRODUCTS.name in change.rows:
                self.product_history.commit(product_versions(stg_products(after[PRODUCTS.name], keep_loaded_at=True)), note="repair")
        self.store.commit(change)

    def retract(self, day: _dt.date) -> None:
        """Take back all that was loaded on ``day``, from every raw table and from the facts.

        The day's files count as never loaded: repair or remove them before the day runs again.
        """
        self._apply(self.store.prepare_retraction(day))

    def replace(self, day: _dt.date, landing: str | None = None) -> None:
        """Replace what was loaded on ``day`` by the new files of that day, for each table that has some."""
        self._apply(self.store.prepare_load(landing or self.landing, f"{LOADED_AT}={day.isoformat()}*", replace=True))

    # building
    def models(self) -> Models:
        return Models(self.raw_tables())

    def refresh_facts(self, models: Models, full_refresh: bool = False) -> None:
        details, facts = models.line_details, (self.orders_fact, self.lines_fact)
        if not full_refresh and all(fact.exists() for fact in facts):
            mark = min(high_water_mark(fact.current()) for fact in facts)
            details = new_line_details(models.stg_order_items, models.stg_orders, models.stg_customers, mark)
        refresh_fct_orders(self.orders_fact, details, full_refresh)
        refresh_fct_order_items(self.lines_fact, details, full_refresh)

    def merge_product_history(self, day: _dt.date) -> None:
        """Close the open versions of the products delivered on ``day`` and add the new ones."""
        if not any(spec.name == PRODUCTS.name for spec in self.tables):
            return
        products = stg_products(self.raw(PRODUCTS), keep_loaded_at=True)
        load = products.where(F.to_date(LOADED_AT) == F.lit(day))
        self.product_history.commit(merge_product_history(self.product_history.current(), load), note=str(day))

    def check_tables(self, models: Models) -> dict[str, DataFrame]:
        tables = dict(models.raw)
        for name in VIEW_NAMES:
            tables[name] = models.view(name)
        tables["fct_orders"] = self.orders_fact.current()
        tables["fct_order_items"] = self.lines_fact.current()
        return tables

    def run_checks(self, models: Models, run_date: _dt.date) -> int:
        # A day may run again after a repair; only this run's own rows decide.
        run_id = uuid.uuid4().hex
        report = quality.run_checks(self.check_tables(models), quality.declared_checks())
        report = report.withColumn("run_id", F.lit(run_id)).withColumn("run_date", F.lit(run_date))
        report.write.mode("append").partitionBy("run_date").parquet(f"{self.root}/reports/checks")
        written = self.spark.read.parquet(f"{self.root}/reports/checks").where(F.col("run_date") == F.lit(run_date))
        return written.where((F.col("run_id") == run_id) & ~F.col("passed")).select("seq").distinct().count()

    def _log_counts(self, counts: dict[str, int], run_date: _dt.date) -> None:
        rows = [(name, n, run_date) for name, n in counts.items()]
        df = self.spark.createDataFrame(rows, "table_name string, row_count long, run_date date")
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/reports/row_counts")

    def run(
        self, day: _dt.date, stop_after_load: bool = False, strict: bool = True, full_refresh: bool = False
    ) -> RunReport:
        """One daily run: load the day's drops, refresh facts, expose views, run the checks.

        ``full_refresh`` builds both facts anew from all raw rows.
        """
        report = RunReport(day)
        report.row_counts = self.load(on=day)
        self._log_counts(report.row_counts, day)
        if stop_after_load:
            report.status = "stopped"
            return report
        models = self.models()
        self.refresh_facts(models, full_refresh)
        self.merge_product_history(day)
        models.register_views()
        report.failed_checks = self.run_checks(models, day)
        report.status = "failed" if report.failed_checks else "succeeded"
        if report.failed_checks and strict:
            raise ChecksFailed(f"{report.failed_checks} checks failed for {day}")
        return report

    def backfill(self, until: _dt.date) -> dict[str, int]:
        """Bring an empty store to the state after the daily runs of every day up to ``until``."""
        if self.orders_fact.exists() or self.lines_fact.exists():
            raise RuntimeError("backfill needs an empty store")
        counts = self.load(until=until)
        self.build_history(f"backfill to {until}")
        return counts

    def build_history(self, note: str) -> None:
        """Store both facts and the product history as the daily runs of all loaded days leave them."""
        raw = self.raw_tables()
        first = first_day(raw)
        orders = stg_orders(raw["raw_orders"])
        items = stg_order_items(raw["raw_order_items"], keep_loaded_at=True)
        customers = stg_customers(raw["raw_customers"], keep_loaded_at=True)
        lines = lines_for_facts(replayed_lines(orders, items, customers, first))
        # By order, lines are shuffled once; to count distinct products Spark alone would do it twice.
        self.orders_fact.commit(fct_orders(lines.repartition("order_id")), note=note)
        self.lines_fact.commit(fct_order_items(lines), note=note)
        if PRODUCTS.name in raw:
            products = stg_products(raw[PRODUCTS.name], keep_loaded_at=True)
            self.product_history.commit(product_versions(products), note=note)


def first_day(raw: dict[str, DataFrame]) -> _dt.date | None:
    """Earliest load day over the orders, lines, customers and payments tables."""
    names = ("raw_orders", "raw_order_items", "raw_customers", "raw_payments")
    days = [raw[n].select(F.to_date(LOADED_AT).alias("d")) for n in names if n in raw]
    union = days[0]
    for d in days[1:]:
        union = union.unionByName(d)
    return union.agg(F.min("d").alias("d")).first()["d"]


def load_days(spark: SparkSession, landing: str, tables: Iterable[TableSpec] = ALL_TABLES) -> list[_dt.date]:
    """The distinct load days of the landed drops, read from the stamp folder names.

    Only file metadata is read (the binary-file source with its content
    column pruned), and the result has one row per load day.
    """
    days = None
    for spec in tables:
        files = if_found(lambda name=spec.name: spark.read.format("binaryFile").load(f"{landing.rstrip('/')}/{name}"))
        if files is None:
            continue
        d = files.select(F.to_date(F.col(LOADED_AT).cast("string")).alias("d"))
        days = d if days is None else days.unionByName(d)
    return [r["d"] for r in days.distinct().orderBy("d").collect()]
