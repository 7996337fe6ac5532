"""The daily statement load, end to end.

One run fixes its run instant at the start, reads the mark from the control
log, stages the four feeds (one consistent read: rows landed up to the run
instant), validates and routes, builds statements, stores every output and
writes its control totals last.  Because the control log moves the mark, a
run that stops before that write is simply run again: every other output is
keyed by the batch of its incoming mark (or upserted by its business key), so
the retry replaces what the failed attempt stored.

``LoadRun`` holds the steps of one run.  Each step stores its result on first
use (work tables are replaced and read back, reject and detail tables are
written per batch, the summary is upserted) and later steps read the stored
result, which cuts lineage and lets the reject tables, the statement tables
and the control totals share one computation of each router.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclebook.config import RunSettings, as_utc
from cyclebook.operators import controls, routing, staging, statements
from cyclebook.operators.incremental import DEFAULT_MARK, Mark, delta_filter, from_micros, read_mark
from cyclebook.sinks.store import BATCH, Store
from cyclebook.sources.contracts import enforce
from cyclebook.sources.feeds import Inputs

LOG = logging.getLogger(__name__)

CONTROL_LOG = "control_log"
SUMMARY = "statement_summary"
SUMMARY_LOG = "statement_summary_log"
DETAIL = "statement_detail"
REJECT_TABLES = ("unknown_accounts", "small_balances", "rejected_transactions",
                 "invoices_without_transactions")
SUMMARY_KEY = ["CYCLE_DATE", "ACC_SERNO"]
FEEDS = ("accounts", "transactions", "customers", "barcodes")

#: One row per finished load: it took the rows landed in (MARK_TS, RUN_TS] with a cut-off from MARK_DATE on.
LOADS = "loads"
LOADS_SCHEMA = "MARK_DATE string, MARK_TS timestamp, RUN_TS timestamp"


def finished_loads(store: Store) -> list[tuple[str, Mark, dt.datetime]]:
    """Batch, mark and run instant of every finished load of a store; at least one."""
    # As numbers: timestamps would reach Python in the driver's own time zone.
    rows = store.read(LOADS).select(BATCH, "MARK_DATE", F.unix_micros("MARK_TS"), F.unix_micros("RUN_TS")).collect() \
        if store.exists(LOADS) else []
    if not rows:
        raise RuntimeError("the store has no recorded load: run a daily load first")
    return [(batch, Mark(date, from_micros(start)), from_micros(end)) for batch, date, start, end in rows]


class StoppedBeforeControl(RuntimeError):
    """Raised when a run is told to stop before writing its control totals."""


def concurrently(*steps):
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Spark schedules jobs submitted from several driver threads side by side,
    so small independent writes share the cluster instead of queueing.
    """
    started = time.perf_counter()
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        out = [f.result() for f in futures]
    LOG.info("%d concurrent steps took %.2fs", len(steps), time.perf_counter() - started)
    return out


def seed_control_log(store: Store, log: DataFrame | None) -> None:
    """Start the store's control log from an existing log, once."""
    if store.exists(CONTROL_LOG) or log is None:
        return
    store.init_from(controls.control_log_rows(log), CONTROL_LOG, "DT_TOTALASSUNETL")


def stored_control_log(store: Store) -> DataFrame | None:
    if not store.exists(CONTROL_LOG):
        return None
    return store.read(CONTROL_LOG).select(
        *[F.col(c).alias(c.lower()) for c in ("DT_TOTALASSUNETL", "DT_INICARGA")])


def store_keyed_detail(store: Store, routed: DataFrame, batch: str, partitions: int | None = None) -> None:
    """Store a batch's detail rows, keyed above every key stored by other batches."""
    stored_max = store.largest(DETAIL, "SERNO", exclude_batch=batch)
    with ExitStack() as kept:
        detail = statements.statement_detail(
            routed, statements.key_base(stored_max), partitions,
            lambda rows: kept.enter_context(store.scratch(rows, "sorted_detail")))
        store.write_batch(detail, DETAIL, batch)
    store.note_largest(DETAIL, "SERNO", batch)


class LoadRun:
    """The steps of one load into ``store``; each stores its result on first use.

    Steps are memoised under a per-step lock, so concurrent callers share one
    computation, and a step starts its independent prerequisites side by side.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs, store: Store,
                 settings: RunSettings | None = None,
                 summary_contract: T.StructType | None = None):
        self.spark, self.inputs, self.store = spark, inputs, store
        self.settings = settings or RunSettings()
        self.summary_contract = summary_contract
        self.run_ts = as_utc(self.settings.run_ts)
        self._done: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _step(self, name: str, compute):
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._done:
                self._done[name] = compute()
            return self._done[name]

    @property
    def mark(self) -> Mark:
        def compute():
            s = self.settings
            if s.mark_date is not None or s.mark_ts is not None:
                return Mark(s.mark_date or DEFAULT_MARK.date,
                            as_utc(s.mark_ts or DEFAULT_MARK.ts))
            # The store's log once it has one; until then the log the run starts from.
            if self.store.exists(CONTROL_LOG):
                return read_mark(stored_control_log(self.store))
            return read_mark(self.inputs.control_log)
        return self._step("mark", compute)

    @property
    def batch(self) -> str:
        """A load with an explicit mark never shares its batch with one that starts from the log."""
        explicit = self.settings.mark_date is not None or self.settings.mark_ts is not None
        return f"reload_{self.mark.batch_id}" if explicit else self.mark.batch_id

    def new_rows(self, feed: DataFrame) -> DataFrame:
        """The landed rows that this load takes."""
        return delta_filter(feed, self.mark, self.run_ts)

    # -- work tables ------------------------------------------------------------
    def staged(self, kind: str) -> DataFrame:
        """This run's rows of one feed, stored as the feed's work table."""
        return self._step(f"work_{kind}", lambda: self.store.replace(
            staging.stage_rows(self.new_rows(self.inputs.feed(kind)), kind), f"work_{kind}"))

    @property
    def routed_invoices(self) -> DataFrame:
        return self._step("router_invoices", lambda: self.store.replace(
            routing.route_invoices(self.staged("accounts"), self.inputs.master, self.run_ts),
            "router_invoices"))

    @property
    def routed_transactions(self) -> DataFrame:
        return self._step("router_transactions", lambda: self.store.replace(
            routing.route_transactions(self.staged("transactions")), "router_transactions"))

    @property
    def valid(self) -> DataFrame:
        return routing.valid_invoices(self.routed_invoices)

    @property
    def printable(self) -> DataFrame:
        return routing.printable_transactions(self.routed_transactions)

    @property
    def pairs(self) -> DataFrame:
        def compute():
            _, cus, bar, _ = concurrently(lambda: self.routed_invoices,
                                          lambda: self.staged("customers"),
                                          lambda: self.staged("barcodes"),
                                          lambda: self.routed_transactions)
            pairs = routing.statement_pairs(self.valid, cus, bar)
            return self.store.replace(
                statements.mark_summary_rows(pairs, routing.transaction_keys(self.printable)),
                "work_statement_pairs")
        return self._step("work_statement_pairs", compute)

    @property
    def routed_statements(self) -> DataFrame:
        def compute():
            return self.store.replace(
                routing.route_statements_from_pairs(self.pairs, self.printable,
                                                    self.settings.rows_per_salt),
                "router_statements")
        return self._step("router_statements", compute)

    @property
    def summary(self) -> DataFrame:
        """This run's summary rows, stored as its batch of the summary's log.

        The log holds rows as the summary table does, so under another contract the
        full rows go to a work table.
        """
        def compute():
            rows = statements.marked_summary(self.pairs)
            if self.summary_contract is not None:
                return self.store.replace(rows, "work_summary")
            self.store.write_batch(rows, SUMMARY_LOG, self.batch)
            return self.batch_rows(SUMMARY_LOG)
        return self._step("work_summary", compute)

    # -- outputs ----------------------------------------------------------------
    def reject(self, name: str) -> DataFrame:
        """Store this batch of one reject table and return the stored batch."""
        source = {"unknown_accounts": lambda: routing.unknown_accounts(self.routed_invoices),
                  "small_balances": lambda: routing.small_balances(self.routed_invoices),
                  "rejected_transactions":
                      lambda: routing.rejected_transactions(self.routed_transactions),
                  "invoices_without_transactions":
                      lambda: routing.invoices_without_transactions(self.routed_statements)}[name]
        self.store.write_batch(source(), name, self.batch)
        return self.batch_rows(name)

    def batch_rows(self, name: str) -> DataFrame:
        return self.store.read(name).filter(F.col(BATCH) == self.batch).drop(BATCH)

    def store_summary(self) -> DataFrame:
        """Upsert this run's summary rows by (CYCLE_DATE, ACC_SERNO); returns them.

        The rows of every load also stay in a log of batches, so that the rows that
        an upsert replaces can still be read (``audits.summary_as_of``).
        """
        rows = self.summary
        if self.summary_contract is not None:
            rows = enforce(rows.select(*self.summary_contract.fieldNames()), SUMMARY,
                           self.summary_contract)
            self.store.write_batch(rows, SUMMARY_LOG, self.batch)
        self.store.upsert(rows, SUMMARY, SUMMARY_KEY, "CYCLE_DATE")
        return self.summary

    def store_detail(self) -> DataFrame:
        """Key this batch's detail above every key stored by other batches; returns it."""
        store_keyed_detail(self.store, self.routed_statements, self.batch, self.settings.range_partitions)
        return self.batch_rows(DETAIL)

    @property
    def totals(self) -> DataFrame:
        def compute():
            # The statement router starts the routers and staging side by side.
            statements_routed = self.routed_statements
            return self.store.replace(
                controls.control_totals(self.routed_invoices, self.routed_transactions,
                                        statements_routed, self.summary, self.run_ts),
                "work_control_totals")
        return self._step("work_control_totals", compute)

    def store_outputs(self) -> None:
        """Store every output but the control rows.

        The batch has no record from here on until it is finished.
        """
        self.store.write_batch(self.spark.createDataFrame([], LOADS_SCHEMA), LOADS, self.batch)
        concurrently(*[(lambda kind=kind: self.staged(kind)) for kind in FEEDS])
        _ = self.routed_statements
        concurrently(lambda: self.summary, *[(lambda n=n: self.reject(n)) for n in REJECT_TABLES])
        concurrently(self.store_summary, self.store_detail, lambda: self.totals)

    def record(self) -> None:
        """Record which landed rows this load took, for backfills to leave out."""
        took = self.spark.createDataFrame([(self.mark.date, self.mark.ts, self.run_ts)], LOADS_SCHEMA)
        self.store.write_batch(took, LOADS, self.batch)

    def store_totals(self) -> DataFrame:
        """Upsert this run's control rows into the control log; this moves the mark.

        Call it when every other output is stored: the record of the load and then
        the control log are the last to be written.
        """
        self.record()
        return self.log_totals()

    def log_totals(self) -> DataFrame:
        seed_control_log(self.store, self.inputs.control_log)
        self.store.upsert(self.totals, CONTROL_LOG, controls.CONTROL_KEY, "DT_TOTALASSUNETL")
        return self.totals


@dataclass
class LoadResult:
    """What one load wrote.  ``control_rows`` reads the run's control work table,
    which the next run into the same store replaces: collect it before then."""

    mark: Mark
    run_ts: dt.datetime
    batch_id: str
    control_rows: DataFrame
    staged_invoices: int
    summary_rows: int
    detail_rows: int
    min_key: int | None
    max_key: int | None


def run_daily_load(spark: SparkSession, inputs: Inputs, store: Store,
                   settings: RunSettings = RunSettings(),
                   stop_before_control: bool = False,
                   summary_contract: T.StructType | None = None) -> LoadResult:
    """Run one load into ``store`` and return what it wrote.

    ``settings.mark_date``/``mark_ts`` replace the logged mark (a backfill).
    ``summary_contract`` stores the summary under another contract, such as
    the one in force before file lineage was added.
    """
    run = LoadRun(spark, inputs, store, settings, summary_contract)
    run.store_outputs()

    # The control log moves the mark, so it is written only after every other output.
    if stop_before_control:
        raise StoppedBeforeControl(f"stopped before the control write of batch {run.batch}")
    run.store_totals()
    kstats = run.batch_rows(DETAIL).agg(F.count(F.lit(1)), F.min("SERNO"), F.max("SERNO")).first()

    return LoadResult(mark=run.mark, run_ts=run.run_ts, batch_id=run.batch, control_rows=run.totals,
                      staged_invoices=run.staged("accounts").count(),
                      summary_rows=run.summary.count(),
                      detail_rows=kstats[0], min_key=kstats[1], max_key=kstats[2])


def stored_output(store: Store, name: str) -> DataFrame:
    """A stored output in its contract layout, without storage columns."""
    df = store.read(name)
    return df.drop(BATCH) if BATCH in df.columns else df

