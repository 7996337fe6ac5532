"""Backfill on a live store: load the landed rows that no load took, and only those.

Daily loads skip files that land late with an older cut-off.  Each finished load
leaves a record of the landing times and cut-offs that it covered, so the rows
still missing are a filter over the feeds: no stored row is compared, and rows
that repeat in a feed stay repeated.  A backfill takes them whatever their
cut-off, stores them as a batch of its own and leaves a record that covers all
cut-offs, after which a second backfill finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.config import RunSettings
from cyclebook.functions.dates import instant
from cyclebook.operators.incremental import Mark, delta_filter
from cyclebook.plans.daily_load import (CONTROL_LOG, DETAIL, LOADS, REJECT_TABLES, SUMMARY, LoadRun, StoppedBeforeControl,
                                        finished_loads)
from cyclebook.sinks.store import BATCH, Store
from cyclebook.sources.feeds import Inputs

STORED_TABLES = (SUMMARY, DETAIL, *REJECT_TABLES, CONTROL_LOG)
#: Before any cut-off date, so that a backfill's record covers them all.
ANY_CUTOFF = ""


class BackfillRun(LoadRun):
    """One load of the rows that the store's recorded loads left out."""

    def __init__(self, spark: SparkSession, inputs: Inputs, store: Store, settings: RunSettings):
        super().__init__(spark, inputs, store, settings)
        finished = finished_loads(store)
        recorded = {batch for batch, _, _ in finished}
        # A retry finds the same finished backfills, so it gets the same id and replaces the failed attempt.
        self._batch = f"backfill_{sum(b.startswith('backfill_') for b in recorded):06d}"
        unfinished = store.batches(LOADS) - recorded - {self._batch}
        if unfinished:
            raise RuntimeError(f"unfinished loads {sorted(unfinished)}: run them again before a backfill")
        loads = sorted(((mark, end) for _, mark, end in finished), key=lambda x: x[1])
        # An earlier backfill covered everything up to its end.
        whole = [end for mark, end in loads if mark.date == ANY_CUTOFF]
        self._since = max(whole, default=min(mark.ts for mark, _ in loads))
        self._taken = [(mark, end) for mark, end in loads if end > self._since]

    @property
    def mark(self) -> Mark:
        return Mark(ANY_CUTOFF, self._since)

    @property
    def batch(self) -> str:
        return self._batch

    def store_totals(self) -> DataFrame:
        """The record comes after the control rows: until both are there, a retry takes the same rows again."""
        totals = self.log_totals()
        self.record()
        return totals

    def new_rows(self, feed: DataFrame) -> DataFrame:
        rows = delta_filter(feed, self.mark, self.run_ts)
        for mark, end in self._taken:
            rows = rows.filter((F.col("ingestion_ref_date") < F.lit(mark.date))
                               | (F.col("ingestion_timestamp") <= instant(mark.ts))
                               | (F.col("ingestion_timestamp") > instant(end)))
        return rows


def _count(store: Store, table: str) -> int:
    return store.read(table).count() if store.exists(table) else 0


def run_backfill(spark: SparkSession, inputs: Inputs, store: Store, settings: RunSettings,
                 stop_before_control: bool = False) -> DataFrame:
    """Run one backfill; TABLE_NAME, ROWS_BEFORE, BATCH_ROWS and ROWS_AFTER of every stored table.

    A retry after a stop counts what the failed attempt stored as rows before.
    """
    run = BackfillRun(spark, inputs, store, settings)
    before = {table: _count(store, table) for table in STORED_TABLES}
    run.store_outputs()
    if stop_before_control:
        raise StoppedBeforeControl(f"stopped before the control write of batch {run.batch}")
    run.store_totals()
    batch = {SUMMARY: run.summary.count(), CONTROL_LOG: run.totals.count()}
    batch |= {t: store.read(t).filter(F.col(BATCH) == run.batch).count() for t in (DETAIL, *REJECT_TABLES)}
    rows = [(t, before[t], batch[t], _count(store, t)) for t in STORED_TABLES]
    return spark.createDataFrame(rows, "TABLE_NAME string, ROWS_BEFORE bigint, BATCH_ROWS bigint, ROWS_AFTER bigint")
