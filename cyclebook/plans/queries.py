"""Named jobs over a landing folder: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the four statement feeds, the account master and the
control log as Parquet tables.  Jobs of one run (staging, routing, statements,
control totals and the reports over them) use the default run instant and the
mark of the control log, and perform the storage steps of the load into a
fresh store under the session's shared checkpoint folder: work tables are
replaced, reject and detail batches written, summary and control rows
upserted.  They return what they stored.  Feed reports read all rows and
store nothing (except the quarantine of unnamed rows).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.config import RunSettings, as_utc
from cyclebook.operators import (audits, cards, controls, documents, files, incremental, invariants, reports, routing,
                                 serials, sketches)
from cyclebook.operators.incremental import read_mark
from cyclebook.operators.keys import distinct_keys
from cyclebook.operators.staging import stage, stage_rows
from cyclebook.plans import backfill, corrections, daily_load, erasure
from cyclebook.plans.daily_load import LoadRun
from cyclebook.sinks.store import Store
from cyclebook.session import new_store_dir, prepare
from cyclebook.sources.contracts import SUMMARY_WITHOUT_LINEAGE
from cyclebook.sources.feeds import Inputs, load_inputs, read_table


def open_inputs(spark: SparkSession, base_dir: str, env: str = "prd") -> Inputs:
    prepare(spark)
    return load_inputs(spark, base_dir, env)


def open_run(spark: SparkSession, base_dir: str, settings: RunSettings | None = None,
             label: str = "run") -> LoadRun:
    """One run over ``base_dir`` whose steps store into a fresh store."""
    prepare(spark)
    settings = settings or RunSettings()
    return LoadRun(spark, load_inputs(spark, base_dir, settings.env), _store(spark, label),
                   settings)


def _store(spark, label: str) -> Store:
    return Store(spark, new_store_dir(spark, label))


# -- incremental loading ---------------------------------------------------------
def high_water_mark(spark, base_dir):
    return incremental.high_water_mark(open_inputs(spark, base_dir).control_log, spark)


def next_load_date(spark, base_dir):
    return incremental.next_load_date(open_inputs(spark, base_dir).control_log, spark)


def self_delta_filter(spark, base_dir):
    inputs = open_inputs(spark, base_dir)
    return incremental.self_delta_filter(inputs.accounts, inputs.control_log)


def audit_columns(spark, base_dir):
    run = open_run(spark, base_dir)
    return incremental.audit_columns(run.staged("accounts"), run.run_ts)


# -- staging ---------------------------------------------------------------------
def stage_accounts(spark, base_dir):
    return open_run(spark, base_dir).staged("accounts")


def stage_transactions(spark, base_dir):
    return open_run(spark, base_dir).staged("transactions")


def stage_customers(spark, base_dir):
    return open_run(spark, base_dir).staged("customers")


def stage_barcodes(spark, base_dir):
    return open_run(spark, base_dir).staged("barcodes")


# -- routing -----------------------------------------------------------------------
def route_invoices(spark, base_dir):
    return open_run(spark, base_dir).routed_invoices


def route_transactions(spark, base_dir):
    return open_run(spark, base_dir).routed_transactions


def valid_invoices(spark, base_dir):
    return open_run(spark, base_dir).valid


def printable_transactions(spark, base_dir):
    return open_run(spark, base_dir).printable


def unknown_accounts(spark, base_dir):
    """This batch of the unknown-account reject table, as stored."""
    return open_run(spark, base_dir).reject("unknown_accounts")


def small_balances(spark, base_dir):
    return open_run(spark, base_dir).reject("small_balances")


def rejected_transactions(spark, base_dir):
    return open_run(spark, base_dir).reject("rejected_transactions")


def route_statements(spark, base_dir):
    return open_run(spark, base_dir).routed_statements


def invoices_without_transactions(spark, base_dir):
    return open_run(spark, base_dir).reject("invoices_without_transactions")


def current_account_serials(spark, base_dir):
    return reports.current_account_serials(open_inputs(spark, base_dir).master)


# -- statements ----------------------------------------------------------------------
def statement_summary(spark, base_dir):
    """This run's summary rows, upserted into a fresh summary store."""
    return open_run(spark, base_dir).store_summary()


def statement_detail(spark, base_dir):
    """This run's detail rows, keyed above the base and stored as one batch."""
    return open_run(spark, base_dir).store_detail()


# -- control totals --------------------------------------------------------------------
def total_valid_vs_loaded(spark, base_dir):
    run = open_run(spark, base_dir)
    return controls.total_valid_vs_loaded(run.routed_invoices, run.summary, run.run_ts)


def total_unknown_accounts(spark, base_dir):
    run = open_run(spark, base_dir)
    return controls.total_unknown_accounts(run.routed_invoices, run.run_ts)


def total_small_balances(spark, base_dir):
    run = open_run(spark, base_dir)
    return controls.total_small_balances(run.routed_invoices, run.run_ts)


def total_rejected_transactions(spark, base_dir):
    run = open_run(spark, base_dir)
    return controls.total_rejected_transactions(run.routed_transactions, run.run_ts)


def total_without_transactions(spark, base_dir):
    run = open_run(spark, base_dir)
    return controls.total_without_transactions(run.routed_statements, run.run_ts)


def control_totals(spark, base_dir):
    """This run's control rows, upserted into a copy of the control log once every other output is stored."""
    run = open_run(spark, base_dir)
    run.store_outputs()
    return run.store_totals()


# -- stored loads ------------------------------------------------------------------------
def daily_statement_load(spark, base_dir, settings: RunSettings | None = None):
    """One full daily load into fresh stores; returns the control rows it wrote."""
    settings = settings or RunSettings()
    inputs = open_inputs(spark, base_dir, settings.env)
    result = daily_load.run_daily_load(spark, inputs, _store(spark, "daily"), settings)
    return result.control_rows


def statement_backfill(spark, base_dir, mark_date: str = C.DEFAULT_MARK_DATE,
                       mark_ts: dt.datetime = C.DEFAULT_MARK_TS,
                       run_ts: dt.datetime = C.DEFAULT_RUN_TS):
    """A load with an explicit mark, reading late files the logged mark would skip."""
    settings = RunSettings(run_ts=run_ts, mark_date=mark_date, mark_ts=mark_ts)
    return daily_statement_load(spark, base_dir, settings)


CATCHUP_RUNS = (dt.datetime(2025, 10, 1, tzinfo=C.UTC), dt.datetime(2025, 11, 1, tzinfo=C.UTC),
                dt.datetime(2026, 2, 1, tzinfo=C.UTC))


def incremental_catchup(spark, base_dir, run_instants=CATCHUP_RUNS):
    """Consecutive daily loads on shared stores, one row per load."""
    inputs = open_inputs(spark, base_dir)
    store = _store(spark, "catchup")
    rows = []
    for i, ts in enumerate(run_instants, start=1):
        res = daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=ts))
        rows.append((i, res.mark.date, res.mark.ts, res.staged_invoices, res.summary_rows,
                     res.detail_rows, res.min_key, res.max_key))
    return spark.createDataFrame(
        rows, "LOAD_NO int, MARK_DATE string, MARK_TS timestamp, STAGED_INVOICES bigint, "
              "SUMMARY_ROWS bigint, DETAIL_ROWS bigint, MIN_SERNO bigint, MAX_SERNO bigint")


def summary_as_of(spark, base_dir, run_instants=CATCHUP_RUNS, when: dt.datetime = CATCHUP_RUNS[1]):
    """The stored summary as it stood at ``when``, after later loads have replaced some of its rows."""
    inputs, store = open_inputs(spark, base_dir), _store(spark, "versions")
    for ts in run_instants:
        daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=ts))
    return audits.summary_as_of(daily_load.stored_output(store, daily_load.SUMMARY_LOG), when)


BACKFILL_RUN = dt.datetime(2026, 3, 1, tzinfo=C.UTC)


def late_file_backfill(spark, base_dir, run_instants=CATCHUP_RUNS, run_ts: dt.datetime = BACKFILL_RUN):
    """Three daily loads, then a backfill of what they skipped: rows of each stored table before and after."""
    inputs, store = open_inputs(spark, base_dir), _store(spark, "backfill")
    for ts in run_instants:
        daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=ts))
    return backfill.run_backfill(spark, inputs, store, RunSettings(run_ts=run_ts))


def _finished_run(spark, base_dir: str, label: str) -> LoadRun:
    run = open_run(spark, base_dir, label=label)
    run.store_outputs()
    run.store_totals()
    return run


def supplement_load(spark, base_dir):
    """A daily load, then the transactions sent after their statement files: what each statement gains."""
    run = _finished_run(spark, base_dir, "supplement")
    return corrections.load_supplements(spark, run.store, read_table(spark, base_dir, "supplement_transactions"))


def reject_recovery(spark, base_dir):
    """A daily load, then its unknown accounts again with a later copy of the master: what became of each reject."""
    run = _finished_run(spark, base_dir, "recovery")
    return corrections.recover_rejects(spark, run.store, read_table(spark, base_dir, "account_history"))


def personal_data_erasure(spark, base_dir):
    """A daily load, then the erasure of everyone who asked for it: rows kept and erased in each output."""
    run = _finished_run(spark, base_dir, "erasure")
    return erasure.erase_personal_data(spark, run.store, run.inputs.customers, read_table(spark, base_dir, "erasure_requests"))


def sink_add_columns(spark, base_dir, run_instants=CATCHUP_RUNS[:2]):
    """Summary stored under the contract without file lineage, then upserted with it."""
    inputs = open_inputs(spark, base_dir)
    store = _store(spark, "widen")
    daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=run_instants[0]),
                              summary_contract=SUMMARY_WITHOUT_LINEAGE)
    daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=run_instants[1]))
    return daily_load.stored_output(store, daily_load.SUMMARY)


STORED_TABLES = ("statement_summary", "statement_detail", "unknown_accounts", "small_balances",
                 "rejected_transactions", "invoices_without_transactions", "control_log")


def _keys_ok(store: Store) -> bool:
    if not store.exists(daily_load.DETAIL):
        return True
    detail = store.read(daily_load.DETAIL)
    s = detail.agg(F.count(F.lit(1)).alias("n"), F.min("SERNO").alias("lo"), F.max("SERNO").alias("hi")).first()
    if s["n"] == 0:
        return True
    return (s["n"] == distinct_keys(detail, "SERNO") and s["lo"] == C.DETAIL_KEY_BASE + 1
            and s["hi"] == C.DETAIL_KEY_BASE + s["n"])


def statement_load_replay(spark, base_dir, run_ts: dt.datetime = C.DEFAULT_RUN_TS):
    """A load stopped before its control write, run again, then replayed."""
    inputs = open_inputs(spark, base_dir)
    store = _store(spark, "replay")
    settings = RunSettings(run_ts=run_ts)
    try:
        daily_load.run_daily_load(spark, inputs, store, settings, stop_before_control=True)
    except daily_load.StoppedBeforeControl:
        pass
    daily_load.run_daily_load(spark, inputs, store, settings)
    daily_load.run_daily_load(spark, inputs, store, settings)
    ok = _keys_ok(store)
    counts = [(t, store.read(t).count() if store.exists(t) else 0, ok) for t in STORED_TABLES]
    return spark.createDataFrame(counts, "TABLE_NAME string, ROW_COUNT bigint, DETAIL_KEYS_OK boolean")


def load_invariants(spark, base_dir):
    """Checks one finished daily load must pass."""
    store = _store(spark, "invariants")
    daily_load.run_daily_load(spark, open_inputs(spark, base_dir), store, RunSettings())
    return invariants.load_checks(spark, store, open_inputs(spark, base_dir).master)


# -- reports over one run ------------------------------------------------------------------
def route_counts(spark, base_dir):
    run = open_run(spark, base_dir)
    return reports.route_counts(run.routed_invoices, run.routed_transactions, run.routed_statements)


def dropped_valid_invoices(spark, base_dir):
    run = open_run(spark, base_dir)
    return reports.dropped_valid_invoices(run.valid, run.staged("customers"), run.staged("barcodes"))


def orphan_transactions(spark, base_dir):
    run = open_run(spark, base_dir)
    return reports.orphan_transactions(run.staged("transactions"), run.staged("accounts"))


def orphan_cycle_drift(spark, base_dir):
    """Orphans of this run and of the supplement files, with the cut-off they may belong to."""
    run = open_run(spark, base_dir)
    late = stage(read_table(spark, base_dir, "supplement_transactions"), "transactions", run.mark, run.run_ts)
    return audits.orphan_cycle_drift(run.staged("transactions").unionByName(late), run.staged("accounts"))


def detail_reconciliation(spark, base_dir):
    return audits.detail_reconciliation(open_run(spark, base_dir).routed_statements)


def invoice_outcomes(spark, base_dir):
    run = open_run(spark, base_dir)
    return audits.invoice_outcomes(run.routed_invoices, run.routed_statements)


def summary_history(spark, base_dir):
    """Rows that earlier loads stored and this run's, each with the time it was replaced."""
    return audits.summary_history(read_table(spark, base_dir, "summary_log"), open_run(spark, base_dir).summary)


def statement_change_feed(spark, base_dir):
    """Rows that each load deleted from and inserted into the stored summary."""
    return audits.summary_changes(summary_history(spark, base_dir))


def summary_key_collisions(spark, base_dir):
    return reports.summary_key_collisions(open_run(spark, base_dir).summary)


def billing_window_violations(spark, base_dir):
    return reports.billing_window_violations(open_run(spark, base_dir).routed_statements)


def statement_documents(spark, base_dir):
    """Current statement of every account and cycle with its printed transactions, free of copies from resent files."""
    run = open_run(spark, base_dir)
    landed = {kind: run.new_rows(run.inputs.feed(kind)) for kind in daily_load.FEEDS}
    newest = run.store.replace(documents.newest_files(landed["accounts"]), "newest_files")
    staged = {kind: stage_rows(documents.rows_of_newest_file(feed, newest), kind) for kind, feed in landed.items()}
    valid = routing.valid_invoices(routing.route_invoices(staged["accounts"], run.inputs.master, run.run_ts))
    printable = routing.printable_transactions(routing.route_transactions(staged["transactions"]))
    pairs = routing.statement_pairs(valid, staged["customers"], staged["barcodes"])
    return documents.statement_documents(pairs, printable)


# -- card postings and account history --------------------------------------------------------
def reversal_matches(spark, base_dir):
    prepare(spark)
    return cards.reversal_matches(read_table(spark, base_dir, "card_postings"))


def instalment_chains(spark, base_dir):
    prepare(spark)
    return cards.instalment_chains(read_table(spark, base_dir, "card_postings"))


def card_lineage(spark, base_dir):
    prepare(spark)
    return cards.card_lineage(read_table(spark, base_dir, "card_postings"), _store(spark, "cards").replace)


def difference_explained(spark, base_dir):
    prepare(spark)
    return cards.difference_explained(read_table(spark, base_dir, "card_postings"), read_table(spark, base_dir, "card_totals"))


def serial_at_cutoff(spark, base_dir):
    return serials.serial_at_cutoff(open_inputs(spark, base_dir).accounts, read_table(spark, base_dir, "account_history"))


# -- feed reports ----------------------------------------------------------------------------
def late_files(spark, base_dir):
    inputs = open_inputs(spark, base_dir)
    return reports.late_files(inputs, read_mark(inputs.control_log))


def feed_freshness(spark, base_dir, run_ts: dt.datetime = C.DEFAULT_RUN_TS):
    inputs = open_inputs(spark, base_dir)
    return reports.feed_freshness(inputs, read_mark(inputs.control_log), as_utc(run_ts))


def unnamed_source_rows(spark, base_dir):
    """Report of rows without a statement file name; the rows are stored apart for review."""
    inputs = open_inputs(spark, base_dir)
    store = _store(spark, "quarantine")
    for feed in reports.FEEDS:
        store.replace(reports.unnamed_rows_of(inputs.feed(feed)), f"quarantine_{feed}")
    return reports.unnamed_source_rows(inputs)[1]


def file_inventory(spark, base_dir):
    return reports.file_inventory(open_inputs(spark, base_dir))


def file_identity(spark, base_dir):
    return reports.file_identity(open_inputs(spark, base_dir))


def file_overlap(spark, base_dir):
    inputs = open_inputs(spark, base_dir)
    return files.file_overlap({kind: inputs.feed(kind) for kind in daily_load.FEEDS})


def unlogged_cutoffs(spark, base_dir):
    inputs = open_inputs(spark, base_dir)
    return reports.unlogged_cutoffs(inputs.accounts, inputs.control_log)


RAW_TABLES = ("statement_accounts", "statement_transactions", "statement_customers",
              "statement_barcodes", "account_master", "control_log")


def _raw(i: Inputs) -> dict[str, DataFrame]:
    return dict(zip(RAW_TABLES, (i.accounts, i.transactions, i.customers, i.barcodes,
                                 i.master, i.control_log)))


def feed_quality_profile(spark, base_dir):
    raw = _raw(open_inputs(spark, base_dir))
    return reduce(DataFrame.unionByName, [reports.column_profile(df, t) for t, df in raw.items()
                                          if df is not None])


def feed_duplicates(spark, base_dir):
    raw = _raw(open_inputs(spark, base_dir))
    return reduce(DataFrame.unionByName, [reports.duplicate_summary(raw[t], t)
                                          for t in RAW_TABLES[:5]])


def resent_invoices(spark, base_dir):
    return reports.resent_invoices(open_inputs(spark, base_dir).accounts)


def latest_invoices(spark, base_dir):
    return reports.latest_invoices(open_inputs(spark, base_dir).accounts)


def balance_continuity(spark, base_dir):
    return audits.balance_continuity(latest_invoices(spark, base_dir))


def conflicting_customers(spark, base_dir):
    return reports.conflicting_customers(open_inputs(spark, base_dir).customers)


def conflicting_barcodes(spark, base_dir):
    return reports.conflicting_barcodes(open_inputs(spark, base_dir).barcodes)


def master_conflicts(spark, base_dir):
    return reports.master_conflicts(open_inputs(spark, base_dir).master)


def hot_accounts(spark, base_dir):
    return reports.hot_accounts(open_inputs(spark, base_dir).transactions)


def near_miss_descriptions(spark, base_dir):
    return reports.near_miss_descriptions(open_inputs(spark, base_dir).transactions)


def legacy_date_text(spark, base_dir):
    return reports.legacy_date_text(open_inputs(spark, base_dir).accounts)


def safe_cast_accounts(spark, base_dir):
    return reports.safe_cast_accounts(open_inputs(spark, base_dir).accounts)


def pii_mask(spark, base_dir):
    return reports.pii_mask(open_inputs(spark, base_dir).customers)


def source_scan(spark, base_dir, env: str = "prd"):
    """Feeds of the chosen environment with their row counts and schema check.

    The report opens feeds unchecked so a mismatch shows as SCHEMA_OK false;
    a load opening the same feeds fails instead.
    """
    prepare(spark)
    return reports.source_scan(load_inputs(spark, base_dir, env, check=False))


# -- approximations --------------------------------------------------------------------------
def approx_distinct_accounts(spark, base_dir):
    return sketches.approx_distinct_accounts(open_inputs(spark, base_dir).transactions)


def approx_balance_quantiles(spark, base_dir):
    return sketches.approx_balance_quantiles(open_inputs(spark, base_dir).accounts)


def approx_heavy_accounts(spark, base_dir):
    return sketches.approx_heavy_accounts(open_inputs(spark, base_dir).transactions)
