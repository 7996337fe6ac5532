"""Corrections to a finished load: late transactions, and invoices rejected for an unknown account.

Both start from the work tables of the store's newest load.  What they produce
is stored as a batch of its own, beside the load's rows, which stay as they
are.  A record closes each correction: until it is written, the same call
starts again and replaces what the failed attempt stored; after it, the rows
that were taken are not taken again.  Later corrections build on earlier ones,
so a recovered invoice also gets its late transactions, whichever came first.
An unfinished correction must be run again before the next load replaces the
work tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.config import as_utc
from cyclebook.operators import audits, routing, statements
from cyclebook.operators.incremental import Mark, from_micros
from cyclebook.operators.staging import stage
from cyclebook.plans.daily_load import LOADS, SUMMARY, SUMMARY_KEY, SUMMARY_LOG, finished_loads, store_keyed_detail
from cyclebook.sinks.store import BATCH, Store

#: One row per finished correction, with the landing time up to which it took rows.
CORRECTIONS = "corrections"
CORRECTIONS_SCHEMA = "TAKEN_UNTIL bigint"

# What corrections of one load add to its work tables, by batch.
PAIRS, TRANSACTIONS, STATEMENTS, OUTCOMES = ("corrected_pairs", "corrected_transactions", "corrected_statements",
                                             "corrected_outcomes")


class Correction:
    """One batch of statements added to the store's newest load."""

    def __init__(self, spark: SparkSession, store: Store, kind: str):
        self.spark, self.store = spark, store
        loads = finished_loads(store)
        self.load, self.mark, self.run_ts = max(loads, key=lambda load: load[2])
        rows = store.read(CORRECTIONS).collect() if store.exists(CORRECTIONS) else []
        finished = {r[BATCH]: r["TAKEN_UNTIL"] for r in rows}
        own = f"{kind}_{self.load}_"
        self.taken_until = max([from_micros(end) for batch, end in finished.items() if batch.startswith(own)],
                               default=self.mark.ts)
        self.batch = f"{own}{sum(batch.startswith(own) for batch in finished):06d}"
        unfinished = (store.batches(CORRECTIONS) - set(finished) - {self.batch}) | \
            (store.batches(LOADS) - {batch for batch, _, _ in loads})
        if unfinished:
            raise RuntimeError(f"unfinished batches {sorted(unfinished)}: run them again first")
        self.earlier = {batch for batch in finished if f"_{self.load}_" in batch}
        store.write_batch(spark.createDataFrame([], CORRECTIONS_SCHEMA), CORRECTIONS, self.batch)

    def finish(self, taken_until: dt.datetime) -> None:
        micros = (taken_until - from_micros(0)) // dt.timedelta(microseconds=1)
        self.store.write_batch(self.spark.createDataFrame([(micros,)], CORRECTIONS_SCHEMA), CORRECTIONS, self.batch)

    def keep(self, rows: DataFrame, table: str) -> DataFrame:
        """Store this correction's rows of a table and return them read back."""
        self.store.write_batch(rows, table, self.batch)
        return self.store.read_batches(table, {self.batch}).drop(BATCH)

    def with_earlier(self, work: DataFrame, table: str) -> DataFrame:
        """A work table of the load together with what earlier corrections added to it."""
        added = self.store.batches(table) & self.earlier
        return work.unionByName(self.store.read_batches(table, added).drop(BATCH)) if added else work

    def add_detail(self, routed: DataFrame) -> None:
        """Detail rows with keys above all stored ones."""
        store_keyed_detail(self.store, routed, self.batch)

    def upsert_summary(self, summary: DataFrame) -> DataFrame:
        """Summary rows added to the load's own.

        An upsert replaces all rows of a key, but rows of one load that share a key
        all stay, so the load's rows with these keys are stored again beside the new ones.
        """
        new = self.keep(summary, SUMMARY_LOG)
        stored = self.store.read_batches(SUMMARY_LOG, {self.load} | self.earlier).drop(BATCH)
        keys = new.select(*[F.col(c).alias(f"_{c}") for c in SUMMARY_KEY]).distinct()
        beside = stored.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SUMMARY_KEY], "left_semi")
        self.store.upsert(self.store.replace(new.unionByName(beside), "work_corrected_summary"), SUMMARY, SUMMARY_KEY, "CYCLE_DATE")
        return new


def load_supplements(spark: SparkSession, store: Store, supplements: DataFrame,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Add transactions that landed in files of their own to the statements of the newest load.

    Takes the rows landed up to ``run_ts`` (default: the load's run instant) that
    no earlier call took.  Printable ones join the load's statement pairs; those
    without a match are dropped.  An invoice without any transaction before gets
    its summary row too.  Returns one row per account and cut-off that gained
    detail rows; none if there is nothing new.
    """
    fix = Correction(spark, store, "supplement")
    until = max(as_utc(run_ts or fix.run_ts), fix.taken_until)
    staged = stage(supplements, "transactions", Mark(fix.mark.date, fix.taken_until), until)
    printable = fix.keep(routing.printable_transactions(routing.route_transactions(staged)), TRANSACTIONS)
    pairs = fix.with_earlier(store.read("work_statement_pairs").drop(statements.IN_SUMMARY), PAIRS)
    before = fix.with_earlier(store.read("router_statements"), STATEMENTS).filter(F.col("ROUTE_GROUP") == C.ROUTE_STATEMENT)
    matched = routing.route_statements_from_pairs(pairs, printable).filter(F.col("ROUTE_GROUP") == C.ROUTE_STATEMENT)
    added = fix.keep(matched, STATEMENTS)

    key = [F.col("CONTA_CONTA").alias("CONTA"), F.col("DATA_CORTE")]
    gained = added.groupBy(*key).agg(F.count(F.lit(1)).alias("ROWS_ADDED"), F.sum("TRANSACAO_AMT_TRXN").alias("_amount"))
    counted = before.groupBy(*key).agg(F.count(F.lit(1)).alias("_before"))
    report = store.replace(gained.join(counted, ["CONTA", "DATA_CORTE"], "left").select(
        "CONTA", "DATA_CORTE", F.coalesce("_before", F.lit(0)).alias("ROWS_BEFORE"), "ROWS_ADDED",
        F.coalesce("_amount", F.lit(0)).cast("decimal(38,9)").alias("AMOUNT_ADDED"),
        F.col("_before").isNull().alias("RECOVERED")), "work_supplement_report")

    fix.add_detail(added)
    # Every statement pair of a recovered invoice met a transaction, so it is among the added rows.
    recovered = report.filter("RECOVERED").select(F.col("CONTA").alias("CONTA_CONTA"), "DATA_CORTE")
    fix.upsert_summary(statements.statement_summary(added.join(recovered, ["CONTA_CONTA", "DATA_CORTE"], "left_semi")))
    fix.finish(until)
    return report


def recover_rejects(spark: SparkSession, store: Store, master: DataFrame) -> DataFrame:
    """Route the newest load's invoices of unknown accounts again, with a corrected account master.

    Invoices that are now valid go through the rest of the load: they become
    statements, or rejects for want of transactions.  Those still unknown wait for
    the next call; all others are settled.  Returns one row per account and cut-off
    among the rejects taken, with the furthest that any of its invoices got.
    """
    fix = Correction(spark, store, "recovery")
    rejected = store.read("router_invoices").filter(F.col("ROUTE_GROUP") == C.ROUTE_UNKNOWN_ACCOUNT)
    outcomes = store.batches(OUTCOMES) & fix.earlier
    if outcomes:
        settled = store.read_batches(OUTCOMES, outcomes).filter(F.col("OUTCOME") != C.ROUTE_UNKNOWN_ACCOUNT)
        rejected = rejected.join(settled, rejected["CONTA_CONTA"].eqNullSafe(settled["CONTA"])
                                 & (rejected["DATA_CORTE"] == settled["DATA_CORTE"]), "left_anti")
    routed = store.replace(routing.route_with_master(rejected.drop("SERNO_ODS", "ROUTE_GROUP"), master), "router_recovered_invoices")
    pairs = fix.keep(routing.statement_pairs(routing.valid_invoices(routed), store.read("work_customers"),
                                             store.read("work_barcodes")), PAIRS)
    printable = fix.with_earlier(routing.printable_transactions(store.read("router_transactions")), TRANSACTIONS)
    recovered = fix.keep(routing.route_statements_from_pairs(pairs, printable), STATEMENTS)

    fix.add_detail(recovered)
    summary = fix.upsert_summary(statements.statement_summary_from_pairs(pairs, routing.transaction_keys(printable)))
    store.write_batch(routing.invoices_without_transactions(recovered), "invoices_without_transactions", fix.batch)

    # Stacked and grouped instead of joined: a missing account is one value like any other.
    account = F.col("CONTA_CONTA").alias("CONTA")
    count = F.count(F.lit(1))
    parts = [rejected.groupBy(account, "DATA_CORTE").agg(count.alias("REJECT_ROWS")),
             audits.invoice_outcomes(routed, recovered).select(F.col("ACCOUNT").alias("CONTA"), "DATA_CORTE", "OUTCOME"),
             summary.groupBy("CONTA", F.col("BILLING_DATE_FIM").alias("DATA_CORTE")).agg(count.alias("SUMMARY_ROWS")),
             recovered.filter(F.col("ROUTE_GROUP") == C.ROUTE_STATEMENT).groupBy(account, "DATA_CORTE").agg(count.alias("DETAIL_ROWS"))]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = stacked.groupBy("CONTA", "DATA_CORTE").agg(
        F.max("REJECT_ROWS").alias("REJECT_ROWS"), F.max("OUTCOME").alias("OUTCOME"),
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("SUMMARY_ROWS", "DETAIL_ROWS")])
    report = fix.keep(report, OUTCOMES)
    fix.finish(fix.run_ts)
    return report
