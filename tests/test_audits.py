"""Audits of a load on small hand-made rows, and checks that notice a broken load."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.config import RunSettings
from cyclebook.operators import audits, invariants, reports
from cyclebook.operators.incremental import DEFAULT_MARK
from cyclebook.plans import daily_load
from cyclebook.plans import queries as q
from cyclebook.sinks.store import Store
from cyclebook.sources.feeds import Inputs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_detail_reconciliation(spark):
    columns = ("CONTA_CONTA string, CYCLE_DATE string, DATA_CORTE string, NOME_ARQUIVO string, "
               "CONTA_TOTAL_DEBITS decimal(38,9), CONTA_TOTAL_CREDITS decimal(38,9), CONTA_TOTAL_PAYMETNS decimal(38,9), "
               "ROUTE_GROUP string, TRANSACAO_CARTAO string, TRANSACAO_TRXN_DATE string, TRANSACAO_DESCR_2 string, "
               "TRANSACAO_AMT_TRXN decimal(38,9)")
    one = ("1", None, "20250803", "f", Decimal(30), Decimal(5), Decimal(1), C.ROUTE_STATEMENT, "c", None)
    none = ("2", "20250810", "20250803", "f", None, Decimal(0), Decimal(0), C.ROUTE_NO_TRANSACTIONS, None, None, None, None)
    df = spark.createDataFrame([(*one, "a", Decimal(10)), (*one, "a", Decimal(10)), (*one, "b", None), none], columns)
    got = [r[7:] for r in rows_of(audits.detail_reconciliation(df))]
    assert got == [(3, Decimal(20), Decimal(24), Decimal(-4), 1), (0, Decimal(0), None, None, 0)]


def test_orphans_name_the_neighbouring_invoice(spark):
    invoices = spark.createDataFrame([(" 1", "d1"), ("1\t", "d1"), ("2", "d3")], "NM_CONTA string, DATA_CORTE string")
    txns = spark.createDataFrame([("1", "d1", "f"), ("1", "d2", "f"), ("1 ", "d2", "f"), ("2", "d2", None), ("3", "d2", "f"),
                                  (None, "d1", "f")], "NM_CONTA string, DATA_CORTE string, NOME_ARQUIVO_RESUMIDO string")
    assert rows_of(audits.orphan_cycle_drift(txns, invoices)) == sorted([
        ("1", "d2", "f", "d1", None, 2), ("2", "d2", None, None, "d3", 1), ("3", "d2", "f", None, None, 1),
        (None, "d1", "f", None, None, 1)], key=str)


def test_balance_continuity(spark):
    rows = [("1", "d1", Decimal(0), Decimal(7)), ("1", "d3", Decimal(9), None), ("1", "d4", Decimal(1), Decimal(1)),
            (None, "d1", Decimal(0), Decimal(0))]
    df = spark.createDataFrame(rows, "ACCOUNT string, DATA_CORTE string, SLDO_ABERTURA decimal(38,9), SALDO_FECHADO decimal(38,9)")
    assert [r[1:3] + r[5:] for r in rows_of(audits.balance_continuity(df))] == [
        ("d1", None, None), ("d3", "d1", Decimal(2)), ("d4", "d3", None)]


def test_summary_history_keeps_replaced_rows(spark):
    day = [dt.datetime(2025, 7, d) for d in (1, 2, 3)]
    schema = "CYCLE_DATE string, ACC_SERNO decimal(38,9), CONTA string, DT_CARGA timestamp"
    old = spark.createDataFrame([(None, Decimal(1), "a", day[0]), (None, Decimal(1), "b", day[0]), ("x", Decimal(1), "a", day[0]),
                                 (None, Decimal(1), "a", day[1])], schema.lower())
    new = spark.createDataFrame([("x", Decimal(1), "c", day[2])], schema)
    got = audits.summary_history(old, new).select("CYCLE_DATE", "CONTA", F.day("DT_CARGA"), F.day("REPLACED_AT"))
    assert rows_of(got) == sorted([(None, "a", 1, 2), (None, "b", 1, 2), ("x", "a", 1, 3), (None, "a", 2, None),
                                   ("x", "c", 3, None)], key=str)


def test_every_invoice_has_one_outcome(spark, small):
    run = q.open_run(spark, small)
    got = audits.invoice_outcomes(run.routed_invoices, run.routed_statements)
    invoices = run.routed_invoices.select("CONTA_CONTA", "DATA_CORTE").distinct()
    assert got.count() == invoices.count() == got.select("ACCOUNT", "DATA_CORTE").distinct().count()
    printed = run.summary.select("CONTA", "BILLING_DATE_FIM").distinct()
    assert rows_of(got.filter(F.col("OUTCOME") == C.ROUTE_STATEMENT).select("ACCOUNT", "DATA_CORTE")) == rows_of(printed)


class Tampered(Store):
    """A store that shows one table with rows lost and others doubled, for the test."""

    table = None

    def read(self, name):
        df = super().read(name)
        if name != self.table:
            return df
        part = F.pmod(F.xxhash64(*df.columns), F.lit(2))
        return df.filter(part == 0).unionByName(df.filter(part == 0))


def test_load_checks_notice_lost_and_doubled_rows(spark, small, tmp_path):
    inputs, store = q.open_inputs(spark, small), Tampered(spark, str(tmp_path / "store"))
    daily_load.run_daily_load(spark, inputs, store, RunSettings(run_ts=C.DEFAULT_RUN_TS))
    assert invariants.misrouted_rows(store, inputs.master) == 0
    for store.table in ("router_invoices", "router_transactions", "router_statements"):
        assert invariants.misrouted_rows(store, inputs.master) > 0


def test_unmatched_rows_are_counted_on_both_sides(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([(None, 2), ("c", 3), ("c", 3), ("d", 4), (None, None)], "x string, y int")
    assert invariants._unmatched(left, right, ["k", "v"], ["x", "y"]) == (3, 2)
    assert invariants._unmatched(left.limit(0), right.limit(0), ["k", "v"], ["x", "y"]) == (0, 0)


def test_feed_freshness_reports_an_empty_feed(spark, small):
    inputs = Inputs(spark, small, tables={"customers": q.open_inputs(spark, small).customers.limit(0)})
    got = {r["FEED"]: tuple(r)[1:] for r in reports.feed_freshness(inputs, DEFAULT_MARK, C.DEFAULT_RUN_TS).collect()}
    assert got["customers"] == (None, None, 0, 0) and len(got) == 4
