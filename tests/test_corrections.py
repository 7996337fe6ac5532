"""Corrections to a finished load, erasure of personal data and the change feed of the summary."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.operators import statements
from cyclebook.operators.audits import summary_changes, summary_history
from cyclebook.plans import corrections, erasure
from cyclebook.plans import queries as q
from cyclebook.sinks.store import Store
from cyclebook.sources.feeds import read_table
from tests.conftest import bag

OUTPUTS = ("statement_summary", "statement_detail", "invoices_without_transactions", "unknown_accounts")


def contents(store):
    return {t: bag(store.read(t).drop("BATCH_ID", "SERNO").collect()) for t in OUTPUTS}


def finished_load(spark, base, label):
    run = q.open_run(spark, base, label=label)
    run.store_outputs()
    run.store_totals()
    return run


def keys_without_gaps(store):
    n, distinct, low, high = store.read("statement_detail").agg(
        F.count("SERNO"), F.count_distinct("SERNO"), F.min("SERNO"), F.max("SERNO")).first()
    return n == distinct == high - low + 1 and low == C.DETAIL_KEY_BASE + 1


def test_corrections_add_once_in_any_order(spark, small, monkeypatch):
    late, master = read_table(spark, small, "supplement_transactions"), read_table(spark, small, "account_history")
    store = finished_load(spark, small, "late-first").store
    loaded = contents(store)

    # A first attempt stops before its record; the retry replaces what it stored.
    with monkeypatch.context() as patch:
        patch.setattr(corrections.Correction, "finish", lambda self, until: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.load_supplements(spark, store, late)
    with pytest.raises(RuntimeError, match="unfinished"):
        corrections.recover_rejects(spark, store, master)
    gained = corrections.load_supplements(spark, store, late).agg(
        F.sum("ROWS_ADDED"), F.count_if("RECOVERED")).first()
    supplemented = contents(store)
    assert gained[0] == (supplemented["statement_detail"] - loaded["statement_detail"]).total() > 0
    assert not loaded["statement_detail"] - supplemented["statement_detail"]
    assert not loaded["statement_summary"] - supplemented["statement_summary"]
    assert corrections.load_supplements(spark, store, late).count() == 0

    corrections.recover_rejects(spark, store, master)
    corrected = contents(store)
    still_unknown = corrections.recover_rejects(spark, store, master)
    assert {r["OUTCOME"] for r in still_unknown.collect()} <= {C.ROUTE_UNKNOWN_ACCOUNT}
    assert contents(store) == corrected and keys_without_gaps(store)

    other = finished_load(spark, small, "recovery-first").store
    corrections.recover_rejects(spark, other, master)
    corrections.load_supplements(spark, other, late)
    assert contents(other) == corrected and keys_without_gaps(other)


def test_recovered_summary_reads_only_the_added_rows(spark, small, monkeypatch):
    run = finished_load(spark, small, "recovered-summary")
    before = bag(run.store.read("statement_summary").collect())
    pairs = run.store.read("work_statement_pairs").drop(statements.IN_SUMMARY)
    expected = statements.statement_summary_from_pairs

    def refuse(*_):
        raise AssertionError("all statement pairs were read again")

    monkeypatch.setattr(statements, "statement_summary_from_pairs", refuse)
    report = corrections.load_supplements(spark, run.store, read_table(spark, small, "supplement_transactions"))
    recovered = report.filter("RECOVERED").select(F.col("CONTA").alias("_acct"), F.col("DATA_CORTE").alias("_cut"))
    after = bag(run.store.read("statement_summary").collect())
    wanted = expected(pairs, recovered).select(run.store.read("statement_summary").columns)
    assert after - before == bag(wanted.collect()) and (after - before).total() > 0 and not before - after


def test_corrections_need_a_finished_load(spark, small):
    run = q.open_run(spark, small, label="empty")
    with pytest.raises(RuntimeError, match="no recorded load"):
        corrections.recover_rejects(spark, run.store, run.inputs.master)


def test_erasure_leaves_no_copy_in_any_file(spark, small):
    run = finished_load(spark, small, "erasure")
    store, customers, requests = run.store, run.inputs.customers, read_table(spark, small, "erasure_requests")
    kept = {t: store.read(t).drop(*erasure.PERSONAL_COLUMNS) for t in store.tables()}
    kept = {t: bag(rows.collect()) for t, rows in kept.items()}
    accounts = {r[0] for r in erasure.accounts_to_erase(customers, requests).collect()}
    first = erasure.erase_personal_data(spark, store, customers, requests).collect()
    assert sum(r["ERASED_ROWS"] for r in first) > 0
    for table in store.tables():
        rows = store.read(table)
        assert bag(rows.drop(*erasure.PERSONAL_COLUMNS).collect()) == kept[table], table
        for column in set(rows.columns) & set(erasure.ACCOUNT_COLUMNS):
            assert not accounts & {(r[0] or "").strip() for r in rows.select(column).distinct().collect()}, (table, column)
    assert not os.listdir(os.path.join(store.root, "_staging"))
    second = erasure.erase_personal_data(spark, store, customers, requests).collect()
    assert [(r[0], r[1], 0) for r in first] == [tuple(r) for r in second]


def test_erasure_writes_a_replaced_table_once(spark, tmp_path, monkeypatch):
    # Accounts made up for the test.
    store = Store(spark, str(tmp_path / "store"))
    store.replace(spark.createDataFrame([(" 1", "a"), ("1", "b"), ("2", "c"), (None, "d")], "CONTA string, kept string"), "work")
    monkeypatch.setattr(store, "scratch", None)
    accounts = spark.createDataFrame([("1",)], "ERASED string")
    assert erasure.erase_table(store, "work", accounts) == 2
    assert bag(store.read("work").collect()) == Counter([(None, "a"), (None, "b"), ("2", "c"), (None, "d")])
    assert erasure.erase_table(store, "work", accounts) == 0


def test_tax_ids_match_whatever_their_punctuation(spark):
    # Tax ids made up for the test.
    customers = spark.createDataFrame([(" 1\t", "123.456.789-00"), ("2", "12345678900"), ("3", None), ("4", ""), (None, "12345678900"),
                                       ("1", "999")], "nm_conta string, no_cpf string")
    requests = spark.createDataFrame([("12345678900 ",), ("123.456.78900",), (None,), ("-",), ("5",)], "no_cpf string")
    assert sorted(r[0] for r in erasure.accounts_to_erase(customers, requests).collect()) == ["1", "2"]


def test_changes_replay_to_the_summary_after_every_load(spark):
    day = [dt.datetime(2025, 7, d) for d in (1, 2, 3)]
    schema = "CYCLE_DATE string, ACC_SERNO decimal(38,9), CONTA string, NM_ARQORI string, DT_CARGA timestamp"
    loads = [[("x", 1, "a"), ("x", 1, "a"), ("x", 1, "b"), (None, None, "n")], [("x", 1, "a"), ("y", 1, "a")],
             [("x", 1, "a"), ("x", 1, "c"), (None, None, "n")]]
    rows = [(*row, f"file {i}", day[i]) for i, load in enumerate(loads) for row in load]
    typed = spark.createDataFrame(rows, schema.replace("decimal(38,9)", "int")).withColumn("ACC_SERNO", F.col("ACC_SERNO").cast("decimal(38,9)"))
    lower = typed.toDF(*[c.lower() for c in typed.columns])
    changes = summary_changes(summary_history(lower.filter(F.day("dt_carga") < 3), typed.filter(F.day("DT_CARGA") == 3)))
    found = [(r[0], r["OPERATION"], (r["CYCLE_DATE"], r["ACC_SERNO"] and int(r["ACC_SERNO"]), r["CONTA"]))
             for r in changes.select(F.day("LOAD_TS"), "*").collect()]
    copy, stored = Counter(), Counter()
    for number, load in enumerate(loads, start=1):
        for sign, operation in ((-1, "DELETE"), (1, "INSERT")):
            for row in [row for at, what, row in found if (at, what) == (number, operation)]:
                copy[row] += sign
                assert copy[row] >= 0
        stored = Counter({row: n for row, n in stored.items() if row[:2] not in {r[:2] for r in load}}) + Counter(load)
        assert +copy == stored
    assert len([f for f in found if f[0] == 2]) == 3 and len([f for f in found if f[0] == 3]) == 1
