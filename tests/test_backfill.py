"""Backfills on a live store, retried batches and recorded keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.config import RunSettings
from cyclebook.operators.audits import summary_as_of
from cyclebook.plans import backfill, daily_load
from cyclebook.plans.daily_load import FEEDS, run_daily_load
from cyclebook.session import new_store_dir
from cyclebook.sinks.store import Store
from cyclebook.sources.feeds import load_inputs
from tests.conftest import bag

LOADS = [dt.datetime(2025, month, 1, tzinfo=C.UTC) for month in (10, 11)]
BACKFILL = RunSettings(run_ts=dt.datetime(2026, 3, 1, tzinfo=C.UTC))


def contents(store):
    return {t: bag(store.read(t).drop("DT_CARGA", "DT_INICARGA", "DT_FIMCARGA").collect()) for t in backfill.STORED_TABLES}


def test_backfill_takes_each_missing_row_once(spark, small):
    inputs, store = load_inputs(spark, small), Store(spark, new_store_dir(spark, "late"))
    marks, staged = [], {kind: 0 for kind in FEEDS}
    for ts in LOADS:
        marks.append(run_daily_load(spark, inputs, store, RunSettings(run_ts=ts)).mark)
        for kind in FEEDS:
            staged[kind] += store.read(f"work_{kind}").count()

    run = backfill.BackfillRun(spark, inputs, store, BACKFILL)
    for kind in FEEDS:
        landed = inputs.feed(kind).filter(F.unix_micros("ingestion_timestamp") > int(marks[0].ts.timestamp() * 1e6))
        assert run.new_rows(inputs.feed(kind)).count() == landed.count() - staged[kind] > 0

    with pytest.raises(daily_load.StoppedBeforeControl):
        backfill.run_backfill(spark, inputs, store, BACKFILL, stop_before_control=True)
    stopped = contents(store)
    again = {r["TABLE_NAME"]: r for r in backfill.run_backfill(spark, inputs, store, BACKFILL).collect()}
    detail = again["statement_detail"]
    assert detail["ROWS_BEFORE"] == detail["ROWS_AFTER"] and detail["BATCH_ROWS"] > 0
    finished = contents(store)
    assert all(finished[t] == stopped[t] for t in ("unknown_accounts", "small_balances", "statement_summary"))
    keys = store.read("statement_detail").agg(F.count("SERNO"), F.count_distinct("SERNO"), F.min("SERNO"), F.max("SERNO")).first()
    assert keys[0] == keys[1] == keys[3] - keys[2] + 1 and keys[2] == C.DETAIL_KEY_BASE + 1

    second = backfill.run_backfill(spark, inputs, store, BACKFILL).collect()
    assert all(r["BATCH_ROWS"] == 0 and r["ROWS_BEFORE"] == r["ROWS_AFTER"] for r in second)
    assert contents(store) == finished


def test_backfill_waits_for_an_unfinished_load(spark, small):
    inputs, store = load_inputs(spark, small), Store(spark, new_store_dir(spark, "unfinished"))
    with pytest.raises(RuntimeError, match="no recorded load"):
        backfill.BackfillRun(spark, inputs, store, BACKFILL)
    run_daily_load(spark, inputs, store, RunSettings(run_ts=LOADS[0]))
    with pytest.raises(daily_load.StoppedBeforeControl):
        run_daily_load(spark, inputs, store, RunSettings(run_ts=LOADS[1]), stop_before_control=True)
    with pytest.raises(RuntimeError, match="unfinished"):
        backfill.BackfillRun(spark, inputs, store, BACKFILL)


def test_retry_without_rows_leaves_none_of_the_batch(spark):
    store, rows = Store(spark, new_store_dir(spark, "retry")), spark.range(5)
    store.write_batch(rows, "t", "one")
    store.write_batch(rows, "t", "two")
    store.note_largest("t", "id", "two")
    store.write_batch(rows.filter("id < 0"), "t", "one")
    assert store.read("t").groupBy("BATCH_ID").count().collect() == [("two", 5)]
    assert store.largest("t", "id") == 4 and store.largest("t", "id", exclude_batch="two") is None


def test_largest_reads_batches_without_a_record(spark):
    store = Store(spark, new_store_dir(spark, "largest"))
    assert store.largest("t", "id") is None
    for name, top in (("a", 7), ("b", 9), ("c", 8)):
        store.write_batch(spark.range(top + 1), "t", name)
    store.note_largest("t", "id", "a")
    assert store.largest("t", "id") == 9 and store.largest("t", "id", exclude_batch="b") == 8


def test_summary_as_of_equals_the_loads_up_to_then(spark, small):
    # Loads of the same cut-offs: the second replaces rows of the first.
    inputs, store, then = load_inputs(spark, small), Store(spark, new_store_dir(spark, "versions")), []
    for day in (1, 2, 3):
        settings = RunSettings(run_ts=dt.datetime(2025, 12, day, tzinfo=C.UTC), mark_date=f"2025{6 + 2 * day:02}01")
        run_daily_load(spark, inputs, store, settings)
        then.append((settings.run_ts, bag(store.read("statement_summary").collect())))
    log = daily_load.stored_output(store, daily_load.SUMMARY_LOG)
    assert log.count() > sum(then[-1][1].values())
    for when, rows in then:
        assert bag(summary_as_of(log, when + dt.timedelta(hours=5)).collect()) == rows
    assert summary_as_of(log, then[0][0] - dt.timedelta(seconds=1)).count() == 0
