"""Stored rows survive later loads, and instants do not depend on the machine's time zone."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from cyclebook.functions.text import whole_number
from cyclebook.operators.incremental import read_mark
from cyclebook.operators.reports import duplicate_summary
from cyclebook.sinks.store import Store

SCHEMA = "day string, account long, amount int"


def test_upsert_keeps_rows_of_a_null_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for rows in ([(None, 1, 10), (None, 2, 20), ("d1", 1, 30), ("d2", 5, 50)], [(None, 2, 21), ("d1", 9, 90)]):
        store.upsert(spark.createDataFrame(rows, SCHEMA), "t", ["day", "account"], "day")
    got = {tuple(r) for r in store.read("t").select("day", "account", "amount").collect()}
    assert got == {(None, 1, 10), (None, 2, 21), ("d1", 1, 30), ("d1", 9, 90), ("d2", 5, 50)}


def test_upsert_and_overwrite_write_changed_partitions_once(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    store.upsert(spark.createDataFrame([("d1", 1, 10), ("d2", 2, 20)], SCHEMA), "t", ["day", "account"], "day")

    def refuse(*_):
        raise AssertionError("rows were staged in a folder of their own")

    monkeypatch.setattr(store, "_remove_own", refuse)
    store.upsert(spark.createDataFrame([("d1", 1, 11), ("d1", 3, 30)], SCHEMA), "t", ["day", "account"], "day")
    store.overwrite(store.read("t").filter("day = 'd1'").withColumn("amount", F.col("amount") + 1), "t", ["day"])
    got = {tuple(r) for r in store.read("t").select("day", "account", "amount").collect()}
    assert got == {("d1", 1, 12), ("d1", 3, 31), ("d2", 2, 20)}


def test_mark_is_the_same_in_every_time_zone(spark):
    log = spark.sql("select date'2025-08-28' dt_totalassunetl, timestamp'2025-08-29 09:00:00' dt_inicarga")
    before = os.environ.get("TZ")
    marks = []
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            os.environ["TZ"] = zone
            time.tzset()
            marks.append(read_mark(log).ts)
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert marks == [dt.datetime(2025, 8, 29, 12, tzinfo=dt.timezone.utc)] * 2


def test_whole_number_refuses_a_trailing_line_break(spark):
    rows = spark.createDataFrame([("123\n",), ("123",), ("",)], "t string")
    assert [r[0] for r in rows.select(whole_number("t")).collect()] == [None, 123, None]


def test_repeats_of_many_rows_are_counted(spark):
    rows = spark.range(20000).select((F.col("id") % 15000).alias("n"))
    got = duplicate_summary(rows, "t").first()
    assert (got.ROWS, got.DUPLICATE_GROUPS, got.EXTRA_ROWS) == (20000, 5000, 5000)
