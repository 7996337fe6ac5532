"""Gap-free keys, stored loads, retries, catch-up and schema widening."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.operators.keys import distinct_keys, global_rank
from cyclebook.plans import daily_load, queries as q
from cyclebook.session import new_store_dir
from cyclebook.sinks.store import Store
from cyclebook.sources.feeds import load_inputs


@pytest.mark.parametrize("partitions", [None, 1, 3, 8])
def test_global_rank_matches_sorted_order(spark, partitions):
    # Many ties, NULLs and a large group of identical rows.
    rows = ([("b", None)] * 50 + [("a", 2), ("a", 1), (None, 5), ("c", 1)] + [("a", 1)] * 7
            + [("z", i % 3) for i in range(40)])
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = global_rank(df, ["k", "v"], "r", partitions=partitions).collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda t: ((t[0] is not None, t[0] or ""), (t[1] is not None, t[1] or 0)))
    got = sorted(ranked, key=lambda r: r["r"])
    assert [(r["k"], r["v"]) for r in got] == expected


def test_detail_keys_gap_free(spark, small):
    detail = q.statement_detail(spark, small)
    s = detail.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("SERNO").alias("d"),
                   F.min("SERNO").alias("lo"), F.max("SERNO").alias("hi")).first()
    assert s["n"] == s["d"] > 0
    assert s["lo"] == C.DETAIL_KEY_BASE + 1 and s["hi"] == C.DETAIL_KEY_BASE + s["n"]
    # The first row in (CONTA, CARTAO, TRXN_DATE) order has the largest key.
    first = detail.orderBy(F.col("CONTA").asc_nulls_first(), F.col("CARTAO").asc_nulls_first(),
                           F.col("TRXN_DATE").asc_nulls_first()).first()
    top = detail.filter(F.col("SERNO") == s["hi"]).first()
    assert (first["CONTA"], first["CARTAO"], first["TRXN_DATE"]) == (
        top["CONTA"], top["CARTAO"], top["TRXN_DATE"])


def test_detail_keys_leave_no_checkpoint_behind(spark, small):
    run = q.open_run(spark, small)
    assert run.routed_statements.count() > 0
    folder = spark.sparkContext.getCheckpointDir()
    before = set(os.listdir(folder.removeprefix("file:"))) if folder else set()
    run.store_detail()
    folder = spark.sparkContext.getCheckpointDir()
    assert not folder or set(os.listdir(folder.removeprefix("file:"))) == before
    assert not os.listdir(os.path.join(run.store.root, "_staging"))


def test_distinct_keys_are_counted_exactly(spark):
    base = C.DETAIL_KEY_BASE
    keys = spark.range(base - 40000, base + 40000).union(spark.range(base, base + 7)).union(spark.sql("select -5L union all select null"))
    assert distinct_keys(keys, "id") == keys.select("id").distinct().count() - 1 == 80001
    assert distinct_keys(keys.filter("id is null"), "id") == 0


def test_detail_rows_equal_statement_rows(spark, small):
    run = q.open_run(spark, small)
    ready = run.routed_statements.filter(F.col("ROUTE_GROUP") == C.ROUTE_STATEMENT).count()
    assert q.statement_detail(spark, small).count() == ready


def test_replay_leaves_one_clean_run(spark, small):
    out = {r["TABLE_NAME"]: (r["ROW_COUNT"], r["DETAIL_KEYS_OK"])
           for r in q.statement_load_replay(spark, small).collect()}
    inputs = load_inputs(spark, small)
    clean = Store(spark, new_store_dir(spark, "clean"))
    daily_load.run_daily_load(spark, inputs, clean)
    for table, (count, ok) in out.items():
        assert ok
        assert count == clean.read(table).count(), table


def test_catchup_laws(spark, small):
    rows = sorted(q.incremental_catchup(spark, small).collect(), key=lambda r: r["LOAD_NO"])
    assert [r["LOAD_NO"] for r in rows] == [1, 2, 3]
    assert rows[0]["MIN_SERNO"] in (None, C.DETAIL_KEY_BASE + 1)
    top = C.DETAIL_KEY_BASE
    for r in rows:
        if r["DETAIL_ROWS"]:
            assert r["MAX_SERNO"] - r["MIN_SERNO"] + 1 == r["DETAIL_ROWS"]
            assert r["MIN_SERNO"] == top + 1
            top = r["MAX_SERNO"]
    assert rows[1]["MARK_TS"] == dt.datetime(2025, 10, 1)


def test_sink_add_columns_keeps_old_rows(spark, small):
    stored = q.sink_add_columns(spark, small)
    assert stored.columns[-3:] == ["NM_ARQORI", "NM_PRODFAT", "ID_EMPRS"]
    old = stored.filter(F.col("NM_ARQORI").isNull() & F.col("ID_EMPRS").isNull()).count()
    new = stored.filter(F.col("ID_EMPRS").isNotNull()).count()
    assert old > 0 and new > 0


def test_load_invariants_pass(spark, small):
    assert all(r["PASSED"] for r in q.load_invariants(spark, small).collect())


def test_backfill_reads_late_files(spark, small):
    got = q.statement_backfill(spark, small)
    files = {r["NM_ARQORI"] for r in got.filter(F.col("ID_ASSUNNEGOCETL") == 73).collect()}
    late = {r["INGESTION_SOURCE"] for r in q.late_files(spark, small).collect()}
    assert files and all(any(f in p for f in files if f) for p in late if "Issuer" in p)


def test_store_upsert_matches_null_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    a = spark.createDataFrame([("d1", None, 1), ("d1", "k", 2)], "p string, k string, v int")
    store.upsert(a, "t", ["p", "k"], "p")
    b = spark.createDataFrame([("d1", None, 3), ("d2", "k", 4)], "p string, k string, v int")
    store.upsert(b, "t", ["p", "k"], "p")
    got = sorted((tuple(r) for r in store.read("t").select("p", "k", "v").collect()), key=str)
    assert got == sorted([("d1", None, 3), ("d1", "k", 2), ("d2", "k", 4)], key=str)
    assert os.path.isdir(str(tmp_path / "s" / "t"))


def test_personal_data_tags_reach_stored_outputs(spark, small):
    from cyclebook.sources.contracts import is_personal

    run = q.open_run(spark, small)
    assert is_personal(run.staged("customers"), "NO_CPF")
    assert is_personal(run.staged("customers"), "NM_CONTA")
    summary = run.store_summary()
    assert is_personal(summary, "CPF") and is_personal(summary, "CONTA")
    assert not is_personal(summary, "CLOSING_BALANCE")
    detail = run.store_detail()
    assert all(is_personal(detail, c) for c in ("CPF", "CONTA", "CARTAO"))
    masked = q.pii_mask(spark, small)
    assert is_personal(masked, "no_cpf") and is_personal(masked, "nm_conta")


def test_first_load_without_a_control_log(spark, small, tmp_path):
    base = str(tmp_path / "landing")
    for t in ("statement_accounts", "statement_transactions", "statement_customers",
              "statement_barcodes", "account_master"):
        spark.read.parquet(os.path.join(small, f"{t}.parquet")).write.parquet(
            os.path.join(base, f"{t}.parquet"))
    mark = q.high_water_mark(spark, base).first()
    assert (mark["MARK_DATE"], mark["MARK_TS"]) == ("19900101", dt.datetime(1990, 1, 1))
    assert tuple(q.next_load_date(spark, base).first()) == (None, None)
    assert q.self_delta_filter(spark, base).count() == 0
    # With no log every landed row up to the run instant is new.
    everything = q.statement_backfill(spark, small).count()
    assert q.daily_statement_load(spark, base).count() == everything
    assert q.unlogged_cutoffs(spark, base).count() > 0
