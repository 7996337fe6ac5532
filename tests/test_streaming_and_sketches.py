"""Streaming jobs against their batch results; approximations against exact counts."""

import os
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclebook.functions.text import company_of, file_name, strip_padding
from cyclebook.plans import queries as q
from cyclebook.session import new_store_dir
from cyclebook.sinks.store import Store
from cyclebook.streaming import jobs as s
from tests.conftest import bag


def test_streaming_staging_equals_batch_and_survives_restart(spark, small):
    store = new_store_dir(spark, "stream-test")
    first = bag(s.streaming_account_staging(spark, small, store).collect())
    again = bag(s.streaming_account_staging(spark, small, store).collect())
    want = bag(q.stage_accounts(spark, small).collect())
    assert first == want
    assert again == want


def test_streaming_routing_equals_batch(spark, small):
    assert bag(s.streaming_transaction_routing(spark, small).collect()) == bag(
        q.route_transactions(spark, small).collect())


def test_streaming_route_counts_equal_batch(spark, small):
    batch = q.route_counts(spark, small).filter(F.col("ROUTER") != "statements")
    assert bag(s.streaming_route_counts(spark, small).collect()) == bag(batch.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streaming_summary_equals_batch(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    got = s.streaming_statement_summary(spark, base).drop("DT_CARGA")
    want = q.statement_summary(spark, base).drop("DT_CARGA")
    assert bag(got.collect()) == bag(want.collect())


def test_streaming_summary_any_arrival_order(spark, small, tmp_path):
    """Feeds split into several files and read one file per micro-batch."""
    land = tmp_path / "land"
    for t in ("statement_accounts", "statement_transactions", "statement_customers",
              "statement_barcodes"):
        df = spark.read.parquet(os.path.join(small, f"{t}.parquet"))
        df.repartition(3).write.parquet(str(land / f"{t}.parquet"))
    for t in ("account_master", "control_log"):
        spark.read.parquet(os.path.join(small, f"{t}.parquet")).write.parquet(
            str(land / f"{t}.parquet"))
    pattern_base = str(land)
    got = s.streaming_statement_summary(spark, pattern_base, max_files_per_trigger=1)
    want = q.statement_summary(spark, small)
    assert bag(got.drop("DT_CARGA").collect()) == bag(want.drop("DT_CARGA").collect())


def test_streaming_counts_find_repeats_of_earlier_batches(spark, small, tmp_path):
    # The invoices land twice: the second copy arrives in a later micro-batch.
    for table in ("account_master", "control_log", "statement_transactions"):
        os.symlink(os.path.join(small, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    accounts = spark.read.parquet(os.path.join(small, "statement_accounts.parquet"))
    accounts.unionByName(accounts).repartition(3).write.parquet(str(tmp_path / "statement_accounts.parquet"))
    got = s.streaming_route_counts(spark, str(tmp_path), max_files_per_trigger=1)
    want = q.route_counts(spark, small).filter(F.col("ROUTER") != "statements")
    assert bag(got.collect()) == bag(want.collect())


def test_streaming_summary_replaces_rows_of_earlier_loads_by_key(spark, small):
    want = q.statement_summary(spark, small)
    store = Store(spark, new_store_dir(spark, "stream-after-load"))
    # Two rows that an earlier load stored: one under a key of the stream, one under a key of its own.
    first = want.filter("ACC_SERNO is not null and CYCLE_DATE is not null").limit(1)
    replaced = first.withColumn("CONTA", F.lit("earlier")).withColumn("BILLING_DATE_FIM", F.lit("20240103"))
    stays = replaced.withColumn("ACC_SERNO", F.lit(-1).cast("decimal(38,9)"))
    store.upsert(replaced.unionByName(stays), "statement_summary", ["CYCLE_DATE", "ACC_SERNO"], "CYCLE_DATE")
    got = bag(s.streaming_statement_summary(spark, small, store.root).drop("DT_CARGA").collect())
    assert got == bag(want.drop("DT_CARGA").collect()) + bag(stays.drop("DT_CARGA").collect())


def test_near_miss_matches_brute_force(spark, small):
    rows = spark.read.parquet(os.path.join(small, "statement_transactions.parquet")).select(
        "desc_transacao", "vlr_transacao_original").collect()
    want = Counter()
    zero = Counter()
    for d, amt in rows:
        if d is None:
            continue
        folded = "".join(c for c in unicodedata.normalize("NFKD", d)
                         if not unicodedata.combining(c)).lower().lstrip()
        for name, phrase, exact in (("replacement", "cartao foi substituido por", "Cartão foi substituído por"),
                                    ("waiver", "isencao parcela anuidade", "Isenção Parcela Anuidade")):
            if folded.startswith(phrase) and not d.startswith(exact):
                want[name] += 1
                zero[name] += amt == 0
    got = {r["PHRASE"]: (r["ROWS"], r["ZERO_AMOUNT"]) for r in q.near_miss_descriptions(spark, small).collect()}
    assert got == {p: (want[p], zero[p]) for p in ("replacement", "waiver")}


def test_approx_distinct_within_five_percent(spark, small):
    tx = spark.read.parquet(os.path.join(small, "statement_transactions.parquet"))
    company = company_of(file_name("ingestion_source"))
    exact = {(r[0], r[1]): r[2] for r in tx.groupBy("ingestion_ref_date", company).agg(
        F.countDistinct(strip_padding("nm_conta"))).collect()}
    got = {(r[0], r[1]): r[2] for r in q.approx_distinct_accounts(spark, small).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1e-9


def test_approx_quantiles_rank_error(spark, small):
    acc = spark.read.parquet(os.path.join(small, "statement_accounts.parquet"))
    vals = {}
    for r in acc.filter(F.col("saldo_fechado").isNotNull()).select(
            "ingestion_ref_date", F.col("saldo_fechado").cast("double")).collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in q.approx_balance_quantiles(spark, small).collect():
        xs = sorted(vals[r["DATA_CORTE"]])
        n = len(xs)
        assert r["ROWS"] == n
        for p, v in ((0.5, r["P50"]), (0.9, r["P90"])):
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_heavy_accounts(spark, small):
    tx = spark.read.parquet(os.path.join(small, "statement_transactions.parquet"))
    n = tx.count()
    exact = {r[0]: r[1] for r in tx.select(strip_padding("nm_conta").alias("a"))
             .filter("a is not null").groupBy("a").count().collect()}
    got = {r["ACCOUNT"]: r["APPROX_ROWS"] for r in q.approx_heavy_accounts(spark, small).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
    for a, est in got.items():
        assert exact[a] >= 0.005 * n
        assert abs(est - exact[a]) <= 0.001 * n


def test_streaming_summary_restart_changes_nothing(spark, small):
    store = new_store_dir(spark, "stream-restart")
    first = bag(s.streaming_statement_summary(spark, small, store).drop("DT_CARGA").collect())
    again = bag(s.streaming_statement_summary(spark, small, store).drop("DT_CARGA").collect())
    assert first == again and sum(first.values()) > 0


def test_streaming_routing_restart_adds_nothing(spark, small):
    store = new_store_dir(spark, "stream-routing-restart")
    first = bag(s.streaming_transaction_routing(spark, small, store).collect())
    again = bag(s.streaming_transaction_routing(spark, small, store).collect())
    assert first == again


def test_continuous_start_resumes_the_catch_up_checkpoint(spark, small):
    store = new_store_dir(spark, "stream-continuous")
    query = s.start("streaming_account_staging", spark, small, store, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    again = bag(s.streaming_account_staging(spark, small, store).collect())
    assert again == bag(q.stage_accounts(spark, small).collect())
