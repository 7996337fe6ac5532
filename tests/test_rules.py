"""Business rules on small hand-built rows, edge and odd cases included."""

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.amounts import signed_amount
from cyclebook.functions.companies import company_id
from cyclebook.functions.dates import billing_start, legacy_cycle_text, load_time
from cyclebook.functions.text import company_of, file_name, product_of, strip_padding
from cyclebook.operators import routing
from cyclebook.operators.incremental import Mark, delta_filter, high_water_mark, read_mark
from cyclebook.operators.reports import fold_text, mask_text
from cyclebook.sources.feeds import MASTER_SCHEMA

UTC = dt.timezone.utc


def test_file_identity(spark):
    rows = [("in/CCIssuerStatementFileCARF_001_20240315.txt", "CC", "CARF", 1),
            ("in/PLIssuerStatementFileSAMS_1_20240315", "PL", "SAMS", 6),
            ("in/PLIssuerStatementFileSAM_12A_20240315.txt", "PL", "SAM_", 2),
            ("in/CCIssuerStatementFileATAC_1_20240315", "CC", "ATAC", 2),
            ("in/other.txt", None, None, 2),
            ("in/ccIssuerStatementFileCARF_001_20240315.txt", None, None, 2)]
    df = spark.createDataFrame([(r[0],) for r in rows], "p string")
    name = file_name("p")
    got = df.select(product_of(name), company_of(name), company_id(company_of(name))).collect()
    assert [tuple(r) for r in got] == [r[1:] for r in rows]


def test_strip_padding_removes_spaces_and_tabs(spark):
    df = spark.createDataFrame([("   123\t",), ("\t 45 ",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(strip_padding("s")).collect()] == ["123", "45", None, ""]


def test_signed_amount(spark):
    df = spark.createDataFrame(
        [(Decimal("10"), "D"), (Decimal("10"), "C"), (Decimal("10"), "d"), (Decimal("10"), None),
         (Decimal("10"), " D"), (None, "D")], "a decimal(38,9), f string")
    out = df.select(signed_amount("a", "f").alias("s"))
    assert out.schema["s"].dataType.simpleString() == "decimal(38,9)"
    assert [r[0] for r in out.collect()] == [Decimal("10"), Decimal("-10"), Decimal("-10"),
                                            Decimal("-10"), Decimal("-10"), None]


def test_dates(spark):
    df = spark.createDataFrame([("20240315",)], "d string")
    r = df.select(billing_start("d"), legacy_cycle_text("d"),
                  load_time(dt.datetime(2024, 3, 15, 12, tzinfo=UTC))).first()
    assert r[0] == "20240130"
    assert r[1] == "03152420"
    assert r[2] == dt.datetime(2024, 3, 15, 9, 0)


def _staged_invoice(acct, closing, cut="20240315"):
    return ("CC", "CARF", "CCIssuerStatementFileCARF_001_20240315", cut, "FH", acct,
            dt.date(2024, 3, 25), Decimal("1"), closing, Decimal("2"), Decimal("3"), Decimal("4"),
            Decimal("5"), Decimal("6"))


def test_invoice_routes(spark):
    from cyclebook.sources.contracts import CONTRACTS
    cases = [("  1", Decimal("-5"), C.ROUTE_VALID), ("  2", Decimal("0"), C.ROUTE_VALID),
             ("  3", Decimal("0.009"), C.ROUTE_VALID), ("  4", Decimal("2.481"), C.ROUTE_VALID),
             ("  5", Decimal("0.01"), C.ROUTE_SMALL_BALANCE),
             ("  6", Decimal("2.48"), C.ROUTE_SMALL_BALANCE),
             ("  7", Decimal("100"), C.ROUTE_UNKNOWN_ACCOUNT),
             ("  8", None, C.ROUTE_UNKNOWN_ACCOUNT),
             ("  9", None, C.ROUTE_INVOICE_DEFAULT),
             ("\t10", Decimal("1.00"), C.ROUTE_SMALL_BALANCE)]
    staged = spark.createDataFrame([_staged_invoice(a, b) for a, b, _ in cases]
                                   + [_staged_invoice("  1", Decimal("-5"))],  # exact repeat
                                   CONTRACTS["stage_accounts"])
    master = spark.createDataFrame(
        [("1", "0001001", None), ("1", "1001", None), ("2", "1002", None), ("3", "1003", None),
         ("4", "1004", None), ("5", "1005", None), ("9", "1009", None),
         ("7", "1007", dt.datetime(2023, 12, 31, tzinfo=UTC))],
        MASTER_SCHEMA)
    routed = routing.route_invoices(staged, master, C.DEFAULT_RUN_TS)
    got = {r["CONTA_CONTA"]: (r["ROUTE_GROUP"], r["SERNO_ODS"]) for r in routed.collect()}
    assert routed.count() == len(cases)
    for acct, _, route in cases:
        assert got[acct.strip()][0] == route, acct
    assert got["1"][1] == Decimal("1001")
    assert got["7"][1] is None


def _staged_txn(desc, flag, amount, acct=" 1", card="****1234"):
    return ("CC", "CARF", "CCIssuerStatementFileCARF_001_20240315", "20240315", "TR", acct, card,
            dt.date(2024, 3, 1), desc, flag, amount)


@pytest.mark.parametrize("desc,flag,amount,signed,route", [
    ("COMPRA", "D", Decimal("10"), Decimal("10"), C.ROUTE_PRINTED),
    (None, "D", Decimal("10"), Decimal("10"), C.ROUTE_PRINTED),
    ("COMPRA", "C", Decimal("10"), Decimal("-10"), C.ROUTE_PRINTED),
    ("COMPRA", None, Decimal("10"), Decimal("-10"), C.ROUTE_PRINTED),
    ("Cartão foi substituído por 1234", "D", Decimal("0"), Decimal("0"), C.ROUTE_REJECTED_ZERO),
    ("Cartão foi substituído por 1234", "D", Decimal("5"), Decimal("5"), C.ROUTE_PRINTED),
    (" Cartão foi substituído por 1234", "D", Decimal("0"), Decimal("0"), C.ROUTE_TRANSACTION_DEFAULT),
    ("Cartao foi substituido por 1234", "D", Decimal("0"), Decimal("0"), C.ROUTE_TRANSACTION_DEFAULT),
    (unicodedata.normalize("NFD", "Cartão foi substituído por 1"), "D", Decimal("0"), Decimal("0"),
     C.ROUTE_TRANSACTION_DEFAULT),
    ("Isenção Parcela Anuidade 1/12", "D", Decimal("0"), Decimal("0"), C.ROUTE_PRINTED),
    ("Isenção Parcela Anuidade 1/12", "D", None, None, C.ROUTE_PRINTED),
    ("AJUSTE", "D", Decimal("0"), Decimal("0"), C.ROUTE_TRANSACTION_DEFAULT),
    ("AJUSTE", "D", None, None, C.ROUTE_TRANSACTION_DEFAULT),
])
def test_transaction_routes(spark, desc, flag, amount, signed, route):
    from cyclebook.sources.contracts import CONTRACTS
    staged = spark.createDataFrame([_staged_txn(desc, flag, amount)], CONTRACTS["stage_transactions"])
    r = routing.route_transactions(staged).first()
    assert r["TRANSACAO_AMT_TRXN"] == signed
    assert r["ROUTE_GROUP"] == route
    assert r["TRANSACAO_CONTA"] == "1"


def test_mark_and_delta_filter(spark):
    log = spark.createDataFrame(
        [(dt.date(2024, 3, 15), dt.datetime(2024, 3, 15, 9, tzinfo=UTC)),
         (dt.date(2024, 2, 15), None), (dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, tzinfo=UTC))],
        "dt_totalassunetl date, dt_inicarga timestamp")
    mark = read_mark(log)
    assert mark == Mark("20240315", dt.datetime(2024, 3, 15, 12, tzinfo=UTC))
    no_ts = spark.createDataFrame([(dt.date(2024, 3, 15), None)],
                                  "dt_totalassunetl date, dt_inicarga timestamp")
    assert read_mark(no_ts).date == "19900101"
    empty = spark.createDataFrame([], "dt_totalassunetl date, dt_inicarga timestamp")
    r = high_water_mark(empty).first()
    assert (r[0], r[1]) == ("19900101", dt.datetime(1990, 1, 1))

    at_mark = dt.datetime(2024, 3, 15, 12, tzinfo=UTC)
    feed = spark.createDataFrame(
        [("20240315", at_mark), ("20240315", at_mark + dt.timedelta(microseconds=1)),
         ("20240301", at_mark + dt.timedelta(days=1)),
         ("20240320", dt.datetime(2024, 3, 21, tzinfo=UTC))],
        "ingestion_ref_date string, ingestion_timestamp timestamp")
    run_ts = dt.datetime(2024, 3, 20, 12, tzinfo=UTC)
    kept = delta_filter(feed, mark, run_ts).collect()
    assert [(r[0], r[1]) for r in kept] == [("20240315", dt.datetime(2024, 3, 15, 12, 0, 0, 1))]


def test_mask_keeps_layout(spark):
    # Made-up personal values for the test.
    df = spark.createDataFrame([("123.456.789-01",), ("  Ab9\tç",), (None,)], "s string")
    got = [r[0] for r in df.select(mask_text(F.col("s"))).collect()]
    assert got == ["nnn.nnn.nnn-nn", "  Xxn\tç", None]


def test_fold_text():
    assert fold_text("  CARTÃO FOI SUBSTITUÍDO POR") == "cartao foi substituido por"
    assert fold_text("Cartão") == "cartao"
    assert fold_text(None) is None


def test_schema_check_fails_the_load_but_not_the_report(spark, tmp_path, small):
    import os

    import pytest as _pytest

    from cyclebook.plans import queries as q
    from cyclebook.sources.feeds import SchemaMismatch, load_inputs

    base = str(tmp_path)
    for t in ("statement_accounts", "statement_customers", "statement_barcodes", "account_master",
              "control_log"):
        spark.read.parquet(os.path.join(small, f"{t}.parquet")).write.parquet(
            os.path.join(base, f"{t}.parquet"))
    tx = spark.read.parquet(os.path.join(small, "statement_transactions.parquet"))
    tx.withColumn("vlr_transacao_original", F.col("vlr_transacao_original").cast("double")) \
      .write.parquet(os.path.join(base, "statement_transactions.parquet"))
    report = {r["FEED"]: r["SCHEMA_OK"] for r in q.source_scan(spark, base).collect()}
    assert report == {"accounts": True, "transactions": False, "customers": True, "barcodes": True}
    with _pytest.raises(SchemaMismatch):
        load_inputs(spark, base).transactions


def test_duplicate_summary_is_exact_with_colliding_hashes(spark):
    from collections import Counter

    from cyclebook.operators.reports import duplicate_summary

    # (NULL, "a") and ("a", NULL) hash alike, since row hashes skip NULL fields.
    rows = [(None, "a"), ("a", None), ("a", None), ("b", "c"), ("b", "c"), ("b", "c"),
            (None, None), ("x", "y")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = duplicate_summary(df, "t").first()
    counts = Counter(rows)
    assert got["ROWS"] == len(rows)
    assert got["DUPLICATE_GROUPS"] == sum(1 for n in counts.values() if n > 1)
    assert got["EXTRA_ROWS"] == sum(n - 1 for n in counts.values())
