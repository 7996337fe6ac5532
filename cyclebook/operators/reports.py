"""Operational reports over the raw feeds and over one load's routed rows.

These watch the feeds (freshness, late and unnamed files, repeats, resent
and conflicting records, column profiles) and explain where rows go in a
load (route counts, dropped invoices, orphan transactions).  All are grouped
aggregates or semi/anti joins with partial aggregation before each shuffle.
"""

from __future__ import annotations

import datetime as dt
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclebook import config as C
from cyclebook.functions.companies import company_display_name, company_id
from cyclebook.functions.dates import compact_date, instant, legacy_cycle_text, parse_compact
from cyclebook.functions.text import (company_of, digits_only, file_name, has_padding,
                                      product_of, strip_padding, whole_number)
from cyclebook.operators.incremental import Mark, late_filter
from cyclebook.operators.routing import current_serials, take_route
from cyclebook.sources.feeds import FEED_SCHEMAS, Inputs, schema_problems

FEEDS = ("accounts", "transactions", "customers", "barcodes")


# -- route counts -------------------------------------------------------------
def route_counts(routed_invoices: DataFrame, routed_transactions: DataFrame,
                 routed_statements: DataFrame | None = None) -> DataFrame:
    """Rows per router, cut-off, file name and route, from all routers in one aggregate."""
    parts = [("invoices", routed_invoices), ("transactions", routed_transactions)]
    if routed_statements is not None:
        parts.append(("statements", routed_statements))
    tagged = [df.select(F.lit(name).alias("ROUTER"), "DATA_CORTE", "NOME_ARQUIVO", "ROUTE_GROUP")
              for name, df in parts]
    return (reduce(DataFrame.unionByName, tagged)
            .groupBy("ROUTER", "DATA_CORTE", "NOME_ARQUIVO", "ROUTE_GROUP")
            .agg(F.count(F.lit(1)).alias("ROWS")))


# -- feed freshness and late data ----------------------------------------------
def _tagged_envelopes(inputs: Inputs) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        inputs.feed(f).select(F.lit(f).alias("FEED"), "ingestion_source", "ingestion_ref_date",
                              "ingestion_timestamp") for f in FEEDS])


def late_files(inputs: Inputs, mark: Mark) -> DataFrame:
    """Files landed after the mark with an older cut-off, per feed and landing path."""
    late = late_filter(_tagged_envelopes(inputs), mark)
    return late.groupBy("FEED", F.col("ingestion_source").alias("INGESTION_SOURCE")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min("ingestion_ref_date").alias("REF_DATE"),
        F.max("ingestion_timestamp").alias("LANDED"))


def feed_freshness(inputs: Inputs, mark: Mark, run_ts: dt.datetime) -> DataFrame:
    ref, ts = F.col("ingestion_ref_date"), F.col("ingestion_timestamp")
    new = (ref >= F.lit(mark.date)) & (ts > instant(mark.ts)) & (ts <= instant(run_ts))
    late = (ref < F.lit(mark.date)) & (ts > instant(mark.ts))
    # One ungrouped aggregate per feed: an empty feed has its row too.
    return reduce(DataFrame.unionByName, [
        inputs.feed(f).agg(F.max(ref).alias("LAST_REF_DATE"), F.max(ts).alias("LAST_LANDED"),
                           F.count(F.when(new, 1)).alias("ROWS_NEW"),
                           F.count(F.when(late, 1)).alias("ROWS_LATE"))
        .select(F.lit(f).alias("FEED"), "*") for f in FEEDS])


def unnamed_source_rows(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Feed rows whose landing path has no statement file name, and a report of them."""
    env = _tagged_envelopes(inputs)
    unnamed = env.filter(file_name("ingestion_source").isNull())
    report = unnamed.groupBy("FEED", F.col("ingestion_source").alias("INGESTION_SOURCE")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.min("ingestion_timestamp").alias("FIRST_LANDED"),
        F.min("ingestion_ref_date").alias("REF_DATE"))
    return unnamed, report


def unnamed_rows_of(feed: DataFrame) -> DataFrame:
    """The quarantined rows of one feed, all columns kept for review."""
    return feed.filter(file_name("ingestion_source").isNull())


def file_inventory(inputs: Inputs) -> DataFrame:
    env = _tagged_envelopes(inputs).withColumn("NOME_ARQUIVO", file_name("ingestion_source"))
    per_feed = [F.count(F.when(F.col("FEED") == f, 1)).alias(f"{col}_ROWS")
                for f, col in zip(FEEDS, ("ACCOUNT", "TRANSACTION", "CUSTOMER", "BARCODE"))]
    return env.groupBy("NOME_ARQUIVO").agg(
        *per_feed,
        F.min("ingestion_timestamp").alias("FIRST_LANDED"),
        F.max("ingestion_timestamp").alias("LAST_LANDED"),
        F.countDistinct("ingestion_ref_date").alias("REF_DATES"),
        F.countDistinct("ingestion_source").alias("PATHS"))


def file_identity(inputs: Inputs) -> DataFrame:
    """Every distinct landing path with its file name, product, company and company ids."""
    paths = reduce(DataFrame.unionByName, [
        inputs.feed(f).select("ingestion_source", F.lit(f).alias("_feed")).distinct()
        for f in FEEDS])
    per_path = paths.groupBy(F.col("ingestion_source").alias("INGESTION_SOURCE")).agg(
        F.countDistinct("_feed").cast("int").alias("FEEDS"))
    name = file_name("INGESTION_SOURCE")
    return per_path.select(
        "INGESTION_SOURCE",
        name.alias("NOME_ARQUIVO"),
        product_of(name).alias("PRODUTO"),
        company_of(name).alias("EMPRESA"),
        company_id(company_of(name)).alias("ID_EMPRS"),
        company_display_name(company_of(name)).alias("NM_EMPRS"),
        "FEEDS")


def unlogged_cutoffs(accounts: DataFrame, log: DataFrame) -> DataFrame:
    per_cut = accounts.groupBy("ingestion_ref_date").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("ingestion_source").alias("PATHS"),
        F.min("ingestion_timestamp").alias("FIRST_LANDED"))
    out = per_cut.select(parse_compact("ingestion_ref_date").alias("CUTOFF"), "ROWS", "PATHS",
                         "FIRST_LANDED")
    if log is None:
        return out
    logged = log.select(F.col("dt_totalassunetl").alias("CUTOFF")).distinct()
    return out.join(logged, "CUTOFF", "left_anti")


# -- repeats and conflicts -----------------------------------------------------
def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal for equal rows (NULLs included) and different for all others."""
    def text(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(F.struct(value))
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0).cast(field.dataType)  # -0.0 equals 0.0
        return value.cast("string")

    # Each value follows its length, so no two rows read the same.
    parts = [F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-"))
             for f in df.schema.fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_summary(df: DataFrame, table: str) -> DataFrame:
    """Rows, groups of identical rows and rows beyond the first of each group.

    Rows are counted by their digest, so no row is shuffled whole.
    """
    groups = df.select(row_digest(df).alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("ROWS"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("DUPLICATE_GROUPS"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("EXTRA_ROWS"),
    ).select(F.lit(table).alias("TABLE_NAME"), "ROWS", "DUPLICATE_GROUPS", "EXTRA_ROWS")


AMOUNT_COLUMNS = ["vl_pagamento_min", "saldo_fechado", "sldo_crediario_pendente", "sldo_abertura",
                  "debito_total", "credito_total", "pagamento_total"]


def resent_invoices(accounts: DataFrame) -> DataFrame:
    """Invoices found under more than one landing path, and whether their content changed."""
    keyed = accounts.select(
        strip_padding("nm_conta").alias("ACCOUNT"),
        F.col("ingestion_ref_date").alias("DATA_CORTE"),
        "ingestion_source", "ingestion_timestamp",
        F.struct("data_vencimento", *AMOUNT_COLUMNS).alias("_version"))
    out = keyed.groupBy("ACCOUNT", "DATA_CORTE").agg(
        F.countDistinct("ingestion_source").alias("PATHS"),
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("_version").alias("VERSIONS"),
        F.min("ingestion_timestamp").alias("FIRST_LANDED"),
        F.max("ingestion_timestamp").alias("LAST_LANDED"))
    return out.filter(F.col("PATHS") > 1).select(
        "ACCOUNT", "DATA_CORTE", "PATHS", "ROWS", "VERSIONS",
        (F.col("VERSIONS") > 1).alias("CORRECTED"), "FIRST_LANDED", "LAST_LANDED")


def latest_invoices(accounts: DataFrame) -> DataFrame:
    """The copy of each invoice landed last; exact repeats collapse first."""
    rows = accounts.select(
        strip_padding("nm_conta").alias("ACCOUNT"),
        F.col("ingestion_ref_date").alias("DATA_CORTE"),
        F.col("ingestion_source").alias("INGESTION_SOURCE"),
        F.col("ingestion_timestamp").alias("INGESTION_TIMESTAMP"),
        F.col("data_vencimento").alias("DATA_VENCIMENTO"),
        *[F.col(c).alias(c.upper()) for c in AMOUNT_COLUMNS]).distinct()
    newest = rows.groupBy("ACCOUNT", "DATA_CORTE").agg(
        F.max("INGESTION_TIMESTAMP").alias("_newest"))
    cond = ((rows["ACCOUNT"].eqNullSafe(newest["ACCOUNT"]))
            & (rows["DATA_CORTE"] == newest["DATA_CORTE"])
            & (rows["INGESTION_TIMESTAMP"] == newest["_newest"]))
    return rows.join(newest, cond, "left_semi")


def conflicting_values(df: DataFrame, value: F.Column, count_name: str) -> DataFrame:
    keyed = df.select(strip_padding("nm_conta").alias("ACCOUNT"),
                      F.col("ingestion_ref_date").alias("DATA_CORTE"), value.alias("_v"))
    out = keyed.groupBy("ACCOUNT", "DATA_CORTE").agg(
        F.countDistinct("_v").alias(count_name), F.count(F.lit(1)).alias("ROWS"))
    return out.filter(F.col(count_name) > 1)


def conflicting_customers(customers: DataFrame) -> DataFrame:
    return conflicting_values(customers, digits_only("no_cpf"), "TAX_IDS")


def conflicting_barcodes(barcodes: DataFrame) -> DataFrame:
    return conflicting_values(barcodes, strip_padding("linha_imprimivel"), "LINES")


def master_conflicts(master: DataFrame) -> DataFrame:
    cur = master.filter(F.col("tmp_fim_validade").isNull()).select(
        F.col("cod_conta").alias("COD_CONTA"),
        F.col("cod_conta_origem").try_cast("decimal(38,9)").alias("_serial"))
    out = cur.groupBy("COD_CONTA").agg(
        F.countDistinct("_serial").alias("CURRENT_SERIALS"),
        F.min("_serial").alias("MIN_SERIAL"), F.max("_serial").alias("MAX_SERIAL"),
        F.count(F.lit(1)).alias("CURRENT_ROWS"))
    return out.filter(F.col("CURRENT_SERIALS") > 1)


# -- where rows go in one load --------------------------------------------------
def dropped_valid_invoices(valid: DataFrame, customers: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Valid invoices lacking a customer or a payment slip in their cut-off."""
    def keys(df, flag):
        return (df.select(strip_padding("NM_CONTA").alias("_acct"), F.col("DATA_CORTE").alias("_cut"))
                .distinct().withColumn(flag, F.lit(True)))
    v = valid.withColumns({"_acct": F.col("CONTA_CONTA"), "_cut": F.col("DATA_CORTE")})
    joined = (v.join(keys(customers, "_has_c"), ["_acct", "_cut"], "left")
              .join(keys(barcodes, "_has_b"), ["_acct", "_cut"], "left"))
    missing_c = F.col("_has_c").isNull()
    missing_b = F.col("_has_b").isNull()
    return joined.filter(missing_c | missing_b).select(
        "CONTA_CONTA", "CYCLE_DATE", "DATA_CORTE", "NOME_ARQUIVO",
        missing_c.alias("MISSING_CUSTOMER"), missing_b.alias("MISSING_BARCODE"))


def orphan_transactions(staged_transactions: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Staged transactions without an invoice header of their account and cut-off."""
    heads = staged_accounts.select(strip_padding("NM_CONTA").alias("_acct"),
                                   F.col("DATA_CORTE").alias("_cut")).distinct()
    txn = staged_transactions.withColumns({"_acct": strip_padding("NM_CONTA"),
                                           "_cut": F.col("DATA_CORTE")})
    cond = (txn["_acct"] == heads["_acct"]) & (txn["_cut"] == heads["_cut"])
    orphans = txn.join(heads, cond, "left_anti")
    return orphans.groupBy(F.col("_acct").alias("ACCOUNT"), F.col("_cut").alias("DATA_CORTE")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum("VLR__TRANSACAO_ORIGINAL").cast("decimal(38,9)").alias("AMOUNT"),
        F.countDistinct("NOME_ARQUIVO_RESUMIDO").alias("FILES"))


def summary_key_collisions(summary: DataFrame) -> DataFrame:
    """Summary rows of one run that share the upsert key (CYCLE_DATE, ACC_SERNO).

    Such rows replace each other's stored copies on the next upsert.  The
    distinct tax ids, payment slips, files and accounts behind each key tell
    why they collide: a conflicting customer or slip, a resent file, or two
    accounts sharing a serial.
    """
    per = summary.groupBy("CYCLE_DATE", "ACC_SERNO").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("CPF").alias("TAX_IDS"),
        F.countDistinct("CD_BARRAFATURA").alias("SLIPS"),
        F.countDistinct("NM_ARQORI").alias("FILES"),
        F.countDistinct("CONTA").alias("ACCOUNTS"))
    return per.filter(F.col("ROWS") > 1)


def billing_window_violations(routed_statements: DataFrame) -> DataFrame:
    ready = take_route(routed_statements, C.ROUTE_STATEMENT)
    d = F.col("TRANSACAO_TRXN_DATE")
    return ready.filter(d.isNotNull() & ((d < F.col("BILLING_DATE_INI")) | (d > F.col("BILLING_DATE_FIM")))
                        ).select("CONTA_CONTA", "CYCLE_DATE", "TRANSACAO_TRXN_DATE",
                                 "BILLING_DATE_INI", "BILLING_DATE_FIM", "TRANSACAO_AMT_TRXN",
                                 "NOME_ARQUIVO")


# -- single-table views ---------------------------------------------------------
def hot_accounts(transactions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` accounts by transaction rows (a top-k report), with card counts and share.

    Counts aggregate partially before the shuffle; the top-k keeps ``top`` rows
    per task; the table's row count is a scalar subquery.
    """
    total = transactions.agg(F.count(F.lit(1))).scalar()
    per = (transactions.select(strip_padding("nm_conta").alias("ACCOUNT"),
                               strip_padding("nm_cartao").alias("_card"))
           .filter(F.col("ACCOUNT").isNotNull())
           .groupBy("ACCOUNT").agg(F.count(F.lit(1)).alias("ROWS"),
                                   F.countDistinct("_card").alias("CARDS")))
    best = per.orderBy(F.col("ROWS").desc(), F.col("ACCOUNT").asc()).limit(top)
    w = Window.orderBy(F.col("ROWS").desc(), F.col("ACCOUNT").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("RANK"), "ACCOUNT", "ROWS", "CARDS",
        (F.col("ROWS") / total).cast("double").alias("SHARE"))


def legacy_date_text(accounts: DataFrame) -> DataFrame:
    per = accounts.filter(F.col("data_vencimento").isNotNull()).groupBy(
        F.col("data_vencimento").alias("DUE_DATE")).agg(F.count(F.lit(1)).alias("ROWS"))
    return per.select("DUE_DATE", compact_date("DUE_DATE").alias("CYCLE_DATE"),
                      legacy_cycle_text(compact_date("DUE_DATE")).alias("LEGACY_CYCLE_DATE"),
                      "ROWS")


def safe_cast_accounts(accounts: DataFrame) -> DataFrame:
    per = accounts.groupBy(F.col("nm_conta").alias("NM_CONTA")).agg(F.count(F.lit(1)).alias("ROWS"))
    return per.select("NM_CONTA", whole_number("NM_CONTA").alias("ACCOUNT_NUMBER"), "ROWS")


# Upper-case letters, lower-case letters and digits, masked one for one.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_DIGITS = "0123456789"


def mask_text(c: F.Column) -> F.Column:
    return F.translate(c, ASCII_UPPER + ASCII_LOWER + ASCII_DIGITS,
                       "X" * 26 + "x" * 26 + "n" * 10)


def pii_mask(customers: DataFrame) -> DataFrame:
    """Customer feed with account and tax id masked; the personal-data tags stay."""
    from cyclebook.sources.contracts import PERSONAL
    return customers.select(
        "ingestion_source", "ingestion_ref_date", "ingestion_timestamp",
        mask_text(F.col("nm_conta")).alias("nm_conta", metadata=PERSONAL),
        mask_text(F.col("no_cpf")).alias("no_cpf", metadata=PERSONAL))


def current_account_serials(master: DataFrame) -> DataFrame:
    return current_serials(master)


# -- feed profile -------------------------------------------------------------
def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, exact distinct values, padded values and longest text.

    Every row is unpivoted into (column, value as text) pairs and grouped per
    column and value; partial aggregation keeps each task's shuffle output to
    its distinct values.  Values are compared as text, which is exact for
    every type the feeds use (the session zone is UTC).
    """
    items = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        items.append(F.struct(
            F.lit(f.name).alias("c"),
            c.cast("string").alias("v"),
            F.lit(is_text).alias("t")))
    long = df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")
    # A value counted zero times keeps the columns of an empty table in the profile.
    columns = df.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("c"), F.lit(None).cast("string").alias("v"),
                 F.lit(isinstance(f.dataType, T.StringType)).alias("t"), F.lit(0).cast("bigint").alias("n"))
        for f in df.schema.fields])).alias("_i")).select("_i.*")
    per_value = long.groupBy("c", "v", "t").agg(F.count(F.lit(1)).alias("n")).unionByName(columns)
    text_v = F.col("t") & F.col("v").isNotNull()
    out = per_value.groupBy("c").agg(
        F.sum("n").cast("bigint").alias("ROWS"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("NULLS"),
        F.count("v").alias("DISTINCT_VALUES"),
        F.max("t").alias("_text"),
        F.coalesce(F.sum(F.when(text_v & has_padding("v"), F.col("n"))), F.lit(0)).cast("bigint").alias("_padded"),
        F.max(F.when(text_v, F.char_length("v"))).cast("int").alias("_maxlen"))
    return out.select(
        F.lit(table).alias("TABLE_NAME"), F.col("c").alias("COLUMN_NAME"), "ROWS", "NULLS",
        "DISTINCT_VALUES",
        F.when(F.col("_text"), F.col("_padded")).cast("bigint").alias("PADDED"),
        F.when(F.col("_text"), F.coalesce(F.col("_maxlen"), F.lit(0))).cast("int").alias("MAX_LENGTH"))


# -- notices the exact routing phrases miss -------------------------------------
NOTICE_PHRASES = {"replacement": C.CARD_REPLACED_PHRASE, "waiver": C.FEE_WAIVER_PHRASE}


def fold_text(text: str | None) -> str | None:
    """NFKD-decomposed, combining marks removed, lower-cased, leading space removed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower().lstrip()


def folded_notice_udf():
    """A vectorised UDF naming the notice a description is once folded.

    Built as a closure over plain values so executors need nothing but the
    standard library to run it.
    """
    folded = {name: fold_text(p) for name, p in NOTICE_PHRASES.items()}

    def label(desc: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            d = ud.normalize("NFKD", text)
            f = "".join(ch for ch in d if not ud.combining(ch)).lower().lstrip()
            for name, phrase in folded.items():
                if f.startswith(phrase):
                    return name
            return None
        return desc.map(one)

    return F.pandas_udf(label, "string")


# Descriptions whose first non-blank characters are plain ASCII that cannot
# begin either folded phrase ("ca..." or "is...") are settled in the JVM; only
# the rest go through the folding UDF.  Folding leaves ASCII letters and digits
# as they are (apart from case), so the test is exact.
CANNOT_BE_NOTICE = r"^\s*([A-BD-HJ-Za-bd-hj-z0-9]|[Cc][A-Za-z0-9&&[^Aa]]|[Ii][A-Za-z0-9&&[^Ss]])"


def near_miss_descriptions(transactions: DataFrame) -> DataFrame:
    """Notices that match a routing phrase only after folding, per phrase."""
    desc = F.col("desc_transacao")
    exact = {"replacement": desc.startswith(C.CARD_REPLACED_PHRASE),
             "waiver": desc.startswith(C.FEE_WAIVER_PHRASE)}
    candidates = transactions.filter(desc.isNotNull() & ~desc.rlike(CANNOT_BE_NOTICE))
    tagged = candidates.select(folded_notice_udf()(desc).alias("PHRASE"), desc,
                               "vlr_transacao_original")
    misses = tagged.filter(
        ((F.col("PHRASE") == "replacement") & ~F.coalesce(exact["replacement"], F.lit(False)))
        | ((F.col("PHRASE") == "waiver") & ~F.coalesce(exact["waiver"], F.lit(False))))
    counts = misses.groupBy("PHRASE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(F.col("vlr_transacao_original") == 0, 1)).alias("ZERO_AMOUNT"))
    phrases = transactions.sparkSession.createDataFrame(
        [(p,) for p in NOTICE_PHRASES], "PHRASE string")
    return (F.broadcast(phrases).join(counts, "PHRASE", "left")
            .select("PHRASE", F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"),
                    F.coalesce("ZERO_AMOUNT", F.lit(0)).cast("bigint").alias("ZERO_AMOUNT")))


# -- source checks ----------------------------------------------------------------
def source_scan(inputs: Inputs) -> DataFrame:
    """Row count and declared-schema check of each feed."""
    spark = inputs.accounts.sparkSession
    checks = spark.createDataFrame(
        [(f, not schema_problems(inputs.feed(f), FEED_SCHEMAS[f])) for f in FEEDS],
        "FEED string, SCHEMA_OK boolean")
    counts = reduce(DataFrame.unionByName, [
        inputs.feed(f).select(F.lit(f).alias("FEED")) for f in FEEDS]).groupBy("FEED").agg(
        F.count(F.lit(1)).alias("ROW_COUNT"))
    return (F.broadcast(checks).join(counts, "FEED", "left")
            .select("FEED", F.coalesce("ROW_COUNT", F.lit(0)).cast("bigint").alias("ROW_COUNT"),
                    "SCHEMA_OK"))
