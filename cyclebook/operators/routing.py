"""Validation and routing of invoices, transactions and statements.

Each router labels every input row with the first business rule it meets
(NULL comparisons count as not met), so its routes partition its input.  The
accepted route feeds statements; the others feed reject tables and control
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.amounts import as_amount, signed_amount
from cyclebook.functions.dates import billing_start, compact_date, load_time
from cyclebook.functions.text import strip_padding
from cyclebook.operators.joins import ROWS_PER_SALT, salted_join
from cyclebook.sources.contracts import CONTRACTS, enforce

# Invoice amounts: router column <- staged column, in contract order.
INVOICE_AMOUNTS = [
    ("CONTA_TOTAL_CREDITS", "CREDITO_TOTAL"),
    ("CONTA_TOTAL_DEBITS", "DEBITO_TOTAL"),
    ("CONTA_MINDUEAMOUNT", "VL_PAGAMENTO_MIN"),
    ("CONTA_TOTAL_PAYMETNS", "PAGAMENTO_TOTAL"),
    ("CONTA_OPENING_BALANCE", "SLDO_ABERTURA"),
    ("CONTA_CLOSING_BALANCE", "SALDO_FECHADO"),
    ("CONTA_INSTALMENT_AMT", "SLDO_CREDIARIO_PENDENTE"),
]
INVOICE_COLUMNS = (["CONTA_CONTA", "BILLING_DATE_INI", "BILLING_DATE_FIM"]
                   + [a for a, _ in INVOICE_AMOUNTS] + ["DT_CARGA", "SERNO_ODS"])
TRANSACTION_COLUMNS = ["TRANSACAO_CONTA", "TRANSACAO_CARTAO", "TRANSACAOI_TRXN_DATE",
                       "DESCR_1", "TRANSACAO_DESCR_2", "TRANSACAO_AMT_TRXN"]


def current_serials(master: DataFrame) -> DataFrame:
    """Distinct (COD_CONTA, SERNO_ODS) of current master rows; serials read as numbers."""
    current = master.filter(F.col("tmp_fim_validade").isNull()).select(
        F.col("cod_conta").alias("COD_CONTA"),
        F.col("cod_conta_origem").try_cast("decimal(38,9)").alias("SERNO_ODS"))
    # Partitioned once by account: the distinct and the lookup join share it.
    return current.repartition("COD_CONTA").distinct()


def invoice_route(serial, closing) -> F.Column:
    lo, hi = F.lit(C.SMALL_BALANCE_LOW), F.lit(C.SMALL_BALANCE_HIGH)
    return (F.when(serial.isNotNull() & ((closing > hi) | (closing < lo)), C.ROUTE_VALID)
            .when((closing >= lo) & (closing <= hi), C.ROUTE_SMALL_BALANCE)
            .when(serial.isNull(), C.ROUTE_UNKNOWN_ACCOUNT)
            .otherwise(C.ROUTE_INVOICE_DEFAULT))


def route_invoices(staged: DataFrame, master: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Label each de-duplicated staged invoice with its route.

    Exact repeats are removed before trimming.  The staged rows are hash
    partitioned once by the trimmed account: the de-duplication (grouped by all
    columns, the account among them) and the master lookup both reuse that
    partitioning, so the invoices are shuffled a single time.
    """
    keyed = staged.withColumn("CONTA_CONTA", strip_padding("NM_CONTA"))
    deduped = keyed.repartition("CONTA_CONTA").distinct()
    return route_distinct_invoices(deduped, master, load_time(run_ts))


def route_distinct_invoices(deduped: DataFrame, master: DataFrame, loaded_at: F.Column) -> DataFrame:
    """Route staged invoices that are already free of exact repeats.

    ``deduped`` may be a stream; the master is a static lookup.
    """
    if "CONTA_CONTA" not in deduped.columns:
        deduped = deduped.withColumn("CONTA_CONTA", strip_padding("NM_CONTA"))
    invoices = deduped.select(
        compact_date("DATA_VENCIMENTO").alias("OUT_CYCLE_DATE"),
        F.col("CONTA_CONTA"),
        billing_start("DATA_CORTE").alias("BILLING_DATE_INI"),
        F.col("DATA_CORTE").cast("string").alias("BILLING_DATE_FIM"),
        *[as_amount(src).alias(dst) for dst, src in INVOICE_AMOUNTS],
        loaded_at.alias("DT_CARGA"),
        F.col("DATA_CORTE"),
        F.col("NOME_ARQUIVO_RESUMIDO").alias("NOME_ARQUIVO"),
        F.col("PRODUTO"), F.col("EMPRESA"),
    )
    return route_with_master(invoices, master)


def route_with_master(invoices: DataFrame, master: DataFrame) -> DataFrame:
    """Look up each invoice's account serials in a master and label it with its route."""
    serials = current_serials(master)
    joined = invoices.join(serials, invoices["CONTA_CONTA"] == serials["COD_CONTA"], "left")
    routed = joined.withColumn(
        "ROUTE_GROUP", invoice_route(F.col("SERNO_ODS"), F.col("CONTA_CLOSING_BALANCE")))
    return enforce(routed.drop("COD_CONTA"), "route_invoices")


def transaction_route(desc, amount) -> F.Column:
    """First-26 and first-24 character prefixes compared exactly.

    Trimming a prefix of the phrase's own length can only equal the phrase when
    the prefix already is the phrase, so a starts-with test is the same rule.
    """
    return (F.when(desc.startswith(C.CARD_REPLACED_PHRASE) & (amount == 0), C.ROUTE_REJECTED_ZERO)
            .when(desc.startswith(C.FEE_WAIVER_PHRASE) | (amount != 0), C.ROUTE_PRINTED)
            .otherwise(C.ROUTE_TRANSACTION_DEFAULT))


def route_transactions(staged: DataFrame) -> DataFrame:
    """Normalise, sign and label each staged transaction; repeats stay.

    A map-only step: no shuffle.
    """
    amount = signed_amount("VLR__TRANSACAO_ORIGINAL", "SINAL_VLR_TRANSACAO")
    out = staged.select(
        strip_padding("NM_CONTA").alias("TRANSACAO_CONTA"),
        strip_padding("NM_CARTAO").alias("TRANSACAO_CARTAO"),
        compact_date("DATA_TRANSACAO").alias("TRANSACAOI_TRXN_DATE"),
        F.lit(None).cast("string").alias("DESCR_1"),
        F.col("DESC_TRANSACAO").alias("TRANSACAO_DESCR_2"),
        amount.alias("TRANSACAO_AMT_TRXN"),
        transaction_route(F.col("DESC_TRANSACAO"), amount).alias("ROUTE_GROUP"),
        F.col("DATA_CORTE"),
        F.col("NOME_ARQUIVO_RESUMIDO").alias("NOME_ARQUIVO"),
        F.col("PRODUTO"), F.col("EMPRESA"),
    )
    return enforce(out, "route_transactions")


def take_route(routed: DataFrame, label: str) -> DataFrame:
    return routed.filter(F.col("ROUTE_GROUP") == F.lit(label)).drop("ROUTE_GROUP")


def valid_invoices(routed_invoices: DataFrame) -> DataFrame:
    out = take_route(routed_invoices, C.ROUTE_VALID).withColumnRenamed("OUT_CYCLE_DATE", "CYCLE_DATE")
    return enforce(out, "valid_invoices")


def printable_transactions(routed_transactions: DataFrame) -> DataFrame:
    return enforce(take_route(routed_transactions, C.ROUTE_PRINTED), "printable_transactions")


def unknown_accounts(routed_invoices: DataFrame) -> DataFrame:
    out = take_route(routed_invoices, C.ROUTE_UNKNOWN_ACCOUNT).select(
        F.col("OUT_CYCLE_DATE").alias("CYCLE_DATE"), *INVOICE_COLUMNS)
    return enforce(out, "unknown_accounts")


def small_balances(routed_invoices: DataFrame) -> DataFrame:
    out = take_route(routed_invoices, C.ROUTE_SMALL_BALANCE).select(
        F.col("OUT_CYCLE_DATE").alias("CYCLE_DATE"),
        *[c for c in INVOICE_COLUMNS if c != "SERNO_ODS"],
        F.col("SERNO_ODS").alias("ODS_CONTA_SERNO"))
    return enforce(out, "small_balances")


def rejected_transactions(routed_transactions: DataFrame) -> DataFrame:
    out = take_route(routed_transactions, C.ROUTE_REJECTED_ZERO).select(*TRANSACTION_COLUMNS)
    return enforce(out, "rejected_transactions")


def statement_pairs(valid: DataFrame, customers: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Valid invoices with their customer tax id and payment-slip line.

    Inner joins on (trimmed account, cut-off date): an invoice without either
    disappears and repeated customer or slip rows multiply it.  All three
    inputs are hash partitioned on the same key, so the two joins share one
    exchange per input.
    """
    cust = customers.select(strip_padding("NM_CONTA").alias("_acct"),
                            F.col("DATA_CORTE").alias("_cut"),
                            F.col("NO_CPF").alias("CLIENTE_CPF"))
    bars = barcodes.select(strip_padding("NM_CONTA").alias("_acct"),
                           F.col("DATA_CORTE").alias("_cut"),
                           strip_padding("LINHA_IMPRIMIVEL").alias("LINHA_DIGITAVEL"))
    v = valid.withColumns({"_acct": F.col("CONTA_CONTA"), "_cut": F.col("DATA_CORTE")})
    return v.join(cust, ["_acct", "_cut"], "inner").join(bars, ["_acct", "_cut"], "inner")


def _transaction_side(printable: DataFrame) -> DataFrame:
    return printable.select(
        F.col("TRANSACAO_CONTA").alias("_acct"), F.col("DATA_CORTE").alias("_cut"), "TRANSACAO_CARTAO",
        F.col("TRANSACAOI_TRXN_DATE").alias("TRANSACAO_TRXN_DATE"),
        "DESCR_1", "TRANSACAO_DESCR_2", "TRANSACAO_AMT_TRXN")


def transaction_keys(printable: DataFrame) -> DataFrame:
    """Distinct (account, cut-off) of printable transactions.

    Partial aggregation collapses a heavy account to one row per task before
    the shuffle, so this side stays small whatever the skew.
    """
    return printable.select(F.col("TRANSACAO_CONTA").alias("_acct"),
                            F.col("DATA_CORTE").alias("_cut")).distinct()


def route_statements(valid: DataFrame, printable: DataFrame, customers: DataFrame,
                     barcodes: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """One row per statement pair and matching printable transaction, or one
    row with NULL transaction columns when none matches.

    One outer join that shuffles each side once; heavy accounts are salted, so
    no skewed key lands in a single task.
    """
    return route_statements_from_pairs(statement_pairs(valid, customers, barcodes), printable, rows_per_salt)


def route_statements_from_pairs(pairs: DataFrame, printable: DataFrame,
                                rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """route_statements from already joined statement pairs (see ``statement_pairs``)."""
    txn = _transaction_side(printable).withColumn("ROUTE_GROUP", F.lit(C.ROUTE_STATEMENT))
    # Account and cut-off travel once, as the join's keys.
    routed = salted_join(txn, pairs.drop("CONTA_CONTA", "DATA_CORTE"), ["_acct", "_cut"], "right", rows_per_salt).withColumns({
        "CONTA_CONTA": F.col("_acct"), "DATA_CORTE": F.col("_cut"),
        "TRANSACAO_CONTA": F.when(F.col("ROUTE_GROUP").isNotNull(), F.col("_acct")),
        "ROUTE_GROUP": F.coalesce("ROUTE_GROUP", F.lit(C.ROUTE_NO_TRANSACTIONS))})
    return enforce(routed.select(*CONTRACTS["route_statements"].fieldNames()), "route_statements")


def invoices_without_transactions(routed_statements: DataFrame) -> DataFrame:
    out = take_route(routed_statements, C.ROUTE_NO_TRANSACTIONS).select(
        "CONTA_CONTA", F.col("SERNO_ODS").alias("SERNO"), "BILLING_DATE_INI", "BILLING_DATE_FIM",
        *[a for a, _ in INVOICE_AMOUNTS], "DT_CARGA", "CLIENTE_CPF", "LINHA_DIGITAVEL",
        F.col("SERNO_ODS").alias("ODS_CONTA_SERNO"))
    return enforce(out, "invoices_without_transactions")
