"""Audits that explain a load: what became of each invoice, and whether amounts agree.

Every audit aggregates by its finest key first, so an account with a large part
of all transactions is spread over tasks before its rows meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.dates import load_time
from cyclebook.functions.text import strip_padding

#: Leaves room for the differences of three amounts.
WIDE = "decimal(36,9)"
MONEY = "decimal(38,9)"

STATEMENT = {"CONTA": "CONTA_CONTA", "CYCLE_DATE": "CYCLE_DATE", "DATA_CORTE": "DATA_CORTE",
             "NM_ARQORI": "NOME_ARQUIVO", "TOTAL_DEBITS": "CONTA_TOTAL_DEBITS",
             "TOTAL_CREDITS": "CONTA_TOTAL_CREDITS", "TOTAL_PAYMETNS": "CONTA_TOTAL_PAYMETNS"}
PRINTED_LINE = ["TRANSACAO_CARTAO", "TRANSACAO_TRXN_DATE", "TRANSACAO_DESCR_2", "TRANSACAO_AMT_TRXN"]


def detail_reconciliation(routed_statements: DataFrame) -> DataFrame:
    """Per statement, the printed transactions' total against the invoice's own totals.

    REPEATED_ROWS counts printed rows beyond the first of each group equal in
    card, date, description and amount.  A statement without transactions has
    no detail rows and a printed total of 0.
    """
    keys = [F.col(src).alias(name) for name, src in STATEMENT.items()]
    printed = (F.col("ROUTE_GROUP") == C.ROUTE_STATEMENT).alias("_printed")
    lines = routed_statements.groupBy(*keys, printed, *PRINTED_LINE).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TRANSACAO_AMT_TRXN").alias("_sum"))
    totals = lines.groupBy(*STATEMENT).agg(
        F.sum(F.when(F.col("_printed"), F.col("_n")).otherwise(0)).alias("DETAIL_ROWS"),
        F.coalesce(F.sum(F.when(F.col("_printed"), F.col("_sum"))), F.lit(0)).cast(MONEY).alias("PRINTED_TOTAL"),
        F.sum(F.when(F.col("_printed"), F.col("_n") - 1).otherwise(0)).alias("REPEATED_ROWS"))
    debits, credits, payments = (F.col(c).cast(WIDE) for c in ("TOTAL_DEBITS", "TOTAL_CREDITS", "TOTAL_PAYMETNS"))
    return totals.withColumn("INVOICE_TOTAL", (debits - credits - payments).cast(MONEY)) \
        .withColumn("DIFFERENCE", (F.col("PRINTED_TOTAL").cast(WIDE) - F.col("INVOICE_TOTAL").cast(WIDE)).cast(MONEY)) \
        .select(*STATEMENT, "DETAIL_ROWS", "PRINTED_TOTAL", "INVOICE_TOTAL", "DIFFERENCE", "REPEATED_ROWS")


def orphan_cycle_drift(staged_transactions: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Transactions without an invoice of their cut-off, and whether a neighbouring cut-off has one.

    The neighbours are the next smaller and next larger cut-off among all these
    rows.  An invoice there points to a file sent under the wrong date.
    """
    account, cutoff = strip_padding("NM_CONTA").alias("ACCOUNT"), F.col("DATA_CORTE")
    counted = staged_transactions.groupBy(account, cutoff, F.col("NOME_ARQUIVO_RESUMIDO").alias("NOME_ARQUIVO")) \
        .agg(F.count(F.lit(1)).alias("ROWS"))
    invoices = staged_accounts.select(account, cutoff).distinct()
    by_date = Window.orderBy("DATA_CORTE")  # one row per calendar date
    dates = counted.select("DATA_CORTE").unionByName(invoices.select("DATA_CORTE")).distinct() \
        .select("DATA_CORTE", F.lag("DATA_CORTE").over(by_date).alias("_before"),
                F.lead("DATA_CORTE").over(by_date).alias("_after"))
    before = invoices.select("ACCOUNT", F.col("DATA_CORTE").alias("_before"), F.col("DATA_CORTE").alias("INVOICE_BEFORE"))
    after = invoices.select("ACCOUNT", F.col("DATA_CORTE").alias("_after"), F.col("DATA_CORTE").alias("INVOICE_AFTER"))
    return counted.join(invoices, ["ACCOUNT", "DATA_CORTE"], "left_anti").join(dates, "DATA_CORTE", "left") \
        .join(before, ["ACCOUNT", "_before"], "left").join(after, ["ACCOUNT", "_after"], "left") \
        .select("ACCOUNT", "DATA_CORTE", "NOME_ARQUIVO", "INVOICE_BEFORE", "INVOICE_AFTER", "ROWS")


def invoice_outcomes(routed_invoices: DataFrame, routed_statements: DataFrame) -> DataFrame:
    """One outcome per account and cut-off: the furthest that any of its invoice rows got."""
    def has(label: str) -> F.Column:
        return F.max(F.col("ROUTE_GROUP") == label)

    invoices = routed_invoices.groupBy(F.col("CONTA_CONTA").alias("ACCOUNT"), "DATA_CORTE").agg(
        F.count(F.lit(1)).alias("INVOICE_ROWS"), F.count_distinct("NOME_ARQUIVO").alias("FILES"),
        has(C.ROUTE_VALID).alias("_valid"), has(C.ROUTE_SMALL_BALANCE).alias("_small"),
        has(C.ROUTE_UNKNOWN_ACCOUNT).alias("_unknown"))
    statements = routed_statements.groupBy(F.col("CONTA_CONTA").alias("ACCOUNT"), "DATA_CORTE") \
        .agg(has(C.ROUTE_STATEMENT).alias("_printed"))
    outcome = (F.when(F.col("_printed"), C.ROUTE_STATEMENT)
               .when(F.col("_printed").isNotNull(), C.ROUTE_NO_TRANSACTIONS)
               .when(F.col("_valid"), C.ROUTE_VALID)
               .when(F.col("_small"), C.ROUTE_SMALL_BALANCE)
               .when(F.col("_unknown"), C.ROUTE_UNKNOWN_ACCOUNT)
               .otherwise(C.ROUTE_INVOICE_DEFAULT))
    return invoices.join(statements, ["ACCOUNT", "DATA_CORTE"], "left") \
        .select("ACCOUNT", "DATA_CORTE", outcome.alias("OUTCOME"), "INVOICE_ROWS", "FILES")


def balance_continuity(latest: DataFrame) -> DataFrame:
    """Opening balance of each current invoice against the closing balance of the account's previous one."""
    invoices = latest.filter("ACCOUNT is not null")
    cycles = invoices.select("ACCOUNT", "DATA_CORTE").distinct() \
        .withColumn("PREVIOUS_CUTOFF", F.lag("DATA_CORTE").over(Window.partitionBy("ACCOUNT").orderBy("DATA_CORTE")))
    previous = invoices.select("ACCOUNT", F.col("DATA_CORTE").alias("PREVIOUS_CUTOFF"),
                               F.col("SALDO_FECHADO").alias("PREVIOUS_CLOSING"))
    return invoices.select("ACCOUNT", "DATA_CORTE", F.col("SLDO_ABERTURA").alias("OPENING_BALANCE")) \
        .join(cycles, ["ACCOUNT", "DATA_CORTE"]).join(previous, ["ACCOUNT", "PREVIOUS_CUTOFF"], "left") \
        .select("ACCOUNT", "DATA_CORTE", "PREVIOUS_CUTOFF", "OPENING_BALANCE", "PREVIOUS_CLOSING",
                (F.col("OPENING_BALANCE").cast(WIDE) - F.col("PREVIOUS_CLOSING").cast(WIDE)).cast(MONEY).alias("GAP"))


def summary_history(stored: DataFrame, summary: DataFrame) -> DataFrame:
    """Every summary row ever stored, with the time a later load replaced it (null while current).

    A load replaces all earlier rows whose cycle date and account serial it
    holds.  The rows with DT_CARGA <= T and REPLACED_AT null or > T are the
    summary as it stood at T.
    """
    rows = stored.select(*[F.col(c.lower()).alias(c) for c in summary.columns]).unionByName(summary)
    key = ["CYCLE_DATE", "ACC_SERNO"]
    loads = rows.select(*key, "DT_CARGA").distinct() \
        .withColumn("REPLACED_AT", F.lead("DT_CARGA").over(Window.partitionBy(*key).orderBy("DT_CARGA"))) \
        .select(*[F.col(c).alias(f"_{c}") for c in (*key, "DT_CARGA")], "REPLACED_AT")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*key, "DT_CARGA")]
    return rows.join(loads, same).select(*summary.columns, "REPLACED_AT")


def summary_as_of(stored: DataFrame, when: dt.datetime) -> DataFrame:
    """The summary as it stood at ``when``, from the rows of every load: those of the newest load of their key by then.

    ``when`` is an instant; loads carry the local wall clock.
    """
    key = ["CYCLE_DATE", "ACC_SERNO"]
    before = stored.filter(F.col("DT_CARGA") <= load_time(when))
    newest = before.groupBy(*key).agg(F.max("DT_CARGA").alias("_newest")).select(*[F.col(c).alias(f"_{c}") for c in key], "_newest")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return before.join(newest, [*same, F.col("DT_CARGA") == F.col("_newest")], "left_semi")


def summary_changes(history: DataFrame) -> DataFrame:
    """Rows that each load deleted from and inserted into the stored summary, from ``summary_history``.

    Load time and file name do not count as content: a row that a load stores again
    unchanged cancels itself out.  Applied in order of LOAD_TS, deletes first, the
    changes keep a copy of the summary in step with it.
    """
    content = [c for c in history.columns if c not in ("DT_CARGA", "NM_ARQORI", "REPLACED_AT")]
    stored = history.select(F.col("DT_CARGA").alias("LOAD_TS"), *content, F.lit(1).alias("_n"))
    replaced = history.filter("REPLACED_AT is not null").select(F.col("REPLACED_AT").alias("LOAD_TS"), *content, F.lit(-1).alias("_n"))
    net = stored.unionByName(replaced).groupBy("LOAD_TS", *content).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    return net.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))) \
        .select("LOAD_TS", F.when(F.col("_n") > 0, "INSERT").otherwise("DELETE").alias("OPERATION"), *content)
