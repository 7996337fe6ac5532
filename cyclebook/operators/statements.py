"""Statement summary and statement detail from routed statements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.amounts import negate
from cyclebook.functions.companies import company_id
from cyclebook.operators.keys import global_rank
from cyclebook.operators.routing import take_route
from cyclebook.sources.contracts import enforce

IN_SUMMARY = "_in_summary"


def _summary_columns() -> list[F.Column]:
    return [
        F.col("CYCLE_DATE"),
        F.col("CLIENTE_CPF").alias("CPF"),
        F.col("CONTA_CONTA").alias("CONTA"),
        F.lit(0).cast("bigint").alias("SERNO"),
        F.col("SERNO_ODS").alias("ACC_SERNO"),
        F.col("BILLING_DATE_INI"), F.col("BILLING_DATE_FIM"),
        F.col("CONTA_TOTAL_CREDITS").alias("TOTAL_CREDITS"),
        F.col("CONTA_TOTAL_DEBITS").alias("TOTAL_DEBITS"),
        F.col("CONTA_TOTAL_PAYMETNS").alias("TOTAL_PAYMETNS"),
        negate("CONTA_OPENING_BALANCE").alias("OPENING_BALANCE"),
        negate("CONTA_CLOSING_BALANCE").alias("CLOSING_BALANCE"),
        negate("CONTA_MINDUEAMOUNT").alias("MINDUEAMOUNT"),
        negate("CONTA_INSTALMENT_AMT").alias("INSTALMENT_AMT"),
        F.col("DT_CARGA"),
        F.col("LINHA_DIGITAVEL").alias("CD_BARRAFATURA"),
        F.col("NOME_ARQUIVO").alias("NM_ARQORI"),
        F.col("PRODUTO").alias("NM_PRODFAT"),
        company_id("EMPRESA").alias("ID_EMPRS"),
    ]


def statement_summary(routed_statements: DataFrame) -> DataFrame:
    """One row per distinct statement-ready invoice, balances as printed.

    Minimum due, opening, closing and instalment balances change sign; credits,
    debits and payments keep theirs.
    """
    ready = take_route(routed_statements, C.ROUTE_STATEMENT)
    return enforce(ready.select(*_summary_columns()).distinct(), "statement_summary")


def statement_summary_from_pairs(pairs: DataFrame, txn_keys: DataFrame) -> DataFrame:
    """The same summary without expanding invoices by their transactions.

    A statement pair is ready when any printable transaction shares its
    account and cut-off, so a semi join against the distinct transaction keys
    replaces the one-row-per-transaction join followed by de-duplication.
    The join's keys stay until repeats are gone, so these are found without
    another shuffle.
    """
    keys = ["_acct", "_cut"]
    ready = pairs.join(txn_keys, keys, "left_semi")
    return enforce(ready.select(*_summary_columns(), *keys).distinct().drop(*keys), "statement_summary")


def mark_summary_rows(pairs: DataFrame, txn_keys: DataFrame) -> DataFrame:
    """Add ``IN_SUMMARY``: true on one statement pair for each row of the summary.

    Pairs come from their joins partitioned by account and cut-off, so marking
    them there takes no shuffle of its own.
    """
    keys = ["_acct", "_cut"]
    same = Window.partitionBy(*keys, F.struct(*_summary_columns())).orderBy("_acct")
    return pairs.join(txn_keys.withColumn("_printed", F.lit(True)), keys, "left") \
        .withColumn(IN_SUMMARY, F.col("_printed").isNotNull() & (F.row_number().over(same) == 1)).drop("_printed")


def marked_summary(pairs: DataFrame) -> DataFrame:
    """The summary of pairs that ``mark_summary_rows`` has marked; needs no shuffle."""
    return enforce(pairs.filter(IN_SUMMARY).select(*_summary_columns()), "statement_summary")


def detail_rows(routed_statements: DataFrame) -> DataFrame:
    """Printed transactions of statement-ready invoices, before keys are assigned."""
    ready = take_route(routed_statements, C.ROUTE_STATEMENT)
    return ready.select(
        F.col("CYCLE_DATE"),
        F.col("CLIENTE_CPF").alias("CPF"),
        F.col("TRANSACAO_CONTA").alias("CONTA"),
        F.col("TRANSACAO_CARTAO").alias("CARTAO"),
        F.col("TRANSACAO_TRXN_DATE").alias("TRXN_DATE"),
        F.col("DESCR_1"),
        F.col("TRANSACAO_DESCR_2").alias("DESCR_2"),
        F.col("TRANSACAO_AMT_TRXN").alias("AMT_TRXN"),
        F.col("SERNO_ODS").alias("CACCSERNO"),
        F.col("DT_CARGA"),
        F.col("NOME_ARQUIVO").alias("NM_ARQORI"),
        F.col("PRODUTO").alias("NM_PRODFAT"),
        company_id("EMPRESA").alias("ID_EMPRS"),
    )


def key_base(stored_max: int | None) -> int:
    """Keys of a new batch start above the larger of the base and the stored maximum."""
    return max(C.DETAIL_KEY_BASE, stored_max or 0)


def statement_detail(routed_statements: DataFrame, base: int = C.DETAIL_KEY_BASE,
                     partitions: int | None = None,
                     keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Detail rows with gap-free keys base+1..base+N.

    Rows ranked r = 1..N by account, card and transaction date (NULLs first)
    get base + N - r + 1, so the first row in that order has the largest key.
    ``keep`` stores rows on the way (see ``keys.global_rank``).
    """
    rows = detail_rows(routed_statements)
    ranked = global_rank(rows, ["CONTA", "CARTAO", "TRXN_DATE"], "_rank", partitions, "_n",
                         **({"keep": keep} if keep else {}))
    keyed = ranked.withColumn(
        "SERNO", (F.lit(base).cast("bigint") + F.col("_n") - F.col("_rank") + 1).cast("bigint"))
    return enforce(keyed.drop("_rank", "_n"), "statement_detail")
