"""Statements as documents: one row per statement with its printed transactions in order.

Resent files would double both.  Of every account and cut-off only the rows of
one file count, in all four feeds: the file whose invoice landed last.  The
transactions are gathered per account and cut-off before they meet the summary,
so a second tax id, slip or serial gives another document, never more lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclebook.functions.text import strip_padding
from cyclebook.operators.routing import transaction_keys
from cyclebook.operators.statements import statement_summary_from_pairs
from cyclebook.sources.contracts import PERSONAL

LINE = T.StructType([T.StructField("TRXN_DATE", T.StringType()),
                     T.StructField("CARTAO", T.StringType(), metadata=PERSONAL),
                     T.StructField("DESCR_2", T.StringType()),
                     T.StructField("AMT_TRXN", T.DecimalType(38, 9))])


def newest_files(invoices: DataFrame) -> DataFrame:
    """Per account (``_acct``) and cut-off (``_cut``) the file (``_file``) whose invoice landed last; ties: largest path."""
    return invoices.groupBy(strip_padding("nm_conta").alias("_acct"), F.col("ingestion_ref_date").alias("_cut")) \
        .agg(F.max(F.struct("ingestion_timestamp", "ingestion_source")).alias("_last")) \
        .select("_acct", "_cut", F.col("_last.ingestion_source").alias("_file"))


def rows_of_newest_file(feed: DataFrame, newest: DataFrame) -> DataFrame:
    same = (strip_padding(feed["nm_conta"]) == newest["_acct"]) & (feed["ingestion_ref_date"] == newest["_cut"]) \
        & (feed["ingestion_source"] == newest["_file"])
    return feed.join(newest, same, "left_semi")


def statement_documents(pairs: DataFrame, printable: DataFrame) -> DataFrame:
    """Summary rows of statement pairs with TRANSACTIONS, sorted by date, card, description and amount (NULLs first)."""
    summary = statement_summary_from_pairs(pairs, transaction_keys(printable)).drop("SERNO", "DT_CARGA")
    line = F.struct(F.col("TRANSACAOI_TRXN_DATE").alias("TRXN_DATE"), F.col("TRANSACAO_CARTAO").alias("CARTAO"),
                    F.col("TRANSACAO_DESCR_2").alias("DESCR_2"), F.col("TRANSACAO_AMT_TRXN").alias("AMT_TRXN"))
    lines = printable.groupBy(F.col("TRANSACAO_CONTA").alias("CONTA"), F.col("DATA_CORTE").alias("BILLING_DATE_FIM")) \
        .agg(F.sort_array(F.collect_list(line)).cast(T.ArrayType(LINE)).alias("TRANSACTIONS"))
    columns = [F.col(c).alias(c, metadata=PERSONAL) if c in ("CPF", "CONTA") else F.col(c) for c in summary.columns]
    return summary.join(lines, ["CONTA", "BILLING_DATE_FIM"]).select(*columns, "TRANSACTIONS")
