"""Bounded-memory approximations for capacity planning and monitoring.

* distinct accounts per cut-off and company: HyperLogLog++ (approx_count_distinct);
* balance quantiles per cut-off: Greenwald-Khanna summaries (percentile_approx);
* heavy-hitter accounts: a frequent-items sketch that also estimates the counts (approx_top_k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.functions.text import company_of, file_name, strip_padding


def approx_distinct_accounts(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    keyed = transactions.select(
        F.col("ingestion_ref_date").alias("DATA_CORTE"),
        company_of(file_name("ingestion_source")).alias("EMPRESA"),
        strip_padding("nm_conta").alias("_acct"))
    return keyed.groupBy("DATA_CORTE", "EMPRESA").agg(
        F.approx_count_distinct("_acct", rsd).cast("double").alias("APPROX_ACCOUNTS"))


def approx_balance_quantiles(accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of closing balances per cut-off, rank error 1/accuracy."""
    rows = accounts.filter(F.col("saldo_fechado").isNotNull()).select(
        F.col("ingestion_ref_date").alias("DATA_CORTE"),
        F.col("saldo_fechado").cast("double").alias("_b"))
    q = rows.groupBy("DATA_CORTE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.percentile_approx("_b", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("DATA_CORTE", "ROWS", F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"))


def approx_heavy_accounts(transactions: DataFrame, share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Accounts holding at least ``share`` of all rows, in one pass.

    The sketch tracks ``tracked`` accounts and is off by at most about 5 / tracked
    of all rows.  Accounts estimated at three quarters of the share or more are
    returned, so none with the full share is missed.
    """
    accounts = transactions.select(strip_padding("nm_conta").alias("ACCOUNT"))
    most = int(2 / share)
    counted = accounts.agg(F.count(F.lit(1)).alias("_all"), F.expr(
        f"approx_top_k(ACCOUNT, {most}, {tracked}) FILTER (WHERE ACCOUNT IS NOT NULL)").alias("_top"))
    return counted.select("_all", F.inline("_top")).filter(F.col("count") >= F.col("_all") * (0.75 * share)) \
        .select(F.col("item").alias("ACCOUNT"), F.col("count").cast("double").alias("APPROX_ROWS"))
