"""Control totals: per statement file, how many rows each route received.

Every subject counts the rows of one route per file identity (cut-off date,
product, company, file name).  The counts are small grouped aggregates with
partial aggregation before the shuffle, so a heavy file or account costs one
row per task.  Their union is upserted into the control log, whose newest
date and load start become the next run's mark.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.config import Subject
from cyclebook.functions.companies import company_name
from cyclebook.functions.dates import day_month_year, load_time, parse_compact
from cyclebook.operators.routing import take_route
from cyclebook.sources.contracts import CONTRACTS, enforce

FILE_IDENTITY = ["DATA_CORTE", "PRODUTO", "EMPRESA", "NOME_ARQUIVO"]
CONTROL_KEY = ["DT_TOTALASSUNETL", "ID_ASSUNNEGOCETL", "DL_RESULTGROUPBY", "NM_ARQORI"]


def control_label(subject: Subject) -> F.Column:
    """Prefix, product, company without underscores and cut-off as ddMMyyyy; NULL if any is."""
    return F.concat(F.lit(subject.prefix), F.col("PRODUTO"), F.lit(" "),
                    F.replace(F.col("EMPRESA"), F.lit("_"), F.lit("")), F.lit(" "),
                    day_month_year("DATA_CORTE"))


def route_file_counts(routed: DataFrame, labels: list[str]) -> DataFrame:
    """Rows per file identity and route, for the routes in ``labels``.

    One conditional aggregate per router, unpivoted to (route, rows) pairs.
    Subjects filter the unpivoted rows, a filter Spark can neither push below
    the unpivot nor use to prune the aggregate, so the subjects of one router
    read identical aggregates and Spark reuses their exchange.
    """
    route = F.col("ROUTE_GROUP")
    wide = routed.groupBy(*FILE_IDENTITY).agg(
        *[F.count(F.when(route == F.lit(label), 1)).alias(label) for label in labels])
    pairs = F.array(*[F.struct(F.lit(label).alias("_route"), F.col(label).alias("_rows"))
                      for label in labels])
    return wide.select(*FILE_IDENTITY, F.explode(pairs).alias("_p")).select(
        *FILE_IDENTITY, "_p._route", "_p._rows")


def subject_totals(counted: DataFrame, subject: Subject, run_ts: dt.datetime,
                   loaded: DataFrame | None = None) -> DataFrame:
    """One control row per file identity with at least one counted row.

    ``loaded``, for the valid-invoice subject, holds per (NM_ARQORI,
    BILLING_DATE_FIM) the number of summary rows stored for that file.
    """
    grouped = counted.groupBy(*FILE_IDENTITY).agg(F.count(F.lit(1)).alias("QT_TOTALASSUNORIETL"))
    return _control_rows(grouped, subject, run_ts, loaded)


def subject_totals_from_counts(counts: DataFrame, label: str, subject: Subject,
                               run_ts: dt.datetime, loaded: DataFrame | None = None) -> DataFrame:
    """subject_totals from route_file_counts of the router, for the route ``label``."""
    grouped = counts.filter((F.col("_route") == F.lit(label)) & (F.col("_rows") > 0)).select(
        *FILE_IDENTITY, F.col("_rows").alias("QT_TOTALASSUNORIETL"))
    return _control_rows(grouped, subject, run_ts, loaded)


def _control_rows(grouped: DataFrame, subject: Subject, run_ts: dt.datetime,
                  loaded: DataFrame | None) -> DataFrame:
    if loaded is not None:
        joined = grouped.join(
            loaded,
            (grouped["NOME_ARQUIVO"] == loaded["_file"]) & (grouped["DATA_CORTE"] == loaded["_cut"]),
            "left")
        dest = F.coalesce(F.col("_loaded"), F.lit(0)).cast("bigint")
    else:
        joined = grouped
        dest = F.lit(0).cast("bigint")
    when = load_time(run_ts)
    out = joined.select(
        parse_compact("DATA_CORTE").alias("DT_TOTALASSUNETL"),
        F.lit(subject.subject_id).cast("bigint").alias("ID_ASSUNNEGOCETL"),
        control_label(subject).alias("DL_RESULTGROUPBY"),
        F.col("QT_TOTALASSUNORIETL").cast("bigint").alias("QT_TOTALASSUNORIETL"),
        dest.alias("QT_TOTALASSUNDESTETL"),
        F.col("NOME_ARQUIVO").alias("NM_ARQORI"),
        F.col("PRODUTO").alias("NM_PRODFAT"),
        company_name("EMPRESA", subject).alias("NM_EMPRS"),
        when.alias("DT_INICARGA"),
        when.alias("DT_FIMCARGA"),
    )
    return enforce(out, "control_totals")


def loaded_per_file(summary: DataFrame) -> DataFrame:
    """Summary rows of this run per file name and cut-off (files without a name never match)."""
    return (summary.filter(F.col("NM_ARQORI").isNotNull())
            .groupBy(F.col("NM_ARQORI").alias("_file"), F.col("BILLING_DATE_FIM").alias("_cut"))
            .agg(F.count(F.lit(1)).alias("_loaded")))


def total_valid_vs_loaded(routed_invoices: DataFrame, summary: DataFrame,
                          run_ts: dt.datetime) -> DataFrame:
    valid = take_route(routed_invoices, C.ROUTE_VALID)
    return subject_totals(valid, C.SUBJECT_VALID, run_ts, loaded_per_file(summary))


def total_unknown_accounts(routed_invoices: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return subject_totals(take_route(routed_invoices, C.ROUTE_UNKNOWN_ACCOUNT),
                          C.SUBJECT_UNKNOWN_ACCOUNT, run_ts)


def total_small_balances(routed_invoices: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return subject_totals(take_route(routed_invoices, C.ROUTE_SMALL_BALANCE),
                          C.SUBJECT_SMALL_BALANCE, run_ts)


def total_rejected_transactions(routed_transactions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return subject_totals(take_route(routed_transactions, C.ROUTE_REJECTED_ZERO),
                          C.SUBJECT_REJECTED_ZERO, run_ts)


def total_without_transactions(routed_statements: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return subject_totals(take_route(routed_statements, C.ROUTE_NO_TRANSACTIONS),
                          C.SUBJECT_NO_TRANSACTIONS, run_ts)


def control_totals(routed_invoices: DataFrame, routed_transactions: DataFrame,
                   routed_statements: DataFrame, summary: DataFrame,
                   run_ts: dt.datetime) -> DataFrame:
    """Union of the five subject totals of one run, repeats kept.

    Each router is counted per file and route in one conditional aggregate;
    the three invoice subjects read the same aggregate.
    """
    invoices = route_file_counts(routed_invoices, [C.ROUTE_VALID, C.ROUTE_UNKNOWN_ACCOUNT,
                                                   C.ROUTE_SMALL_BALANCE])
    parts = [
        subject_totals_from_counts(invoices, C.ROUTE_VALID, C.SUBJECT_VALID, run_ts,
                                   loaded_per_file(summary)),
        subject_totals_from_counts(invoices, C.ROUTE_UNKNOWN_ACCOUNT, C.SUBJECT_UNKNOWN_ACCOUNT,
                                   run_ts),
        subject_totals_from_counts(invoices, C.ROUTE_SMALL_BALANCE, C.SUBJECT_SMALL_BALANCE,
                                   run_ts),
        subject_totals_from_counts(route_file_counts(routed_transactions, [C.ROUTE_REJECTED_ZERO]),
                                   C.ROUTE_REJECTED_ZERO, C.SUBJECT_REJECTED_ZERO, run_ts),
        subject_totals_from_counts(route_file_counts(routed_statements, [C.ROUTE_NO_TRANSACTIONS]),
                                   C.ROUTE_NO_TRANSACTIONS, C.SUBJECT_NO_TRANSACTIONS, run_ts),
    ]
    return reduce(DataFrame.unionByName, parts)


def control_log_rows(log: DataFrame) -> DataFrame:
    """A control log in contract layout (stored logs may use lower-case names)."""
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in CONTRACTS["control_totals"].fields])
