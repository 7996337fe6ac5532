"""Checks a finished load must pass, computed from what the load stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook import config as C
from cyclebook.functions.text import strip_padding
from cyclebook.operators.routing import current_serials
from cyclebook.sinks.store import Store

ROUTER_LABELS = {
    "router_invoices": [C.ROUTE_VALID, C.ROUTE_SMALL_BALANCE, C.ROUTE_UNKNOWN_ACCOUNT,
                        C.ROUTE_INVOICE_DEFAULT],
    "router_transactions": [C.ROUTE_REJECTED_ZERO, C.ROUTE_PRINTED, C.ROUTE_TRANSACTION_DEFAULT],
    "router_statements": [C.ROUTE_NO_TRANSACTIONS, C.ROUTE_STATEMENT],
}

SUBJECT_ROUTES = [(33, "router_invoices", C.ROUTE_UNKNOWN_ACCOUNT),
                  (35, "router_invoices", C.ROUTE_SMALL_BALANCE),
                  (74, "router_transactions", C.ROUTE_REJECTED_ZERO),
                  (34, "router_statements", C.ROUTE_NO_TRANSACTIONS)]


def _unmatched(left: DataFrame, right: DataFrame, lkeys: list[str], rkeys: list[str]) -> tuple[int, int]:
    """Rows of each side whose key the other side lacks; NULLs are equal."""
    names = [f"_k{i}" for i in range(len(lkeys))]
    sides = [df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.lit(is_left).alias("_left"))
             for df, keys, is_left in ((left, lkeys, True), (right, rkeys, False))]
    counts = sides[0].unionByName(sides[1]).groupBy(*names).agg(F.count_if("_left").alias("l"), F.count_if(~F.col("_left")).alias("r"))
    row = counts.agg(F.coalesce(F.sum(F.when(F.col("r") == 0, F.col("l"))), F.lit(0)),
                     F.coalesce(F.sum(F.when(F.col("l") == 0, F.col("r"))), F.lit(0))).first()
    return row[0], row[1]


def misrouted_rows(store: Store, master: DataFrame) -> int:
    """Rows by which the three routers differ from what their inputs call for.

    All tables are counted by account and cut-off in one aggregate.  Losses and
    repeats are summed over these keys, so they do not cancel out.
    """
    def by_key(df: DataFrame, account: str) -> DataFrame:
        return df.withColumns({"A": strip_padding(account), "D": F.col("DATA_CORTE")})

    # An account with several current serials has its invoices once for each.
    serials = current_serials(master).groupBy(F.col("COD_CONTA").alias("A")).agg(F.count(F.lit(1)).alias("_serials"))
    staged = by_key(store.read("work_accounts").distinct(), "NM_CONTA").join(serials, "A", "left") \
        .select("A", "D", F.explode(F.sequence(F.lit(1), F.coalesce("_serials", F.lit(1)))))
    invoices = by_key(store.read("router_invoices"), "CONTA_CONTA")
    transactions = by_key(store.read("router_transactions"), "TRANSACAO_CONTA")
    route = F.col("ROUTE_GROUP")
    # Kinds of rows; those with a second name count as either.
    tagged = {"staged_invoices": (staged, None),
              "invoices": (invoices, ("valid", route == C.ROUTE_VALID)),
              "staged_transactions": (by_key(store.read("work_transactions"), "NM_CONTA"), None),
              "transactions": (transactions, ("printed", route == C.ROUTE_PRINTED)),
              "customers": (by_key(store.read("work_customers"), "NM_CONTA"), None),
              "slips": (by_key(store.read("work_barcodes"), "NM_CONTA"), None),
              "statements": (by_key(store.read("router_statements"), "CONTA_CONTA"), None)}
    rows = reduce(DataFrame.unionByName, [
        df.select("A", "D", F.lit(i).alias("_kind"), F.coalesce(part[1], F.lit(False)).alias("_part") if part else F.lit(False).alias("_part"))
        for i, (df, part) in enumerate(tagged.values())])
    kind = F.col("_kind")
    counts = rows.groupBy("A", "D").agg(
        *[F.count_if(kind == i).alias(name) for i, name in enumerate(tagged)],
        *[F.count_if((kind == i) & F.col("_part")).alias(part[0]) for i, (_, part) in enumerate(tagged.values()) if part])
    # A statement has a row for every combination of invoice, customer, slip and printed transaction.
    due = F.when(F.col("A").isNull(), 0).otherwise(
        F.col("valid") * F.col("customers") * F.col("slips") * F.greatest(F.col("printed"), F.lit(1)))
    wrong = F.abs(F.col("invoices") - F.col("staged_invoices")) + F.abs(F.col("transactions") - F.col("staged_transactions")) \
        + F.abs(F.col("statements") - due)
    return counts.agg(F.coalesce(F.sum(wrong), F.lit(0))).first()[0]


def load_checks(spark: SparkSession, store: Store, master: DataFrame) -> DataFrame:
    """One row per check: CHECK_NAME, VIOLATIONS and PASSED; ``master`` is the account master of the load."""
    checks = []

    # Every router row carries one of its router's labels, and each router holds
    # exactly the rows that its input calls for.
    bad = misrouted_rows(store, master)
    for table, labels in ROUTER_LABELS.items():
        r = store.read(table)
        bad += r.filter(~F.coalesce(F.col("ROUTE_GROUP").isin(labels), F.lit(False))).count()
    checks.append(("routes_partition", bad))

    detail = store.read("statement_detail")
    s = detail.agg(F.count(F.lit(1)).alias("n"),
                   F.countDistinct(F.when(F.col("SERNO").between(C.DETAIL_KEY_BASE + 1,
                                                               C.DETAIL_KEY_BASE + 10**15),
                                          F.col("SERNO"))).alias("d"),
                   F.max("SERNO").alias("hi")).first()
    n, d, hi = s["n"], s["d"], s["hi"]
    gaps = n - d + (0 if n == 0 or hi == C.DETAIL_KEY_BASE + n else abs(hi - C.DETAIL_KEY_BASE - n))
    checks.append(("detail_keys_gap_free", gaps))

    summary = store.read("statement_summary")
    keys = ["CYCLE_DATE", "CONTA", "NM_ARQORI"]
    without_summary, without_detail = _unmatched(detail, summary, keys, keys)
    checks += [("detail_has_summary", without_summary), ("summary_has_detail", without_detail)]
    valid = store.read("router_invoices").filter(F.col("ROUTE_GROUP") == C.ROUTE_VALID)
    checks.append(("summary_from_valid", _unmatched(summary, valid, ["CYCLE_DATE", "CONTA"],
                                                    ["OUT_CYCLE_DATE", "CONTA_CONTA"])[0]))

    totals = store.read("work_control_totals")
    mismatch = 0
    for subject, table, label in SUBJECT_ROUTES:
        counted = totals.filter(F.col("ID_ASSUNNEGOCETL") == subject).agg(
            F.coalesce(F.sum("QT_TOTALASSUNORIETL"), F.lit(0))).first()[0]
        routed = store.read(table).filter(F.col("ROUTE_GROUP") == label).count()
        mismatch += abs(int(counted) - routed)
    checks.append(("control_matches_routes", mismatch))

    return spark.createDataFrame(
        [(name, int(v), int(v) == 0) for name, v in checks],
        "CHECK_NAME string, VIOLATIONS bigint, PASSED boolean")
