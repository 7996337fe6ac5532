"""Erasure of personal data: tax ids, accounts and cards of people who asked for it become NULL in a store.

Every table of the store that names accounts is covered, work tables and the
log of replaced summary rows included, so no copy stays behind.  Rows, amounts
and keys stay, and with them all counts.  The landing tables are not part of a
store: a load that reads them again brings the data back.  Checkpoints are not
either; ``spark.cleaner.referenceTracking.cleanCheckpoints`` removes those of
finished jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.functions.text import strip_padding
from cyclebook.plans.daily_load import DETAIL, REJECT_TABLES, SUMMARY, concurrently
from cyclebook.sinks.store import WHOLE, Store

ACCOUNT_COLUMNS = ("CONTA", "CONTA_CONTA", "TRANSACAO_CONTA", "NM_CONTA", "_acct")
PERSONAL_COLUMNS = (*ACCOUNT_COLUMNS, "CPF", "CLIENTE_CPF", "NO_CPF", "CARTAO", "TRANSACAO_CARTAO", "NM_CARTAO")


#: Up to so many accounts to erase travel to every executor, so that no stored table is shuffled to find their rows.
SENT_ACCOUNTS = 1_000_000


def accounts_to_erase(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct accounts (ERASED) that any customer row links to a requested tax id, however it is punctuated."""
    tax_id = F.regexp_replace("no_cpf", "[^0-9]", "").alias("_id")
    wanted = requests.select(tax_id).filter("_id <> ''").distinct()
    return customers.select(strip_padding("nm_conta").alias("ERASED"), tax_id).join(wanted, "_id", "left_semi") \
        .filter("ERASED is not null").select("ERASED").distinct()


def erase_table(store: Store, name: str, accounts: DataFrame) -> int:
    """Blank the personal columns of these accounts' rows in one table; the number of rows blanked.

    Only partitions that hold such rows are written again.
    """
    rows = store.read(name)
    named = [c for c in rows.columns if c in ACCOUNT_COLUMNS]
    if not named:
        return 0
    same = strip_padding(F.coalesce(*named)) == F.col("ERASED")
    parts = store.partition_columns(name)
    split = [p for p in parts[:1] if p != WHOLE]
    found = rows.join(accounts, same, "left_semi").groupBy(*split).agg(F.count(F.lit(1)).alias("_n")).collect()
    erased = sum(r["_n"] for r in found)
    if erased and split:
        touched = [r[0] for r in found]
        rows = rows.filter(F.coalesce(F.col(parts[0]).isin([v for v in touched if v is not None]), F.lit(None in touched)))
    if erased:
        blanked = {c: F.when(F.col("ERASED").isNull(), F.col(c)) for c in rows.columns if c in PERSONAL_COLUMNS}
        store.overwrite(rows.join(accounts, same, "left").withColumns(blanked).drop("ERASED"), name, parts)
    return erased


def erase_personal_data(spark: SparkSession, store: Store, customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Erase the requested people from every table of a store; rows kept and rows erased of each output.

    A second call finds nothing to erase.  After a failure, call it again.
    """
    with store.scratch(accounts_to_erase(customers, requests), "accounts") as accounts:
        if accounts.count() <= SENT_ACCOUNTS:
            accounts = F.broadcast(accounts)
        tables = store.tables()
        erased = dict(zip(tables, concurrently(*[lambda name=name: erase_table(store, name, accounts) for name in tables])))
    rows = [(name, store.read(name).count(), erased[name]) for name in (SUMMARY, DETAIL, *REJECT_TABLES)]
    return spark.createDataFrame(rows, "TABLE_NAME string, ROW_COUNT bigint, ERASED_ROWS bigint")
