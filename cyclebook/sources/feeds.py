"""The statement feeds, the account master and the control log as DataFrames.

Each feed is a Parquet table of rows already parsed from issuer statement
files, with a common ingestion envelope (landing path, cut-off date as
yyyyMMdd text, landing instant).  At scale the feeds should be stored
partitioned by ``ingestion_ref_date`` so the incremental filter prunes whole
partitions; on any layout the filters below reach the Parquet scan as pushed
predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cyclebook.config import ENV_FEED_FOLDERS

DEC = T.DecimalType(38, 9)

ENVELOPE = [
    T.StructField("ingestion_source", T.StringType()),
    T.StructField("ingestion_ref_date", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
]

FEED_SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType(ENVELOPE + [
        T.StructField("tipo_registro", T.StringType()),
        T.StructField("nm_conta", T.StringType()),
        T.StructField("data_vencimento", T.DateType()),
        T.StructField("vl_pagamento_min", DEC),
        T.StructField("saldo_fechado", DEC),
        T.StructField("sldo_crediario_pendente", DEC),
        T.StructField("sldo_abertura", DEC),
        T.StructField("debito_total", DEC),
        T.StructField("credito_total", DEC),
        T.StructField("pagamento_total", DEC),
    ]),
    "transactions": T.StructType(ENVELOPE + [
        T.StructField("tipo_registro", T.StringType()),
        T.StructField("nm_conta", T.StringType()),
        T.StructField("nm_cartao", T.StringType()),
        T.StructField("data_transacao", T.DateType()),
        T.StructField("desc_transacao", T.StringType()),
        T.StructField("sinal_vlr_transacao", T.StringType()),
        T.StructField("vlr_transacao_original", DEC),
    ]),
    "customers": T.StructType(ENVELOPE + [
        T.StructField("nm_conta", T.StringType()),
        T.StructField("no_cpf", T.StringType()),
    ]),
    "barcodes": T.StructType(ENVELOPE + [
        T.StructField("linha_imprimivel", T.StringType()),
        T.StructField("nm_conta", T.StringType()),
    ]),
}

# Table names of the feeds and dimensions in a landing folder.
FEED_TABLES = {
    "accounts": "statement_accounts",
    "transactions": "statement_transactions",
    "customers": "statement_customers",
    "barcodes": "statement_barcodes",
}
MASTER_TABLE = "account_master"
CONTROL_LOG_TABLE = "control_log"

MASTER_SCHEMA = T.StructType([
    T.StructField("cod_conta", T.StringType()),
    T.StructField("cod_conta_origem", T.StringType()),
    T.StructField("tmp_fim_validade", T.TimestampType()),
])


def feed_location(base_dir: str, feed: str, env: str = "prd") -> str:
    """Path of one feed for an environment: prd, hml, otherwise crt."""
    folder = ENV_FEED_FOLDERS.get(env, ENV_FEED_FOLDERS["crt"])
    return os.path.join(base_dir, folder, f"{FEED_TABLES[feed]}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{table}.parquet"))


def read_feed(spark: SparkSession, base_dir: str, feed: str, env: str = "prd") -> DataFrame:
    return spark.read.parquet(feed_location(base_dir, feed, env))


def schema_problems(df: DataFrame, declared: T.StructType) -> list[str]:
    """Declared columns missing from df or of another type (names match case-insensitively)."""
    actual = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        got = actual.get(f.name.lower())
        if got is None:
            problems.append(f"missing {f.name}")
        elif got != f.dataType and not (
                isinstance(f.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)):
            problems.append(f"{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    return problems


class SchemaMismatch(ValueError):
    pass


def check_feed(df: DataFrame, feed: str) -> DataFrame:
    """Fail the load when a declared column of the feed is missing or mistyped."""
    problems = schema_problems(df, FEED_SCHEMAS[feed])
    if problems:
        raise SchemaMismatch(f"feed {feed}: " + "; ".join(problems))
    return df


class Inputs:
    """The four feeds plus the account master and the control log of one run.

    Tables are opened on first use, so a job reads the schemas of only the
    tables it touches.  Feeds are checked against their declared schema when
    opened.
    """

    def __init__(self, spark: SparkSession, base_dir: str, env: str = "prd",
                 control_log_dir: str | None = None, check: bool = True,
                 tables: dict[str, DataFrame] | None = None):
        self._spark, self._base, self._env = spark, base_dir, env
        self._log_dir, self._check = control_log_dir or base_dir, check
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def feed(self, name: str) -> DataFrame | None:
        if name not in self._tables:
            if name in FEED_TABLES:
                df = read_feed(self._spark, self._base, name, self._env)
                self._tables[name] = check_feed(df, name) if self._check else df
            elif name == "master":
                self._tables[name] = read_table(self._spark, self._base, MASTER_TABLE)
            elif name == "control_log":
                # No log yet (a first load) reads as None.
                path = os.path.join(self._log_dir, f"{CONTROL_LOG_TABLE}.parquet")
                self._tables[name] = (read_table(self._spark, self._log_dir, CONTROL_LOG_TABLE)
                                      if path_exists(self._spark, path) else None)
            else:
                raise KeyError(name)
        return self._tables[name]

    accounts = property(lambda self: self.feed("accounts"))
    transactions = property(lambda self: self.feed("transactions"))
    customers = property(lambda self: self.feed("customers"))
    barcodes = property(lambda self: self.feed("barcodes"))
    master = property(lambda self: self.feed("master"))
    control_log = property(lambda self: self.feed("control_log"))


def load_inputs(spark: SparkSession, base_dir: str, env: str = "prd",
                control_log_dir: str | None = None, check: bool = True) -> Inputs:
    """The inputs of a load in a landing folder; feed schemas are checked when opened."""
    return Inputs(spark, base_dir, env, control_log_dir, check)
