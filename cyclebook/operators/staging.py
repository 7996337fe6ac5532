"""Staging: this run's new rows of each feed, with their file identity.

Each staging job keeps the rows the mark lets through and derives, from the
landing path, the statement file name, product and company that every later
output carries.  Values are copied unchanged, padding and NULLs included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.functions.text import company_of, file_name, product_of
from cyclebook.operators.incremental import Mark, delta_filter
from cyclebook.sources.contracts import enforce

# Feed column -> staged column, per feed, in contract order.
STAGED_COLUMNS = {
    "accounts": [
        ("tipo_registro", "TIPO_REGISTRO"), ("nm_conta", "NM_CONTA"),
        ("data_vencimento", "DATA_VENCIMENTO"), ("vl_pagamento_min", "VL_PAGAMENTO_MIN"),
        ("saldo_fechado", "SALDO_FECHADO"), ("sldo_crediario_pendente", "SLDO_CREDIARIO_PENDENTE"),
        ("sldo_abertura", "SLDO_ABERTURA"), ("debito_total", "DEBITO_TOTAL"),
        ("credito_total", "CREDITO_TOTAL"), ("pagamento_total", "PAGAMENTO_TOTAL"),
    ],
    "transactions": [
        ("tipo_registro", "TIPO_REGISTRO"), ("nm_conta", "NM_CONTA"), ("nm_cartao", "NM_CARTAO"),
        ("data_transacao", "DATA_TRANSACAO"), ("desc_transacao", "DESC_TRANSACAO"),
        ("sinal_vlr_transacao", "SINAL_VLR_TRANSACAO"),
        ("vlr_transacao_original", "VLR__TRANSACAO_ORIGINAL"),
    ],
    "customers": [("nm_conta", "NM_CONTA"), ("no_cpf", "NO_CPF")],
    "barcodes": [("linha_imprimivel", "LINHA_IMPRIMIVEL"), ("nm_conta", "NM_CONTA")],
}


def with_file_identity(feed: DataFrame) -> DataFrame:
    """Add NOME_ARQUIVO_RESUMIDO, PRODUTO, EMPRESA and DATA_CORTE from the envelope."""
    name = file_name("ingestion_source")
    return feed.withColumns({
        "NOME_ARQUIVO_RESUMIDO": name,
        "DATA_CORTE": F.col("ingestion_ref_date"),
    }).withColumns({
        "PRODUTO": product_of("NOME_ARQUIVO_RESUMIDO"),
        "EMPRESA": company_of("NOME_ARQUIVO_RESUMIDO"),
    })


def stage_rows(feed: DataFrame, kind: str) -> DataFrame:
    """Project already filtered feed rows into the staged layout of ``kind``."""
    ident = with_file_identity(feed)
    cols = [F.col("PRODUTO"), F.col("EMPRESA"), F.col("NOME_ARQUIVO_RESUMIDO"), F.col("DATA_CORTE")]
    cols += [F.col(src).alias(dst) for src, dst in STAGED_COLUMNS[kind]]
    return enforce(ident.select(*cols), f"stage_{kind}")


def stage(feed: DataFrame, kind: str, mark: Mark, run_ts: dt.datetime) -> DataFrame:
    """New rows of one feed since the mark, staged with their file identity."""
    return stage_rows(delta_filter(feed, mark, run_ts), kind)


def stage_accounts(feed, mark, run_ts):
    return stage(feed, "accounts", mark, run_ts)


def stage_transactions(feed, mark, run_ts):
    return stage(feed, "transactions", mark, run_ts)


def stage_customers(feed, mark, run_ts):
    return stage(feed, "customers", mark, run_ts)


def stage_barcodes(feed, mark, run_ts):
    return stage(feed, "barcodes", mark, run_ts)
