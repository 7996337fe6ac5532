"""Output contracts: column names, types and personal-data tags of every output.

A contract is an all-nullable StructType.  ``enforce`` refuses a DataFrame
whose columns differ in name or type from its contract (extra columns are an
error too), then selects the columns in contract order and attaches the
personal-data tags as column metadata.  ``DataFrame.to`` is not used because it
silently casts, drops and fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, TS, DT_, L, I, B = (T.StringType(), T.DecimalType(38, 9), T.TimestampType(),
                          T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType())

PERSONAL = {"personal_data": True, "policy": "restricted"}


def _schema(spec: str) -> T.StructType:
    types = {"string": S, "dec": D, "timestamp": TS, "date": DT_, "bigint": L, "int": I,
             "boolean": B, "dec0": T.DecimalType(38, 0), "double": T.DoubleType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, types[typ], True))
    return T.StructType(fields)


CONTRACTS: dict[str, T.StructType] = {
    "stage_accounts": _schema(
        "PRODUTO string, EMPRESA string, NOME_ARQUIVO_RESUMIDO string, DATA_CORTE string, "
        "TIPO_REGISTRO string, NM_CONTA string, DATA_VENCIMENTO date, VL_PAGAMENTO_MIN dec, "
        "SALDO_FECHADO dec, SLDO_CREDIARIO_PENDENTE dec, SLDO_ABERTURA dec, DEBITO_TOTAL dec, "
        "CREDITO_TOTAL dec, PAGAMENTO_TOTAL dec"),
    "stage_transactions": _schema(
        "PRODUTO string, EMPRESA string, NOME_ARQUIVO_RESUMIDO string, DATA_CORTE string, "
        "TIPO_REGISTRO string, NM_CONTA string, NM_CARTAO string, DATA_TRANSACAO date, "
        "DESC_TRANSACAO string, SINAL_VLR_TRANSACAO string, VLR__TRANSACAO_ORIGINAL dec"),
    "stage_customers": _schema(
        "PRODUTO string, EMPRESA string, NOME_ARQUIVO_RESUMIDO string, DATA_CORTE string, "
        "NM_CONTA string, NO_CPF string"),
    "stage_barcodes": _schema(
        "PRODUTO string, EMPRESA string, NOME_ARQUIVO_RESUMIDO string, DATA_CORTE string, "
        "LINHA_IMPRIMIVEL string, NM_CONTA string"),
    "route_invoices": _schema(
        "OUT_CYCLE_DATE string, CONTA_CONTA string, BILLING_DATE_INI string, "
        "BILLING_DATE_FIM string, CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, "
        "CONTA_MINDUEAMOUNT dec, CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, "
        "CONTA_CLOSING_BALANCE dec, CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, "
        "SERNO_ODS dec, ROUTE_GROUP string, DATA_CORTE string, NOME_ARQUIVO string, "
        "PRODUTO string, EMPRESA string"),
    "route_transactions": _schema(
        "TRANSACAO_CONTA string, TRANSACAO_CARTAO string, TRANSACAOI_TRXN_DATE string, "
        "DESCR_1 string, TRANSACAO_DESCR_2 string, TRANSACAO_AMT_TRXN dec, ROUTE_GROUP string, "
        "DATA_CORTE string, NOME_ARQUIVO string, PRODUTO string, EMPRESA string"),
    "valid_invoices": _schema(
        "CYCLE_DATE string, CONTA_CONTA string, BILLING_DATE_INI string, BILLING_DATE_FIM string, "
        "CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, CONTA_MINDUEAMOUNT dec, "
        "CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, CONTA_CLOSING_BALANCE dec, "
        "CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, SERNO_ODS dec, DATA_CORTE string, "
        "NOME_ARQUIVO string, PRODUTO string, EMPRESA string"),
    "printable_transactions": _schema(
        "TRANSACAO_CONTA string, TRANSACAO_CARTAO string, TRANSACAOI_TRXN_DATE string, "
        "DESCR_1 string, TRANSACAO_DESCR_2 string, TRANSACAO_AMT_TRXN dec, DATA_CORTE string, "
        "NOME_ARQUIVO string, PRODUTO string, EMPRESA string"),
    "route_statements": _schema(
        "TRANSACAO_CONTA string, TRANSACAO_CARTAO string, TRANSACAO_TRXN_DATE string, "
        "DESCR_1 string, TRANSACAO_DESCR_2 string, TRANSACAO_AMT_TRXN dec, CYCLE_DATE string, "
        "CONTA_CONTA string, BILLING_DATE_INI string, BILLING_DATE_FIM string, "
        "CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, CONTA_MINDUEAMOUNT dec, "
        "CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, CONTA_CLOSING_BALANCE dec, "
        "CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, SERNO_ODS dec, CLIENTE_CPF string, "
        "LINHA_DIGITAVEL string, ROUTE_GROUP string, DATA_CORTE string, NOME_ARQUIVO string, "
        "PRODUTO string, EMPRESA string"),
    "unknown_accounts": _schema(
        "CYCLE_DATE string, CONTA_CONTA string, BILLING_DATE_INI string, BILLING_DATE_FIM string, "
        "CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, CONTA_MINDUEAMOUNT dec, "
        "CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, CONTA_CLOSING_BALANCE dec, "
        "CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, SERNO_ODS dec"),
    "small_balances": _schema(
        "CYCLE_DATE string, CONTA_CONTA string, BILLING_DATE_INI string, BILLING_DATE_FIM string, "
        "CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, CONTA_MINDUEAMOUNT dec, "
        "CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, CONTA_CLOSING_BALANCE dec, "
        "CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, ODS_CONTA_SERNO dec"),
    "rejected_transactions": _schema(
        "TRANSACAO_CONTA string, TRANSACAO_CARTAO string, TRANSACAOI_TRXN_DATE string, "
        "DESCR_1 string, TRANSACAO_DESCR_2 string, TRANSACAO_AMT_TRXN dec"),
    "invoices_without_transactions": _schema(
        "CONTA_CONTA string, SERNO dec, BILLING_DATE_INI string, BILLING_DATE_FIM string, "
        "CONTA_TOTAL_CREDITS dec, CONTA_TOTAL_DEBITS dec, CONTA_MINDUEAMOUNT dec, "
        "CONTA_TOTAL_PAYMETNS dec, CONTA_OPENING_BALANCE dec, CONTA_CLOSING_BALANCE dec, "
        "CONTA_INSTALMENT_AMT dec, DT_CARGA timestamp, CLIENTE_CPF string, "
        "LINHA_DIGITAVEL string, ODS_CONTA_SERNO dec"),
    "statement_summary": _schema(
        "CYCLE_DATE string, CPF string, CONTA string, SERNO bigint, ACC_SERNO dec, "
        "BILLING_DATE_INI string, BILLING_DATE_FIM string, TOTAL_CREDITS dec, TOTAL_DEBITS dec, "
        "TOTAL_PAYMETNS dec, OPENING_BALANCE dec, CLOSING_BALANCE dec, MINDUEAMOUNT dec, "
        "INSTALMENT_AMT dec, DT_CARGA timestamp, CD_BARRAFATURA string, NM_ARQORI string, "
        "NM_PRODFAT string, ID_EMPRS bigint"),
    "statement_detail": _schema(
        "CYCLE_DATE string, CPF string, CONTA string, CARTAO string, TRXN_DATE string, "
        "DESCR_1 string, DESCR_2 string, AMT_TRXN dec, SERNO bigint, CACCSERNO dec, "
        "DT_CARGA timestamp, NM_ARQORI string, NM_PRODFAT string, ID_EMPRS bigint"),
    "control_totals": _schema(
        "DT_TOTALASSUNETL date, ID_ASSUNNEGOCETL bigint, DL_RESULTGROUPBY string, "
        "QT_TOTALASSUNORIETL bigint, QT_TOTALASSUNDESTETL bigint, NM_ARQORI string, "
        "NM_PRODFAT string, NM_EMPRS string, DT_INICARGA timestamp, DT_FIMCARGA timestamp"),
}

# Personal columns per output.  Account, card and tax id are personal
# everywhere they appear.
PERSONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "stage_accounts": ("NM_CONTA",),
    "stage_transactions": ("NM_CONTA", "NM_CARTAO"),
    "stage_customers": ("NM_CONTA", "NO_CPF"),
    "stage_barcodes": ("NM_CONTA",),
    "route_invoices": ("CONTA_CONTA",),
    "route_transactions": ("TRANSACAO_CONTA", "TRANSACAO_CARTAO"),
    "valid_invoices": ("CONTA_CONTA",),
    "printable_transactions": ("TRANSACAO_CONTA", "TRANSACAO_CARTAO"),
    "route_statements": ("TRANSACAO_CONTA", "TRANSACAO_CARTAO", "CONTA_CONTA", "CLIENTE_CPF"),
    "unknown_accounts": ("CONTA_CONTA",),
    "small_balances": ("CONTA_CONTA",),
    "rejected_transactions": ("TRANSACAO_CONTA", "TRANSACAO_CARTAO"),
    "invoices_without_transactions": ("CONTA_CONTA", "CLIENTE_CPF"),
    "statement_summary": ("CPF", "CONTA"),
    "statement_detail": ("CPF", "CONTA", "CARTAO"),
    "control_totals": (),
}

# The summary as stored before file lineage was added to its contract.
SUMMARY_WITHOUT_LINEAGE = T.StructType(
    [f for f in CONTRACTS["statement_summary"].fields
     if f.name not in ("NM_ARQORI", "NM_PRODFAT", "ID_EMPRS")])


class ContractViolation(ValueError):
    pass


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if a == b:
        return True
    ts = (T.TimestampType, T.TimestampNTZType)
    return isinstance(a, ts) and isinstance(b, ts)


def violations(df: DataFrame, contract: T.StructType) -> list[str]:
    got = {f.name.upper(): f.dataType for f in df.schema.fields}
    want = {f.name.upper(): f.dataType for f in contract.fields}
    out = [f"missing {n}" for n in want if n not in got]
    out += [f"unexpected {n}" for n in got if n not in want]
    out += [f"{n} is {got[n].simpleString()}, contract says {t.simpleString()}"
            for n, t in want.items() if n in got and not _same_type(got[n], t)]
    return out


def enforce(df: DataFrame, name: str, contract: T.StructType | None = None,
            extra: tuple[str, ...] = ()) -> DataFrame:
    """Check df against the named contract, order its columns and tag personal data.

    ``extra`` names storage columns kept after the contract columns (such as a
    batch id) that the contract does not cover.
    """
    contract = contract or CONTRACTS[name]
    checked = df.drop(*extra) if extra else df
    problems = violations(checked, contract)
    if problems:
        raise ContractViolation(f"{name}: " + "; ".join(problems))
    personal = set(PERSONAL_COLUMNS.get(name, ()))
    cols = []
    for f in contract.fields:
        c = F.col(f.name)
        cols.append(c.alias(f.name, metadata=PERSONAL) if f.name in personal else c)
    return df.select(*cols, *extra)


def is_personal(df: DataFrame, column: str) -> bool:
    return bool(df.schema[column].metadata.get("personal_data"))
