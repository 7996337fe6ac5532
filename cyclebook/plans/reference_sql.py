"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements read the landing tables as views named after them
(statement_accounts, statement_transactions, statement_customers,
statement_barcodes, account_master, control_log and others) and restate each job's
rules independently of the Spark code, at the default run instant.  Tests
run both and compare the results as multisets.  Jobs whose result is open
(tie order of detail keys, approximations, stored multi-run state) have no
entry here; they are tested against brute-force versions instead.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"
WS = "(' ' || chr(9))"
FILE_PATTERN = r"'[A-Z]{2}IssuerStatementFile[A-Z]+_\d+[A-Z]?_\d{8}'"

# The mark of the control log, the four staged feeds, the three routers and
# the statement outputs of one run, as common table expressions.
RUN_CTES = f"""
mark AS (
  SELECT
    CASE WHEN max(dt_inicarga) IS NOT NULL
         THEN coalesce(strftime(max(dt_totalassunetl), '%Y%m%d'), '19900101')
         ELSE '19900101' END AS mark_date,
    CASE WHEN max(dt_inicarga) IS NOT NULL
         THEN timezone('America/Sao_Paulo', timezone('UTC', max(dt_inicarga)))
         ELSE TIMESTAMPTZ '1990-01-01 00:00:00+00' END AS mark_ts
  FROM control_log
),
named_accounts AS (
  SELECT *, nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS fname
  FROM statement_accounts, mark
  WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
    AND ingestion_timestamp <= {RUN_TS}
),
stage_accounts AS (
  SELECT substr(fname, 1, 2) AS PRODUTO, substr(fname, 22, 4) AS EMPRESA,
         fname AS NOME_ARQUIVO_RESUMIDO, ingestion_ref_date AS DATA_CORTE,
         tipo_registro AS TIPO_REGISTRO, nm_conta AS NM_CONTA, data_vencimento AS DATA_VENCIMENTO,
         vl_pagamento_min AS VL_PAGAMENTO_MIN, saldo_fechado AS SALDO_FECHADO,
         sldo_crediario_pendente AS SLDO_CREDIARIO_PENDENTE, sldo_abertura AS SLDO_ABERTURA,
         debito_total AS DEBITO_TOTAL, credito_total AS CREDITO_TOTAL,
         pagamento_total AS PAGAMENTO_TOTAL
  FROM named_accounts
),
named_transactions AS (
  SELECT *, nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS fname
  FROM statement_transactions, mark
  WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
    AND ingestion_timestamp <= {RUN_TS}
),
stage_transactions AS (
  SELECT substr(fname, 1, 2) AS PRODUTO, substr(fname, 22, 4) AS EMPRESA,
         fname AS NOME_ARQUIVO_RESUMIDO, ingestion_ref_date AS DATA_CORTE,
         tipo_registro AS TIPO_REGISTRO, nm_conta AS NM_CONTA, nm_cartao AS NM_CARTAO,
         data_transacao AS DATA_TRANSACAO, desc_transacao AS DESC_TRANSACAO,
         sinal_vlr_transacao AS SINAL_VLR_TRANSACAO,
         vlr_transacao_original AS VLR__TRANSACAO_ORIGINAL
  FROM named_transactions
),
named_customers AS (
  SELECT *, nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS fname
  FROM statement_customers, mark
  WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
    AND ingestion_timestamp <= {RUN_TS}
),
stage_customers AS (
  SELECT substr(fname, 1, 2) AS PRODUTO, substr(fname, 22, 4) AS EMPRESA,
         fname AS NOME_ARQUIVO_RESUMIDO, ingestion_ref_date AS DATA_CORTE,
         nm_conta AS NM_CONTA, no_cpf AS NO_CPF
  FROM named_customers
),
named_barcodes AS (
  SELECT *, nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS fname
  FROM statement_barcodes, mark
  WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
    AND ingestion_timestamp <= {RUN_TS}
),
stage_barcodes AS (
  SELECT substr(fname, 1, 2) AS PRODUTO, substr(fname, 22, 4) AS EMPRESA,
         fname AS NOME_ARQUIVO_RESUMIDO, ingestion_ref_date AS DATA_CORTE,
         linha_imprimivel AS LINHA_IMPRIMIVEL, nm_conta AS NM_CONTA
  FROM named_barcodes
),
serials AS (
  SELECT DISTINCT cod_conta AS COD_CONTA,
         TRY_CAST(cod_conta_origem AS DECIMAL(38,9)) AS SERNO_ODS
  FROM account_master WHERE tmp_fim_validade IS NULL
),
distinct_accounts AS (SELECT DISTINCT * FROM stage_accounts),
route_invoices AS (
  SELECT strftime(a.DATA_VENCIMENTO, '%Y%m%d') AS OUT_CYCLE_DATE,
         trim(a.NM_CONTA, {WS}) AS CONTA_CONTA,
         strftime(strptime(a.DATA_CORTE, '%Y%m%d') - INTERVAL 45 DAY, '%Y%m%d') AS BILLING_DATE_INI,
         a.DATA_CORTE AS BILLING_DATE_FIM,
         a.CREDITO_TOTAL AS CONTA_TOTAL_CREDITS, a.DEBITO_TOTAL AS CONTA_TOTAL_DEBITS,
         a.VL_PAGAMENTO_MIN AS CONTA_MINDUEAMOUNT, a.PAGAMENTO_TOTAL AS CONTA_TOTAL_PAYMETNS,
         a.SLDO_ABERTURA AS CONTA_OPENING_BALANCE, a.SALDO_FECHADO AS CONTA_CLOSING_BALANCE,
         a.SLDO_CREDIARIO_PENDENTE AS CONTA_INSTALMENT_AMT,
         timezone('America/Sao_Paulo', {RUN_TS}) AS DT_CARGA,
         s.SERNO_ODS,
         CASE WHEN s.SERNO_ODS IS NOT NULL AND (a.SALDO_FECHADO > 2.48 OR a.SALDO_FECHADO < 0.01)
                THEN 'TOTAL_FATURAS_VALIDAS_CARREGAR'
              WHEN a.SALDO_FECHADO >= 0.01 AND a.SALDO_FECHADO <= 2.48 THEN 'SALDO_FATURA_001_248'
              WHEN s.SERNO_ODS IS NULL THEN 'CONTA_NAO_CADASTRO_ODS'
              ELSE 'TOTAL_FATURAS_ARQUIVOS' END AS ROUTE_GROUP,
         a.DATA_CORTE, a.NOME_ARQUIVO_RESUMIDO AS NOME_ARQUIVO, a.PRODUTO, a.EMPRESA
  FROM distinct_accounts a LEFT JOIN serials s ON s.COD_CONTA = trim(a.NM_CONTA, {WS})
),
signed_transactions AS (
  SELECT *, CASE WHEN SINAL_VLR_TRANSACAO = 'D' THEN VLR__TRANSACAO_ORIGINAL
                 ELSE -VLR__TRANSACAO_ORIGINAL END AS amt
  FROM stage_transactions
),
route_transactions AS (
  SELECT trim(NM_CONTA, {WS}) AS TRANSACAO_CONTA, trim(NM_CARTAO, {WS}) AS TRANSACAO_CARTAO,
         strftime(DATA_TRANSACAO, '%Y%m%d') AS TRANSACAOI_TRXN_DATE,
         CAST(NULL AS VARCHAR) AS DESCR_1, DESC_TRANSACAO AS TRANSACAO_DESCR_2,
         amt AS TRANSACAO_AMT_TRXN,
         CASE WHEN trim(substr(DESC_TRANSACAO, 1, 26)) = 'Cartão foi substituído por' AND amt = 0
                THEN 'TRANSACAO_REJEITADA_VALOR_ZERADO'
              WHEN trim(substr(DESC_TRANSACAO, 1, 24)) = 'Isenção Parcela Anuidade' OR amt <> 0
                THEN 'TRANSACAO_IMPRESSA'
              ELSE 'DEFAULT1' END AS ROUTE_GROUP,
         DATA_CORTE, NOME_ARQUIVO_RESUMIDO AS NOME_ARQUIVO, PRODUTO, EMPRESA
  FROM signed_transactions
),
valid_invoices AS (
  SELECT OUT_CYCLE_DATE AS CYCLE_DATE, CONTA_CONTA, BILLING_DATE_INI, BILLING_DATE_FIM,
         CONTA_TOTAL_CREDITS, CONTA_TOTAL_DEBITS, CONTA_MINDUEAMOUNT, CONTA_TOTAL_PAYMETNS,
         CONTA_OPENING_BALANCE, CONTA_CLOSING_BALANCE, CONTA_INSTALMENT_AMT, DT_CARGA, SERNO_ODS,
         DATA_CORTE, NOME_ARQUIVO, PRODUTO, EMPRESA
  FROM route_invoices WHERE ROUTE_GROUP = 'TOTAL_FATURAS_VALIDAS_CARREGAR'
),
printable_transactions AS (
  SELECT TRANSACAO_CONTA, TRANSACAO_CARTAO, TRANSACAOI_TRXN_DATE, DESCR_1, TRANSACAO_DESCR_2,
         TRANSACAO_AMT_TRXN, DATA_CORTE, NOME_ARQUIVO, PRODUTO, EMPRESA
  FROM route_transactions WHERE ROUTE_GROUP = 'TRANSACAO_IMPRESSA'
),
customer_keys AS (
  SELECT trim(NM_CONTA, {WS}) AS acct, DATA_CORTE AS cut, NO_CPF FROM stage_customers
),
barcode_keys AS (
  SELECT trim(NM_CONTA, {WS}) AS acct, DATA_CORTE AS cut,
         trim(LINHA_IMPRIMIVEL, {WS}) AS LINHA FROM stage_barcodes
),
statement_pairs AS (
  SELECT v.*, c.NO_CPF AS CLIENTE_CPF, b.LINHA AS LINHA_DIGITAVEL
  FROM valid_invoices v
  JOIN customer_keys c ON c.acct = v.CONTA_CONTA AND c.cut = v.DATA_CORTE
  JOIN barcode_keys b ON b.acct = v.CONTA_CONTA AND b.cut = v.DATA_CORTE
),
route_statements AS (
  SELECT t.TRANSACAO_CONTA, t.TRANSACAO_CARTAO, t.TRANSACAOI_TRXN_DATE AS TRANSACAO_TRXN_DATE,
         t.DESCR_1, t.TRANSACAO_DESCR_2, t.TRANSACAO_AMT_TRXN,
         p.CYCLE_DATE, p.CONTA_CONTA, p.BILLING_DATE_INI, p.BILLING_DATE_FIM,
         p.CONTA_TOTAL_CREDITS, p.CONTA_TOTAL_DEBITS, p.CONTA_MINDUEAMOUNT,
         p.CONTA_TOTAL_PAYMETNS, p.CONTA_OPENING_BALANCE, p.CONTA_CLOSING_BALANCE,
         p.CONTA_INSTALMENT_AMT, p.DT_CARGA, p.SERNO_ODS, p.CLIENTE_CPF, p.LINHA_DIGITAVEL,
         CASE WHEN t.TRANSACAO_CONTA IS NULL THEN 'REJEITADO' ELSE 'RESUMIDO_DETALHE' END
           AS ROUTE_GROUP,
         p.DATA_CORTE, p.NOME_ARQUIVO, p.PRODUTO, p.EMPRESA
  FROM statement_pairs p
  LEFT JOIN printable_transactions t
    ON t.TRANSACAO_CONTA = p.CONTA_CONTA AND t.DATA_CORTE = p.DATA_CORTE
),
statement_summary AS (
  SELECT DISTINCT CYCLE_DATE, CLIENTE_CPF AS CPF, CONTA_CONTA AS CONTA, CAST(0 AS BIGINT) AS SERNO,
         SERNO_ODS AS ACC_SERNO, BILLING_DATE_INI, BILLING_DATE_FIM,
         CONTA_TOTAL_CREDITS AS TOTAL_CREDITS, CONTA_TOTAL_DEBITS AS TOTAL_DEBITS,
         CONTA_TOTAL_PAYMETNS AS TOTAL_PAYMETNS, -CONTA_OPENING_BALANCE AS OPENING_BALANCE,
         -CONTA_CLOSING_BALANCE AS CLOSING_BALANCE, -CONTA_MINDUEAMOUNT AS MINDUEAMOUNT,
         -CONTA_INSTALMENT_AMT AS INSTALMENT_AMT, DT_CARGA, LINHA_DIGITAVEL AS CD_BARRAFATURA,
         NOME_ARQUIVO AS NM_ARQORI, PRODUTO AS NM_PRODFAT,
         CAST(CASE upper(EMPRESA) WHEN 'CARF' THEN 1 WHEN 'SAMS' THEN 6 ELSE 2 END AS BIGINT)
           AS ID_EMPRS
  FROM route_statements WHERE ROUTE_GROUP = 'RESUMIDO_DETALHE'
)
"""


def _totals(subject: int, prefix: str, source: str, names: str, loaded: bool = False) -> str:
    """Control rows of one subject: counts per file identity of ``source`` rows."""
    dest = ("coalesce(l.n, 0)" if loaded else "0")
    join = ("LEFT JOIN (SELECT NM_ARQORI, BILLING_DATE_FIM, count(*) AS n FROM statement_summary "
            "WHERE NM_ARQORI IS NOT NULL GROUP BY ALL) l "
            "ON l.NM_ARQORI = g.NOME_ARQUIVO AND l.BILLING_DATE_FIM = g.DATA_CORTE"
            if loaded else "")
    return f"""
  SELECT CAST(strptime(g.DATA_CORTE, '%Y%m%d') AS DATE) AS DT_TOTALASSUNETL,
         CAST({subject} AS BIGINT) AS ID_ASSUNNEGOCETL,
         '{prefix}' || g.PRODUTO || ' ' || replace(g.EMPRESA, '_', '') || ' '
           || substr(g.DATA_CORTE, 7, 2) || substr(g.DATA_CORTE, 5, 2) || substr(g.DATA_CORTE, 1, 4)
           AS DL_RESULTGROUPBY,
         CAST(g.n_rows AS BIGINT) AS QT_TOTALASSUNORIETL,
         CAST({dest} AS BIGINT) AS QT_TOTALASSUNDESTETL,
         g.NOME_ARQUIVO AS NM_ARQORI, g.PRODUTO AS NM_PRODFAT,
         {names} AS NM_EMPRS,
         timezone('America/Sao_Paulo', {RUN_TS}) AS DT_INICARGA,
         timezone('America/Sao_Paulo', {RUN_TS}) AS DT_FIMCARGA
  FROM (SELECT DATA_CORTE, PRODUTO, EMPRESA, NOME_ARQUIVO, count(*) AS n_rows
        FROM {source} GROUP BY ALL) g
  {join}"""


NAMES_SAM_ = ("CASE WHEN g.EMPRESA = 'CARF' THEN 'CARREFOUR' WHEN g.EMPRESA = 'SAM_' THEN 'SAMS' "
              "ELSE 'ATACADAO' END")
NAMES_UPPER_SAMS = ("CASE WHEN upper(g.EMPRESA) = 'CARF' THEN 'CARREFOUR' "
                    "WHEN upper(g.EMPRESA) = 'SAMS' THEN 'SAMS' ELSE 'ATACADAO' END")
NAMES_UPPER = "CASE WHEN upper(g.EMPRESA) = 'CARF' THEN 'CARREFOUR' ELSE 'ATACADAO' END"

TOTAL_VALID_VS_LOADED_BODY = _totals(73, "Fatura APP, Portal e TAS -  ", "valid_invoices",
                                     NAMES_UPPER, loaded=True)
TOTAL_UNKNOWN_ACCOUNTS_BODY = _totals(
    33, "Conta Não Encontrada no ODS ",
    "(SELECT * FROM route_invoices WHERE ROUTE_GROUP = 'CONTA_NAO_CADASTRO_ODS')", NAMES_SAM_)
TOTAL_SMALL_BALANCES_BODY = _totals(
    35, "Saldo Fatura Entre 0.01 e 2.48 ",
    "(SELECT * FROM route_invoices WHERE ROUTE_GROUP = 'SALDO_FATURA_001_248')", NAMES_SAM_)
TOTAL_REJECTED_TRANSACTIONS_BODY = _totals(
    74, "Transação Valor Zerada ",
    "(SELECT * FROM route_transactions WHERE ROUTE_GROUP = 'TRANSACAO_REJEITADA_VALOR_ZERADO')",
    NAMES_SAM_)
TOTAL_WITHOUT_TRANSACTIONS_BODY = _totals(
    34, "Fatura Sem Transação ",
    "(SELECT * FROM route_statements WHERE ROUTE_GROUP = 'REJEITADO')", NAMES_UPPER_SAMS)


def _with(body: str) -> str:
    return f"WITH {RUN_CTES}\n{body}"


STAGE_ACCOUNTS_SQL = _with("SELECT * FROM stage_accounts")
STAGE_TRANSACTIONS_SQL = _with("SELECT * FROM stage_transactions")
STAGE_CUSTOMERS_SQL = _with("SELECT * FROM stage_customers")
STAGE_BARCODES_SQL = _with("SELECT * FROM stage_barcodes")
ROUTE_INVOICES_SQL = _with("SELECT * FROM route_invoices")
ROUTE_TRANSACTIONS_SQL = _with("SELECT * FROM route_transactions")
VALID_INVOICES_SQL = _with("SELECT * FROM valid_invoices")
PRINTABLE_TRANSACTIONS_SQL = _with("SELECT * FROM printable_transactions")
ROUTE_STATEMENTS_SQL = _with("SELECT * FROM route_statements")
STATEMENT_SUMMARY_SQL = _with("SELECT * FROM statement_summary")

UNKNOWN_ACCOUNTS_SQL = _with("""
SELECT OUT_CYCLE_DATE AS CYCLE_DATE, CONTA_CONTA, BILLING_DATE_INI, BILLING_DATE_FIM,
       CONTA_TOTAL_CREDITS, CONTA_TOTAL_DEBITS, CONTA_MINDUEAMOUNT, CONTA_TOTAL_PAYMETNS,
       CONTA_OPENING_BALANCE, CONTA_CLOSING_BALANCE, CONTA_INSTALMENT_AMT, DT_CARGA, SERNO_ODS
FROM route_invoices WHERE ROUTE_GROUP = 'CONTA_NAO_CADASTRO_ODS'""")

SMALL_BALANCES_SQL = _with("""
SELECT OUT_CYCLE_DATE AS CYCLE_DATE, CONTA_CONTA, BILLING_DATE_INI, BILLING_DATE_FIM,
       CONTA_TOTAL_CREDITS, CONTA_TOTAL_DEBITS, CONTA_MINDUEAMOUNT, CONTA_TOTAL_PAYMETNS,
       CONTA_OPENING_BALANCE, CONTA_CLOSING_BALANCE, CONTA_INSTALMENT_AMT, DT_CARGA,
       SERNO_ODS AS ODS_CONTA_SERNO
FROM route_invoices WHERE ROUTE_GROUP = 'SALDO_FATURA_001_248'""")

REJECTED_TRANSACTIONS_SQL = _with("""
SELECT TRANSACAO_CONTA, TRANSACAO_CARTAO, TRANSACAOI_TRXN_DATE, DESCR_1, TRANSACAO_DESCR_2,
       TRANSACAO_AMT_TRXN
FROM route_transactions WHERE ROUTE_GROUP = 'TRANSACAO_REJEITADA_VALOR_ZERADO'""")

INVOICES_WITHOUT_TRANSACTIONS_SQL = _with("""
SELECT CONTA_CONTA, SERNO_ODS AS SERNO, BILLING_DATE_INI, BILLING_DATE_FIM, CONTA_TOTAL_CREDITS,
       CONTA_TOTAL_DEBITS, CONTA_MINDUEAMOUNT, CONTA_TOTAL_PAYMETNS, CONTA_OPENING_BALANCE,
       CONTA_CLOSING_BALANCE, CONTA_INSTALMENT_AMT, DT_CARGA, CLIENTE_CPF, LINHA_DIGITAVEL,
       SERNO_ODS AS ODS_CONTA_SERNO
FROM route_statements WHERE ROUTE_GROUP = 'REJEITADO'""")

TOTAL_VALID_VS_LOADED_SQL = _with(TOTAL_VALID_VS_LOADED_BODY)
TOTAL_UNKNOWN_ACCOUNTS_SQL = _with(TOTAL_UNKNOWN_ACCOUNTS_BODY)
TOTAL_SMALL_BALANCES_SQL = _with(TOTAL_SMALL_BALANCES_BODY)
TOTAL_REJECTED_TRANSACTIONS_SQL = _with(TOTAL_REJECTED_TRANSACTIONS_BODY)
TOTAL_WITHOUT_TRANSACTIONS_SQL = _with(TOTAL_WITHOUT_TRANSACTIONS_BODY)
CONTROL_TOTALS_SQL = _with("\nUNION ALL\n".join([
    TOTAL_VALID_VS_LOADED_BODY, TOTAL_UNKNOWN_ACCOUNTS_BODY, TOTAL_SMALL_BALANCES_BODY,
    TOTAL_REJECTED_TRANSACTIONS_BODY, TOTAL_WITHOUT_TRANSACTIONS_BODY]))

ROUTE_COUNTS_SQL = _with("""
SELECT ROUTER, DATA_CORTE, NOME_ARQUIVO, ROUTE_GROUP, count(*) AS ROWS FROM (
  SELECT 'invoices' AS ROUTER, DATA_CORTE, NOME_ARQUIVO, ROUTE_GROUP FROM route_invoices
  UNION ALL
  SELECT 'transactions', DATA_CORTE, NOME_ARQUIVO, ROUTE_GROUP FROM route_transactions
  UNION ALL
  SELECT 'statements', DATA_CORTE, NOME_ARQUIVO, ROUTE_GROUP FROM route_statements
) GROUP BY ALL""")

SUMMARY_KEY_COLLISIONS_SQL = _with("""
SELECT CYCLE_DATE, ACC_SERNO, count(*) AS ROWS, count(DISTINCT CPF) AS TAX_IDS,
       count(DISTINCT CD_BARRAFATURA) AS SLIPS, count(DISTINCT NM_ARQORI) AS FILES,
       count(DISTINCT CONTA) AS ACCOUNTS
FROM statement_summary GROUP BY CYCLE_DATE, ACC_SERNO HAVING count(*) > 1""")

BILLING_WINDOW_VIOLATIONS_SQL = _with("""
SELECT CONTA_CONTA, CYCLE_DATE, TRANSACAO_TRXN_DATE, BILLING_DATE_INI, BILLING_DATE_FIM,
       TRANSACAO_AMT_TRXN, NOME_ARQUIVO
FROM route_statements
WHERE ROUTE_GROUP = 'RESUMIDO_DETALHE' AND TRANSACAO_TRXN_DATE IS NOT NULL
  AND (TRANSACAO_TRXN_DATE < BILLING_DATE_INI OR TRANSACAO_TRXN_DATE > BILLING_DATE_FIM)""")

DROPPED_VALID_INVOICES_SQL = _with("""
SELECT v.CONTA_CONTA, v.CYCLE_DATE, v.DATA_CORTE, v.NOME_ARQUIVO,
       NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.acct = v.CONTA_CONTA AND c.cut = v.DATA_CORTE)
         AS MISSING_CUSTOMER,
       NOT EXISTS (SELECT 1 FROM barcode_keys b WHERE b.acct = v.CONTA_CONTA AND b.cut = v.DATA_CORTE)
         AS MISSING_BARCODE
FROM valid_invoices v
WHERE NOT EXISTS (SELECT 1 FROM customer_keys c WHERE c.acct = v.CONTA_CONTA AND c.cut = v.DATA_CORTE)
   OR NOT EXISTS (SELECT 1 FROM barcode_keys b WHERE b.acct = v.CONTA_CONTA AND b.cut = v.DATA_CORTE)""")

ORPHAN_TRANSACTIONS_SQL = _with(f"""
SELECT trim(t.NM_CONTA, {WS}) AS ACCOUNT, t.DATA_CORTE, count(*) AS ROWS,
       CAST(sum(t.VLR__TRANSACAO_ORIGINAL) AS DECIMAL(38,9)) AS AMOUNT,
       count(DISTINCT t.NOME_ARQUIVO_RESUMIDO) AS FILES
FROM stage_transactions t
WHERE NOT EXISTS (SELECT 1 FROM stage_accounts a
                  WHERE trim(a.NM_CONTA, {WS}) = trim(t.NM_CONTA, {WS}) AND a.DATA_CORTE = t.DATA_CORTE)
GROUP BY ALL""")

AUDIT_COLUMNS_SQL = _with(f"""
SELECT *, timezone('UTC', {RUN_TS}) AS DT_INGESTION, 1 AS IS_ACTIVE, 0 AS IS_DELETED
FROM stage_accounts""")

LATE_FILES_SQL = _with("""
SELECT FEED, ingestion_source AS INGESTION_SOURCE, count(*) AS ROWS,
       min(ingestion_ref_date) AS REF_DATE, timezone('UTC', max(ingestion_timestamp)) AS LANDED
FROM (
  SELECT 'accounts' AS FEED, ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_accounts
  UNION ALL SELECT 'transactions', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_transactions
  UNION ALL SELECT 'customers', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_customers
  UNION ALL SELECT 'barcodes', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_barcodes
) f, mark
WHERE ingestion_ref_date < mark_date AND ingestion_timestamp > mark_ts
GROUP BY ALL""")

FEED_FRESHNESS_SQL = _with(f"""
SELECT FEED, max(ingestion_ref_date) AS LAST_REF_DATE,
       timezone('UTC', max(ingestion_timestamp)) AS LAST_LANDED,
       count(*) FILTER (WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
                        AND ingestion_timestamp <= {RUN_TS}) AS ROWS_NEW,
       count(*) FILTER (WHERE ingestion_ref_date < mark_date AND ingestion_timestamp > mark_ts)
         AS ROWS_LATE
FROM (
  SELECT 'accounts' AS FEED, ingestion_ref_date, ingestion_timestamp FROM statement_accounts
  UNION ALL SELECT 'transactions', ingestion_ref_date, ingestion_timestamp FROM statement_transactions
  UNION ALL SELECT 'customers', ingestion_ref_date, ingestion_timestamp FROM statement_customers
  UNION ALL SELECT 'barcodes', ingestion_ref_date, ingestion_timestamp FROM statement_barcodes
) f, mark
GROUP BY FEED""")

HIGH_WATER_MARK_SQL = _with("SELECT mark_date AS MARK_DATE, timezone('UTC', mark_ts) AS MARK_TS FROM mark")

NEXT_LOAD_DATE_SQL = """
SELECT max(dt_totalassunetl) AS LAST_DATE, CAST(max(dt_totalassunetl) + INTERVAL 1 DAY AS DATE) AS NEXT_DATE
FROM control_log"""

SELF_DELTA_FILTER_SQL = """
SELECT ingestion_source, ingestion_ref_date, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
       tipo_registro, nm_conta, data_vencimento, vl_pagamento_min, saldo_fechado,
       sldo_crediario_pendente, sldo_abertura, debito_total, credito_total, pagamento_total
FROM statement_accounts
WHERE ingestion_ref_date >= (SELECT strftime(max(dt_totalassunetl), '%Y%m%d') FROM control_log)"""

CURRENT_ACCOUNT_SERIALS_SQL = _with("SELECT * FROM serials")

FILE_IDENTITY_SQL = f"""
WITH paths AS (
  SELECT DISTINCT ingestion_source, 'accounts' AS feed FROM statement_accounts
  UNION SELECT DISTINCT ingestion_source, 'transactions' FROM statement_transactions
  UNION SELECT DISTINCT ingestion_source, 'customers' FROM statement_customers
  UNION SELECT DISTINCT ingestion_source, 'barcodes' FROM statement_barcodes
), per AS (
  SELECT ingestion_source, CAST(count(DISTINCT feed) AS INTEGER) AS FEEDS,
         nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS n
  FROM paths GROUP BY ingestion_source
)
SELECT ingestion_source AS INGESTION_SOURCE, n AS NOME_ARQUIVO, substr(n, 1, 2) AS PRODUTO,
       substr(n, 22, 4) AS EMPRESA,
       CAST(CASE upper(substr(n, 22, 4)) WHEN 'CARF' THEN 1 WHEN 'SAMS' THEN 6 ELSE 2 END AS BIGINT)
         AS ID_EMPRS,
       CASE WHEN substr(n, 22, 4) = 'CARF' THEN 'CARREFOUR' WHEN substr(n, 22, 4) = 'SAM_' THEN 'SAMS'
            ELSE 'ATACADAO' END AS NM_EMPRS,
       FEEDS
FROM per"""

_ALL_FEEDS = """
  SELECT 'accounts' AS FEED, ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_accounts
  UNION ALL SELECT 'transactions', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_transactions
  UNION ALL SELECT 'customers', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_customers
  UNION ALL SELECT 'barcodes', ingestion_source, ingestion_ref_date, ingestion_timestamp FROM statement_barcodes"""

FILE_INVENTORY_SQL = f"""
SELECT nullif(regexp_extract(ingestion_source, {FILE_PATTERN}), '') AS NOME_ARQUIVO,
       count(*) FILTER (WHERE FEED = 'accounts') AS ACCOUNT_ROWS,
       count(*) FILTER (WHERE FEED = 'transactions') AS TRANSACTION_ROWS,
       count(*) FILTER (WHERE FEED = 'customers') AS CUSTOMER_ROWS,
       count(*) FILTER (WHERE FEED = 'barcodes') AS BARCODE_ROWS,
       timezone('UTC', min(ingestion_timestamp)) AS FIRST_LANDED,
       timezone('UTC', max(ingestion_timestamp)) AS LAST_LANDED,
       count(DISTINCT ingestion_ref_date) AS REF_DATES,
       count(DISTINCT ingestion_source) AS PATHS
FROM ({_ALL_FEEDS}) f
GROUP BY 1"""

UNNAMED_SOURCE_ROWS_SQL = f"""
SELECT FEED, ingestion_source AS INGESTION_SOURCE, count(*) AS ROWS,
       timezone('UTC', min(ingestion_timestamp)) AS FIRST_LANDED, min(ingestion_ref_date) AS REF_DATE
FROM ({_ALL_FEEDS}) f
WHERE regexp_extract(ingestion_source, {FILE_PATTERN}) = ''
GROUP BY ALL"""

UNLOGGED_CUTOFFS_SQL = """
SELECT CAST(strptime(ingestion_ref_date, '%Y%m%d') AS DATE) AS CUTOFF, count(*) AS ROWS,
       count(DISTINCT ingestion_source) AS PATHS, timezone('UTC', min(ingestion_timestamp)) AS FIRST_LANDED
FROM statement_accounts
GROUP BY ingestion_ref_date
HAVING CAST(strptime(ingestion_ref_date, '%Y%m%d') AS DATE) NOT IN
       (SELECT dt_totalassunetl FROM control_log WHERE dt_totalassunetl IS NOT NULL)"""

_DUPS = """
SELECT '{t}' AS TABLE_NAME, CAST(sum(n) AS BIGINT) AS ROWS, count(*) FILTER (WHERE n > 1) AS DUPLICATE_GROUPS,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS EXTRA_ROWS
FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL)"""

FEED_DUPLICATES_SQL = "\nUNION ALL\n".join(
    _DUPS.replace("GROUP BY ALL", "GROUP BY " + cols).format(t=t) for t, cols in [
        ("statement_accounts", "ingestion_source, ingestion_ref_date, ingestion_timestamp, tipo_registro, "
         "nm_conta, data_vencimento, vl_pagamento_min, saldo_fechado, sldo_crediario_pendente, "
         "sldo_abertura, debito_total, credito_total, pagamento_total"),
        ("statement_transactions", "ingestion_source, ingestion_ref_date, ingestion_timestamp, "
         "tipo_registro, nm_conta, nm_cartao, data_transacao, desc_transacao, sinal_vlr_transacao, "
         "vlr_transacao_original"),
        ("statement_customers", "ingestion_source, ingestion_ref_date, ingestion_timestamp, nm_conta, no_cpf"),
        ("statement_barcodes", "ingestion_source, ingestion_ref_date, ingestion_timestamp, "
         "linha_imprimivel, nm_conta"),
        ("account_master", "cod_conta, cod_conta_origem, tmp_fim_validade"),
    ])

RESENT_INVOICES_SQL = f"""
SELECT trim(nm_conta, {WS}) AS ACCOUNT, ingestion_ref_date AS DATA_CORTE,
       count(DISTINCT ingestion_source) AS PATHS, count(*) AS ROWS,
       count(DISTINCT (data_vencimento, vl_pagamento_min, saldo_fechado, sldo_crediario_pendente,
                       sldo_abertura, debito_total, credito_total, pagamento_total)) AS VERSIONS,
       count(DISTINCT (data_vencimento, vl_pagamento_min, saldo_fechado, sldo_crediario_pendente,
                       sldo_abertura, debito_total, credito_total, pagamento_total)) > 1 AS CORRECTED,
       timezone('UTC', min(ingestion_timestamp)) AS FIRST_LANDED,
       timezone('UTC', max(ingestion_timestamp)) AS LAST_LANDED
FROM statement_accounts
GROUP BY 1, 2
HAVING count(DISTINCT ingestion_source) > 1"""

LATEST_INVOICES_SQL = f"""
WITH k AS (
  SELECT trim(nm_conta, {WS}) AS ACCOUNT, ingestion_ref_date AS DATA_CORTE, * FROM statement_accounts
)
SELECT DISTINCT ACCOUNT, DATA_CORTE, ingestion_source AS INGESTION_SOURCE,
       timezone('UTC', ingestion_timestamp) AS INGESTION_TIMESTAMP, data_vencimento AS DATA_VENCIMENTO,
       vl_pagamento_min AS VL_PAGAMENTO_MIN, saldo_fechado AS SALDO_FECHADO,
       sldo_crediario_pendente AS SLDO_CREDIARIO_PENDENTE, sldo_abertura AS SLDO_ABERTURA,
       debito_total AS DEBITO_TOTAL, credito_total AS CREDITO_TOTAL, pagamento_total AS PAGAMENTO_TOTAL
FROM k
WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM k k2
                             WHERE k2.ACCOUNT IS NOT DISTINCT FROM k.ACCOUNT
                               AND k2.DATA_CORTE = k.DATA_CORTE)"""

CONFLICTING_CUSTOMERS_SQL = f"""
SELECT trim(nm_conta, {WS}) AS ACCOUNT, ingestion_ref_date AS DATA_CORTE,
       count(DISTINCT regexp_replace(no_cpf, '[^0-9]', '', 'g')) AS TAX_IDS, count(*) AS ROWS
FROM statement_customers GROUP BY 1, 2
HAVING count(DISTINCT regexp_replace(no_cpf, '[^0-9]', '', 'g')) > 1"""

CONFLICTING_BARCODES_SQL = f"""
SELECT trim(nm_conta, {WS}) AS ACCOUNT, ingestion_ref_date AS DATA_CORTE,
       count(DISTINCT trim(linha_imprimivel, {WS})) AS LINES, count(*) AS ROWS
FROM statement_barcodes GROUP BY 1, 2
HAVING count(DISTINCT trim(linha_imprimivel, {WS})) > 1"""

MASTER_CONFLICTS_SQL = """
SELECT cod_conta AS COD_CONTA, count(DISTINCT s) AS CURRENT_SERIALS, min(s) AS MIN_SERIAL,
       max(s) AS MAX_SERIAL, count(*) AS CURRENT_ROWS
FROM (SELECT cod_conta, TRY_CAST(cod_conta_origem AS DECIMAL(38,9)) AS s
      FROM account_master WHERE tmp_fim_validade IS NULL)
GROUP BY cod_conta HAVING count(DISTINCT s) > 1"""

HOT_ACCOUNTS_SQL = f"""
WITH per AS (
  SELECT trim(nm_conta, {WS}) AS ACCOUNT, count(*) AS ROWS,
         count(DISTINCT trim(nm_cartao, {WS})) AS CARDS
  FROM statement_transactions WHERE nm_conta IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ROWS DESC, ACCOUNT) AS INTEGER) AS RANK, ACCOUNT, ROWS, CARDS,
       CAST(ROWS AS DOUBLE) / (SELECT count(*) FROM statement_transactions) AS SHARE
FROM per ORDER BY ROWS DESC, ACCOUNT LIMIT 10"""

LEGACY_DATE_TEXT_SQL = """
SELECT data_vencimento AS DUE_DATE, strftime(data_vencimento, '%Y%m%d') AS CYCLE_DATE,
       substr(strftime(data_vencimento, '%Y%m%d'), 5, 4) || substr(strftime(data_vencimento, '%Y%m%d'), 3, 2)
         || substr(strftime(data_vencimento, '%Y%m%d'), 1, 2) AS LEGACY_CYCLE_DATE,
       count(*) AS ROWS
FROM statement_accounts WHERE data_vencimento IS NOT NULL GROUP BY data_vencimento"""

SAFE_CAST_ACCOUNTS_SQL = f"""
SELECT nm_conta AS NM_CONTA,
       CASE WHEN regexp_full_match(trim(nm_conta, {WS}), '[0-9]+')
            THEN TRY_CAST(trim(nm_conta, {WS}) AS DECIMAL(38,0)) END AS ACCOUNT_NUMBER,
       count(*) AS ROWS
FROM statement_accounts GROUP BY nm_conta"""

PII_MASK_SQL = """
SELECT ingestion_source, ingestion_ref_date, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
       translate(nm_conta, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789',
                 'XXXXXXXXXXXXXXXXXXXXXXXXXXxxxxxxxxxxxxxxxxxxxxxxxxxxnnnnnnnnnn') AS nm_conta,
       translate(no_cpf, 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789',
                 'XXXXXXXXXXXXXXXXXXXXXXXXXXxxxxxxxxxxxxxxxxxxxxxxxxxxnnnnnnnnnn') AS no_cpf
FROM statement_customers"""

SOURCE_SCAN_SQL = """
SELECT 'accounts' AS FEED, count(*) AS ROW_COUNT, true AS SCHEMA_OK FROM statement_accounts
UNION ALL SELECT 'transactions', count(*), true FROM statement_transactions
UNION ALL SELECT 'customers', count(*), true FROM statement_customers
UNION ALL SELECT 'barcodes', count(*), true FROM statement_barcodes"""

def _profile_sql() -> str:
    """Per table and column: rows, NULLs, distinct values, padded values, longest text."""
    from pyspark.sql import types as T

    from cyclebook.sources.contracts import CONTRACTS
    from cyclebook.sources.feeds import FEED_SCHEMAS, FEED_TABLES, MASTER_SCHEMA

    tables = {FEED_TABLES[k]: v for k, v in FEED_SCHEMAS.items()}
    tables["account_master"] = MASTER_SCHEMA
    tables["control_log"] = T.StructType([T.StructField(f.name.lower(), f.dataType)
                                          for f in CONTRACTS["control_totals"].fields])
    ws = r"[ \t\n\r\f\v]"
    parts = []
    for table, schema in tables.items():
        for f in schema.fields:
            c = f.name
            if isinstance(f.dataType, T.StringType):
                padded = f"count(*) FILTER (WHERE regexp_matches({c}, '^{ws}|{ws}$'))"
                longest = f"CAST(coalesce(max(length({c})), 0) AS INTEGER)"
            else:
                padded, longest = "CAST(NULL AS BIGINT)", "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{table}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, count(*) AS ROWS, "
                f"count(*) - count({c}) AS NULLS, count(DISTINCT {c}) AS DISTINCT_VALUES, "
                f"{padded} AS PADDED, {longest} AS MAX_LENGTH FROM {table}")
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_PROFILE_SQL = _profile_sql()

# Jobs stated above, by job name.
# -- corrections to a finished load -------------------------------------------------
# Printable transactions of the supplement files, joined to the run's statement pairs.
SUPPLEMENT_LOAD_SQL = _with(f"""
  SELECT p.CONTA_CONTA AS CONTA, p.DATA_CORTE, coalesce(b.n, 0) AS ROWS_BEFORE, count(*) AS ROWS_ADDED,
         CAST(coalesce(sum(t.amt), 0) AS DECIMAL(38,9)) AS AMOUNT_ADDED, b.n IS NULL AS RECOVERED
  FROM statement_pairs p
  JOIN (SELECT trim(nm_conta, {WS}) AS acct, ingestion_ref_date AS cut, desc_transacao AS description,
               CASE WHEN sinal_vlr_transacao = 'D' THEN vlr_transacao_original
                    ELSE -vlr_transacao_original END AS amt
        FROM supplement_transactions, mark
        WHERE ingestion_ref_date >= mark_date AND ingestion_timestamp > mark_ts
          AND ingestion_timestamp <= {RUN_TS}) t
    ON t.acct = p.CONTA_CONTA AND t.cut = p.DATA_CORTE
   AND (t.amt <> 0 OR starts_with(t.description, 'Isenção Parcela Anuidade'))
  LEFT JOIN (SELECT CONTA_CONTA, DATA_CORTE, count(*) AS n FROM route_statements
             WHERE ROUTE_GROUP = 'RESUMIDO_DETALHE' GROUP BY ALL) b
    ON b.CONTA_CONTA = p.CONTA_CONTA AND b.DATA_CORTE = p.DATA_CORTE
  GROUP BY p.CONTA_CONTA, p.DATA_CORTE, b.n""")

# Rejects of unknown accounts, looked up in the later master and taken as far as they get.
REJECT_RECOVERY_SQL = _with("""
  SELECT r.CONTA_CONTA AS CONTA, r.DATA_CORTE, count(DISTINCT r.id) AS REJECT_ROWS,
         CASE WHEN bool_or(r.valid AND c.acct IS NOT NULL AND b.acct IS NOT NULL AND t.n > 0) THEN 'RESUMIDO_DETALHE'
              WHEN bool_or(r.valid AND c.acct IS NOT NULL AND b.acct IS NOT NULL) THEN 'REJEITADO'
              WHEN bool_or(r.valid) THEN 'TOTAL_FATURAS_VALIDAS_CARREGAR'
              WHEN bool_or(r.serial IS NULL) THEN 'CONTA_NAO_CADASTRO_ODS'
              ELSE 'TOTAL_FATURAS_ARQUIVOS' END AS OUTCOME,
         count(DISTINCT CASE WHEN r.valid AND c.acct IS NOT NULL AND b.acct IS NOT NULL AND t.n > 0
                             THEN (r.content, r.serial, c.NO_CPF, b.LINHA) END) AS SUMMARY_ROWS,
         CAST(coalesce(sum(CASE WHEN r.valid AND c.acct IS NOT NULL AND b.acct IS NOT NULL THEN t.n END), 0) AS BIGINT)
           AS DETAIL_ROWS
  FROM (SELECT i.*, h.serial, h.serial IS NOT NULL AND (i.CONTA_CLOSING_BALANCE > 2.48 OR i.CONTA_CLOSING_BALANCE < 0.01) AS valid
        FROM (SELECT u.*, u AS content, row_number() OVER () AS id FROM route_invoices u
              WHERE ROUTE_GROUP = 'CONTA_NAO_CADASTRO_ODS') i
        LEFT JOIN (SELECT DISTINCT cod_conta, TRY_CAST(cod_conta_origem AS DECIMAL(38,9)) AS serial
                   FROM account_history WHERE tmp_fim_validade IS NULL) h ON h.cod_conta = i.CONTA_CONTA) r
  LEFT JOIN customer_keys c ON c.acct = r.CONTA_CONTA AND c.cut = r.DATA_CORTE
  LEFT JOIN barcode_keys b ON b.acct = r.CONTA_CONTA AND b.cut = r.DATA_CORTE
  LEFT JOIN (SELECT TRANSACAO_CONTA, DATA_CORTE, count(*) AS n FROM printable_transactions GROUP BY ALL) t
    ON t.TRANSACAO_CONTA = r.CONTA_CONTA AND t.DATA_CORTE = r.DATA_CORTE
  GROUP BY r.CONTA_CONTA, r.DATA_CORTE""")

# Rows stored in each output of a load, and those of accounts linked to a requested tax id.
_ERASED_OUTPUTS = {
    "statement_summary": "SELECT CONTA AS acct FROM statement_summary",
    "statement_detail": "SELECT CONTA_CONTA AS acct FROM route_statements WHERE ROUTE_GROUP = 'RESUMIDO_DETALHE'",
    "unknown_accounts": "SELECT CONTA_CONTA AS acct FROM route_invoices WHERE ROUTE_GROUP = 'CONTA_NAO_CADASTRO_ODS'",
    "small_balances": "SELECT CONTA_CONTA AS acct FROM route_invoices WHERE ROUTE_GROUP = 'SALDO_FATURA_001_248'",
    "rejected_transactions":
        "SELECT TRANSACAO_CONTA AS acct FROM route_transactions WHERE ROUTE_GROUP = 'TRANSACAO_REJEITADA_VALOR_ZERADO'",
    "invoices_without_transactions": "SELECT CONTA_CONTA AS acct FROM route_statements WHERE ROUTE_GROUP = 'REJEITADO'",
}
PERSONAL_DATA_ERASURE_SQL = _with("\nUNION ALL\n".join(f"""
  SELECT '{table}' AS TABLE_NAME, count(*) AS ROW_COUNT, count(*) FILTER (acct IN (
           SELECT trim(nm_conta, {WS}) FROM statement_customers
           WHERE nm_conta IS NOT NULL AND regexp_replace(no_cpf, '[^0-9]', '', 'g') IN (
             SELECT regexp_replace(no_cpf, '[^0-9]', '', 'g') FROM erasure_requests
             WHERE regexp_replace(no_cpf, '[^0-9]', '', 'g') <> ''))) AS ERASED_ROWS
  FROM ({rows})""" for table, rows in _ERASED_OUTPUTS.items()))

# The stored summary just before and just after each load, compared row by row.
_CHANGE_CONTENT = ("CYCLE_DATE, CPF, CONTA, SERNO, ACC_SERNO, BILLING_DATE_INI, BILLING_DATE_FIM, TOTAL_CREDITS, TOTAL_DEBITS, "
                   "TOTAL_PAYMETNS, OPENING_BALANCE, CLOSING_BALANCE, MINDUEAMOUNT, INSTALMENT_AMT, CD_BARRAFATURA, "
                   "NM_PRODFAT, ID_EMPRS")
STATEMENT_CHANGE_FEED_SQL = _with(f"""
, stored AS (
  SELECT {_CHANGE_CONTENT}, DT_CARGA FROM summary_log
  UNION ALL SELECT {_CHANGE_CONTENT}, DT_CARGA FROM statement_summary
),
versions AS (
  SELECT s.*, (SELECT min(k.DT_CARGA) FROM stored k WHERE k.DT_CARGA > s.DT_CARGA
                 AND k.CYCLE_DATE IS NOT DISTINCT FROM s.CYCLE_DATE
                 AND k.ACC_SERNO IS NOT DISTINCT FROM s.ACC_SERNO) AS gone
  FROM stored s
),
compared AS (
  SELECT LOAD_TS, {_CHANGE_CONTENT},
         count(*) FILTER (DT_CARGA <= LOAD_TS AND (gone IS NULL OR gone > LOAD_TS))
         - count(*) FILTER (DT_CARGA < LOAD_TS AND (gone IS NULL OR gone >= LOAD_TS)) AS n
  FROM versions CROSS JOIN (SELECT DISTINCT DT_CARGA AS LOAD_TS FROM stored) GROUP BY ALL
)
SELECT LOAD_TS, OPERATION, {_CHANGE_CONTENT}
FROM (SELECT *, CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END AS OPERATION, unnest(range(abs(n))) AS i FROM compared)""")


REFERENCE_SQL: dict[str, str] = {
    "stage_accounts": STAGE_ACCOUNTS_SQL,
    "stage_transactions": STAGE_TRANSACTIONS_SQL,
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_barcodes": STAGE_BARCODES_SQL,
    "route_invoices": ROUTE_INVOICES_SQL,
    "route_transactions": ROUTE_TRANSACTIONS_SQL,
    "valid_invoices": VALID_INVOICES_SQL,
    "printable_transactions": PRINTABLE_TRANSACTIONS_SQL,
    "route_statements": ROUTE_STATEMENTS_SQL,
    "statement_summary": STATEMENT_SUMMARY_SQL,
    "unknown_accounts": UNKNOWN_ACCOUNTS_SQL,
    "small_balances": SMALL_BALANCES_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "invoices_without_transactions": INVOICES_WITHOUT_TRANSACTIONS_SQL,
    "total_valid_vs_loaded": TOTAL_VALID_VS_LOADED_SQL,
    "total_unknown_accounts": TOTAL_UNKNOWN_ACCOUNTS_SQL,
    "total_small_balances": TOTAL_SMALL_BALANCES_SQL,
    "total_rejected_transactions": TOTAL_REJECTED_TRANSACTIONS_SQL,
    "total_without_transactions": TOTAL_WITHOUT_TRANSACTIONS_SQL,
    "control_totals": CONTROL_TOTALS_SQL,
    "daily_statement_load": CONTROL_TOTALS_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "billing_window_violations": BILLING_WINDOW_VIOLATIONS_SQL,
    "summary_key_collisions": SUMMARY_KEY_COLLISIONS_SQL,
    "dropped_valid_invoices": DROPPED_VALID_INVOICES_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "audit_columns": AUDIT_COLUMNS_SQL,
    "late_files": LATE_FILES_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
    "high_water_mark": HIGH_WATER_MARK_SQL,
    "next_load_date": NEXT_LOAD_DATE_SQL,
    "self_delta_filter": SELF_DELTA_FILTER_SQL,
    "current_account_serials": CURRENT_ACCOUNT_SERIALS_SQL,
    "file_identity": FILE_IDENTITY_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "unnamed_source_rows": UNNAMED_SOURCE_ROWS_SQL,
    "unlogged_cutoffs": UNLOGGED_CUTOFFS_SQL,
    "feed_duplicates": FEED_DUPLICATES_SQL,
    "resent_invoices": RESENT_INVOICES_SQL,
    "latest_invoices": LATEST_INVOICES_SQL,
    "conflicting_customers": CONFLICTING_CUSTOMERS_SQL,
    "conflicting_barcodes": CONFLICTING_BARCODES_SQL,
    "master_conflicts": MASTER_CONFLICTS_SQL,
    "hot_accounts": HOT_ACCOUNTS_SQL,
    "legacy_date_text": LEGACY_DATE_TEXT_SQL,
    "safe_cast_accounts": SAFE_CAST_ACCOUNTS_SQL,
    "pii_mask": PII_MASK_SQL,
    "source_scan": SOURCE_SCAN_SQL,
    "feed_quality_profile": FEED_QUALITY_PROFILE_SQL,
    "supplement_load": SUPPLEMENT_LOAD_SQL,
    "reject_recovery": REJECT_RECOVERY_SQL,
    "personal_data_erasure": PERSONAL_DATA_ERASURE_SQL,
    "statement_change_feed": STATEMENT_CHANGE_FEED_SQL,
}
