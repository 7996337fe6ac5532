"""Business constants and run settings of the statement load.

Everything a daily load depends on besides its input tables lives here, so a
run is reproducible from its arguments: the run instant, the local zone used
for load times, the balance band, the billing window, the routing phrases and
the company mappings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

UTC = dt.timezone.utc

# Statement file names inside a landing path: product, fixed text, company,
# sequence (optionally marked R for a resent file) and cut-off date.
FILE_NAME_PATTERN = r"[A-Z]{2}IssuerStatementFile[A-Z]+_\d+[A-Z]?_\d{8}"

# Wall-clock zone of the business; load times are stored as this clock.
LOCAL_ZONE = "America/Sao_Paulo"

# Closing balances from 0.01 to 2.48 inclusive are not billed.
SMALL_BALANCE_LOW = Decimal("0.01")
SMALL_BALANCE_HIGH = Decimal("2.48")

# A statement covers the 45 days up to its cut-off date.
BILLING_DAYS = 45

# Description prefixes, compared exactly (case, accents, precomposed form).
CARD_REPLACED_PHRASE = "Cartão foi substituído por"
FEE_WAIVER_PHRASE = "Isenção Parcela Anuidade"

# Mark used when no earlier load is logged.
DEFAULT_MARK_DATE = "19900101"
DEFAULT_MARK_TS = dt.datetime(1990, 1, 1, tzinfo=UTC)

# Default run instant of a load.
DEFAULT_RUN_TS = dt.datetime(2026, 2, 1, tzinfo=UTC)

# Detail keys start above this base.
DETAIL_KEY_BASE = 4_760_000_000

# Route labels of the three routers.
ROUTE_VALID = "TOTAL_FATURAS_VALIDAS_CARREGAR"
ROUTE_SMALL_BALANCE = "SALDO_FATURA_001_248"
ROUTE_UNKNOWN_ACCOUNT = "CONTA_NAO_CADASTRO_ODS"
ROUTE_INVOICE_DEFAULT = "TOTAL_FATURAS_ARQUIVOS"
ROUTE_REJECTED_ZERO = "TRANSACAO_REJEITADA_VALOR_ZERADO"
ROUTE_PRINTED = "TRANSACAO_IMPRESSA"
ROUTE_TRANSACTION_DEFAULT = "DEFAULT1"
ROUTE_NO_TRANSACTIONS = "REJEITADO"
ROUTE_STATEMENT = "RESUMIDO_DETALHE"

# Company codes (characters 22-25 of the file name) to numeric company ids;
# every other code, NULL included, gets FALLBACK_COMPANY_ID.
COMPANY_IDS = {"CARF": 1, "SAMS": 6}
FALLBACK_COMPANY_ID = 2

# Control subjects: id, label prefix, which code is named SAMS, and whether the
# code is upper-cased before naming.  CARF is always CARREFOUR and anything
# else ATACADAO.
COMPANY_CARF_NAME = "CARREFOUR"
COMPANY_SAMS_NAME = "SAMS"
COMPANY_FALLBACK_NAME = "ATACADAO"


@dataclass(frozen=True)
class Subject:
    subject_id: int
    prefix: str
    sams_code: str | None
    upper_first: bool


SUBJECT_VALID = Subject(73, "Fatura APP, Portal e TAS -  ", None, True)
SUBJECT_UNKNOWN_ACCOUNT = Subject(33, "Conta Não Encontrada no ODS ", "SAM_", False)
SUBJECT_SMALL_BALANCE = Subject(35, "Saldo Fatura Entre 0.01 e 2.48 ", "SAM_", False)
SUBJECT_REJECTED_ZERO = Subject(74, "Transação Valor Zerada ", "SAM_", False)
SUBJECT_NO_TRANSACTIONS = Subject(34, "Fatura Sem Transação ", "SAMS", True)

# Where the four feeds live per environment, relative to a base folder.
ENV_FEED_FOLDERS = {"prd": "", "hml": "", "crt": ""}


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one load.

    run_ts is fixed at the start of the run: the load reads rows landed up to
    and including it, stamps it on outputs as local wall clock and logs it, so
    the next run's mark is exactly this instant.
    """

    run_ts: dt.datetime = DEFAULT_RUN_TS
    mark_date: str | None = None
    mark_ts: dt.datetime | None = None
    env: str = "prd"
    range_partitions: int | None = None
    rows_per_salt: int = 2_000_000
    extra: dict = field(default_factory=dict)


def as_utc(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC instant; naive values are taken as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)
