"""Company codes to ids and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclebook.config import (COMPANY_CARF_NAME, COMPANY_FALLBACK_NAME, COMPANY_IDS,
                              COMPANY_SAMS_NAME, FALLBACK_COMPANY_ID, Subject)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def company_id(code: Column | str) -> Column:
    """Upper-cased code to its numeric id; unknown and NULL codes get the fallback."""
    up = F.upper(_col(code))
    expr = None
    for key, value in COMPANY_IDS.items():
        expr = (F.when(up == key, F.lit(value)) if expr is None
                else expr.when(up == key, F.lit(value)))
    return expr.otherwise(F.lit(FALLBACK_COMPANY_ID)).cast("bigint")


def company_name(code: Column | str, subject: Subject) -> Column:
    """Display name of a company code as a control subject writes it."""
    c = F.upper(_col(code)) if subject.upper_first else _col(code)
    expr = F.when(c == "CARF", F.lit(COMPANY_CARF_NAME))
    if subject.sams_code is not None:
        expr = expr.when(c == subject.sams_code, F.lit(COMPANY_SAMS_NAME))
    return expr.otherwise(F.lit(COMPANY_FALLBACK_NAME))


def company_display_name(code: Column | str) -> Column:
    """Name used on file lineage: CARF, SAM_ and everything else."""
    c = _col(code)
    return (F.when(c == "CARF", F.lit(COMPANY_CARF_NAME))
            .when(c == "SAM_", F.lit(COMPANY_SAMS_NAME))
            .otherwise(F.lit(COMPANY_FALLBACK_NAME)))
