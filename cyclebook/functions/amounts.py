"""Amount expressions. Amounts are decimal(38,9); negation keeps the type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_amount(c: Column | str) -> Column:
    return _col(c).cast(AMOUNT_TYPE)


def negate(c: Column | str) -> Column:
    """Unary minus; multiplying by -1 would change the decimal scale."""
    return F.negative(_col(c))


def signed_amount(amount: Column | str, flag: Column | str) -> Column:
    """Exactly 'D' keeps the sign; anything else, NULL included, flips it."""
    a = as_amount(amount)
    return F.when(_col(flag) == F.lit("D"), a).otherwise(negate(a))
