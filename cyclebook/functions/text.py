"""Text expressions: trimming keys, file identity from landing paths, masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclebook.config import FILE_NAME_PATTERN

# White space stripped from both ends of keys and text fields.
PADDING_CHARS = " \t\n\r\f\v"
# Characters that count as padding when profiling raw feeds.
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_padding(c: Column | str) -> Column:
    """Remove surrounding white space (Spark's trim removes spaces only)."""
    return F.btrim(_col(c), F.lit(PADDING_CHARS))


def file_name(path: Column | str) -> Column:
    """Statement file name found in a landing path, NULL when there is none."""
    return F.regexp_substr(_col(path), F.lit(FILE_NAME_PATTERN))


def product_of(name: Column | str) -> Column:
    """Product code: characters 1-2 of the file name (CC or PL)."""
    return F.substring(_col(name), 1, 2)


def company_of(name: Column | str) -> Column:
    """Company code: characters 22-25 of the file name; SAM keeps its underscore."""
    return F.substring(_col(name), 22, 4)


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def has_padding(c: Column | str) -> Column:
    """True when the text starts or ends with white space."""
    return _col(c).rlike(rf"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}$")


def mask_personal(c: Column | str) -> Column:
    """Mask letters and digits one for one, keeping length and layout.

    ASCII upper-case letters become X, lower-case x and digits n; every other
    character stays, so a masked value shows the shape of the original only.
    """
    return F.mask(_col(c), upperChar=F.lit("X"), lowerChar=F.lit("x"),
                  digitChar=F.lit("n"), otherChar=F.lit(None).cast("string"))


def whole_number(c: Column | str) -> Column:
    """Digits-only text, apart from spaces and tabs around it, as a whole number; else NULL."""
    txt = F.btrim(_col(c), F.lit(" \t"))
    return F.when(txt.rlike(r"^[0-9]+\z"),
                  txt.try_cast("decimal(38,0)"))
