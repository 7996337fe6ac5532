"""Date and time expressions of the statement cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclebook.config import BILLING_DAYS, LOCAL_ZONE, as_utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(d: Column | str) -> Column:
    """A date as yyyyMMdd text."""
    return F.date_format(_col(d), "yyyyMMdd")


def parse_compact(s: Column | str) -> Column:
    """yyyyMMdd text as a date."""
    return F.to_date(_col(s), "yyyyMMdd")


def billing_start(cutoff: Column | str, days: int = BILLING_DAYS) -> Column:
    """First day of the billing window ending on a yyyyMMdd cut-off, as yyyyMMdd."""
    return compact_date(F.date_sub(parse_compact(cutoff), days))


def day_month_year(s: Column | str) -> Column:
    """yyyyMMdd text rearranged as ddMMyyyy by slicing."""
    c = _col(s)
    return F.concat(F.substring(c, 7, 2), F.substring(c, 5, 2), F.substring(c, 1, 4))


def legacy_cycle_text(s: Column | str) -> Column:
    """The scrambled cycle text of older statements.

    Earlier loads sliced yyyyMMdd text as if it were ddMMyyyy, taking
    characters 5-8, 3-4 and 1-2, so 20240315 became 03152420.
    """
    c = _col(s)
    return F.concat(F.substring(c, 5, 4), F.substring(c, 3, 2), F.substring(c, 1, 2))


def local_wall_clock(instant: Column) -> Column:
    """An instant rendered as local business wall clock, stored as a timestamp."""
    return F.from_utc_timestamp(instant, LOCAL_ZONE)


def wall_clock_to_instant(wall: Column) -> Column:
    """Inverse of local_wall_clock: a stored local wall clock back to its instant."""
    return F.to_utc_timestamp(wall, LOCAL_ZONE)


def instant(ts: dt.datetime) -> Column:
    """A timestamp literal for an instant (naive values are UTC)."""
    return F.lit(as_utc(ts)).cast("timestamp")


def load_time(run_ts: dt.datetime) -> Column:
    """Load time written on outputs: the run instant as local wall clock."""
    return local_wall_clock(instant(run_ts))
