"""Incremental loading: the high-water mark and the filters it drives.

The control log records, per cut-off date, what each load counted and when it
started.  Its largest cut-off date and load start are the mark: the next load
reads rows whose cut-off date is at or after the mark date and that landed
after the mark instant, up to its own run instant.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.config import DEFAULT_MARK_DATE, DEFAULT_MARK_TS, as_utc
from cyclebook.functions.dates import compact_date, instant, wall_clock_to_instant


@dataclass(frozen=True)
class Mark:
    """Where the last load stopped: a yyyyMMdd cut-off date and a UTC instant."""

    date: str
    ts: dt.datetime

    @property
    def batch_id(self) -> str:
        """Identifies the batch a load with this mark writes; a retry reuses it."""
        return f"{self.date}_{as_utc(self.ts).strftime('%Y%m%dT%H%M%S%f')}"


def from_micros(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


DEFAULT_MARK = Mark(DEFAULT_MARK_DATE, DEFAULT_MARK_TS)


def high_water_mark(log: DataFrame | None, spark=None) -> DataFrame:
    """One row, MARK_DATE and MARK_TS, from a control log.

    Two independent maxima: the largest cut-off date, and the largest load
    start read as local wall clock.  Without a log (``log`` None, which needs
    ``spark``), rows or any load start both fall back to the defaults together.
    """
    spark_default = (F.lit(DEFAULT_MARK_DATE), instant(DEFAULT_MARK_TS))
    if log is None:
        return spark.range(1).select(spark_default[0].alias("MARK_DATE"),
                                     spark_default[1].alias("MARK_TS"))
    agg = log.agg(F.max("dt_totalassunetl").alias("d"), F.max("dt_inicarga").alias("t"))
    has_ts = F.col("t").isNotNull()
    return agg.select(
        F.when(has_ts, F.coalesce(compact_date("d"), spark_default[0]))
         .otherwise(spark_default[0]).alias("MARK_DATE"),
        F.when(has_ts, wall_clock_to_instant(F.col("t")))
         .otherwise(spark_default[1]).alias("MARK_TS"),
    )


def read_mark(log: DataFrame | None) -> Mark:
    """The mark as Python values: one aggregate row reaches the driver."""
    if log is None:
        return DEFAULT_MARK
    # As a number: a timestamp would reach Python in the driver's own time zone.
    row = high_water_mark(log).select("MARK_DATE", F.unix_micros("MARK_TS").alias("MICROS")).first()
    return Mark(row["MARK_DATE"], from_micros(row["MICROS"]))


def delta_filter(feed: DataFrame, mark: Mark, run_ts: dt.datetime) -> DataFrame:
    """Rows new since the mark: cut-off >= mark date, mark instant < landed <= run_ts.

    All three bounds are literals, so they reach the Parquet scan (and prune
    ``ingestion_ref_date`` partitions when the feed is partitioned by it).
    """
    return feed.filter(
        (F.col("ingestion_ref_date") >= F.lit(mark.date))
        & (F.col("ingestion_timestamp") > instant(mark.ts))
        & (F.col("ingestion_timestamp") <= instant(run_ts)))


def since_mark(feed: DataFrame, mark: Mark) -> DataFrame:
    """Rows a continuous load takes: cut-off >= mark date and landed after the mark."""
    return feed.filter((F.col("ingestion_ref_date") >= F.lit(mark.date))
                       & (F.col("ingestion_timestamp") > instant(mark.ts)))


def late_filter(feed: DataFrame, mark: Mark) -> DataFrame:
    """Rows landed after the mark with an older cut-off, which delta_filter skips."""
    return feed.filter((F.col("ingestion_ref_date") < F.lit(mark.date))
                       & (F.col("ingestion_timestamp") > instant(mark.ts)))


def self_delta_filter(feed: DataFrame, target: DataFrame | None,
                      date_col: str = "dt_totalassunetl",
                      ref_col: str = "ingestion_ref_date") -> DataFrame:
    """Rows at or after the newest date already in the target (ingestion time ignored).

    The target's maximum is an uncorrelated scalar subquery that Spark
    evaluates once; an empty or missing target lets nothing through.
    """
    if target is None:
        return feed.filter(F.lit(False))
    newest = target.agg(compact_date(F.max(date_col))).scalar()
    return feed.filter(F.col(ref_col) >= newest)


def next_load_date(log: DataFrame | None, spark=None) -> DataFrame:
    """LAST_DATE, the largest logged cut-off date, and NEXT_DATE one day later."""
    if log is None:
        return spark.createDataFrame([(None, None)], "LAST_DATE date, NEXT_DATE date")
    return log.agg(F.max("dt_totalassunetl").alias("LAST_DATE")).select(
        "LAST_DATE", F.date_add("LAST_DATE", 1).alias("NEXT_DATE"))


def audit_columns(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stamp rows with the load instant and active and deleted flags."""
    return df.withColumns({
        "DT_INGESTION": instant(run_ts),
        "IS_ACTIVE": F.lit(1).cast("int"),
        "IS_DELETED": F.lit(0).cast("int"),
    })
