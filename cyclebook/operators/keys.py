"""Gap-free surrogate keys in a global order without a single-partition window.

A window ordered over the whole table runs in one task.  Instead the rows
are range partitioned on the order (plus a unique tie-breaker, so even a
large group of identical rows spreads over partitions) and sorted locally.
``monotonically_increasing_id`` puts the partition index in its upper 31 bits
and the record number within the partition in its lower 33 bits, which gives
each row its position inside its partition.  Rows are stored with that
position in the same job that ranges them, so sampled range bounds cannot
change in between.  The row count of each partition, a table with one row per
partition, gives the partition's offset; offset plus position is the row's
global rank.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclebook.session import ensure_checkpoint_dir

TIE, PLACE = "_tie", "_place"
_ROW_BITS = 33


def _checkpointed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_rank(df: DataFrame, order: list[str], rank_col: str = "_rank",
                partitions: int | None = None, total_col: str | None = None,
                keep: Callable[[DataFrame], DataFrame] = _checkpointed) -> DataFrame:
    """Add ``rank_col`` = 1..N in ascending ``order`` (NULLs first); ties in any order.

    With ``total_col`` the row count N is added as well.  ``partitions`` fixes
    the number of ranges (default: the session's shuffle partitions, which
    adaptive execution may merge).  ``keep`` stores the sorted rows on the way and
    returns them read back; by default it checkpoints them to the shared folder.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order] + [F.col(TIE).asc()]
    tagged = df.withColumn(TIE, F.monotonically_increasing_id())
    ranged = (tagged.repartitionByRange(partitions, *sort_cols) if partitions
              else tagged.repartitionByRange(*sort_cols))
    placed = keep(ranged.sortWithinPartitions(*sort_cols).drop(TIE).withColumn(PLACE, F.monotonically_increasing_id()))

    part = F.shiftright(PLACE, _ROW_BITS).alias("_pidx")
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pidx").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pidx").rowsBetween(Window.unboundedPreceding,
                                                     Window.unboundedFollowing)
    offsets = counts.select(
        "_pidx",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"))
    position = F.col(PLACE).bitwiseAND((1 << _ROW_BITS) - 1) + 1
    out = (placed.withColumn("_pidx", part).join(F.broadcast(offsets), "_pidx")
           .withColumn(rank_col, F.col("_offset") + position))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    else:
        out = out.drop("_total")
    return out.drop(PLACE, "_pidx", "_offset")


def distinct_keys(df: DataFrame, column: str) -> int:
    """Exact number of different whole numbers in ``column``, NULLs left out.

    Keys that lie close together share bitmaps, so the shuffle carries about one bit a key.
    """
    key = F.col(column)
    bitmaps = df.filter(key.isNotNull()).groupBy(F.bitmap_bucket_number(key)).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("_n"))
    return bitmaps.agg(F.sum("_n")).first()[0] or 0
