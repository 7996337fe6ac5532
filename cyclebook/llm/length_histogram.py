"""Token totals for every context limit, from one exact histogram of encoded lengths.

Documents are counted by their number of tokens.  Sums over the histogram,
from each length upwards, then answer for any limit how many documents reach
it, how many tokens they hold, what is left after truncation, and which share
of documents fits: no text is encoded again for another limit.

The histogram has one row per distinct length.  Its running sums are taken in
ranges of ``RANGE`` lengths and then over the ranges, so no task reads it all.
A null text has 0 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclebook.llm.byte_bpe import load_ranks, token_counts
from cyclebook.llm.common import Scratch, read_table

RANGE = 4096


def length_histogram(documents: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Number of documents (``docs``) of each number of tokens (``length``)."""
    return documents.select(token_counts(F.col(text_col), ranks).alias("length")) \
        .groupBy("length").agg(F.count(F.lit(1)).alias("docs"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add what lies at each length or above: ``docs_from``, ``tokens_from``; and the totals."""
    rows = histogram.select("length", "docs", (F.col("length") * F.col("docs")).alias("tokens"),
                            F.floor(F.col("length") / RANGE).alias("_range"))
    above = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding,
                                                                    Window.unboundedFollowing)
    ranges = rows.groupBy("_range").agg(F.sum("docs").alias("_d"), F.sum("tokens").alias("_t")) \
        .select("_range", F.coalesce(F.sum("_d").over(above), F.lit(0)).alias("_docs_above"),
                F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_tokens_above"),
                F.sum("_d").over(everything).alias("all_docs"), F.sum("_t").over(everything).alias("all_tokens"))
    down = Window.partitionBy("_range").orderBy(F.col("length").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({"_docs_from": F.sum("docs").over(down), "_tokens_from": F.sum("tokens").over(down)}) \
        .join(ranges, "_range") \
        .select("length", "docs", (F.col("_docs_from") + F.col("_docs_above")).alias("docs_from"),
                (F.col("_tokens_from") + F.col("_tokens_above")).alias("tokens_from"), "all_docs", "all_tokens")


def limit_report(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, as a context limit: documents and tokens within and above it.

    ``share_within`` is the share of documents that fit, so the smallest
    ``context_limit`` with a share of at least q is the q-quantile of length.
    ``truncated_tokens`` is what remains when every document is cut at the limit.
    """
    limit, longer = F.col("length"), F.col("docs_from") - F.col("docs")
    tokens_longer = F.col("tokens_from") - limit * F.col("docs")
    return suffix_sums(histogram).select(
        limit.alias("context_limit"), "docs", longer.alias("docs_longer"),
        (F.col("all_tokens") - tokens_longer).alias("tokens_within"),
        (F.col("all_tokens") - tokens_longer + limit * longer).alias("truncated_tokens"),
        ((F.col("all_docs") - longer) / F.col("all_docs")).alias("share_within"), "all_tokens")


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Documents longer than each given limit, and all tokens after truncation to it."""
    asked = F.explode(F.array(*[F.lit(int(n)).cast("long") for n in limits])).alias("context_limit")
    return histogram.select("length", "docs", asked).groupBy("context_limit").agg(
        F.sum(F.when(F.col("length") > F.col("context_limit"), F.col("docs")).otherwise(0)).alias("docs_longer"),
        F.sum(F.least("length", "context_limit") * F.col("docs")).alias("truncated_tokens"))


def context_limit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    histogram = length_histogram(read_table(spark, base_dir, "documents"), load_ranks())
    # Stored, because the sums read it twice and would encode every text again.
    return limit_report(Scratch(spark, "lengths").store(histogram))
