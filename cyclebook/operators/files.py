"""Landed files against one another: which repeat, extend or correct which.

Records are compared by a 128-bit hash of all their columns.  Each record is
reduced to the set of files that hold it, and sets are counted before pairs of
files are formed, so the pairs grow with the different sets, not with the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE = ("ingestion_source", "ingestion_timestamp")


def _records(feed: DataFrame, name: str) -> DataFrame:
    columns = sorted(c for c in feed.columns if c not in ENVELOPE)
    # Hashes pass over NULLs, so which columns are NULL is hashed with them.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return feed.select(F.xxhash64(F.lit(name), nulls, *columns).alias("_h1"), F.xxhash64(*reversed(columns), nulls, F.lit(name)).alias("_h2"),
                       F.xxhash64("ingestion_source").alias("_file"))


def file_overlap(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per pair of files with a record in common: their exact counts and what the later file does to the earlier."""
    files = reduce(DataFrame.unionByName, [f.select(*ENVELOPE) for f in feeds.values()]) \
        .groupBy("ingestion_source").agg(F.min("ingestion_timestamp").alias("_landed")) \
        .withColumn("_file", F.xxhash64("ingestion_source"))
    records = reduce(DataFrame.unionByName, [_records(feed, name) for name, feed in feeds.items()])
    sets = records.groupBy("_h1", "_h2").agg(F.sort_array(F.collect_set("_file")).alias("_files")) \
        .groupBy("_files").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sets.select(F.explode("_files").alias("_file"), "_n").groupBy("_file").agg(F.sum("_n").alias("_records")).join(files, "_file")
    shared = sets.filter(F.size("_files") > 1).select("_files", "_n", F.explode("_files").alias("_a")) \
        .select("_a", "_n", F.explode(F.filter("_files", lambda f: f > F.col("_a"))).alias("_b")) \
        .groupBy("_a", "_b").agg(F.sum("_n").alias("SHARED_RECORDS"))

    def side(key: str, name: str) -> DataFrame:
        return sizes.select(F.col("_file").alias(key), F.struct("_landed", "ingestion_source", "_records").alias(name))

    both = shared.join(side("_a", "_x"), "_a").join(side("_b", "_y"), "_b") \
        .withColumns({"_first": F.least("_x", "_y"), "_second": F.greatest("_x", "_y")})
    first, second, common = F.col("_first._records"), F.col("_second._records"), F.col("SHARED_RECORDS")
    relation = (F.when((first == common) & (second == common), "REPEATS").when(first == common, "EXTENDS")
                .when(second == common, "REPEATS_PART").otherwise("CORRECTS"))
    return both.select(F.col("_first.ingestion_source").alias("FIRST_FILE"), F.col("_second.ingestion_source").alias("SECOND_FILE"),
                       first.alias("FIRST_RECORDS"), second.alias("SECOND_RECORDS"), "SHARED_RECORDS", relation.alias("RELATION"))
