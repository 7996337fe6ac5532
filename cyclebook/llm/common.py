"""Helpers shared by the text operators: tables, stored intermediate results, bounded sampling."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.session import shared_dir

#: Rows handed to a Python worker at a time; texts can be long, so far fewer than Spark's default.
BATCH_ROWS = 500


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``base_dir``, with Arrow batches small enough for long texts."""
    small_batches(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


class Scratch:
    """Intermediate tables of one operator run, in the shared folder of the cluster.

    A stored table cuts the lineage and outlives lost executors.  ``drop``
    deletes a table this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/text-operators/{label}-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = self._written.pop(id(df), None)
        if path:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            target.getFileSystem(conf).delete(target, True)

    def release_shuffles(self) -> None:
        """Free the disk that the shuffles of tables stored so far still take.

        Spark deletes a shuffle's files only when the driver's JVM finds it unused,
        which it may not look for as long as it has memory.
        """
        self.spark.sparkContext._jvm.System.gc()


def hash_share(key: Column, wanted: int, available: int) -> Column:
    """True for about ``wanted`` of ``available`` rows, chosen by a hash of ``key``."""
    share = min(1.0, wanted / max(available, 1))
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1)
