"""Parquet tables of a load: replaced work tables, batch tables and upserted tables.

A ``Store`` is a folder of Parquet tables on shared storage.

* ``replace`` rewrites a work table and returns it read back, which cuts the
  lineage and lets several later steps share one stored result.  Its rows lie in
  one partition, which ``overwrite`` can swap for new ones made from them.
* ``write_batch`` stores one batch in its own ``BATCH_ID`` partition, which it
  overwrites, so a retried batch replaces its rows instead of adding them twice.
* ``upsert`` replaces stored rows whose key occurs in the new rows (NULLs
  match NULLs) and inserts the rest.  Parquet has no MERGE, so the merged rows
  of the affected partitions are written once, by dynamic partition overwrite:
  Spark stages them beside the table and swaps whole partitions in when all
  rows are written, so the job may read the table itself.  Safe for one writer
  per table.

Each table keeps its column list in a small ``_schema`` text dataset next to
its data.  ``widen`` adds columns there, and reads use it, so rows written
before a column existed read NULL in it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "BATCH_ID"
#: Partition column of tables that are replaced as a whole; not one of their columns.
WHOLE = "WHOLE_TABLE"
#: A load writes most tables once and reads them a few times; Zstandard takes about 30 % less than Snappy.
CODEC = "zstd"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, T.StructType] = {}

    # -- locations -----------------------------------------------------
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _schema_path(self, name: str) -> str:
        return os.path.join(self.path(name), "_schema")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, name: str) -> bool:
        if name in self._schemas:
            return True
        fs, p = self._fs(self._schema_path(name))
        return bool(fs.exists(p))

    def _remove_own(self, path: str) -> None:
        """Delete a staging folder this store created in the same run."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    # -- schema --------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            fs, p = self._fs(self._schema_path(name))
            stream = fs.open(p)
            try:
                jvm = self.spark.sparkContext._jvm
                text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            self._schemas[name] = T.StructType.fromJson(json.loads(text))
        return self._schemas[name]

    def _write_schema(self, name: str, schema: T.StructType) -> None:
        """Record the column list of a table in one small file beside its data."""
        clean = T.StructType([T.StructField(f.name, f.dataType, True, f.metadata)
                              for f in schema.fields])
        fs, p = self._fs(self._schema_path(name))
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(clean.jsonValue()).encode("utf-8")))
        finally:
            out.close()
        self._schemas[name] = clean

    def widen(self, name: str, schema: T.StructType) -> T.StructType:
        """Add to the stored column list the columns of ``schema`` it lacks."""
        if not self.exists(name):
            self._write_schema(name, schema)
            return schema
        old = self.schema(name)
        have = {f.name.upper() for f in old.fields}
        added = [f for f in schema.fields if f.name.upper() not in have]
        if added:
            widened = T.StructType(old.fields + added)
            self._write_schema(name, widened)
            return widened
        return old

    # -- reads ---------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        schema = self.schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[f.name for f in schema.fields])

    # -- writes --------------------------------------------------------
    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Rewrite a whole table and return it read back from storage."""
        (df.withColumn(WHOLE, F.lit(0)).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("compression", CODEC).partitionBy(WHOLE).parquet(self.path(name)))
        self._write_schema(name, df.schema)
        return self.read(name)

    def write_batch(self, df: DataFrame, name: str, batch_id: str,
                    partition_by: tuple[str, ...] = ()) -> None:
        """Store df as batch ``batch_id``, replacing an earlier attempt of that batch.

        The batch's own folder is overwritten, so an attempt without rows leaves
        none of an earlier one.  ``partition_by`` adds partition columns (such as
        the cut-off date) so that readers filtering or joining on them prune partitions.
        """
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
         .partitionBy(*partition_by).parquet(self._batch_path(name, batch_id)))
        self.widen(name, df.withColumn(BATCH, F.lit(batch_id)).schema)

    def _batch_path(self, name: str, batch_id: str) -> str:
        return os.path.join(self.path(name), f"{BATCH}={batch_id}")

    def batches(self, name: str) -> set[str]:
        """Ids of the stored batches of a table, complete or not."""
        if not self.exists(name):
            return set()
        fs, p = self._fs(self.path(name))
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return {n.split("=", 1)[1] for n in names if n.startswith(f"{BATCH}=")}

    def read_batches(self, name: str, only: set[str] | None = None) -> DataFrame | None:
        if not self.exists(name):
            return None
        df = self.read(name)
        return df if only is None else df.filter(F.col(BATCH).isin(sorted(only)))

    def note_largest(self, name: str, column: str, batch_id: str) -> None:
        """Record the largest value of a stored batch, so that ``largest`` need not read it again."""
        found = self.read_batches(name, {batch_id}).agg(F.max(column).alias(column))
        self.write_batch(found, f"{name}_largest", batch_id)

    def largest(self, name: str, column: str, exclude_batch: str | None = None):
        """Largest value over all batches but one: from the records, and from batches without a record."""
        noted, kept = self.batches(f"{name}_largest"), self.batches(name) - {exclude_batch}
        parts = [(f"{name}_largest", kept & noted), (name, kept - noted)]
        found = [self.read_batches(table, ids).agg(F.max(column)).first()[0] for table, ids in parts if ids]
        return max([v for v in found if v is not None], default=None)

    def upsert(self, df: DataFrame, name: str, keys: list[str], partition_col: str) -> None:
        """Replace rows matching df's keys (NULL-safe) and insert the rest.

        ``partition_col`` must be one of ``keys``, so every replaced row lies in
        a partition that df touches and only those partitions are rewritten.
        """
        if partition_col not in keys:
            raise ValueError("the partition column must be part of the key")
        if not self.exists(name):
            (df.write.mode("overwrite").option("compression", CODEC).partitionBy(partition_col)
             .parquet(self.path(name)))
            self._write_schema(name, df.schema)
            return
        schema = self.widen(name, df.schema)
        new = df.select(*[F.col(f.name) if f.name in df.columns
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schema.fields])
        old = self.read(name)
        # Partition values are calendar dates, so few; as literals they prune the stored table.
        touched = [r[0] for r in new.select(partition_col).distinct().collect()]
        in_touched = F.col(partition_col).isin([v for v in touched if v is not None])
        if None in touched:
            in_touched = in_touched | F.col(partition_col).isNull()
        affected = old.filter(in_touched)
        new_keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        cond = [affected[k].eqNullSafe(new_keys[f"_k_{k}"]) for k in keys]
        kept = affected.join(new_keys, cond, "left_anti")
        merged = kept.unionByName(new).hint("rebalance", partition_col)
        self._swap_partitions(merged, name, [partition_col])

    def _swap_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace the partitions that df holds; df may read the table itself."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(*partition_by).parquet(self.path(name)))

    def partition_columns(self, name: str) -> list[str]:
        """Columns that split the table into folders, outermost first."""
        fs, p = self._fs(self.path(name))
        found = []
        while True:
            inner = next((s.getPath() for s in fs.listStatus(p) if "=" in s.getPath().getName() and s.isDirectory()), None)
            if inner is None:
                return found
            found.append(inner.getName().split("=", 1)[0])
            p = inner

    def tables(self) -> list[str]:
        fs, p = self._fs(self.root)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(n for n in names if self.exists(n))

    @contextmanager
    def scratch(self, df: DataFrame, label: str, partition_by: list[str] | None = None) -> Iterator[DataFrame]:
        """df stored and read back for the length of a block, then deleted."""
        path = os.path.join(self.root, "_staging", f"{label}-{uuid.uuid4().hex}")
        try:
            df.write.option("compression", CODEC).partitionBy(*(partition_by or [])).parquet(path)
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._remove_own(path)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace the partitions that df holds, or the whole table if it has none; df may read the table itself."""
        if partition_by:
            self._swap_partitions(df.withColumn(WHOLE, F.lit(0)) if partition_by == [WHOLE] else df, name, partition_by)
            return
        # Tables stored without any partition: their new rows are written beside them first.
        schema = self.schema(name)
        with self.scratch(df, name) as staged:
            self.replace(staged, name)
        self._write_schema(name, schema)

    def init_from(self, df: DataFrame, name: str, partition_col: str) -> None:
        """Seed a table with existing rows (for example an earlier control log)."""
        df.write.mode("overwrite").option("compression", CODEC).partitionBy(partition_col).parquet(self.path(name))
        self._write_schema(name, df.schema)
