"""Links between similar rows: pairs inside hot groups, and connected components.

Similar rows are found in groups that share a key, and one group can hold a
large part of all rows.  ``pair_blocks`` cuts groups into chunks and deals out
pairs of chunks, so every pair of rows meets in some task and no task reads
more than two chunks.  ``linked`` runs there: it never returns the pairs, only
each row's number of links and the edges that hold its links together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch


def pair_blocks(members: DataFrame, key: list[str], id_col: str, chunk_rows: int) -> DataFrame:
    """Send every row of ``members`` to the chunk pairs (``_lo``, ``_hi``) of its group.

    ``_part`` is the row's own chunk: rows of ``_lo`` are to be compared with
    rows of ``_hi``, or with one another where both are the same chunk.  Groups
    of one row have no pairs and go.
    """
    sizes = members.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    chunks = F.ceil(F.col("_n") / chunk_rows)
    return members.join(sizes, key) \
        .withColumn("_part", F.pmod(F.xxhash64(id_col), chunks).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int")))) \
        .withColumns({"_lo": F.least("_part", "_other"), "_hi": F.greatest("_part", "_other")}) \
        .drop("_n", "_other")


def compared_apart(blocks: DataFrame, *key: str) -> DataFrame:
    """Deal the chunk pairs out over all shuffle partitions.

    Comparing takes far longer than the few bytes of a group suggest, so
    adaptive execution must not merge these partitions.
    """
    n = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(n, *key, "_lo", "_hi")


def sides(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row positions of the two chunks that one task compares."""
    low, high = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    return low, high


def spanning_edges(match: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> list[tuple[int, int]]:
    """(row, smallest row) for the rows that ``match`` (left by right) connects; rows count from 0."""
    root = np.arange(n)
    if not match.any():
        return []
    while True:
        new = root.copy()
        seen = np.where(match, root[right][None], n)
        np.minimum.at(new, left, seen.min(1))
        seen = np.where(match, root[left][:, None], n)
        np.minimum.at(new, right, seen.min(0))
        new = new[new]
        if (new == root).all():
            return [(i, r) for i, r in enumerate(root.tolist()) if i != r]
        root = new


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges``.

    ``edges`` has the columns a and b, of any type with an order.  Each step
    hangs a node's larger neighbours, then its smaller ones, on the smallest
    one, until nothing moves; the number of steps grows with the logarithm of
    the size of a component.  Roots themselves are not listed.
    """
    current = scratch.store(edges.filter("a <> b")
                            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        step = scratch.store(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        now = step.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        scratch.drop(current)
        current = step
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
