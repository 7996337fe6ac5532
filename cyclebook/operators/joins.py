"""Joins that stay balanced when one key holds a large share of the rows.

One corporate account can hold a large share of all transactions, so a plain
hash join on the account sends that share to a single task.  ``salted_join``
counts the rows of every key in one aggregate, and gives each key with more
than ``rows_per_salt`` rows one salt value per ``rows_per_salt`` rows.  There
are at most (all rows / rows_per_salt) such keys, which bounds their list.  Rows of a heavy key on the
large side draw one of its salt values; the matching small-side rows are
copied once per salt value.  Other keys keep salt 0 and are not copied.
Results do not depend on which salt a row draws.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALTS = "_salts"
SALT = "_salt"
HEAVY, MET = "_heavy", "_met"

# Rows of one heavy key handled by one task of the join.
ROWS_PER_SALT = 2_000_000


def hot_keys(df: DataFrame, keys: list[str], rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Keys that need more than one salt, with their salt counts, as a small local DataFrame.

    Each task counts its own rows of a key first, so a heavy key costs the
    shuffle no more than any other.
    """
    heavy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_per_salt).collect()
    schema = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keys] + [T.StructField(SALTS, T.IntegerType())])
    return df.sparkSession.createDataFrame([(*r[:-1], math.ceil(r["_n"] / rows_per_salt)) for r in heavy], schema)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                rows_per_salt: int = ROWS_PER_SALT, seed: int = 7) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` with heavy keys split over salts.

    ``how`` is inner, left (big side preserved) or right (small side preserved).
    NULL keys never match, as in a plain equi-join.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError("salted_join supports inner, left and right joins")
    hot = hot_keys(big, keys, rows_per_salt)
    if hot.isEmpty():
        return big.join(small, keys, how)
    hot = F.broadcast(hot)
    salts = F.coalesce(F.col(SALTS), F.lit(1))
    big_s = (big.join(hot, keys, "left")
             .withColumn(SALT, F.floor(F.rand(seed) * salts).cast("int")).drop(SALTS))
    small_s = (small.join(hot, keys, "left")
               .withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1))))
    small_s = small_s.withColumn(HEAVY, F.col(SALTS).isNotNull()).drop(SALTS) if how == "right" else small_s.drop(SALTS)
    if how != "right":
        return big_s.join(small_s, keys + [SALT], how).drop(SALT)
    # A heavy key has rows on the large side, so a copy of it that meets none is not an unmatched row.
    joined = big_s.withColumn(MET, F.lit(True)).join(small_s, keys + [SALT], how)
    return joined.filter(F.col(MET).isNotNull() | ~F.col(HEAVY)).drop(SALT, MET, HEAVY)
