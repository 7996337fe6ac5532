"""Near-duplicate embeddings by a pigeonhole join over rotated subspaces.

For unit vectors a cosine of at least ``threshold`` is a squared distance of at
most 2 - 2 * threshold.  All vectors are rotated alike at random and split into
``SUBSPACES`` blocks of dimensions.  A pair within the total budget must be within
a proportional share of it in some block, so a range join per block, with that share as
its radius, misses no pair.  Inside a block the rows are dealt out by slabs
along its first axis; a row near the lower edge of its slab visits the slab
below.  Candidates are verified on the whole vectors in double precision, in
the first block that proposes them, so every link counts once.

Vectors link only if their labels are equal and not null and their lengths
agree.  A vector that is null, zero, or holds a null or non-finite component
links with nothing.  Rows that repeat a vec_id describe one vector; the
smallest (label, embedding) of them counts.  Equal embeddings are compared
once and their links multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table
from cyclebook.llm.groups import compared_apart, connected_components, pair_blocks, sides, spanning_edges

THRESHOLD = 0.98
SUBSPACES = 4
#: A slab is this many radii wide.
SLAB_RADII = 2.0
CHUNK_ROWS = 1024
SLACK = 1e-9


def _rotation(dims: int) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))
    return q


def _unit(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T


def _usable(embedding: str):
    e = F.col(embedding)
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(e, lambda v: v != 0), F.lit(False))


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per id: the id, n_links, component_id and kept (first of its component)."""
    scratch = Scratch(vectors.sparkSession, "embeddings")
    one = vectors.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"),
                                                             F.col(vector_col).alias("vector")).alias("v")) \
        .groupBy("id").agg(F.min("v").alias("v")).select("id", "v.label", "v.vector")
    one = scratch.store(one)
    usable = one.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable("vector"))
    classes = scratch.store(usable.groupBy("label", "vector")
                            .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    sizes = [r["n"] for r in classes.select(F.size("vector").alias("n")).distinct().collect()]
    rotations = {n: _rotation(n) for n in sizes}
    blocks = {n: [b for b in np.array_split(np.arange(n), SUBSPACES) if len(b)] for n in sizes}
    budgets = {n: (2 - 2 * threshold) / len(blocks[n]) + SLACK for n in sizes if n > 0}

    def slabs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            dims = pdf["vector"].map(len).to_numpy()
            for n in np.unique(dims):
                rows = pdf[dims == n].reset_index(drop=True)
                turned = _unit(rows["vector"]) @ rotations[n]
                radius = budgets[n] ** 0.5
                width = SLAB_RADII * radius
                for k, block in enumerate(blocks[n]):
                    at = turned[:, block[0]]
                    slab = np.floor(at / width).astype(np.int64)
                    yield rows.assign(dims=n, block=k, slab=slab, guest=False)
                    near = at - slab * width <= radius
                    yield rows[near].assign(dims=n, block=k, slab=slab[near] - 1, guest=True)

    key = ["label", "dims", "block", "slab"]
    label_type = dict(classes.dtypes)["label"]
    vector_type = dict(classes.dtypes)["vector"]
    dealt = scratch.store(classes.mapInPandas(
        slabs, f"label {label_type}, vector {vector_type}, first long, copies long, "
               "dims int, block int, slab long, guest boolean"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("first", ignore_index=True)
        n, block = int(pdf["dims"].iloc[0]), int(pdf["block"].iloc[0])
        budget = budgets[n]
        unit = _unit(pdf["vector"])
        turned = unit @ rotations[n]
        low, high = sides(pdf["_part"].to_numpy())
        guest = pdf["guest"].to_numpy()
        match = _squares(turned[low][:, blocks[n][block]], turned[high][:, blocks[n][block]]) <= budget
        match &= ~(guest[low][:, None] & guest[high][None])
        match &= low[:, None] != high[None]
        if match.any():
            match &= unit[low] @ unit[high].T >= threshold
            for earlier in blocks[n][:block]:
                match &= _squares(turned[low][:, earlier], turned[high][:, earlier]) > budget
        copies, first = pdf["copies"].to_numpy(), pdf["first"].to_numpy()
        links = np.zeros(len(pdf), np.int64)
        links[low] += match @ copies[high]
        if pdf["_part"].min() != pdf["_part"].max():
            links[high] += copies[low] @ match
        root = first.copy()
        for i, r in spanning_edges(match, low, high, len(pdf)):
            root[i] = first[r]
        out = pd.DataFrame({"first": first, "links": links, "root": root})
        return out[links > 0]

    found = scratch.store(compared_apart(pair_blocks(dealt, key, "first", CHUNK_ROWS), *key).groupBy(*key, "_lo", "_hi")
                          .applyInPandas(compare, "first long, links long, root long"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")), scratch)
    placed = classes.join(links, "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left") \
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "first").alias("component_id"))
    linked = usable.join(placed, ["label", "vector"]).select("id", "n_links", "component_id")
    return one.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and kept flag of every embedding."""
    return link_embeddings(read_table(spark, base_dir, "embeddings"))
