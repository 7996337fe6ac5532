"""Similarity join of documents on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band
meet in one bucket, and there each pair is verified on the full sets of
n-grams.  The number of bands follows from the recall wanted for a pair that
just reaches the threshold.  Texts with the same words are compared once, as
one class.  A pair counts in the first band it shares, so links are counted,
never listed.

Words are split at white space and lower-cased.  A text of fewer than ``n``
words is one n-gram; a null or empty text has none and links with nothing.
Rows that repeat a doc_id describe one document; the one whose digest is
smallest counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table
from cyclebook.llm.groups import compared_apart, connected_components, pair_blocks, sides, spanning_edges

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 96
CHUNK_ROWS = 512
COLUMNS = 4096
MAX_CACHED_WORDS = 1_000_000
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(64)], dtype=np.uint64)


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at the threshold with ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        agree = threshold ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


class Shingler:
    """64-bit hashes of the distinct word n-grams of a text."""

    def __init__(self, n: int):
        self.n = n
        self._known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> np.ndarray:
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > MAX_CACHED_WORDS:
                self._known = {}
            for w in words:
                if w not in self._known:
                    self._known[w] = xxhash.xxh3_64_digest(w)
            found = map(self._known.__getitem__, words)
        codes = np.frombuffer(b"".join(found), np.uint64)
        n = min(self.n, len(codes))
        if not n:
            return codes
        grams = codes[:len(codes) - n + 1] * _POWERS[1]
        for k in range(1, n):
            grams = grams + codes[k:len(codes) - n + 1 + k] * _POWERS[k + 1]
        grams ^= grams >> np.uint64(31)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(grams ^ (grams >> np.uint64(29)))


def _signature(grams: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of the minima of the n-grams under random permutations."""
    grams = (grams >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(grams), 2048):
        low = np.minimum(low, (grams[at:at + 2048, None] * factors[None]).min(0))
    return np.array([xxhash.xxh3_64_intdigest(b.tobytes()) for b in low.reshape(bands, -1)], np.uint64).view(np.int64)


def link_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WORDS,
                   threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per id: the id, n_links (other documents linked directly) and class_id.

    ``class_id`` is the smallest id reachable by links, the document's own included.
    """
    scratch = Scratch(documents.sparkSession, "ngrams")
    bands, rows = choose_bands(threshold, recall)
    factors = np.random.default_rng(11).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(n)
        for pdf in batches:
            keys, signed = [], []
            for text in pdf["text"]:
                words = (text or "").lower().split()
                keys.append(xxhash.xxh3_128_digest(" ".join(words)) if words else None)
                signed.append(_signature(shingles(words), factors, bands) if words else None)
            yield pd.DataFrame({"id": pdf["id"].astype("Int64"), "key": keys, "bands": signed})

    signatures = scratch.store(texts.mapInPandas(sign, "id long, key binary, bands array<long>"))
    one = signatures.groupBy("id").agg(F.min("key").alias("key"))
    classes = scratch.store(signatures.filter("id is not null").join(one, ["id", "key"]).groupBy("key")
                            .agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"),
                                 F.first("bands").alias("bands")))
    members = classes.select("first", F.posexplode("bands").alias("band", "hash"))
    # Near copies share many bands; buckets with the same members are compared once, in the first band.
    buckets = members.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("n"), F.min("first").alias("low"), F.max("first").alias("high"),
        F.bit_xor(F.xxhash64("first")).alias("mix")).filter("n > 1") \
        .groupBy("n", "low", "high", "mix").agg(F.min(F.struct("band", "hash")).alias("b")).select("b.*")
    wanted = scratch.store(members.join(buckets, ["band", "hash"]).groupBy("first")
                           .agg(F.collect_list(F.struct("band", "hash")).alias("buckets")))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(n)
        for pdf in batches:
            words = [(t or "").lower().split() for t in pdf.pop("text")]
            same = [xxhash.xxh3_128_digest(" ".join(w)) == bytes(k) for w, k in zip(words, pdf["key"])]
            pdf["grams"] = [shingles(w).tobytes() if s else None for w, s in zip(words, same)]
            yield pdf[same].drop(columns="key")

    sets = texts.withColumnRenamed("id", "first").join(wanted.join(classes, "first"), "first") \
        .select("first", "text", "key", "copies", "bands", "buckets") \
        .mapInPandas(shingle, "first long, copies long, bands array<long>, "
                              "buckets array<struct<band:int,hash:long>>, grams binary") \
        .dropDuplicates(["first"])
    dealt = scratch.store(sets)
    places = pair_blocks(dealt.select("first", F.inline("buckets")), ["band", "hash"], "first", CHUNK_ROWS)
    compared = places.join(dealt.select("first", "copies", "bands", "grams"), "first")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("first", ignore_index=True)
        low, high = sides(pdf["_part"].to_numpy())
        grams = [np.frombuffer(g, np.uint64) for g in pdf["grams"]]
        sizes = np.array([len(g) for g in grams])
        owner = np.repeat(np.arange(len(grams)), sizes)
        _, column, shared = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        use = shared[column] > 1  # n-grams of one document only add to its size
        owner, column = owner[use], (np.cumsum(shared > 1) - 1)[column[use]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(low), len(high)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [at, at + COLUMNS])
            has = np.zeros((len(grams), COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            common += has[low] @ has[high].T
        match = common >= threshold * (sizes[low][:, None] + sizes[high][None] - common) - 1e-6
        match &= low[:, None] != high[None]
        bands_of = np.stack(pdf["bands"].to_numpy())
        for earlier in range(int(pdf["band"].iloc[0])):
            match &= bands_of[low, earlier][:, None] != bands_of[high, earlier][None]
        copies, first = pdf["copies"].to_numpy(), pdf["first"].to_numpy()
        links = np.zeros(len(pdf), np.int64)
        links[low] += match @ copies[high]
        if pdf["_part"].min() != pdf["_part"].max():
            links[high] += copies[low] @ match
        root = first.copy()
        for i, r in spanning_edges(match, low, high, len(pdf)):
            root[i] = first[r]
        return pd.DataFrame({"first": first, "links": links, "root": root})[links > 0]

    found = scratch.store(compared_apart(compared, "band", "hash").groupBy("band", "hash", "_lo", "_hi")
                          .applyInPandas(compare, "first long, links long, root long"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")), scratch)
    placed = classes.select("key", "first", "copies").join(links, "first", "left") \
        .join(roots.withColumnRenamed("node", "first"), "first", "left") \
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("root", "first").alias("class_id"))
    return one.join(placed, "key", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of near-duplicates and class of every document."""
    return link_documents(read_table(spark, base_dir, "documents"))
