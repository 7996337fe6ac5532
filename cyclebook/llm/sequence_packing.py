"""Packing of documents into as few training sequences as possible, by a grouping genetic algorithm.

Documents are encoded and closed by an end token; only those longer than a
sequence are cut, into whole sequences, the first piece taking what is left over.
Every other piece then needs a place in a sequence of ``capacity`` tokens.

Pieces are dealt to blocks that one task can hold, each with its share of all
lengths, and several islands evolve packings of each block from different seeds.  A packing's genes are its
sequences.  Crossover puts well-filled sequences of one parent into the other
whole, takes apart the sequences that held any of the same pieces, and places
the displaced pieces and those of all open sequences anew by best fit.  Between epochs each island gets the best
packing of its neighbour as a parent.  Of the best packing of each block, full
sequences stay.  The pieces of all others are dealt anew and packed again, as
long as that saves sequences.

A null text is an empty one: its sequence place holds the end token alone.
Repeated rows are pieces of their own.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.byte_bpe import SPLIT_PATTERN, load_ranks
from cyclebook.llm.common import Scratch, read_table

CAPACITY = 1024
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's own control token; it has the id after the last rank, also where a text spells it out.
CONTROL_TOKEN = "<|endoftext|>"

BLOCK_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 12


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={CONTROL_TOKEN: len(merges)})


def id_type(ranks: bytes) -> str:
    """Stored form of an id: two bytes if the vocabulary allows, else four."""
    return "<u2" if encoding(ranks).n_vocab <= 1 << 16 else "<u4"


def encoded_pieces(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece, start (ids of the document before it), length and ids (as ``id_type`` tells) of every piece."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, kind = encoding(ranks), id_type(ranks)
        for pdf in batches:
            out = []
            for doc, text in zip(pdf["doc"], pdf["text"]):
                ids = np.append(bpe.encode_to_numpy(text or "", allowed_special="all"), end_id).astype(kind)
                first = len(ids) if len(ids) <= capacity else len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                out += [(doc, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")) \
        .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece when bins are filled one after another.

    A bin starts with the longest piece left.  What fills its room exactly comes
    next, one piece or else the most even two, so that short pieces last; where
    nothing does, the longest piece that fits.  The lengths at hand are the bits of
    one integer, and of another in reverse, so a look for two pieces is one shift.
    """
    held: dict[int, list[int]] = defaultdict(list)
    for piece, length in enumerate(lengths.tolist()):
        held[length].append(piece)
    there = sum(1 << length for length in held)
    reverse = sum(1 << capacity - length for length in held)
    out, current = np.zeros(len(lengths), np.int64), 0
    while there:
        length, room = there.bit_length() - 1, capacity
        while length:
            pieces = held[length]
            out[pieces.pop()] = current
            room -= length
            if not pieces:
                there ^= 1 << length
                reverse ^= 1 << capacity - length
            length = 0
            fitting = there & (2 << room) - 1
            if fitting >> room:
                length = room
            elif fitting:
                halves = fitting & reverse >> capacity - room & (2 << room // 2) - 1
                if halves >> room // 2 and room % 2 == 0 and len(held[room // 2]) == 1:
                    halves ^= 1 << room // 2
                length = room - halves.bit_length() + 1 if halves else fitting.bit_length() - 1
        current += 1
    return out


class Island:
    """A population of packings of the same pieces; a packing gives the bin of each piece."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity, self.rng = lengths, capacity, np.random.default_rng(seed)
        self.packings: list[tuple[tuple[int, float], np.ndarray]] = []

    def add(self, bins: np.ndarray) -> None:
        """Keep a packing: fewer bins are better, then bins that are fuller or emptier than others."""
        fill = np.bincount(bins, self.lengths) / self.capacity
        self.packings.append(((len(fill), -float((fill ** 2).sum())), bins))

    def completed(self, bins: np.ndarray) -> np.ndarray:
        """Place the pieces without a bin (-1) anew, and number the bins from 0."""
        displaced = np.flatnonzero(bins < 0)
        bins[displaced] = bins.max() + 1 + best_fit(self.lengths[displaced], self.capacity)
        return np.unique(bins, return_inverse=True)[1]

    def settle(self, size: int) -> None:
        """Fill the population up with best-fit packings, all but the first begun with some of the pieces."""
        while len(self.packings) < size:
            bins = np.full(len(self.lengths), -1)
            if self.packings:
                some = np.flatnonzero(self.rng.random(len(bins)) < 0.5)
                own = best_fit(self.lengths[some], self.capacity)
                full = np.bincount(own, self.lengths[some]) == self.capacity
                bins[some] = np.where(full[own], own, -1)
            self.add(self.completed(bins))

    def cross(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """``one`` with some of the well-filled bins of ``other``."""
        fill, own = np.bincount(other, self.lengths), np.bincount(one, self.lengths)
        injected = ((fill >= np.quantile(fill, 0.7)) & (self.rng.random(len(fill)) < 0.5))[other]
        broken = own < self.capacity
        broken[one[injected]] = True
        child = np.where(broken[one], -1, one)
        child[injected] = len(own) + other[injected]
        return self.completed(child)

    def evolve(self, generations: int, size: int) -> None:
        """Stops early at a packing that can't be improved."""
        self.settle(size)
        least = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(generations):
            if self.packings[0][0][0] == least:
                break
            one, other = self.rng.choice(len(self.packings), 2, replace=False)
            self.add(self.cross(self.packings[one][1], self.packings[other][1]))
            self.packings = sorted(self.packings, key=lambda p: p[0])[:size]

    @property
    def best(self) -> np.ndarray:
        return min(self.packings, key=lambda p: p[0])[1]


def _evolved(pieces: DataFrame, capacity: int, blocks: int, deal: int, scratch: Scratch) -> DataFrame:
    """The best packing of every block: key, length, sequence_id, offset, and whether the sequence is full."""
    def epoch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["came_from", "key"], ignore_index=True)
        seed = [int(pdf["block"].iloc[0]), int(pdf["island"].iloc[0]), deal, int(pdf["epoch"].iloc[0])]
        own = pdf[pdf["came_from"] == pdf["came_from"].iloc[0]]
        island = Island(own["length"].to_numpy(np.int64), capacity, np.random.SeedSequence(seed).generate_state(1)[0])
        if seed[-1]:
            for _, packing in pdf.groupby("came_from"):
                island.add(packing["bin"].to_numpy(np.int64))
        island.evolve(GENERATIONS, POPULATION)
        return own.assign(bin=island.best)[["key", "length", "block", "island", "bin"]]

    def settle(pdf: pd.DataFrame) -> pd.DataFrame:
        island = None
        for _, packing in pdf.sort_values(["island", "key"]).groupby("island"):
            island = island or Island(packing["length"].to_numpy(np.int64), capacity, 0)
            island.add(packing["bin"].to_numpy(np.int64))
        own = packing[["key", "length"]].assign(bin=island.best).sort_values(["bin", "key"], kind="stable")
        grouped = own.groupby("bin")
        return own.assign(sequence_id=grouped["key"].transform("min"), offset=grouped["length"].cumsum() - own["length"],
                          full=grouped["length"].transform("sum") == capacity)[["key", "length", "sequence_id", "offset", "full"]]

    # Dealt out in order of length, so every block gets its share of every length.
    in_order = pieces.repartitionByRange("length", "key").sortWithinPartitions("length", "key")
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    state = in_order.select("key", "length", F.pmod(position, F.lit(blocks)).alias("block"), F.lit(0).cast("long").alias("bin")) \
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.lit(0).alias("came_from"))
    for number in range(EPOCHS):
        if number:
            # Each island keeps its own best packing and gets that of the island before it.
            state = state.withColumn("came_from", F.explode(F.array(F.lit(0), F.lit(1)))) \
                .withColumn("island", F.pmod(F.col("island") + F.col("came_from"), F.lit(ISLANDS)))
        state = scratch.store(state.withColumn("epoch", F.lit(number)).groupBy("block", "island")
                              .applyInPandas(epoch, "key long, length long, block long, island int, bin long"))
    return scratch.store(state.groupBy("block").applyInPandas(
        settle, "key long, length long, sequence_id long, offset long, full boolean"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``key``, ``sequence_id`` and ``offset`` for pieces given by a unique ``key`` and their ``length``."""
    scratch = Scratch(pieces.sparkSession, "packing")
    done = pieces.filter(F.col("length") == capacity).select("key", F.col("key").alias("sequence_id"),
                                                             F.lit(0).cast("long").alias("offset"))
    left, before, deal = pieces.filter(F.col("length") < capacity), None, 0
    while True:
        blocks = max(1, -(-left.count() // block_pieces))
        packed = _evolved(left, capacity, blocks, deal, scratch)
        sequences = packed.filter("offset = 0").count()
        if before is not None and sequences >= before.filter("offset = 0").count():
            return done.unionByName(before.select("key", "sequence_id", "offset"))
        if blocks == 1:
            return done.unionByName(packed.select("key", "sequence_id", "offset"))
        done = done.unionByName(packed.filter("full").select("key", "sequence_id", "offset"))
        before = packed.filter("not full")
        left, deal = before.select("key", "length"), deal + 1


def placed_pieces(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The stored pieces of all documents, each with a unique ``key``, and the place of every key."""
    # Stored, so that the keys are the same for every later reader.
    pieces = Scratch(documents.sparkSession, "pieces").store(
        encoded_pieces(documents, ranks, capacity, end_id, id_col, text_col).withColumn("key", F.monotonically_increasing_id()))
    return pieces, pack(pieces.select("key", "length"), capacity)


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ids and its place: doc_id, piece, start, length, ids, sequence_id, offset."""
    @F.pandas_udf("array<int>")
    def unpacked(rows: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(r, id_type(ranks)).astype(np.int32) for r in rows], dtype=object)

    pieces, places = placed_pieces(documents, ranks, capacity, end_id, id_col, text_col)
    return pieces.join(places, "key") \
        .select("doc_id", "piece", "start", "length", unpacked("ids").alias("ids"), "sequence_id", "offset")


def crc32_of(ids: Column, ranks: bytes) -> Column:
    """CRC-32 of stored ids as little-endian unsigned 32-bit integers."""
    kind = id_type(ranks)

    @F.pandas_udf("long")
    def crc(rows: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(r, kind).astype("<u4").tobytes()) for r in rows], dtype="int64")

    return crc(ids)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    pieces, places = placed_pieces(read_table(spark, base_dir, "documents"), ranks)
    # Only the checksums of the ids meet their places, not the ids.
    checked = pieces.select("key", "doc_id", "piece", "start", "length", crc32_of(F.col("ids"), ranks).alias("ids_crc32"))
    return checked.join(places, "key").drop("key")
