"""Token ids in bit-packed files, in document order, with random access.

Every id takes the same number of bits, the fewest that hold the vocabulary.
A file is a Parquet part whose rows are blocks: the packed ids of consecutive
whole documents, the documents' ids and the position where each one ends.
Blocks know the position of their first token in the file, and fixed width
makes every id's place a product, so any range of ids unpacks by itself with
numpy.  Spark's own writer commits the files, on any storage.

Documents are sorted by id over all files; a null id comes first.  A null text
holds the end id only.  Repeated ids keep all their documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cyclebook.llm.common import Scratch, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 18
MAX_CACHED_WORDS = 1_000_000
BLOCK_SCHEMA = ("file int, first_token long, bits int, doc_ids array<long>, ends array<long>, ids binary")

_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[,.]?")
#: Byte-level vocabularies write bytes as letters: printable ones as themselves, the rest from 256 on, in order.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173))}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits in ``bits`` bits each, lowest bit first."""
    ids = ids.astype("<u4")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flat = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(flat.ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids at positions start to stop, reading only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    raw = np.frombuffer(packed, np.uint8, -(-stop * bits // 8) - first, first)
    flat = np.unpackbits(raw, bitorder="little")[start * bits - 8 * first:][:(stop - start) * bits]
    padded = np.zeros((stop - start, 32), np.uint8)
    padded[:, :bits] = flat.reshape(-1, bits)
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Ids of whole texts, each distinct word encoded once.

    Only for a tokenizer whose pre-tokens never hold white space: then a text's
    ids are those of its words in turn.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self._stops = {stop: self._ids(stop).tobytes() for stop in ",."}
        self._known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _plain_ids(self, word: str) -> bytes:
        """Ids of a lower-case run of letters: a single pre-token, so the merges apply at once."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        known = self._known
        for word in words:
            if not _PLAIN.fullmatch(word):
                known[word] = self._ids(word).tobytes()
                continue
            # A comma or full stop after a word is a pre-token of its own.
            low = word.lower()
            stem, end = (low[:-1], low[-1]) if low[-1] in ",." else (low, "")
            if stem not in known:
                known[stem] = self._plain_ids(stem)
            if end:
                known[word] = known[stem] + self._stops[end]
            elif word != stem:
                known[word] = known[stem]

    def encode(self, text: str | None) -> np.ndarray:
        words = (text or "").replace("\n", " ").split(" ")
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > MAX_CACHED_WORDS:
                self._known = {"": b""}
                found = [None] * len(words)
            self._learn({w for w, ids in zip(words, found) if ids is None and w})
            found = map(self._known.__getitem__, words)
        return np.frombuffer(b"".join(found), "<u4")


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def load_tokenizer(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def write_packed(documents: DataFrame, path: str, definition: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document, append ``end_id`` and write the blocks to the new folder ``path``."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file = word_encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        first = size = 0
        docs, ends, parts = [], [], []

        def block() -> pd.DataFrame:
            packed = pack(np.concatenate(parts), encoder.bits)
            return pd.DataFrame({"file": [file], "first_token": [first], "bits": [encoder.bits],
                                 "doc_ids": [docs], "ends": [ends], "ids": [packed]})

        for pdf in batches:
            for doc, text in zip(pdf["doc"], pdf["text"]):
                parts += [encoder.encode(text), end]
                size += len(parts[-2]) + 1
                docs.append(None if pd.isna(doc) else int(doc))
                ends.append(size)
                if size >= block_ids:
                    yield block()
                    first, size, docs, ends, parts = first + size, 0, [], [], []
        if docs:
            yield block()

    documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")) \
        .repartitionByRange(F.col("doc").asc_nulls_first()).sortWithinPartitions(F.col("doc").asc_nulls_first()) \
        .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with the position of each block's first token over all files (``start``)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    files = blocks.select("file", F.element_at("ends", -1).alias("n")).groupBy("file").agg(F.sum("n").alias("n")) \
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return blocks.join(files, "file").withColumn("start", F.col("_before") + F.col("first_token")).drop("_before")


def document_checks(blocks: DataFrame) -> DataFrame:
    """Unpack every document: doc_id, start, n_tokens and the CRC-32 of its ids."""
    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for b in pdf.itertuples():
                at, out = 0, []
                for doc, end in zip(b.doc_ids, b.ends):
                    ids = unpack(b.ids, b.bits, at, end)
                    out.append((None if doc is None or doc != doc else int(doc), b.start + at, end - at,
                                zlib.crc32(ids.tobytes())))
                    at = end
                yield pd.DataFrame(out, columns=["doc_id", "start", "n_tokens", "ids_crc32"]) \
                    .astype({"doc_id": "Int64"})

    return blocks.select("start", "bits", "doc_ids", "ends", "ids") \
        .mapInPandas(unpacked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to bit-packed files and read every one back."""
    path = Scratch(spark, "packed-tokens").root
    write_packed(read_table(spark, base_dir, "documents"), path, load_tokenizer())
    return document_checks(read_packed(spark, path))
