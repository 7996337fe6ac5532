"""Byte-level BPE: token ids of whole texts, and the bytes of token ids.

A text is first cut into pre-tokens by ``SPLIT_PATTERN``; each is then encoded
by merge ranks.  Long texts are encoded in chunks by different tasks: a chunk
runs over its nominal edge to the first place where the pre-token boundaries
of both neighbours must coincide, white space after a character that is none.
No pre-token spans such a place, and what lies on one side of it does not
change the pre-tokens of the other, so the pieces' ids join to exactly the ids
of the whole text.  Decoding joins the raw bytes of the tokens.

A null text counts as an empty one: no ids, no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts of more bytes than this are encoded in chunks of so many characters.
CHUNK_CHARS = 1 << 20

_RESYNC = re.compile(r"\S(?=[ \n])")


def load_ranks(path: str | None = None) -> bytes:
    """The rank file's content; it travels to the executors with the functions that use it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def chunks(text: str, size: int = CHUNK_CHARS) -> list[str]:
    """Pieces of about ``size`` characters whose ids join to the ids of the whole text."""
    out, start = [], 0
    while len(text) - start > size:
        cut = _RESYNC.search(text, start + size - 1)
        if cut is None:
            break
        out.append(text[start:cut.end()])
        start = cut.end()
    return [*out, text[start:]]


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text, as array<int>."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = encoding(ranks)
        return pd.Series([bpe.encode_ordinary(t or "") for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """Bytes of token ids; null for null."""
    @F.pandas_udf("binary")
    def raw(rows: pd.Series) -> pd.Series:
        bpe = encoding(ranks)
        return pd.Series([None if r is None else bpe.decode_bytes(list(r)) for r in rows], dtype=object)

    return raw(ids)


def encode_long(documents: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids",
                chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``, sharing each text's chunks out over tasks.

    Only a text's own ids meet again in one row.  Repeated rows stay apart.
    """
    others = [c for c in documents.columns if c != text_col]

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([chunks(t, chunk_chars) for t in texts], dtype=object)

    # Stored, so that the row numbers are the same for every later reader.
    pieces = Scratch(documents.sparkSession, "chunks").store(
        documents.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_rest"),
                         cut(text_col).alias("_pieces"))
        .select("_row", "_rest", F.posexplode("_pieces").alias("_at", "_piece")))
    done = pieces.repartition("_row", "_at").select("_row", "_at", encode(F.col("_piece"), ranks).alias("_ids"))
    joined = done.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_at", "_ids"))).alias("_all")) \
        .select("_row", F.flatten(F.col("_all._ids")).alias("_ids"))
    return pieces.filter("_at = 0").select("_row", "_rest").join(joined, "_row") \
        .select("_rest.*", F.col("_ids").alias(ids_col))


def with_token_ids(documents: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids",
                   chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replace ``text_col`` by the column ``ids_col`` of token ids; other columns stay."""
    documents = documents.drop(*({ids_col} - {text_col}))
    others = [c for c in documents.columns if c != text_col]
    # Bytes, because counting characters would read every text through.
    is_long = F.coalesce(F.octet_length(text_col) > chunk_chars, F.lit(False))
    short = documents.filter(~is_long).select(*others, encode(F.col(text_col), ranks).alias(ids_col))
    long = documents.filter(is_long)
    if long.isEmpty():
        return short
    return short.unionByName(encode_long(long, ranks, text_col, ids_col, chunk_chars))


def digests(ids: Column, ranks: bytes) -> Column:
    """Number of ids, SHA-256 of the ids written out, SHA-256 of the bytes they decode to."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(rows: pd.Series) -> pd.DataFrame:
        bpe, out = encoding(ranks), []
        for r in rows:
            r = r if isinstance(r, list) else r.tolist()
            out.append((len(r), hashlib.sha256(",".join(map(str, r)).encode()).hexdigest(),
                        hashlib.sha256(bpe.decode_bytes(r)).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)


def encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks = load_ranks()
    ids = with_token_ids(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return ids.select("doc_id", digests(F.col("ids"), ranks).alias("d")).select("doc_id", "d.*")


def token_counts(text: Column, ranks: bytes) -> Column:
    """Number of tokens of a text."""
    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoding(ranks)
        for part in texts:
            yield pd.Series([len(bpe.encode_ordinary(t or "")) for t in part], dtype="int64")

    return count(text)
