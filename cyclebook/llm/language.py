"""Language of a text by a string kernel over character n-grams.

Two texts are as similar as the number of distinct n-grams (lengths 1 to 3,
blended) that both contain, normalised by what each contains.  A Nyström
approximation expresses that kernel by a few landmark texts; one ridge
regression per language, on the landmark features, tells it from the rest.
Presence is kept in ``BUCKETS`` hashed n-grams.  Because the kernel is an
inner product of presence vectors, landmarks and regression fold into one
matrix, and a batch of texts is scored by one matrix product.

The fit uses up to ``MAX_ROWS_PER_LANGUAGE`` texts of each language; every
whole text is scored.  A null text, or one without a letter, is ``und`` with
score 0; so is every text when nothing could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import hash_share, read_table

BUCKETS = 1 << 15
LANDMARKS = 256
RIDGE = 1e-2
MAX_ROWS_PER_LANGUAGE = 300
UNKNOWN = "und"
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_SHIFT = np.uint32(17)


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of lengths 1 to 3 the lower-cased text contains."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    seen = np.zeros(BUCKETS, dtype=bool)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n, mix in enumerate(_MIX):
        if len(codes) <= n:
            break
        gram = (gram[:len(codes) - n] + codes[n:]) * mix
        seen[gram >> _SHIFT] = True
    return seen


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets by languages
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for at in range(0, len(rows), 64):
            part = rows[at:at + 64]
            x = np.stack([presence(texts[i]) for i in part]).astype(np.float32)
            f = (x @ self.weights) / np.sqrt(x.sum(1, keepdims=True)) + self.bias
            p = np.exp(4 * (f - f.max(1, keepdims=True)))
            p /= p.sum(1, keepdims=True)
            for i, k, v in zip(part, f.argmax(1), p.max(1)):
                names[i], scores[i] = self.languages[k], v
        return names, scores


def fit_language(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 max_rows: int = MAX_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``max_rows`` different texts of each language, chosen by a hash of the text."""
    known = documents.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")) \
        .filter("_lang is not null and _text is not null")
    known = known.withColumn("_hash", F.xxhash64("_text"))
    sizes = {r["_lang"]: r["count"] for r in known.select("_lang", "_hash").distinct().groupBy("_lang").count().collect()}
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("_lang") == lang) & hash_share(F.col("_text"), max_rows, n))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[[has_letter(t) for t in pdf["_text"]]]
            yield pd.DataFrame({"lang": pdf["_lang"], "bits": [np.packbits(presence(t)).tobytes() for t in pdf["_text"]]})

    rows = known.filter(chosen).dropDuplicates(["_lang", "_hash"]).mapInPandas(pack, "lang string, bits binary").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    rows = rows.drop_duplicates().sort_values(["lang", "bits"], ignore_index=True)
    x = np.unpackbits(np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    x /= np.sqrt(x.sum(1, keepdims=True))
    languages = sorted(rows["lang"].unique())
    y = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)[None], 1.0, -1.0)

    order = np.random.default_rng(0).permutation(len(x))[:LANDMARKS]
    landmarks = x[order]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = (x @ landmarks.T).astype(np.float64) @ whiten
    weight = 1 / np.array([(rows["lang"] == lang).sum() for lang in rows["lang"]], dtype=float)[:, None]
    weight /= weight.sum()
    mean, target = (weight * features).sum(0), (weight * y).sum(0)
    centred = features - mean
    gram = centred.T @ (weight * centred) + RIDGE / len(x) * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, centred.T @ (weight * (y - target)))
    return LanguageModel(languages, (landmarks.T @ (whiten @ solved)).astype(np.float32),
                         (target - mean @ solved).astype(np.float32))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language and its score from 0 to 1."""
    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(list(texts))
        return pd.DataFrame({"lang": names, "score": scores})

    return detect(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out (a third kept from the fit), lang_pred, score."""
    documents = read_table(spark, base_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language(documents.filter(~held))
    found = documents.select("doc_id", held.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
