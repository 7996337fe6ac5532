"""Text quality by compression: which of two dictionaries describes a text better?

One zstandard dictionary is built from text labelled good and one from text
labelled bad.  Every text is compressed in blocks with either; the difference
of the two sizes, normalised by the size of the text, is turned into a
probability by a logistic curve fitted on labelled rows.  Short texts carry
little evidence, so the share ``PRIOR_BYTES / (bytes + PRIOR_BYTES)`` is the
curve's second input.

Only the fit uses a sample (``max_rows`` labelled rows of each class); every
whole text is scored.  Null and empty texts have no evidence and get the
score that the curve gives to length 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import hash_share, read_table

BLOCK_BYTES = 1024
DICT_BYTES = 112_640
LEVEL = 3
PRIOR_BYTES = 100
ACCEPT = 0.7
#: Labelled rows of each class that the dictionaries and the curve are fitted on, at most.
MAX_FIT_ROWS = 1500
BLOCKS_PER_ROW = 4


def _blocks(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "replace")
    return [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for raw in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(raw)
            d.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(dict_data=d, level=LEVEL, write_checksum=False,
                                                write_content_size=False, write_dict_id=False))
        return out

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Normalised size difference (above 0: closer to good text) and the share of the prior."""
        good, bad = self._compressors
        blocks = _blocks(text)
        size = sum(map(len, blocks))
        diff = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
        return diff / (size + PRIOR_BYTES), PRIOR_BYTES / (size + PRIOR_BYTES)

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        a, b, c = self.weights
        return 1 / (1 + np.exp(-np.clip(a + evidence @ np.array([b, c]), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of a lightly regularised logistic curve, both classes weighing the same."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (share * (p - y)) + 1e-5 * w
        hess = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-5 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step * min(1.0, 10 / max(np.abs(step).max(), 1e-9))
    return tuple(float(v) for v in w)


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality",
                max_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit dictionaries and curve on at most about ``max_rows`` labelled rows of each class.

    Rows are chosen by a hash of their id.  Labels other than 0 and 1 and ids
    without a document are ignored; with no row of a class, its dictionary is empty.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_y")) \
        .filter("_id is not null and _y in (0, 1)").distinct()
    sizes = {r["_y"]: r["count"] for r in known.groupBy("_y").count().collect()}
    picked = known.filter(F.when(F.col("_y") == 1, hash_share(F.col("_id"), max_rows, sizes.get(1, 0)))
                          .otherwise(hash_share(F.col("_id"), max_rows, sizes.get(0, 0))))
    # At most about 2 * max_rows ids, so the broadcast is bounded.
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")) \
        .join(F.broadcast(picked), "_id").select("_text", "_y")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for text, y in zip(pdf["_text"], pdf["_y"]):
                blocks = _blocks(text)
                at = np.unique(np.linspace(0, len(blocks) - 1, BLOCKS_PER_ROW).astype(int)) if blocks else []
                out += [(y, blocks[i]) for i in at]
            yield pd.DataFrame(out, columns=["y", "block"])

    blocks = rows.mapInPandas(spread, "y int, block binary").toPandas()
    model = QualityModel(*(_dictionary([bytes(b) for b in blocks["block"][blocks["y"] == y]]) for y in (1, 0)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [model.evidence(t) for t in pdf["_text"]]
            yield pd.DataFrame({"y": pdf["_y"].to_numpy(), "diff": [f[0] for f in found],
                                "prior": [f[1] for f in found]})

    seen = rows.mapInPandas(measure, "y int, diff double, prior double").toPandas()
    if seen["y"].nunique() == 2:
        model.weights = _logistic(seen[["diff", "prior"]].to_numpy(), seen["y"].to_numpy())
    return model


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    samples = sorted(samples)
    try:
        return zstandard.train_dictionary(DICT_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICT_BYTES:]


def score_quality(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a whole text is good."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = np.array([model.evidence(t) for t in texts], dtype=float).reshape(-1, 2)
        return pd.Series(model.scores(found))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from the fit to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(spark: SparkSession, documents: DataFrame, base_dir: str) -> QualityModel:
    labels = read_table(spark, base_dir, "labels")
    return fit_quality(documents, labels.filter(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    documents = read_table(spark, base_dir, "documents")
    model = fit_on_labels(spark, documents, base_dir)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                            score_quality(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
