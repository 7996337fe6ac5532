"""Benchmark passages inside documents, allowing for edits.

A document region within ``k`` edits of a passage of ``m`` characters keeps at least
m + 1 - q * (k + 1) of its character q-grams (the q-gram lemma), all near one
diagonal.  Shared q-grams are counted in overlapping bands of diagonals; bands
that reach the bound are verified by banded alignment.

Case and white space do not matter.  Passages allow ``ERROR_RATE`` edits per
character, and less where the lemma would lose its force; those shorter than q
characters match nothing.  Longer ones are cut into overlapping windows, so a
long passage is found by any window of it.  Null and empty texts hold nothing;
null items are no passages.

The passages travel to the tasks in parts of at most about ``PART_CHARS``
characters, one part after another, so a benchmark of any size works.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table

Q = 8
ERROR_RATE = 0.08
WINDOW = 512
PART_CHARS = 8_000_000
_TABLE_BITS = 20
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def origins(text: str) -> list[int]:
    """For every character of the normalised text, its position in the text."""
    out, gap = [], None
    for i, c in enumerate(text):
        if c.isspace():
            gap = i if gap is None else gap
            continue
        if gap is not None and out:
            out.append(gap)
        gap = None
        out += [i] * len(c.lower())
    return out


def qgrams(text: str) -> np.ndarray:
    """A 64-bit hash of the eight characters from each position on."""
    h = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    for step, mix in zip((1, 2, 4), _MIX):
        if len(h) <= step:
            return h[:0]
        h = h[:-step] * mix + h[step:]
        h ^= h >> np.uint64(32)
    return h


def align(passage: str, region: str, allowed: int) -> tuple[int, int] | None:
    """(edits, end) of the best match of a whole passage that starts anywhere in ``region``.

    Only diagonals that the region leaves to the passage are filled in.
    """
    p = np.frombuffer(passage.encode("utf-32-le", "replace"), "<u4")
    width = max(len(region) - len(p), 0) + allowed + 1
    padded = np.concatenate([np.frombuffer(region.encode("utf-32-le", "replace"), "<u4"),
                             np.zeros(width + len(p), "<u4")])
    # Column j of row i is the region's position i + j - allowed.
    at = np.arange(width + allowed)
    row = np.where(at >= allowed, 0, len(p) + 1)
    padded = np.concatenate([np.zeros(allowed, "<u4"), padded])
    for i, c in enumerate(p):
        replace = row + (padded[i:i + len(at)] != c)
        delete = np.append(row[1:], len(p) + 1) + 1
        row = np.minimum(replace, delete)
        row = np.minimum.accumulate(row - at) + at
    ends = len(p) + at - allowed
    row = np.where((ends >= 0) & (ends <= len(region)), row, len(p) + 1)
    best = int(row.argmin())
    return (int(row[best]), int(ends[best])) if row[best] <= allowed else None


class PassageIndex:
    """The q-grams of passages, and the search for them in one text."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.items, self.passages = [], []
        for item, text in passages:
            text = normalise(text)
            last = max(len(text) - WINDOW, 0)
            for start in sorted({*range(0, last, WINDOW // 2), last}):
                if len(text) >= Q:
                    self.items.append(item)
                    self.passages.append(text[start:start + WINDOW])
        sizes = np.array([len(p) for p in self.passages], dtype=np.int64)
        self.allowed = np.minimum((sizes * ERROR_RATE).astype(np.int64), (sizes - Q) // Q)
        self.bound = sizes + 1 - Q * (self.allowed + 1)
        grams = [qgrams(p) for p in self.passages]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order]
        self.grams, self.start, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the best match of each passage found in a normalised text."""
        grams = qgrams(text)
        where = np.flatnonzero(self.seen[grams >> np.uint64(64 - _TABLE_BITS)])
        if len(where) == 0 or len(self.grams) == 0:
            return []
        found = np.minimum(np.searchsorted(self.grams, grams[where]), len(self.grams) - 1)
        same = self.grams[found] == grams[where]
        where, found = where[same], found[same]
        count = self.count[found]
        hits = np.repeat(self.start[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner, where = self.owner[hits], np.repeat(where, count)
        likely = np.bincount(owner, minlength=len(self.passages)) >= self.bound
        use = likely[owner]
        owner, diagonal = owner[use], where[use] - self.offset[hits[use]]
        if len(owner) == 0:
            return []
        # Bands of 2 (k + 1) diagonals, every k + 1: any k + 1 neighbours lie in one of them.
        band = (diagonal + WINDOW) // (self.allowed[owner] + 1)
        keys, shared = np.unique(np.concatenate([owner << 40 | band, owner << 40 | np.maximum(band - 1, 0)]),
                                 return_counts=True)
        owners = keys >> 40
        best: dict[int, tuple[int, int, int]] = {}
        for passage, key in zip(owners[shared >= self.bound[owners]].tolist(), keys[shared >= self.bound[owners]].tolist()):
            k, p = int(self.allowed[passage]), self.passages[passage]
            if best.get(passage, (k + 1,))[0] == 0:
                continue
            first = (key & (1 << 40) - 1) * (k + 1) - WINDOW
            low, high = max(first - k, 0), first + 2 * (k + 1) + len(p) + k
            region = text[low:high]
            exact = region.find(p)
            match = (0, exact + len(p)) if exact >= 0 else align(p, region, k)
            if match and match[0] < best.get(passage, (k + 1,))[0]:
                edits, end = match
                start = end - len(p)
                if edits:
                    back = align(p[::-1], region[max(start - k, 0):end][::-1], k)
                    start = end - back[1] if back else max(start, 0)
                best[passage] = edits, low + start, low + end
        return [(self.items[passage], start, end, edits) for passage, (edits, start, end) in sorted(best.items())]


def passage_indexes(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                    part_chars: int = PART_CHARS) -> Iterator[PassageIndex]:
    """Indexes of parts of the benchmark, one at a time on the driver."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")) \
        .filter("item is not null and text is not null").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        yield PassageIndex([(r["item"], r["text"]) for r in rows])


def find_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and matching passage: the id, item_id, start, end (in the text) and edits."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(texts.dtypes)["id"]

    def search(index: PassageIndex) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                out = []
                for doc, text in zip(pdf["id"], pdf["text"]):
                    matches = index.search(normalise(text))
                    place = origins(text) if matches else []
                    out += [(doc, item, place[a], place[b - 1] + 1, edits) for item, a, b, edits in matches]
                yield pd.DataFrame(out, columns=["id", "item_id", "start", "end", "edits"])

        return texts.mapInPandas(run, f"id {id_type}, item_id long, start long, end long, edits int")

    scratch, found = Scratch(documents.sparkSession, "passages"), None
    for index in passage_indexes(benchmark):
        part = scratch.store(search(index))
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def without_passages(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage."""
    def clean(index: PassageIndex) -> Column:
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([not index.search(normalise(t)) for t in texts], dtype=bool)

        return holds_none(F.col(text_col))

    scratch, stored = Scratch(documents.sparkSession, "clean"), None
    for part, index in enumerate(passage_indexes(benchmark)):
        if part:  # the result so far is stored, so that its index can go
            documents, before = scratch.store(documents), stored
            if before is not None:
                scratch.drop(before)
            stored = documents
        documents = documents.filter(clean(index))
    return documents


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
