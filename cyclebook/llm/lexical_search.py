"""Ranked search of a set of queries over all documents, through a trie of the documents.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased.  A document's score sums, over the query's terms,
the term's weight times a share that grows with the term's occurrences and
shrinks with the document's length (``share``), all in whole numbers.

For each query a batch of documents is restricted to the query's terms and put
in order of the terms' frequency, rarest first, so that documents with the same
leading terms share a path of a trie.  The highest number of occurrences of each
term below a node and the lowest length factor there bound every score below it.
A depth-first search leaves out each node whose bound is under the score that
the last of the ``top`` documents found so far has, so the result is exact.

Queries are handled in parts of bounded size; the documents are read once to
count terms and their restricted vectors once more to search.  Documents or
queries with a null text have no terms and are never found.  Rows of one query
id make one query of all their terms; a null query id is left out.  Repeated
documents are found each on their own, and a null document id ranks last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappushpop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table

TOP = 10
#: Queries handled together hold about so many characters.
PART_CHARS = 4_000_000
#: Documents that share one trie.
TREE_DOCS = 8192
#: Nodes of so few documents are scored as a whole.
LEAF_DOCS = 64
#: Part of a document's length factor that its length relative to the average decides, in per cent.
LENGTH_PART = 90

_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_TERM_BYTES = bytes(0x20 if b in _SEPARATORS else b for b in range(256)).lower()
# The upper-case letters are no separators; lower() above has mapped them to lower case.


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split() if text else []


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def share(tf: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Part of a term's weight, in millionths, that ``tf`` occurrences earn at a length factor."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * factor)


class Best:
    """The ``top`` best documents of one query so far; equal scores rank by id."""

    def __init__(self, top: int):
        self.top, self.heap = top, []

    @property
    def least(self) -> int:
        """A document below this score can't enter."""
        return self.heap[0][0] if len(self.heap) == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        wanted = np.flatnonzero(scores >= self.least)
        wanted = wanted[np.lexsort((docs[wanted], -scores[wanted]))][:self.top]
        for score, doc in zip(scores[wanted].tolist(), docs[wanted].tolist()):
            if len(self.heap) < self.top:
                heappush(self.heap, (score, -doc))
            else:
                heappushpop(self.heap, (score, -doc))


class DocumentTrie:
    """Documents restricted to one query's terms, in the order of the trie's paths.

    ``tf`` has a row for each term, rarest first, and a column for each document.
    A node is a range of columns whose presence of the first terms is the same.
    """

    def __init__(self, tf: np.ndarray, factor: np.ndarray, docs: np.ndarray, weights: np.ndarray):
        paths = np.packbits(tf > 0, axis=0).T
        order = np.argsort(np.ascontiguousarray(paths).view(f"S{paths.shape[1]}")[:, 0], kind="stable")[::-1]
        self.tf, self.factor, self.docs, self.weights = tf[:, order], factor[order], docs[order], weights[:, None]

    def search(self, best: Best) -> None:
        """Depth first, documents with the rarer terms before the others."""
        nodes = [(0, len(self.docs), 0)]
        while nodes:
            low, high, depth = nodes.pop()
            tf, factor = self.tf[:, low:high], self.factor[low:high]
            if high - low > LEAF_DOCS:
                bound = (self.weights[:, 0] * share(tf.max(1), factor.min())).sum()
                if bound < best.least:
                    continue
                # The next term that some documents of the node hold and others don't.
                while depth < len(tf) and (tf[depth, 0] == 0 or tf[depth, -1] > 0):
                    depth += 1
                if depth < len(tf):
                    cut = low + int(np.count_nonzero(tf[depth]))
                    nodes += [(cut, high, depth + 1), (low, cut, depth + 1)]
                    continue
            best.add((self.weights * share(tf, factor)).sum(0), self.docs[low:high])


def query_parts(queries: DataFrame, id_col: str, text_col: str, part_chars: int) -> Iterator[list[tuple[int, set[bytes]]]]:
    """Queries and their terms, one part at a time on the driver."""
    rows = queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .filter("id is not null and text is not null").distinct()
    parts = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars))
    for part in range(parts):
        terms: dict[int, set[bytes]] = {}
        for r in rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).collect():
            terms.setdefault(r["id"], set()).update(terms_of(r["text"].encode()))
        yield sorted(terms.items())


def restricted_vectors(documents: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Of each document with terms: doc, number of terms (n), and the numbers (terms) and occurrences (tf) of wanted ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for doc, text in zip(pdf["doc"], pdf["text"]):
                words = terms_of(text)
                if words:
                    held = Counter(map(places.get, words))
                    held.pop(None, None)
                    out.append((doc, len(words), list(held), list(held.values())))
            yield pd.DataFrame(out, columns=["doc", "n", "terms", "tf"]).astype({"doc": "Int64"})

    return documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text")) \
        .mapInPandas(count, "doc long, n long, terms array<int>, tf array<int>")


def best_documents(documents: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
                   text_col: str = "text", query_id: str = "item_id", query_text: str = "text",
                   part_chars: int = PART_CHARS) -> DataFrame:
    """``query_id``, rank (from 1), ``id_col`` and score of the ``top`` documents of each query with a score above 0."""
    scratch, found = Scratch(documents.sparkSession, "search"), None
    for part in query_parts(queries, query_id, query_text, part_chars):
        places = {term: i for i, term in enumerate(sorted(set().union(*[terms for _, terms in part])))}
        vectors = scratch.store(restricted_vectors(documents, places, id_col, text_col))
        total, length = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
        # At most one row for each term of this part.
        holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect())
        weights = np.array([weight(total, holding.get(i, 0)) for i in range(len(places))], np.int64)
        wanted = []
        for query, terms in part:
            own = np.array([places[t] for t in terms if places[t] in holding], np.int64)
            wanted.append((query, own[np.argsort(-weights[own], kind="stable")]))
        results = scratch.store(_search(vectors, wanted, weights, total, length or 1, top))
        scratch.drop(vectors)
        found = results if found is None else found.unionByName(results)
    ranked = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top) \
        .select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_col), "score")


def _search(vectors: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, total: int, length: int,
            top: int) -> DataFrame:
    """The best documents of each query in each task's share of the documents."""
    none = np.iinfo(np.int64).max  # stands for a null id, which ranks last

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for pdf in batches:
            held.append(pdf)
            rows += len(pdf)
            if rows >= TREE_DOCS:
                yield pd.concat(held)
                held, rows = [], 0
        if rows:
            yield pd.concat(held)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(top) for _ in queries]
        for pdf in trees(batches):
            docs = pdf["doc"].astype("Int64").fillna(none).to_numpy(np.int64)
            factor = 100 - LENGTH_PART + LENGTH_PART * pdf["n"].to_numpy(np.int64) * total // length
            terms, tf = np.concatenate(pdf["terms"].tolist()), np.concatenate(pdf["tf"].tolist())
            owner = np.repeat(np.arange(len(pdf)), pdf["terms"].str.len())
            order = np.argsort(terms, kind="stable")
            terms, tf, owner = terms[order], tf[order].astype(np.int64), owner[order]
            start = np.searchsorted(terms, np.arange(len(weights) + 1))
            for (_, own), found in zip(queries, best):
                table = np.zeros((len(own), len(docs)), np.int64)
                for row, term in zip(table, own.tolist()):
                    at = slice(start[term], start[term + 1])
                    row[owner[at]] = tf[at]
                some = np.flatnonzero(table.any(0))
                if len(some):
                    DocumentTrie(table[:, some], factor[some], docs[some], weights[own]).search(found)
        out = [(query, None if doc == -none else -doc, score)
               for (query, _), found in zip(queries, best) for score, doc in found.heap]
        yield pd.DataFrame(out, columns=["query", "doc", "score"]).astype({"doc": "Int64"})

    return vectors.mapInPandas(run, "query long, doc long, score long")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item: item_id, rank, doc_id, score."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
