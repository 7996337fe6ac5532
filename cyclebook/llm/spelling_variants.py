"""Grouping of spelling variants: rare words that one edit turns into a much more frequent one.

Words are compared through a reduced alphabet.  Every letter is hashed to one of
a few symbols, which keeps edits: two words that one edit parts have reduced
words that are equal or one edit apart.  Each word generates all reduced words
that lie one replaced or deleted symbol away from its own, and itself; they are
joined with the reduced vocabulary, and what meets is verified on the words as
written.  (An inserted symbol is a deleted one seen from the longer word.)  The
alphabet is so small that these neighbourhoods stay small, and it grows slowly
with the vocabulary so that few words share a reduced word.

Words come from ``count_words``: runs of the letters A-Z, a-z and U+00C0 to
U+00FF, only A-Z lower-cased.  A fixed small part of all words of a document,
chosen by a hash, is counted with one letter missing, which plants misspellings
that a caller can check.  A null text has no words; a null id counts as 0.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclebook.llm.common import Scratch, read_table

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word's form occurs at least so many times as often.
RATIO = 5
#: One of so many words of a document loses a letter.
MISSPELT = 199
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000

_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]
_WORD_BYTES = bytes(b if b in _LETTERS else 0x20 for b in range(256)).lower()
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """All words of a text, as Latin-1; characters beyond it end a word."""
    return text.encode("latin-1", "replace").translate(_WORD_BYTES).split() if text else []


def misspelt(words: list[bytes], doc_id: int, one_in: int) -> dict[bytes, bytes]:
    """The words of a document that lose a letter, and what is left of them."""
    start, out = zlib.crc32(b"%d:" % doc_id), {}
    for word in set(words):
        code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if code % one_in == 0:
            at = code % len(word)
            out[word] = word[:at] + word[at + 1:]
    return out


def count_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = MISSPELT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for all words of all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            words = pd.Series([w.decode("latin-1") for w in total], dtype=object)
            return pd.DataFrame({"word": words, "n": pd.Series(list(total.values()), dtype="int64")})

        for pdf in batches:
            for doc, text in zip(pdf["doc"], pdf["text"]):
                words = words_of(text)
                total.update(words)
                changed = misspelt(words, doc, one_in)
                if changed:
                    for word, n in Counter(w for w in words if w in changed).items():
                        total[word] -= n
                        total[changed[word]] += n
                if len(total) > HELD_WORDS:
                    yield rows()
                    total.clear()
        yield rows()

    return documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc"), F.col(text_col).alias("text")) \
        .mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


def reduced(letters: np.ndarray, symbols: int) -> np.ndarray:
    """Symbols, from 1, of letters given as code points."""
    mixed = letters.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbourhoods(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the reduced words, and those of all reduced words one replaced or deleted symbol away.

    ``words`` holds the symbols of words of one length, a row each.  A code is a
    polynomial over the symbols plus the length, so each neighbour's code follows
    from the word's own by one term or by two partial sums.
    """
    n, length = words.shape
    powers = np.cumprod(np.full(length + 1, _BASE))
    terms = words * powers[:length]
    own = terms.sum(1) + np.uint64(length)
    steps = np.arange(1, symbols + 1, dtype=np.uint64)
    replaced = own[:, None, None] + (steps - words[:, :, None]) * powers[:length, None]
    before = np.cumsum(terms, axis=1) - terms
    moved = words[:, 1:] * powers[:length - 1]
    after = np.zeros_like(terms)
    after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1)[:, ::-1]
    deleted = before + after + np.uint64(length - 1)
    return own, np.concatenate([replaced.reshape(n, -1), deleted], axis=1)


def _with_codes(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Add ``code``, the word's reduced word, and ``around``, its neighbourhood, itself included."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for length, part in pdf.groupby(pdf["word"].str.len()):
                letters = np.frombuffer("".join(part["word"]).encode("utf-32-le"), "<u4").reshape(len(part), length)
                own, around = neighbourhoods(reduced(letters, symbols), symbols)
                around.sort(axis=1)
                first = np.ones(around.shape, bool)
                first[:, 1:] = around[:, 1:] != around[:, :-1]
                around = around.view(np.int64)
                yield part.assign(code=own.view(np.int64), around=[row[keep] for row, keep in zip(around, first)])

    return vocabulary.mapInPandas(code, "word string, n long, code long, around array<long>")


def near_words(vocabulary: DataFrame, symbols: int | None = None) -> DataFrame:
    """All ordered pairs of words that exactly one inserted, deleted or replaced character parts.

    ``vocabulary`` has distinct words (``word``) and their counts (``n``); the
    result has word, n, other and other_n.  ``symbols`` is the size of the
    reduced alphabet; by default it grows with the ninth root of the vocabulary.
    """
    if symbols is None:
        symbols = max(3, round(vocabulary.count() ** (1 / 9)))
    coded = _with_codes(vocabulary.select("word", "n"), symbols)
    around = coded.select("word", "n", F.explode("around").alias("code"))
    others = coded.select("code", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = around.join(others, "code").filter("levenshtein(word, other, 1) = 1")
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                    F.col("n").alias("other_n"))
    # Words of equal length find each other; a longer word finds the shorter one.
    found = F.when(F.length("word") == F.length("other"), F.array(there)).otherwise(F.array(there, back))
    return pairs.select(F.explode(found).alias("p")).select("p.*")


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO,
                   symbols: int | None = None) -> DataFrame:
    """word, form, root, n, n_near and form_n for the words of enough letters and occurrences.

    ``form`` is the most frequent of the near words (ties: the first in order of
    code points) if it occurs at least ``ratio`` times as often, else null; ``root``
    is where the chain of forms ends, the word itself if it has no form.
    """
    scratch = Scratch(words.sparkSession, "variants")
    vocabulary = scratch.store(words.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("m"), "other")).alias("top"))
    frequent = -F.col("top.m") >= ratio * F.col("n")
    grouped = scratch.store(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("top.other")).alias("form"), F.when(frequent, -F.col("top.m")).alias("form_n")))
    # Each step doubles how far every chain is followed; counts grow along a chain, so it is short and ends.
    roots = grouped.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = scratch.store(roots.join(ahead, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.filter("moved").isEmpty():
            break
    return grouped.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(count_words(read_table(spark, base_dir, "documents")))
