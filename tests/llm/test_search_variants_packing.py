"""Ranked search, spelling variants and sequence packing against brute force, with odd rows.  All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cyclebook.llm import lexical_search, sequence_packing, spelling_variants
from cyclebook.llm.byte_bpe import load_ranks

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, score string, n long"


def made_up_documents(rows: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["Ábaco", "bird-song", "cAt", "dog", "élan", "fig_tree", "gnu7", "hat", "日本", "the", "of"]
    out = [(i, " ".join(rng.choices(words, range(1, 12), k=rng.randint(1, 60))), "x", i) for i in range(rows)]
    out += [(rows + i, out[3][1], "copy", 0) for i in range(80)]
    return out + [(rows + 100, None, None, None), (rows + 101, "", "", 1), (rows + 102, "?! ...", "", 1),
                  (rows + 103, "the " * 30_000, "", 1), (3, out[3][1], "repeated", 1)]


def ranked_by_brute_force(documents, queries, top):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)))

    held = [(d[0], terms(d[1])) for d in documents]
    held = [(doc, t, sum(t.values())) for doc, t in held if t]
    total, length = len(held), sum(n for *_, n in held)
    df = Counter(w for _, t, _ in held for w in t)
    out = []
    for query, text in queries:
        scores = []
        for doc, t, n in held:
            factor = 10 + 90 * n * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1)))
                                * (10 ** 9 * t[w] // (1000 * t[w] + 8 * factor)) for w in terms(text) if w in t), doc))
        out += [(query, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:top])]
    return sorted(out)


@pytest.mark.parametrize("part_chars", [10, 1000])
def test_search_equals_scores_of_every_document(spark, monkeypatch, part_chars):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 150)
    documents = made_up_documents(600)
    queries = [(1, "Dog cat élan 日本"), (2, "the of"), (3, "nowhere"), (4, "ÁBACO Ábaco song bird hat hat"), (5, "")]
    got = lexical_search.best_documents(spark.createDataFrame(documents, DOCUMENTS).repartition(3),
                                        spark.createDataFrame([*queries, (None, "dog"), (6, None)], "item_id long, text string"),
                                        top=7, part_chars=part_chars)
    assert sorted(map(tuple, got.collect())) == ranked_by_brute_force(documents, queries, 7)


def test_search_of_empty_tables(spark):
    documents, queries = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "dog")], "item_id long, text string")
    assert lexical_search.best_documents(documents, queries).collect() == []
    assert lexical_search.best_documents(spark.createDataFrame(made_up_documents(5), DOCUMENTS), queries.limit(0)).collect() == []


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("symbols", [2, 5, None])
def test_variants_equal_all_pairs_of_words(spark, symbols):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([3, 5, 20, 26, 130, 700]) for _ in range(400)}
    counts |= {"z" * 3000: 50, "z" * 3001: 6}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), symbols=symbols)
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: f for w, f in form.items() if words[f] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert len(form) > 50 and any(f in form for f in form.values())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()], key=str)


def test_words_are_counted_and_some_lose_a_letter(spark):
    documents = made_up_documents(300)
    want: Counter[str] = Counter()
    for doc, text, *_ in documents:
        for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER)):
            code = zlib.crc32(f"{doc}:{word}".encode())
            want[word if code % 7 else word[:code % len(word)] + word[code % len(word) + 1:]] += 1
    got = spelling_variants.count_words(spark.createDataFrame(documents, DOCUMENTS).repartition(4), one_in=7)
    assert dict(map(tuple, got.collect())) == want
    assert spelling_variants.count_words(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_variants_of_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Sequences that the usual heuristic needs for all pieces at once."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_packed_documents_join_to_their_token_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = load_ranks(os.path.join(folder, sequence_packing.RANKS_FILE))
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    documents = [(i + 1000, text, "", 0) for i, (_, text, *_) in enumerate(made_up_documents(60))]
    documents += [(1, "a<|endoftext|> b<|endoftext|>", "", 0), (2, " \n\n  x\t  'll 've  ", "", 0)]
    packed = sequence_packing.pack_documents(spark.createDataFrame(documents, DOCUMENTS), ranks, capacity=64).collect()
    pieces = {}
    for r in packed:
        assert len(r["ids"]) == r["length"] <= 64
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], list(r["ids"])))
    for doc, text, *_ in documents:
        ids, at = [], 0
        for number, (piece, start, part) in enumerate(sorted(pieces[doc])):
            assert (piece, start) == (number, at) and (number == 0 or len(part) == 64)
            ids, at = ids + part, at + len(part)
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= best_fit_decreasing([r["length"] for r in packed], 64)
    assert sequence_packing.pack_documents(spark.createDataFrame([], DOCUMENTS), ranks).collect() == []


@pytest.mark.parametrize("block_pieces", [150, 10_000])
def test_packing_is_tight_and_complete(spark, block_pieces):
    rng = random.Random(1)
    lengths = {i: rng.randint(1, 100) for i in range(2000)}
    packed = sequence_packing.pack(spark.createDataFrame(list(lengths.items()), "key long, length long"), 100, block_pieces)
    fill: Counter[int] = Counter()
    rows = packed.collect()
    for r in rows:
        fill[r["sequence_id"]] += lengths[r["key"]]
    assert sorted(r["key"] for r in rows) == sorted(lengths) and max(fill.values()) <= 100
    assert len(fill) <= best_fit_decreasing(list(lengths.values()), 100)
