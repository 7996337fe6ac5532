"""Joins and dedup operators against brute force on small made-up rows."""

import math
import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclebook.llm import decontamination, embedding_dedup, ngram_join
from cyclebook.llm.common import Scratch
from cyclebook.llm.groups import connected_components


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families of edited copies, exact copies, and odd rows."""
    rng, rows = random.Random(3), []
    for family in range(6):
        base = words(rng, 80)
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(len(text))] = "edited"
            rows.append((len(rows), " ".join(text)))
    return rows + [(100, None), (101, ""), (102, "one two"), (103, "One  two"), (104, "x"), (0, rows[0][1]), (None, "one two")]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_document_links_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_links, r.class_id) for r in ngram_join.link_documents(docs).collect()}
    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in sets}
    for i, near in links.items():
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert got[i] == (len(near), min(seen)), i
    assert got[None] == (0, None)


def test_band_choice_reaches_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.99, 64)
    assert bands * rows <= 64 and 1 - (1 - 0.8 ** rows) ** bands >= 0.99


def test_components(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 160)]
    root = {n: n for e in edges for n in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test")).collect()
    assert {(r.node, r.root) for r in got} == {(n, r) for n, r in root.items() if n != r}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CHUNK_ROWS", 7)  # groups of many chunks
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.12) for x in centres[i % 5]], i % 3) for i in range(90)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), (202, rows[0][1], None), (203, None, 0),
             (204, [0.0] * 16, 0), (205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [1.0], 0), rows[3]]
    schema = "vec_id long, embedding array<double>, label int"
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_dedup.link_embeddings(spark.createDataFrame(rows, schema)).collect()}
    good = {i: (v, label) for i, v, label in rows if label is not None and i < 203}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5

    links = {i: {j for j in good if i != j and good[i][1] == good[j][1] and cosine(good[i][0], good[j][0]) >= 0.98}
             for i in good}
    assert sum(map(len, links.values())) > 50
    for i in got:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert got[i] == (len(links.get(i, ())), min(seen), min(seen) == i), i


def test_passages_are_found_with_edits(spark):
    rng = random.Random(4)
    passage = " ".join(words(rng, 30))
    edited = passage.replace(passage[40:46], passage[40:43] + "z", 1).upper().replace(" ", "\n ", 1)
    other = " ".join(words(rng, 300))
    docs = spark.createDataFrame([(1, f"{other} {passage} {other}"), (2, f"{other} {edited} {other}"), (3, other),
                                  (4, None), (5, ""), (6, passage[:60])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "tiny"), (7, passage)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2}
    assert found[1].edits == 0 and f"{other} {passage} {other}"[found[1].start:found[1].end] == passage
    assert 0 < found[2].edits <= 4
    clean = decontamination.without_passages(docs, benchmark).select(F.collect_set("doc_id")).first()[0]
    assert set(clean) == {3, 4, 5, 6}


def test_links_of_two_dimensions_equal_brute_force(spark):
    angles = [i * 0.19 for i in range(30)]
    rows = [(i, [math.cos(a), math.sin(a)], 1) for i, a in enumerate(angles)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.link_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), threshold=0.98).collect()}
    assert got == {i: sum(i != j and math.cos(a - b) >= 0.98 for j, b in enumerate(angles)) for i, a in enumerate(angles)}


def test_parts_of_a_benchmark_are_searched_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "passage_indexes", partial(decontamination.passage_indexes, part_chars=60))
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, 30))) for i in range(6)]
    docs = spark.createDataFrame([*items, (9, "nothing of the benchmark")], "doc_id long, text string")
    clean = decontamination.without_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("holds_none(") <= 1
    assert [r.doc_id for r in clean.collect()] == [9]
