"""Scores, page texts and token ids: held-out accuracy and exact round trips on small made-up rows."""

import random
import zlib

import numpy as np
import pytest

from cyclebook.llm import byte_bpe, language, length_histogram, packed_tokens, page_text, quality


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences, and made-up shouting as the bad class."""
    rng = random.Random(6)
    vocabulary = "the river runs under an old stone bridge where people meet and talk about their garden every summer".split()
    rows = []
    for i in range(240):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(30, 90)))
        rows.append((i, " ".join(w.upper() + "!!" for w in text.split()) if i % 3 == 0 else text, int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_on_held_out_rows(spark, labelled):
    model = quality.fit_quality(labelled.filter("doc_id < 160"), labelled.select("doc_id", "quality"))
    rows = labelled.filter("doc_id >= 160").select("quality", quality.score_quality(labelled.text, model).alias("s")).collect()
    assert np.mean([(r.s >= quality.ACCEPT) == (r.quality == 1) for r in rows]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,)], "text string")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.score_quality(odd.text, model).alias("s")).collect())


def test_language_on_held_out_rows(spark):
    rng = random.Random(7)
    vocabularies = {"en": "the and with from this that when river under bridge".split(),
                    "de": "der und mit aus dieser dass wenn fluss unter brücke".split()}
    rows = [(i, lang, " ".join(rng.choice(vocabularies[lang]) for _ in range(20)))
            for i in range(120) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    model = language.fit_language(docs.filter("doc_id < 80"))
    names, scores = model.predict([r[2] for r in rows if r[0] >= 80] + [None, "", "12 !"])
    assert names == [r[1] for r in rows if r[0] >= 80] + ["und"] * 3
    assert all(0 <= s <= 1 for s in scores)
    assert language.fit_language(docs.limit(0)).predict(["abc"])[0] == ["und"]


ODD_TEXTS = ["", "a  b\n\n c", "it's 12 km\t\n", "x" * 5000, " lead", "trail \n", "é ́a ß 漢字 🙂", "a\x1cb c", "<|endoftext|> 0 10"]


def test_byte_bpe_chunks_join_to_the_whole(spark):
    ranks = byte_bpe.load_ranks()
    bpe = byte_bpe.encoding(ranks)
    rng = random.Random(8)
    texts = ODD_TEXTS + ["".join(rng.choice("ab1 .\n'sé") for _ in range(3000)) for _ in range(20)]
    for text in texts:
        pieces = byte_bpe.chunks(text, 50)
        assert "".join(pieces) == text
        assert [i for p in pieces for i in bpe.encode_ordinary(p)] == bpe.encode_ordinary(text)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])], "doc_id int, text string, ids string")
    rows = byte_bpe.with_token_ids(docs, ranks, chunk_chars=1000)
    back = rows.select("doc_id", byte_bpe.decode(rows.ids, ranks).alias("raw")).collect()
    assert {r.doc_id: bytes(r.raw).decode() for r in back} == dict(enumerate([*texts, ""]))


def test_length_report_equals_plain_sums(spark):
    lengths = [0, 0, 3, 3, 7, 5000, 9000]
    histogram = spark.createDataFrame([(n,) for n in lengths], "length long").groupBy("length").count() \
        .withColumnRenamed("count", "docs")
    for r in length_histogram.limit_report(histogram).collect():
        limit = r.context_limit
        assert r.docs_longer == sum(n > limit for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    asked = length_histogram.at_limits(histogram, [5]).first()
    assert (asked.docs_longer, asked.truncated_tokens) == (3, 0 + 3 + 3 + 15)


def test_bit_packing_round_trip():
    rng = np.random.default_rng(0)
    for bits in (1, 5, 8, 13, 16, 17, 32):
        ids = rng.integers(0, 2 ** bits, 1001).astype("<u4")
        packed = packed_tokens.pack(ids, bits)
        assert len(packed) == -(-len(ids) * bits // 8)
        for start, stop in ((0, 1001), (0, 0), (3, 4), (500, 777), (1000, 1001)):
            assert (packed_tokens.unpack(packed, bits, start, stop) == ids[start:stop]).all()


def test_packed_files_hold_the_tokenizers_ids(spark, tmp_path):
    definition = packed_tokens.load_tokenizer()
    tokenizer = packed_tokens.word_encoder(definition).tokenizer
    texts = ODD_TEXTS + ["Word, word. WORD Straße, ÀÉ ÷ a.b,c"] * 2
    rows = [(50 - i, t) for i, t in enumerate(texts)] + [(1, None), (7, "same"), (7, "same")]
    path = str(tmp_path / "tokens")
    packed_tokens.write_packed(spark.createDataFrame(rows, "doc_id long, text string"), path, definition, block_ids=100)
    got = packed_tokens.document_checks(packed_tokens.read_packed(spark, path)).orderBy("start").collect()
    start = 0
    for r, (doc, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packed_tokens.END_ID], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_page_text_without_the_rest_of_the_page(spark):
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie notice'>Accept</div>{open}<h1>Head &amp; tail {n}</h1><p>One <b>two</b>\n three<br>four"
            "<p>Five &lt; six, and a good deal more of text {n}</p><div class='comments'><p>First!</p></div>{close}"
            "<aside>Side</aside><form>Mail <button>Go</button></form><footer>&copy; us</footer>")
    rows = [(i, f"http://a.example/{i}", page.format(n=i, open="<article>", close="</article>"), "x") for i in range(5)]
    rows += [(i, f"http://b.example/{i}", page.format(n=i, open="<div id='c'>", close="</div>"), "x") for i in range(5, 9)]
    rows += [(20, None, None, "x"), (21, "no url", "", "x"), (22, "http://c.example/", "plain text", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    for i in range(9):
        assert got[i] == f"Head & tail {i}\nOne two three four\nFive < six, and a good deal more of text {i}"
    assert (got[20], got[21], got[22]) == ("", "", "plain text")


@pytest.mark.parametrize("page", [
    "<body class='right-sidebar'><article><p>The text.</p></article></body>",
    "<body><article class='post comments-open'><p>The text.</p></article><div class='comments'>Nice!</div></body>",
    "<body><main class='sidebar'><div class='has-sidebar'><p>The text.</p></div></main></body>"])
def test_classes_that_only_mention_an_aside_keep_the_text(page):
    assert page_text.main_text(page, None) == "The text."


def test_copies_do_not_crowd_out_the_texts_of_a_language(spark):
    rows = [("123", "xx")] * 2000 + [(f"some words {i}", "xx") for i in range(5)]
    model = language.fit_language(spark.createDataFrame(rows, "text string, lang string"), max_rows=50)
    assert model.languages == ["xx"]


LAYOUTS = {  # made-up pages; {i} differs from page to page
    "menu": "<body><article><header><ul><li>Home</li><li>About</li></ul></header><h1>Title {i}</h1><p>{text}</p></article></body>",
    "comments": "<body><article><h1>Title {i}</h1><p>{text}</p><div class='comment-list'><p>Nice, says {i}</p></div></article></body>",
    "sidebar": "<body><div class='content'><h1>Title {i}</h1><p>{text}</p></div><div class='site-sidebar'><p>Also read {i}</p></div></body>",
    "cookies": "<body><main><div class='cookie-banner'><p>We use cookies</p></div><h1>Title {i}</h1><p>{text}</p></main></body>",
    "plain": "<body><div>My site</div><div><h1>Title {i}</h1><p>{text}</p></div><div><p>All rights reserved</p></div></body>",
    "wrapped": "<body class='right-sidebar'><div class='has-sidebar'><h1>Title {i}</h1><p>{text}</p></div></body>",
}


def test_page_text_of_hosts_with_other_layouts(spark):
    texts = [f"Story {i} tells of {'a long way home and ' * (i + 2)}rest." for i in range(4)]
    rows = [(f"http://{host}.example/{i}", layout.format(i=i, text=text))
            for host, layout in LAYOUTS.items() for i, text in enumerate(texts)]
    pages = spark.createDataFrame([(*r, "own", "own") for r in rows], "url string, html string, _host string, _place string")
    for r in page_text.extract_text(pages).collect():
        i = int(r.url[-1])
        assert r._host == r._place == "own"
        assert r.text == f"Title {i}\n{texts[i]}", r.url
