"""Web pages and embeddings, on rows made up for the test."""

import base64
import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from shortbook.config import new_work_dir
from shortbook.llm.html_blocks import made_up_page, page_blocks
from shortbook.llm.main_text import extract_main_text, features, trained_labeller
from shortbook.llm.vector_duplicates import LEAST_FILTERS, cap_edge, code, passed_filters, similar_vectors
from shortbook.llm.web_archive import WebArchive

PAGES = "page_id long, url string, html string"


def test_labeller_on_unseen_pages():
    rng = random.Random(77)
    pages = [page_blocks(made_up_page(rng)) for _ in range(200)]
    chances = trained_labeller().predict([[features(b) for b in page] for page in pages])
    right = [(chance >= 0.5) == block.is_main for page, own in zip(pages, chances, strict=True) for block, chance in zip(page, own, strict=True)]
    assert np.mean(right) >= 0.99


def test_main_text_of_a_page(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <article><h1>A &amp; B</h1><p>First <b>bold</b>
    line.<p>Second&nbsp;&lt;one&gt;.</p><script>var x = "</p>";</script></article><footer>&copy; All rights reserved</footer></body></html>"""
    rows = extract_main_text(spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], PAGES)).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("A & B\nFirst bold line.\nSecond <one>.", 36), ("", 0), ("", 0)]


def test_every_word_and_class_of_a_block_counts():
    words = [f"w{k}" for k in range(60)]
    names = " ".join(f"c{chr(97 + k)}" for k in range(20))
    block = lambda words: page_blocks(f'<div class="{names} advert"><p>{" ".join(words)}')[0]
    assert "advert" in block(words).path
    assert features(block(words)) != features(block([*words[:30], "subscribe", *words[31:]]))


def test_a_page_with_a_long_table_takes_bounded_memory():
    page = "<nav><a href=x>Menu</a></nav><article><p>The text of an article.</p><table>" + "<tr><td>a cell of the table</td></tr>" * 50_000 + "</table></article>"
    blocks, model = page_blocks(page), trained_labeller()
    pages = [[features(b) for b in blocks], *([features(b) for b in blocks[:9]] for _ in range(300))]
    tracemalloc.start()
    found = model.predict(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6 and (found[0][1:] >= 0.5).all() and found[0][0] < 0.5


def test_elements_without_end_tags_silence_no_text_after_them():
    texts = lambda html: [block.text for block in page_blocks(html)]
    assert texts("<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two</body>") == ["One", "Two"]
    assert texts("<head><style>p{}</style><p>One") == texts("<head><title>T</title>One") == ["One"]
    for tag in ("button", "select", "object", "video", "svg"):
        assert texts(f"<div>One<div><{tag}>hidden</div>Two</div><p>Three") == ["One", "Two", "Three"]
    assert texts("<p>One</p><button>a<button>b</button>Two") == ["One", "Two"]


def test_deep_elements_end_with_their_own_tags():
    deep = "<div>" * 300 + "<ul class=menu><li>Deep</ul>" + "</div>" * 300
    inner, after = page_blocks(f"<div class=article-body>{deep}<p>After</p></div>")
    assert "menu" in inner.path and after.path == ("<div>", "article", "body", "<p>")


def test_archive_rebuilds_records(spark):
    pages = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nX: y", "<p>é</p>"), (2, None, None), (5, "http://c/", ""), (7, "http://d/", "x" * 5000)]
    archive = WebArchive(spark, new_work_dir(spark, "test-archive"))
    archive.write(spark.createDataFrame(pages, PAGES))
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    first = {3: 1, 5: 2}
    expected = {(i, len((h or "").encode()), digest(h), "revisit" if i in first else "response", first.get(i)) for i, _, h in pages}
    assert {tuple(r) for r in archive.pages().collect()} == expected
    assert archive.payloads.count() == 3
    records = {r.page_id: bytes(r.record) for r in archive.records().collect()}
    head, _, body = records[1].partition(b"\r\n\r\n")
    assert body == "<p>é</p>".encode() + b"\r\n\r\n" and b"Content-Length: 9\r\n" in head + b"\r\n" and b"\r\nX: y" not in head
    assert records[3].endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_similar_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 32))
    vectors = [(base[k % 40] + rng.standard_normal(32) * rng.choice([0.05, 0.3])).tolist() for k in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0]]
    usable = [k for k, v in enumerate(vectors) if v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[k] for k in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links, n_links, group = unit @ unit.T >= 0.9, [0] * len(vectors), list(range(len(vectors)))
    for a, row in zip(usable, links, strict=True):
        n_links[a] = int(row.sum()) - 1
        for b in np.array(usable)[row]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = similar_vectors(rows).orderBy("vec_id").collect()
    assert sum(r.n_links for r in found) >= 0.97 * sum(n_links)
    assert all(r.n_links <= n for r, n in zip(found, n_links, strict=True))
    assert np.mean([r.component_id == g for r, g in zip(found, group, strict=True)]) >= 0.99


@pytest.mark.parametrize("dimension", [1, 3, 64])
def test_vectors_pass_all_filters_whose_cap_they_lie_in(dimension):
    unit = np.random.default_rng(7).standard_normal((300, dimension))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    row, passed = passed_filters(unit, 40, 2)
    one, other = (unit @ words for words in code(dimension, 40, 2))
    scores = (one[:, :, None] + other[:, None, :]).reshape(300, -1)
    for k in range(300):
        own = set(passed[row == k] - 2 * 40 * 40)
        assert own >= set(np.flatnonzero(scores[k] >= cap_edge(dimension, 40)))
        assert len(own) >= LEAST_FILTERS and scores[k][list(own)].min() >= np.delete(scores[k], list(own)).max()


def test_similar_vectors_finds_isolated_pairs(spark):
    rng = np.random.default_rng(6)
    one, other = rng.standard_normal((2, 6000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.901 * one + np.sqrt(1 - 0.901**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(np.concatenate([one, other]).tolist())), "vec_id long, embedding array<float>")
    found = similar_vectors(rows).where("vec_id >= 6000 AND n_links = 1 AND component_id = vec_id - 6000").count()
    assert found >= 5995
