import html as entities
import re

import numpy as np

from encore.llm.main_text import BOILERPLATE, FRAME, MAIN, decode, extract_main_text, parse_page, train, true_labels
from encore.llm.main_text import features
from encore.llm.page_layouts import labelled_pages


def test_articles_of_the_given_pages(spark, smallest):
    rows = extract_main_text(spark.read.parquet(f"{smallest}/pages.parquet")).join(
        spark.read.parquet(f"{smallest}/pages.parquet").select("page_id", "html"), "page_id").collect()
    for r in rows:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        assert r.text == " ".join(entities.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert r.n_chars == len(r.text)


def test_unseen_layouts():
    wrong = 0
    pages = list(labelled_pages(150, seed=5))
    for page in pages:
        truth = true_labels(parse_page(page))
        nodes = parse_page(re.sub(" data-kind=(main|other)", "", page))
        wrong += any(n.text and (t == MAIN) != (g == MAIN) for n, t, g in
                     zip(nodes, truth, decode(nodes, train().chances(features(nodes)))))
    assert wrong <= 0.05 * len(pages)


def test_labels_never_contradict_each_other():
    rng = np.random.default_rng(1)
    for page in labelled_pages(30, seed=6):
        nodes = parse_page(page)
        labels = decode(nodes, rng.dirichlet([1, 1, 1], len(nodes)))
        for node, label in zip(nodes[1:], labels[1:]):
            above = labels[node.parent]
            assert above != BOILERPLATE or label == BOILERPLATE
            assert label != FRAME or (above == FRAME and node.children)


def test_elements_left_open_hide_no_text_after_their_parents():
    text = lambda page: " ".join(n.text for n in parse_page(page) if n.text)
    assert text("<html><head><title>No</title><meta charset=utf-8><h1>A</h1><p>b") == "A b"
    assert text("<head><style>p {}</style><script>no()</script>A <b>b</b>") == "A b"
    for tag in "button svg select object noscript canvas iframe template".split():
        assert text(f"<header><div>A<{tag}>no</div>b</header><p>c</p>") == "A b c"
        assert text(f"<div>A <{tag}><div>no</div> no</{tag}>b</div>") == "A b" or tag == "svg"
        assert text(f"<table><tr><td>A<{tag}>no</table>b") == "A b"
    assert text("<p>A <button><div>no</div> no</button>b</p>") == "A b"
    assert text("<ul><li>A<template><li>no</template>b</ul>") == "A b"
    assert text("<div><svg><path d=M0><p>A</p></div>") == "A"
    assert text("<div><svg><foreignObject><p>no</p></foreignObject> no</svg>A</div>") == "A"


def test_odd_pages(spark):
    page = ("<html><body><div class=menu><a href=/>Home</a> <a href=/b>More</a></div><article><h1>A &amp; B</h1>"
            "<p>One  <b>two</b>\n three&nbsp;four, and so on.<p>A second paragraph of the text, with more words in it."
            "<script>var a = '<p>no</p>';</script></article><div class='cookie-notice'>We use cookies.</div></body></html>")
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "", ""), (4, "x", "<"), (None, "x", "<p></div></p><table><td>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    wanted = "A & B One two three four, and so on. A second paragraph of the text, with more words in it."
    assert [r.text for r in got if r.page_id == 1] == [wanted] * 2
    assert all(r.text == "" and r.n_chars == 0 for r in got if r.page_id in (2, 3, None))
    many = "<article>" + "<div>" * 3000 + "word " * 50_000
    deep = extract_main_text(spark.createDataFrame([(1, "u", many)], "page_id long, url string, html string")).first()
    assert deep.n_chars == 249_999
