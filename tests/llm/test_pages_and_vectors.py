"""Operators on pages and embeddings, on small rows made up here."""

import gzip
import hashlib
import json
import math
import random
import time
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import cover_search, main_text, vector_links, web_archives
from rivulet.llm.components import components
from rivulet.session import checkpoint_root


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 16))
    rows = []
    for i in range(300):
        x = rng.normal(size=16) if i % 3 else centres[i // 30] + rng.normal(size=16) * 0.05
        rows.append((i, [float(v) for v in x], i % 2))
    return [*rows, (400, rows[3][1], 1), (401, rows[3][1], None), (402, None, 1), (403, [0.0] * 16, 1), (404, [math.nan] * 16, 1),
            (405, [1.0, None], 1), (406, [], 1), (407, [2 * v for v in rows[3][1]], 1)]


def sound(x):
    return bool(x) and all(v is not None and math.isfinite(v) for v in x)


@pytest.mark.parametrize(("cell", "block"), [(512, 4096), (8, 20)])
def test_links_equal_a_comparison_of_all_pairs(spark, vectors, monkeypatch, cell, block):
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "BLOCK", block)
    known = {i: (np.array(x) / np.linalg.norm(x), label) for i, x, label in vectors if sound(x) and any(x) and label is not None}
    links = {i: [j for j in known if j != i and known[i][1] == known[j][1] and known[i][0] @ known[j][0] >= 0.98] for i in known}
    rows = vector_links.vector_links(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    assert len(rows) == len(vectors)
    for r in rows:
        reached, queue = {r.vec_id}, [r.vec_id]
        while queue:
            new = set(links.get(queue.pop(), ())) - reached
            reached |= new
            queue += new
        assert (r.n_links, r.component_id, r.kept) == (len(links.get(r.vec_id, ())), min(reached), r.vec_id == min(reached))


@pytest.mark.parametrize("small", [False, True])
def test_products_equal_a_comparison_of_all_pairs(spark, vectors, monkeypatch, small):
    if small:
        for name, value in (("DATA_ROWS", 40), ("QUERY_ROWS", 5), ("FIRST_ROWS", 20), ("LEAF", 4)):
            monkeypatch.setattr(cover_search, name, value)
    known = {i: np.floor(256 * np.array(x)) for i, x, _ in vectors if sound(x)}
    expected = set()
    for q in known:
        if q % 10 == 0:
            best = sorted((-int(known[q] @ x), i) for i, x in known.items() if i != q and len(x) == len(known[q]))[:5]
            expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    docs = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in cover_search.largest_products(docs, cover_search.F.col("vec_id") % 10 == 0).collect()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1400)] + [(3, 3)]
    links += [(i, i + 1) for i in range(2000, 8000, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1400)]} | {i: i // 2 * 2 for i in range(2000, 8000)}


@pytest.mark.parametrize("span", [50, 8 << 20])
def test_archives_give_back_pages(spark, monkeypatch, span):
    monkeypatch.setattr(web_archives, "RANGE", span)
    same = "<p>same é</p>" * 100
    inner = gzip.compress(b"WARC/none").decode("latin1")  # content that looks like the start of a member
    pages = [(i, f"https://a.example/{i}?q=é%20b%2Fc", f"<p>{i}</p>" * random.Random(i).randint(0, 400)) for i in range(40)]
    pages += [(50, "u", same), (51, None, same), (52, "u", same), (60, "u", "small"), (61, "u", "small"), (62, "u", None), (63, "u", inner)]
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    files = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    read = web_archives.read_archives(files)
    rows = {r.page_id: r for r in read.collect()}
    assert len(rows) == len(pages)
    if span < 1000:
        assert read.select(F.spark_partition_id()).distinct().count() > 5
    for i, url, html in pages:
        payload = (html or "").encode()
        revisit = i in (50, 51)
        assert rows[i] == (i, url, None if revisit else html or "", len(payload), hashlib.sha1(payload).hexdigest(),
                           "revisit" if revisit else "response", 52 if revisit else None)


def test_main_text_leaves_out_the_template(spark):
    def page(i, body):
        return (i, "https://b.example/x", f"<html><head><title>t</title></head><body><div><h2>Our site</h2></div><ul><li><a href=/>Home</a></li>"
                f"<li><a href=/>News</a></li></ul><div class='cookie-notice'>Accept</div>{body}<div id=comments><p>me too</p></div></body></html>")

    pages = [page(i, f"<p>First  {i} &amp; <b>bold</b></p>" + f"<p>More {i}</p>" * (i % 3)) for i in range(9)]
    pages += [page(20, "<article><h1>Head</h1><p>In<br>side</p><form>Send</form></article><p>Outside</p>"), (21, None, None), (22, "u", "")]
    rows = {r.page_id: r for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(9):
        assert rows[i].text == "\n".join([f"First {i} & bold"] + [f"More {i}"] * (i % 3))
    assert rows[20].text == "Head\nIn side"
    assert rows[21].text == rows[22].text == ""
    assert rows[20].n_chars == 12


def test_teasers_do_not_replace_the_main_text():
    teasers = "".join(f"<article><h3><a href=/{i}>Other {i}</a></h3><p>Short teaser {i}</p></article>" for i in range(4))
    story = "<div><h1>Head</h1><p>The whole story of this page, told in a plain block.</p></div>"
    assert main_text.extract(story + teasers, None) == "Head\nThe whole story of this page, told in a plain block."
    assert main_text.extract(teasers, None).count("Short teaser") == 4


def texts_of(spark, pages):
    rows = [(i, f"https://c.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_template_text_inside_an_article_goes(spark):
    pages = [f"<article><h1>Head {i}</h1><p>Story {i}</p><div>Read more on our site</div></article>" for i in range(6)]
    assert texts_of(spark, pages) == {i: f"Head {i}\nStory {i}" for i in range(6)}


def test_copies_of_a_page_are_no_template(spark):
    assert texts_of(spark, ["<h1>Copied</h1><p>Same story</p>"] * 8) == {i: "Copied\nSame story" for i in range(8)}


def test_rare_template_text_goes(spark):
    pages = [f"<h1>Head {i}</h1><p>Story {i}</p>" + "<table><tr><td>Read our letter</td></tr></table>" * (i % 40 == 0) for i in range(400)]
    assert texts_of(spark, pages) == {i: f"Head {i}\nStory {i}" for i in range(400)}


def test_near_copies_of_a_page_are_no_template(spark):
    shared = "<h1>Copied</h1>" + "".join(f"<p>Paragraph {k} of the same story</p>" for k in range(4))
    texts = texts_of(spark, [f"<title>Copied</title>{shared}<p>Edited {i} times</p>" for i in range(6)])
    lines = ["Copied", *(f"Paragraph {k} of the same story" for k in range(4))]
    assert texts == {i: "\n".join([*lines, f"Edited {i} times"]) for i in range(6)}


@pytest.mark.parametrize("wrapper", ["<div class='container has-sidebar'>{}</div>", "<form action=/ id=form1>{}</form>",
                                     "<form><div class=with-menu><div class=no-comments>{}</div></div></form>"])
@pytest.mark.parametrize("article", ["<article><h1>Head</h1><p>The story</p></article>", "<div><h1>Head</h1><p>The story</p></div>"])
def test_marks_around_the_whole_page_hide_nothing(wrapper, article):
    beside = ("<div class=sidebar><p>Short</p></div><div id=comments><article>A comment that is longer than the story itself</article></div>"
              "<form>Send</form>")
    assert main_text.extract(wrapper.format(article + beside), None) == "Head\nThe story"


def test_linked_headings_of_an_article_stay():
    assert main_text.extract("<div><h2><a href=/me>Head</a></h2><p>Story</p><h3><a href=/x>Other</a></h3></div>", None) == "Head\nStory"
    outside = "<div><p>Text outside that is longer than the article</p></div>"
    assert "Head\nStory" in main_text.extract(f"<article><h2><a href=/me>Head</a></h2><p>Story</p></article>{outside}", None)


def test_text_after_a_hidden_inline_element_stays_in_its_block():
    assert main_text.extract("<p>One <span class=ad>buy <span>now</span> here</span>two</p><p>Three<span class=ad>buy</p><p>Four</p>",
                             None) == "One two\nThree\nFour"


def test_ids_made_from_titles_hide_nothing():
    body = ("<h2 id='related-work'>Related work</h2><section id=search-algorithms><p>Trees</p></section>"
            "<div class='form-validation wide'><p>Checks</p></div>")
    hidden = "<div class='wide comments'><p>me too</p></div><div class=cookie-notice>Accept</div>"
    assert main_text.extract(f"<article>{body}{hidden}</article>", None) == "Related work\nTrees\nChecks"
    assert main_text.extract("<h2 id=related-work>Related work</h2><section id=search-algorithms>Trees</section>"
                             "<section id=comments>me too</section>", None) == "Related work\nTrees"


def test_wrapper_has_repeated_groups_and_optional_parts():
    wrapper = main_text.infer([f"<ul>{'<li>a</li>' * n}</ul>" + "<p>x</p>" * (n % 2) for n in range(2, 8)])
    assert wrapper["keys"] == ["<ul>", "<li>", "#text", "</li>", "</ul>", "<p>", "#text", "</p>"]
    assert wrapper["seen"] == [6] * 5 + [3] * 3
    assert json.loads(json.dumps(wrapper)) == wrapper


@pytest.mark.parametrize("broken", ["<a", "<script", "<!", "<p title=\"", "<a href='x", "</", "<svg>", "<div>x", "<div class=menu>x", "<div></p>", "<title>"])
def test_broken_markup_takes_no_longer_than_other_markup(broken):
    began = time.monotonic()
    keys, texts, _ = main_text.tokens("<p>Before</p>" + broken * (1_000_000 // len(broken)))
    assert time.monotonic() - began < 20 and "Before" in texts
