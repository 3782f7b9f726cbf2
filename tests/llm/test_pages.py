"""Main text of pages: parsing, messages against all assignments, unseen layouts (pages are made up)."""

from __future__ import annotations

import math
import time
from itertools import product

import pytest

from monthstar.llm.labelled_pages import labelled_fragments, labelled_pages
from monthstar.llm.pages import PageModel, clues, extract_main_text, read_page


@pytest.fixture(scope="module")
def model():
    return PageModel(labelled_pages(), labelled_fragments())


def test_blocks_of_a_careless_page():
    page = read_page("<div>a &amp; b<br>c<p><b>one\n two<p>three</b> <i>four</i><ul><li>x<li>y</ul>z<script>if (a<b) '</p>'</script>"
                     "<!-- no <p> -->!<template><p>no</p></template><p title='>'>last &lt;p&gt;")
    assert [text for _, text in page.blocks] == ["a & b c", "one two", "three four", "x", "y", "z!", "last <p>"]
    for odd in ("", "<", "<p", "</p></div>", "<script>never closed", "a < b > c", "<!-- open"):
        read_page(odd)


def test_messages_give_exact_marginals(model):
    elements = read_page("<article><h1>Title</h1><p>Some text here</p><div class=ad>Buy</div></article><ul><li><a>x</a></ul>").elements
    weights = [sum(model._weights.get(c, 0.0) for c in clues(e)) for e in elements]
    totals, whole = [0.0] * len(elements), 0.0
    for states in product((0, 1), repeat=len(elements)):
        chance = math.exp(sum(w for w, s in zip(weights, states) if s))
        for element, state in zip(elements[1:], states[1:]):
            chance *= model._passes[states[element.parent]][state]
        totals = [t + chance * s for t, s in zip(totals, states)]
        whole += chance
    assert model.marginals(elements) == pytest.approx([t / whole for t in totals], abs=1e-9)


PROSE = "Snow fell on the hills for three days, and the road over the pass was shut to all but the post van."
LAYOUTS = {
    "plain article": "<body><nav><a href=/>Home</a> <a href=/x>All</a></nav><div class='ad'>Warm socks</div><article><h1>Snow</h1>{}</article><footer>Imprint</footer>",
    "named boxes": "<body><div id=header><a href=/>Home</a></div><div class='consent-box'><p>We store cookies.</p></div><div id=content><h1>Snow</h1>{}</div>"
                   "<div class='sidebar'><ul><li><a href=/a>Popular today</a></li></ul></div><div class=comments><p>So much snow, I could not leave the house.</p></div>",
    "form and script": "<body><header>Daily</header><main><h1>Snow</h1>{}<form><p>Your mail</p><input></form><script>x()</script></main><footer><p>About</p></footer>",
}


@pytest.mark.parametrize("name", LAYOUTS)
@pytest.mark.parametrize("n", [1, 8])
def test_unseen_layouts(model, name, n):
    assert model.main_text(LAYOUTS[name].format(f"<p>{PROSE}</p>" * n)) == "\n".join(["Snow"] + [PROSE] * n)


@pytest.mark.parametrize("n", [1, 3, 10, 14, 40, 400])
def test_blocks_of_every_length(model, n):
    """Length alone neither drops a paragraph nor keeps a notice."""
    block = " ".join((PROSE.split() * 20)[:n])
    for layout in LAYOUTS.values():
        assert model.main_text(layout.format(f"<p>{PROSE}</p><p>{block}</p>")) == "\n".join(["Snow", PROSE, block])
    framed = f"<body><nav><a href=/>Home</a></nav><div class='ad'>{block}</div><article><h1>Snow</h1><p>{PROSE}</p></article><footer>{block}</footer>"
    assert model.main_text(framed) == f"Snow\n{PROSE}"


@pytest.mark.parametrize("source, text", [
    (PROSE, PROSE), ("Snow.", "Snow."), (f"<p>{PROSE}", PROSE), (f"<html><body>{PROSE}</body></html>", PROSE),
    (f"<h1>Snow</h1><p>{PROSE * 5}</p>", f"Snow\n{PROSE * 5}"), (f"<html><body><h1>Snow</h1>{PROSE}<p>Deep.</p>", f"Snow\n{PROSE}\nDeep.")])
def test_pages_without_a_frame(model, source, text):
    assert model.main_text(source) == text


def test_careless_pages_take_no_longer(model):
    cut = [f"<p>{PROSE}</p><a " + " ".join(f"a{i}={quote}x{i}{quote}" for i in range(20_000)) for quote in ("'", '"', "", "'\"")]
    cut += [f"<p>{PROSE}</p>" + tag * 20_000 for tag in ("<svg>", "<svg><svg></svg>", "<head>", "<a b='", "<script>x")]
    begun = time.monotonic()
    for source in cut:
        assert model.main_text(source).startswith(PROSE)
    assert time.monotonic() - begun < 20


def test_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (2, None, "", 2), (3, "w", LAYOUTS["plain article"].format("<p>Deep&nbsp; snow"), 3)],
                                  "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, "u", ""), (2, None, ""), (3, "w", "Snow\nDeep snow")]
    assert extract_main_text(pages.limit(0)).collect() == []
