"""Main text of small made-up pages that the model was not trained on."""

import time

import pytest

from photospark.llm.html_text import MainTextModel, extract_main_text

BODY = "<p>The bridge was closed on Tuesday after a lorry had hit its railing.</p><p>It opened again.</p>"
TEXT = "The bridge was closed on Tuesday after a lorry had hit its railing. It opened again."
PAGES = {
    f'<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- x --><div class="ad">Buy it now.</div>'
    f'<article><h1>News &amp;amp; more</h1>{BODY}</article><footer>&copy; me</footer></body></html>': "News &amp; more " + TEXT,
    f'<body><script>var t="</p><p>no</p>";</script><div id="main-content">{BODY}<div class="comments"><p>So sad to read this.</p></div></div>'
    '<div class="sidebar"><a href="/x">More</a></div></body>': TEXT,
    f'<main><p><b>Bold<br>line<p>next{BODY}<form><p>Write to us:</p><input></form></main><aside>Read on</aside>': "Bold line next " + TEXT,
    f'<div class="cookie-banner"><p>We set cookies.</p></div><article>{BODY}<p title="a>b">x &lt; y&nbsp;z é&#x1F600;</p></article>': TEXT + " x < y z é😀",
    f'<!doctype html><html><head><meta charset=utf-8><title>A <b> c</title><script>"<div>no"</script><link href=x><article>{BODY}</article>': TEXT,
    f'<head><title>Left open</head><body><article>{BODY}</article></body>': TEXT,
    "": "", "<p": "", "<html></html>": "", "<nav><a href='/'>Home</a></nav>": "",
}


def test_main_text():
    model = MainTextModel()
    for page, text in PAGES.items():
        assert model.main_text(page) == text
    assert model.main_text("<div>" * 5000 + BODY).endswith("again.")


def test_marginals_equal_enumeration():
    """Sum-product against the sum over all assignments of a small tree."""
    from itertools import product

    from photospark.llm.html_text import _signs, parse
    model = MainTextModel()
    elements, _ = parse("<div class=post><p>Some words here</p><a href=x>y</a></div><div><p>More of it</p></div>")
    weights = [model._weights(_signs(e)) for e in elements]
    weights[0] = (weights[0][0], weights[0][1] * 0.5)
    total, main = 0.0, [0.0] * len(elements)
    for states in product((0, 1), repeat=len(elements)):
        p = 1.0
        for i, (e, s) in enumerate(zip(elements, states)):
            p *= weights[i][s] * (model.steps[states[e.parent]][s] if i else 1)
        total += p
        for i, s in enumerate(states):
            main[i] += p * s
    assert model.marginals(elements) == pytest.approx([m / total for m in main])


@pytest.mark.parametrize("part", ["<div>", "<div><p>a", "<li><b>a", "<a ", "<a x='y\" ", "<title", "<head>", "<i></x>", "<body a>", "</script", "<!--", "<!x"])
def test_long_broken_pages(part):
    """Made-up pages of a megabyte that never close what they open."""
    started = time.process_time()
    MainTextModel().main_text("<body>" + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 15  # a few seconds at most; hours if time grew with the square


def test_markup_in_odd_places():
    from photospark.llm.html_text import parse

    def text(page):
        return " ".join("".join(t for _, t in parse(page)[1]).split())
    assert text("a<script>if (x) '<!--'</script>b") == "ab"
    assert text("<!-- never closed <p>a") == ""
    assert text("<a title='1 > 0'>a</a> <a title=\"b>c</a> 1 < 2") == "a c 1 < 2"
    assert text("a <b") == "a <b"


def test_table(spark):
    rows = [(1, "u", next(iter(PAGES)), 5), (2, None, None, 5), (None, "u", "", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_main_text(df).collect()}
    text = next(iter(PAGES.values()))
    assert got == {1: ("u", text, len(text)), 2: (None, "", 0), None: ("u", "", 0)}
    assert extract_main_text(df.limit(0)).count() == 0
