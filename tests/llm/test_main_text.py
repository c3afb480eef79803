"""Main-text extraction on small pages of different make, all of them made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from grantlens.llm import main_text
from tests.llm.conftest import invented_text

PROSE = [invented_text(i, 45) + "." for i in range(6)]
TEASERS = "".join(f'<li><a href="/{i}">Read more about topic {i}</a></li>' for i in range(8))
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in PROSE)
WANTED = ["The Title", *PROSE]

PAGES = {
    "semantic tags": f"<body><header><h1>Site</h1></header><nav><ul>{TEASERS}</ul></nav><main><article><h1>The Title</h1>{PARAGRAPHS}"
                     f"</article></main><aside><p>{PROSE[0]}</p></aside><footer><p>{PROSE[1]}</p></footer>",
    "named classes": f'<body class="page"><div id="cookie-notice"><p>{PROSE[3]}</p></div><div class="topMenu"><a href="/">Home</a></div>'
                     f'<div class="post-content"><h2>The Title</h2>{PARAGRAPHS}</div><div id="comments"><p>{PROSE[2]}</p><p>{PROSE[4]}</p></div>'
                     f'<form><label>Your name, please.</label><textarea>{PROSE[5]}</textarea></form></body>',
    "no hints at all": f"<table><tr><td><ul>{TEASERS}</ul><td><div><h1>The Title</h1>{PARAGRAPHS}</div></table><div>All rights reserved</div>",
    "comments as articles": f'<main><article class="hentry category-menu"><header class="entry-header"><h1>The Title</h1></header>{PARAGRAPHS}</article>'
                            f'<section class="comment-list"><article class="comment"><p>{PROSE[0]}</p></article></section></main>',
    "unclosed tags": f"<html><head><title>x</title><style>p{{}}</style><body><script>var a = '</p><p>no</p>';</script><article><h1>The Title</h1>"
                     + "".join(f"<p><b>{p}<br>" for p in PROSE) + "</article><footer>&copy; someone",
    "advert within": f'<article><h1>The Title</h1><p>{PROSE[0]}</p><div class="ad"><p>{PROSE[5]}</p></div>'
                     + "".join(f"<p>{p}</p>" for p in PROSE[1:]) + '<div class="share"><a href="#">Share</a></div></article>',
}


@pytest.mark.parametrize("make", PAGES)
def test_article_without_surroundings(make):
    assert main_text.extract_text(PAGES[make]).split("\n\n") == [" ".join(w.split()) for w in WANTED]


def test_short_parts_of_an_article_stay():
    page = f"<nav><a>Home</a></nav><article><h1>T</h1>{PARAGRAPHS}<h2>More</h2><ul><li>one<li>two</ul><p>Yes.</p><pre>a  =\n 1</pre></article>"
    assert main_text.extract_text(page).split("\n\n")[7:] == ["More", "one", "two", "Yes.", "a = 1"]
    assert main_text.extract_text('<div class="ad">A long advert, with signs.</div><article><h1>A</h1><p>A</p></article>') == "A\n\nA"


def test_references_and_white_space():
    assert main_text.extract_text("<p>a &lt;b&gt; &amp;amp;&#8217;\n\t c&nbsp; <b>d</b>e<br>f</p>") == "a <b> &amp;’ c de f"


@pytest.mark.parametrize("page", [None, "", "  ", "<", "<p>", "<!-- never closed <p>x</p>", "<nav>Home</nav>", "</p></div>"])
def test_pages_without_text(page):
    assert main_text.extract_text(page) in ("", "<")


def test_deeply_nested_and_long_pages():
    assert main_text.extract_text("<div>" * 20_000 + "word." + "</div>" * 20_000) == "word."
    assert len(main_text.extract_text("<article>" + "<p>one two.</p>" * 50_000)) == 50_000 * 8 + 49_999 * 2


def test_paths_with_much_text_and_punctuation_score_highest():
    paths = np.array([1, 1, 2, 2, 2, 3])
    scores = main_text.path_scores(paths, np.array([5, 6, 200, 10, 300, 8]), np.array([0, 0, 5, 1, 9, 0]), np.ones(6))
    assert len(set(scores[2:5])) == 1 and scores[2] > 2 * max(scores[0], scores[5])


def test_pages_table(spark):
    schema = "page_id long, url string, html string, text int, id string"
    rows = [(1, "u", PAGES["semantic tags"], 1, "x"), (1, "u", PAGES["semantic tags"], 1, "x"), (None, None, None, None, None)]
    found = main_text.extract_pages(spark.createDataFrame(rows, schema)).collect()
    assert found[0] == found[1] and found[0].n_chars == len(found[0].text) > 1000
    assert tuple(found[2]) == (None, None, "", 0)
    assert main_text.extract_pages(spark.createDataFrame([], schema)).count() == 0
