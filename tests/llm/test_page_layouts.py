"""Pages whose markup misleads: the story must stay whole.  All pages are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from reviewlens.llm.html_text import extract_text, match_trees

STORY = "<h1>Title</h1><p>A long story about nothing much, told at some length.</p>"
TEXT = "Title\n\nA long story about nothing much, told at some length."
PAGES = {
    "layout class": f'<body><div class="content no-sidebar">{STORY}</div></body>',
    "state class": f'<article class="post comments-open">{STORY}</article><div class="comments">First!</div>',
    "form around the page": f'<form id="page"><nav>Menu</nav><div>{STORY}</div><form>Your mail</form></form>',
    "teaser in an article": f"<div>{STORY}</div><article><p>Read more</p></article>",
    "title without head": f"<title>Site name</title>{STORY}",
    "small form": f"<div>{STORY}</div><form><p>Subscribe</p><input></form>",
}


def _texts(spark, pages):
    rows = [(i, f"http://host{i}.example/", page) for i, page in enumerate(pages)]
    return [r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_layouts(spark):
    got = dict(zip(PAGES, _texts(spark, PAGES.values()), strict=True))
    teaser = got.pop("teaser in an article")
    assert teaser.startswith(TEXT)
    assert got == {name: TEXT for name in got}


def test_deep_and_long_pages_of_one_host(spark):
    deep = "<div>" * 3000 + "<p>Deep {0}</p>" + "</div>" * 3000
    long = "".join(f"<h2>Part {i} of {{0}}</h2><p>Text {i} of {{0}}</p>" for i in range(1500))
    rows = [(i, "http://host.example/", (deep if i % 2 else long).format(i)) for i in range(8)]
    began = time.monotonic()
    made = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"].count("\n\n") for r in made} == {i: 0 if i % 2 else 2999 for i in range(8)}
    assert time.monotonic() - began < 60


def _tree(rng, depth):
    return [rng.choice("abc"), 0, [_tree(rng, depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)]]


def _most(a, b):
    """Matched nodes of two trees, by the plain recursion."""
    if a[0] != b[0]:
        return 0
    best = {}
    for i in range(len(a[2]) + 1):
        for j in range(len(b[2]) + 1):
            both = best[i - 1, j - 1] + _most(a[2][i - 1], b[2][j - 1]) if i and j else 0
            best[i, j] = max(both, best.get((i - 1, j), 0), best.get((i, j - 1), 0))
    return 1 + best[len(a[2]), len(b[2])]


@pytest.mark.parametrize("seed", range(5))
def test_matching_is_the_largest(seed):
    rng = random.Random(seed)
    for _ in range(60):
        a, b = _tree(rng, 3), _tree(rng, 3)
        pairs = match_trees(a, b)
        assert len(pairs) == _most(a, b)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)
