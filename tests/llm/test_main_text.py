"""Ordinary but awkward web pages, and the choice of blocks against trying every choice.  All pages are invented."""

import itertools
import random
import time

import pytest

from roadwatch.llm import dom, main_text

FIRST = "The bridge over the river stays closed until Friday, the town said."
SECOND = "Drivers take the northern road, which is longer, but free of works."
ARTICLE = f"<h1>Bridge closed</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Bridge closed\n{FIRST}\n{SECOND}"
SIDE = '<aside class="sidebar"><ul><li><a href="/">Home</a><li><a href="/x">Weather</a></ul></aside>'


@pytest.fixture(scope="module")
def forest():
    return main_text.train()


def found(html, forest):
    return next(iter(main_text.main_texts([html], forest)))


def test_head_without_end(forest):
    for start in ("<body>", ""):
        html = f"<html><head><title>Town news</title><meta charset=utf-8>{start}<article>{ARTICLE}</article></html>"
        assert found(html, forest) == TEXT


@pytest.mark.parametrize("names", ["has-sidebar", "no-comments", "has-ads", "page with_sidebar", "layout-sidebar", "comments-open"])
def test_frames_named_after_what_they_hold(forest, names):
    assert found(f'<body><div class="{names}"><div class="post">{ARTICLE}</div>{SIDE}</div></body>', forest) == TEXT


def test_a_paragraph_stays_one_line(forest):
    inside = ("The <del>old</del> <ins>new</ins> toll is <math><mi>x</mi><mo>=</mo><mn>2</mn></math> coins,"
              "<script>count()</script> <ruby>橋<rt>hashi</rt></ruby> <picture><img src=a></picture>says <button>OK</button>the town.")
    assert found(f"<article>{ARTICLE}<p>{inside}</p></article>", forest) == (
        f"{TEXT}\nThe old new toll is x=2 coins, 橋hashi says the town.")


def test_a_list_of_links_in_the_article(forest):
    links = "".join(f'<li><a href="/{i}">Report on the bridge, part {i}</a></li>' for i in range(3))
    html = f'<body><nav><ul><li><a href="/">Home</a></ul></nav><article class="post">{ARTICLE}<ul>{links}</ul><p>{FIRST}</p></article>{SIDE}'
    assert found(html, forest) == TEXT + "".join(f"\nReport on the bridge, part {i}" for i in range(3)) + f"\n{FIRST}"


@pytest.mark.parametrize("tag", ["div", "b", "center", "li", "x"])
def test_deep_pages_take_seconds(forest, tag):
    start = time.monotonic()
    found(f"<{tag}>" * 100_000 + "<p>deep</p></i>" * 1000, forest)
    assert time.monotonic() - start < 30


def test_decoding_is_the_best_of_all_choices():
    rng = random.Random(1)
    for _ in range(150):
        html, size = "", rng.randint(1, 9)
        for _ in range(size):
            html += rng.choice(["<div>", "<div>", "</div>", "<b>", "</b>"])
        blocks = dom.blocks_of(dom.parse(html))
        odds = [rng.uniform(-1, 1) for _ in blocks]

        def allowed(kept):
            for node in kept:
                up = node.parent
                while up is not blocks[0] and up not in blocks:
                    up = up.parent
                if up is not blocks[0] and up not in kept:
                    return False
            return True

        worth = dict(zip(map(id, blocks), odds))
        choices = [c for n in range(len(blocks)) for c in itertools.combinations(blocks[1:], n) if allowed(c)]
        best = max(choices, key=lambda kept: sum(worth[id(node)] for node in kept))
        assert main_text.decode(blocks, odds) == {id(node) for node in (blocks[0], *best)}
