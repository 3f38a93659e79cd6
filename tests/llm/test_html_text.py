"""The cut against trying all labels, and pages with known main text."""

from __future__ import annotations

import itertools
import random

import pytest

from castlens.llm.html_text import extract_main_text, main_text, minimum_cut, page_blocks, page_texts

STORY = "The bridge over the river was closed this morning after the engineers had found a crack in one of its pillars."

PAGES = [
    (
        f'<!DOCTYPE html><html><head><title>T</title><style>p{{x:1}}</style><script>var t="</p>";</script></head><body><header><a href="/">Home</a></header>'
        f'<nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class="ad">Buy the new car now, it is the best car that you can buy today.</div>'
        f"<article><h1>A &amp; B</h1><p><b>{STORY}<br><p>Short.</p><p>Next\n\t one &#233;&nbsp;x</p></article><!-- <p>no</p> --><footer>&copy; us.\nTerms.</footer>",
        f"A & B\n{STORY}\nShort.\nNext one é x",
    ),
    (
        f'<body><div id="menu"><a href=1>News</a> <a href=2>Sport</a></div><div><h2>Bridge closed</h2><p>{STORY}</p><p>{STORY}</p></div>'
        f'<div class="comments"><p>I think that this is a great story and I would like to read more of it soon.</p></div><form><label>Name</label><input></form>',
        f"Bridge closed\n{STORY}\n{STORY}",
    ),
    (f"<main><table><tr><td>{STORY}<td>b &lt; c</table></main><aside>{STORY}</aside>", f"{STORY}\nb < c"),
    ("", ""),
    ("<p", ""),
    ("<script>never closed <p>x", ""),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randint(1, 8)
        content, boilerplate = ([rng.choice([0, 1, 2.5, 4]) * rng.random() for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.random()) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda labels: sum(c if x else b for x, c, b in zip(labels, content, boilerplate)) + sum(w for a, b, w in edges if labels[a] != labels[b])
        assert abs(cost(minimum_cut(content, boilerplate, edges)) - min(map(cost, itertools.product([True, False], repeat=n)))) < 1e-6


def test_odd_rows(spark):
    rows = [(1, None, "old"), (1, None, "old"), (None, f"<article>{STORY}" + f"<p>{STORY}</p>" * 3000, None)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((str(r.page_id), r.text.count(STORY)) for r in out) == [("1", 0), ("1", 0), ("None", 3001)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_stored_pages(spark, small_dir):
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    out = page_texts(spark, small_dir).collect()
    assert len(out) == len(pages)
    for row in out:
        assert row.n_chars == len(row.text)
        article = pages[row.page_id].partition("<article>")[2].partition("</article>")[0]
        plain = "".join(article.replace("<br>", " ").replace("<p>", " ").replace("</p>", " ").replace("<b>", "").replace("<h1>", "").replace("</h1>", " ").split())
        assert "".join(row.text.split()) == plain.replace("&amp;", "&").replace("&quot;", '"')


def test_unclosed_hidden_elements_do_not_hide_the_text_after_them():
    for tag in ("<svg viewBox='0 0 1 1'/>", "<math/>", "<object data='a'>", "<select name=a>", "<iframe src=a>", "<canvas>"):
        name = tag[1:].split(" ")[0].strip("/>")
        for later in ("", f"<{name}>hidden <b>words</b></{name}>"):
            if name == "iframe" and later:
                continue
            blocks = page_blocks(f"<article><p>One.</p>{tag}<p>Two.</p>{later}<p>Three.</p></article>")
            assert [b.text for b in blocks] == ["One.", "Two.", "Three."]
    nested = "<p>One.</p><object>a<object>b</object>c</object><svg><svg/>d</svg><p>Two.</p><script>var a = '<p>no</p>'"
    assert [b.text for b in page_blocks(nested)] == ["One.", "Two."]


def test_names_of_the_whole_page_do_not_hide_its_text():
    page = "<html class='has-header'><body class='{}'>{}<nav>Home</nav>{}<p>{}</p><p>{}</p>{}<div class='sidebar'>Old posts</div></body></html>"
    for name in ("single-post no-sidebar", "has-sidebar", "with-nav", "comments-open", "page"):
        assert main_text(page.format(name, "", "", STORY, STORY, "")) == f"{STORY}\n{STORY}"
    for name in ("content header-fixed", "widget"):
        assert main_text(page.format("", f"<div class='{name}'>", "", STORY, STORY, "</div>")) == f"{STORY}\n{STORY}"
    comments = f"<section class='comments'><p>{STORY}</p></section>"
    assert main_text(page.format("", "", "", STORY, STORY, comments)) == f"{STORY}\n{STORY}"
