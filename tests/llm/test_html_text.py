"""Test main text extraction from HTML pages with and without semantic markup."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm.html_text import extract_main_text
from starloom.llm.kernels import page_tree
from starloom.llm.queries import page_texts
from starloom.sources.tables import table_path
from tests.support import assert_same_rows

# Synthetic test pages.
FIRST_PARAGRAPH = "The river rose overnight, flooded the lower meadows, and closed the road to the mill for a second time."
SECOND_PARAGRAPH = "By noon, with the rain easing, the water had begun to fall, and the first carts were getting through."
UNRELATED_TEXT = (
    "Something else entirely, at length, with commas, more commas, and yet more, goes on and on here. "
    * 3
)
COPYRIGHT_LINE = "Copyright 2020"
STORY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long title of another page, with commas, number {n}</a>'
    for n in range(12)
)

PAGES = {
    "only link density tells": (
        f"<div><ul>{LINKS_HTML}</ul></div><div>{STORY_HTML}</div><div>All rights reserved</div>",
        STORY_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{STORY_HTML}<tr><td>Imprint</table>",
        STORY_TEXT,
    ),
    "siblings continue the text": (
        f"<div><h2>Flood</h2><div>{STORY_HTML}</div><div class=ad-slot>{UNRELATED_TEXT}</div><div><p>{SECOND_PARAGRAPH}</div><p>End.</div>",
        f"Flood\n\n{STORY_TEXT}\n\n{SECOND_PARAGRAPH}\n\nEnd.",
    ),
    "longer comments": (
        f'<div class="post">{STORY_HTML}</div><div id="readerComments"><p>{UNRELATED_TEXT}<p>{UNRELATED_TEXT}</div>',
        STORY_TEXT,
    ),
    "furniture inside the article": (
        f"<header>Site</header><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<aside>{UNRELATED_TEXT}</aside>"
        f"<form><label>Mail</label><input></form><div class=cookie-notice>{UNRELATED_TEXT}</div><p hidden>x<ul>{LINKS_HTML}</ul>"
        f"<p>{SECOND_PARAGRAPH}<script>if (a<b) write('<p>no</p>')</script><footer>{UNRELATED_TEXT}</footer></article>",
        f"Flood\n\n{STORY_TEXT}",
    ),
    "sections and lists": (
        f"<article><h1>T</h1><section>{STORY_HTML}</section><section><ul><li>one<li>two</ul></section></article>",
        f"T\n\n{STORY_TEXT}\n\none\n\ntwo",
    ),
    "wrapped in a form": (
        f'<form><div class="has-sidebar"><main>{STORY_HTML}</main><div>{UNRELATED_TEXT}</div></div></form>',
        STORY_TEXT,
    ),
    "wrapped in a form, with only names to tell": (
        f"<a href=#c>Skip</a><form><div id=menu>{UNRELATED_TEXT}</div><div id=content>{STORY_HTML}</div><footer>f</footer></form>",
        STORY_TEXT,
    ),
    "a wrapper named after its sidebar": (
        f"<div class=content-sidebar-wrap><div><h1>Flood</h1>{STORY_HTML}</div><div class=sidebar>{UNRELATED_TEXT}</div></div>",
        f"Flood\n\n{STORY_TEXT}",
    ),
    "classes that describe the page": (
        f'<div class=page-with-sidebar><div class="post comments-open">{STORY_HTML}',
        STORY_TEXT,
    ),
    "only comments and a form": (
        f"<div id=comments><h1>Replies</h1><div class=text>{UNRELATED_TEXT}</div></div><form><p>{UNRELATED_TEXT}</form>",
        "",
    ),
    "a heading's id repeats its text": (
        f'<article><p>{FIRST_PARAGRAPH}<h2 id="related-work">Related work</h2><p>{SECOND_PARAGRAPH}</article>',
        f"{FIRST_PARAGRAPH}\n\nRelated work\n\n{SECOND_PARAGRAPH}",
    ),
    "comments in a listing": (
        f'<article>{STORY_HTML}<pre><code>x = 1 <span><span class="comment"># one</span></span></code></pre></article>',
        f"{STORY_TEXT}\n\nx = 1 # one",
    ),
    "references and inline markup": (
        "<p> a&amp;b&nbsp;&#233;&#x1F3A7; &lt;p&gt;\n un<b>broken</b> <a href=x>link</a><br>next </p>",
        "a&b é🎧 <p> unbroken link next",
    ),
    "stray and unclosed tags": (
        f"</div></p><article><p><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND_PARAGRAPH}</span></article><p>x",
        STORY_TEXT,
    ),
    "a very short article": (
        f"<nav>{UNRELATED_TEXT}</nav><article><h1>Hi</h1><p>Yes.</article><footer>f",
        "Hi\n\nYes.",
    ),
    "no article": (
        f"<title>T</title><nav><ul>{LINKS_HTML}</ul></nav><div class=ad>{UNRELATED_TEXT}</div><!-- c -->",
        "",
    ),
    "bare lines beside a short article": (
        f"<div>Buy, now, today</div><div>{STORY_HTML}</div><div>Us, you, all</div>",
        STORY_TEXT,
    ),
    "endless references": (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    "cut off inside a tag": (
        f'<![ odd ]><p>{FIRST_PARAGRAPH}<a href="/unfin',
        FIRST_PARAGRAPH,
    ),
    "a form and one more line": (
        f"<form><div id=content><h1>T</h1>{STORY_HTML}</div></form><p>{COPYRIGHT_LINE}</p>",
        f"T\n\n{STORY_TEXT}",
    ),
    "a form without any names": (
        f"<form><div><ul>{LINKS_HTML}</ul></div><div>{STORY_HTML}</div></form><p>{COPYRIGHT_LINE}</p>",
        STORY_TEXT,
    ),
    "a doubtful wrapper and one more line": (
        f"<div class=content-sidebar-wrap>{STORY_HTML}</div><div>{COPYRIGHT_LINE}</div>",
        STORY_TEXT,
    ),
    "a topic among the classes": (
        f'<div class="post topic-social-policy">{STORY_HTML}</div><div>{COPYRIGHT_LINE}</div>',
        STORY_TEXT,
    ),
    "one line with a name of content": (
        f"<div>{STORY_HTML * 3}</div><div><div class=text-center>Thank you for visiting</div></div>",
        "\n\n".join([STORY_TEXT] * 3),
    ),
    "sections named after their subjects": (
        f"<article>{STORY_HTML}<section id=binary-search>{STORY_HTML}</section><div id=related-work>{STORY_HTML}</div></article>",
        "\n\n".join([STORY_TEXT] * 3),
    ),
    "a telling name inside a sentence": (
        f"<article>{STORY_HTML}<p>We wrote a <span class=comment>short</span> note<p><span class=ad>Buy now.</span>",
        f"{STORY_TEXT}\n\nWe wrote a short note",
    ),
    "comments as nested articles": (
        f"<article>{STORY_HTML}<section>{f'<article><p>{UNRELATED_TEXT}</article>' * 3}",
        STORY_TEXT,
    ),
    "an article that only wraps another": (
        f"<article><article>{STORY_HTML}</article></article>",
        STORY_TEXT,
    ),
    "doubtful furniture inside the article": (
        f"<article>{STORY_HTML}<div class=share-this>Tell a friend</div><div class=post-comments><p>{UNRELATED_TEXT}</div></article>",
        STORY_TEXT,
    ),
    "tied articles": (
        "<div><article><p>One.</article>a</div><div><article><p>Two.</article>b</div>",
        "One.",
    ),
    "deep nesting": ("<div>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "a long page": (
        f"<article>{STORY_HTML * 5000}</article>",
        "\n\n".join([STORY_TEXT] * 5000),
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert page_tree.main_text(page) == expected


# Exclude two cases: nothing can follow a truncated tag, and any footer outscores two characters with no semantic markup.
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in PAGES
        if name not in ("cut off inside a tag", "endless references")
    ],
)
@pytest.mark.parametrize("tag", ["p", "div"])
def test_appending_footer_preserves_article_text(name, tag):
    page, expected = PAGES[name]
    assert expected in page_tree.main_text(
        f"<body>{page}</body><{tag}>{COPYRIGHT_LINE}</{tag}>"
    )


def test_normalizes_whitespace_in_random_malformed_html():
    fragments = "<p> </p> <div> </div> <li> <td> </tr> <a <b> </b> <article> <nav> <h1> <br> <!-- <![ ]]> &# x, >".split()
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = page_tree.main_text(" ".join(rng.choice(fragments, rng.integers(20))))
        assert text == "\n\n".join(
            " ".join(block.split()) for block in text.split("\n\n") if block
        )


def test_extracts_articles_from_corpus_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, data_dir), expected)


def test_handles_edge_case_rows_and_plain_text(odd, empty):
    rows = odd.select("text", extract_main_text("text")).collect()
    assert len(rows) == odd.count() and all(
        extracted == " ".join((text or "").split()) for text, extracted in rows
    )
    assert empty.select(extract_main_text("text")).collect() == []
