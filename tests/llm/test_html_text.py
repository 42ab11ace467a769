"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random

import pytest

from rxmart.llm.html_text import extract_main_text
from tests.llm.support import prose, table, with_clashing_columns
from tests.support import assert_rows, collect_rows

FIRST, SECOND = prose(40, 1), prose(30, 2)
MENU = (
    "<div>"
    + "".join(f"<li><a href='/{n}'>Section number {n}</a>" for n in range(30))
    + "</div>"
)

PAGES = {
    "no names, so only the distribution tells": (
        f"<div>Site name</div>{MENU}<div><div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>End."
        "</div></div><div><div>Log in</div></div><div>All rights reserved</div>",
        f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd.",
    ),
    "two surges": (
        f"<div><div>{FIRST}</div></div><div><div>Buy now</div></div><div><div>{SECOND}</div></div>",
        f"{FIRST}\n{SECOND}",
    ),
    "furniture longer than the article": (
        f"<header>{FIRST}</header><div class='cookie-notice'>{FIRST}</div><article><p>Hi.</article>"
        f"<aside>{FIRST}</aside><section id=comments><article>{SECOND}</article></section>"
        f"<form><label>{FIRST}</label></form><footer>{SECOND}",
        "Hi.",
    ),
    "an advert within the article": (
        f"<article class='post has-comments'><header><h1>Title</h1></header><p>{FIRST}</p>"
        "<div class='ad'><div><div>Buy</div></div></div><p hidden>No<p>End.</article>",
        f"Title\n{FIRST}\nEnd.",
    ),
    "a wrapper named after its sidebar": (
        "<div class=sidebar-wrap>No<main>Yes</main></div>",
        "Yes",
    ),
    "links right after the text": (
        f"<p>{FIRST}<p><a>Source</a><p>{SECOND}<ul><li><a>Home</a><li><a>About</a></ul>",
        f"{FIRST}\nSource\n{SECOND}",
    ),
    "a form around the whole page": (
        f"Skip<form><nav>{SECOND}</nav><article><h1>Title</h1><p>Hi.</article></form>",
        "Title\nHi.",
    ),
    "a layout named after its sidebar": (
        f"<div class='layout sidebar-left'><div><h1>Title</h1><p>{FIRST}</div>"
        f"<div class=sidebar>{SECOND}</div></div>",
        f"Title\n{FIRST}",
    ),
    "headlines within furniture": (
        f"<div class=masthead><h1>Site</h1></div><aside><h1>More</h1>{FIRST}</aside>"
        f"<div hidden><h1>Offer</h1>{SECOND}</div><p>A short note.",
        "A short note.",
    ),
    "a headline apart from its text": (
        "<title>Big news | Site</title><div><h1>Site</h1></div><div><div><h1>Big  news</h1></div>"
        f"</div><div><div><p>{FIRST}</div></div>",
        f"Big news\n{FIRST}",
    ),
    "names in camel case": (
        f"<div id=siteHeader>{SECOND}</div><div class=hasComments><div class=post-header>Title"
        f"</div><p>{FIRST}<div class=commentList>{SECOND}</div><p id=sideBar>{SECOND}</div>",
        f"Title\n{FIRST}",
    ),
    "a byte-order mark": ("\ufeff<p>Text", "Text"),
    "many nested headlines": ("<form>" + "<div><h1>" * 20_000, ""),
    "scripts, styles and remarks": (
        '<title>T</title><style>p{}</style><script>"</p><p>no"</script><p>A<!-- <p>no -->B</p>',
        "AB",
    ),
    "references and white space": (
        "<p> a &amp;lt;\n\tb&nbsp;&#233;&#x1F600; <b>c</b>d </p><p> </p><p>1 < 2<br>next",
        "a &lt; b é😀 cd\n1 < 2\nnext",
    ),
    "broken markup": (
        "</div><![odd]><p><b>one<br><p>two</i></p><p>three",
        "one\ntwo\nthree",
    ),
    "deep nesting": ("<div>" * 50_000 + "deep", "deep"),
    "very long": (f"<p>{FIRST}" * 20_000, "\n".join([FIRST] * 20_000)),
    "only furniture": ("<nav>Home</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    df = table(
        spark, "name string, html string", [(n, page) for n, (page, _) in PAGES.items()]
    )
    return {name: rest for name, *rest in collect_rows(extract_main_text(df))}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == [PAGES[name][1], len(PAGES[name][1])]


def test_random_articles_round_trip(spark):
    rng = random.Random(0)
    tokens = ["<p>", "&amp;", "é", '"', "x", "long" * 20, "</script>", "-->"]
    rows = []
    for _ in range(200):
        sizes = rng.choices([1, 2, 40], k=rng.randrange(1, 12))
        blocks = [" ".join(rng.choices(tokens, k=size)) for size in sizes]
        body = "".join(f"<p>{html.escape(block)}</p>" for block in blocks)
        rows.append(
            (
                "\n".join(blocks),
                f"{MENU}<article>{body}</article><footer>{FIRST}</footer>",
            )
        )
    result_df = extract_main_text(table(spark, "expected string, html string", rows))
    assert result_df.where("text = expected").count() == len(rows)


def test_preserves_duplicate_rows_and_other_columns(spark):
    df = table(
        spark, "page_id long, text string, html string", [(None, "old", "<p>new")] * 2
    )
    result_df = extract_main_text(with_clashing_columns(df))
    assert_rows(result_df.select("page_id", "text", "size"), *[(None, "new", "x")] * 2)
