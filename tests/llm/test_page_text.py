"""Main text of made-up pages: marked articles, bare pages, and broken markup."""

import pytest

from stormline.llm.page_text import main_text, with_main_text

PROSE = "The storm passed over the coast in the night and it left most of the villages without power for two days."
MORE = "By the time the crews had come to the hills, the water was back in the river and the roads were open."


def page(body: str) -> str:
    return f'<!DOCTYPE html><html class="no-sidebar"><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>{body}</body></html>'


NAV = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'
FOOT = f"<footer>&copy; example &middot; {PROSE}</footer>"


def test_marked_article_without_its_surroundings():
    html = page(
        f'<header><h1>Site</h1></header>{NAV}<!-- ad --><div class="ad">{PROSE}</div><div id="cookie-notice"><p>{MORE}</p></div>'
        f'<div class="content with-sidebar"><article><header><h1>Night &amp; day</h1></header><p><b>{PROSE}<br>Then\n\n came rain.<p>Short.</p>'
        f'<aside>{MORE}</aside><form><label>Name</label><input><button>Send</button></form><ul><li>one<li>two</ul><p>See <a href="/x">the report</a></p>'
        f'<section class="comments"><article><p>{MORE}</p></article></section></article></div><div class="sidebar-left">{MORE}</div>{FOOT}'
    )
    assert main_text(html).split("\n") == ["Night & day", f"{PROSE} Then came rain.", "Short.", "one", "two", "See the report"]


def test_blocks_decide_where_nothing_is_marked():
    links = "".join(f'<a href="/{i}">a longer link text {i}</a> ' for i in range(9))
    numbers = "1234 kWh " * 40
    html = page(f"<div>{links}</div><div>Next</div><h2>Storm</h2><p>{PROSE}</p><p>Ok.</p><p>{MORE}</p><div>Tags</div><div>{links}</div><div>{numbers}xyz</div>")
    assert main_text(html).split("\n") == ["Storm", PROSE, "Ok.", MORE, "Tags"]
    html = page(f"<div>{links}</div><div>Next</div><div>More</div><h2>Storm</h2><p>{PROSE}</p>")
    assert main_text(html).split("\n") == ["More", "Storm", PROSE]


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("   ", ""),
        ("no markup at all", "no markup at all"),
        ("<p>a &lt;b&gt; &#233;&nbsp;&nbsp;c", "a <b> é c"),
        ("<article><p>cut o", "cut o"),
        ("<article>text &am", "text &am"),
        ("<article>one</article></div></p><article>two", "one\ntwo"),
        ("<script>never closed <p>x", ""),
        ("<article><p>" + "word " * 200_000, ("word " * 200_000).strip()),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_one_row_per_page(spark):
    rows = [(1, "u", None, "x"), (1, "u", page(f"<article>{PROSE}</article>"), "x"), (None, None, "", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, with_main_text(table).collect()), key=str) == sorted([(1, "u", "", 0), (1, "u", PROSE, len(PROSE)), (None, None, "", 0)], key=str)
    assert with_main_text(table.where("false")).count() == 0
