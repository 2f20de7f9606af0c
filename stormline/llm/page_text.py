"""Main text of web pages: the article without menus, adverts, notices, forms and comments.

A page is cut into blocks at its block-level tags. A first pass labels each block
by its length, its share of stop words and its share of linked text: running text
is kept, link lists and long text without stop words go, short blocks stay open.
In a second pass an open block takes the label of the nearest decided one.

Markup that names its purpose comes first. Scripts, forms, menus, sidebars,
footers, adverts and comments go whatever they say, and decide nothing about
their neighbours. Where a page marks its article, text outside it goes too, and
inside it no block goes for want of stop words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormline.llm.frames import corpus_table, slices

# Frequent function words of several languages; for scripts without blanks, frequent function characters.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can for from had has have he her his if in into is it its more not of on one or our out she so than that the their them then there they this to up was we were what when which who will with would you your
    aber als am auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer es für haben hat ich im ist kann mit nach nicht noch nur oder sich sie sind über um und uns von vor war wenn werden wie wird zu zum zur
    au aux avec ce ces cette comme dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella entre era esta este fue ha hay las lo los más mi muy no para pero por sin sobre su sus también y ya
    che di gli il non per sono het van een niet dat os uma não
    的 了 是 在 和 有 不 这 の は を に が で と ที่ และ
    """.split()
)
# Characters from which a block is running text, and from which one without stop words is none.
LEAST_LENGTH, LONG = 70, 250
LEAST_STOP_SHARE = 0.1
MOST_LINKED = 0.4

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose text is never prose of the page, and those that have no end tag.
SILENT = frozenset("audio button canvas datalist head iframe math noscript object optgroup option script select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PAGE_PARTS = frozenset("aside dialog footer form menu nav".split())
ARTICLE = frozenset(["article", "main"])
# Words of class, id and role that name a part beside the article.
PART_NAMES = frozenset(
    """
    ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice overlay pager pagination popup promo promotion recommended related search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget
    """.split()
)
COMMENT_NAMES = frozenset("comment comments disqus discussion replies reply respond".split())
WRAPPER_WORDS = frozenset("has no with without".split())

WORDS = re.compile(r"[฀-๿぀-ヿ㐀-鿿]|[^\W\d_]+")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

KEEP, DROP, OPEN = "keep", "drop", "open"
# Where text stands: nowhere special, in the article, in a part a nested article can leave, or in one it can't.
PLAIN, IN_ARTICLE, BESIDE, OUT = range(4)


def named_part(attributes: list[tuple[str, str | None]]) -> int:
    """What an element's class, id and role say: ``PLAIN`` if nothing."""
    for name, value in attributes:
        if name not in ("class", "id", "role") or not value:
            continue
        for token in value.split():
            words = [w.lower() for w in NAME_WORDS.findall(token)]
            if not words or words[0] in WRAPPER_WORDS:
                continue
            ends = {words[0], words[-1], "".join(words)}
            if ends & COMMENT_NAMES:
                return OUT
            if ends & PART_NAMES:
                return BESIDE
            if name == "role" and token in ARTICLE:
                return IN_ARTICLE
    return PLAIN


class Blocks(HTMLParser):
    """Collects (text, linked characters, place) of each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, bool, bool]] = [("", PLAIN, False, False)]  # tag, place, silent, linked
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.found.append((text, self.linked, self.open[-1][1]))
        self.pieces, self.linked = [], 0

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag`` and all inside it, but nothing outside an element of ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.leave("p", BLOCKS - {"p"})
            if tag == "li":
                self.leave("li", frozenset(["ul", "ol", "menu"]))
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        _, place, silent, linked = self.open[-1]
        named = PLAIN if tag in ("html", "body") else named_part(attrs)
        if place != OUT:
            if tag in PAGE_PARTS or named == OUT:
                place = OUT
            elif named == BESIDE:
                place = BESIDE
            elif tag in ARTICLE or named == IN_ARTICLE:
                place = IN_ARTICLE
            elif tag == "header" and place != IN_ARTICLE:
                place = BESIDE
        self.open.append((tag, place, silent or tag in SILENT, linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        _, _, silent, linked = self.open[-1]
        if not silent:
            self.pieces.append(data)
            if linked:
                self.linked += len(data.strip())


def first_label(text: str, linked: int, in_article: bool) -> str:
    if linked > MOST_LINKED * len(text):
        return OPEN if in_article else DROP
    if len(text) < LEAST_LENGTH:
        return OPEN
    words = WORDS.findall(text.lower())
    if words and sum(w in STOP_WORDS for w in words) >= LEAST_STOP_SHARE * len(words):
        return KEEP
    return OPEN if in_article or len(text) < LONG else DROP


def inherited(labels: list[str]) -> list[str]:
    """Open labels replaced by that of the nearest decided block; kept at equal distance, and where none is decided."""
    distance: list[dict[str, int]] = [{} for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last, since = None, 0
        for i in order:
            since += 1
            if labels[i] != OPEN:
                last, since = labels[i], 0
            elif last:
                distance[i][last] = min(since, distance[i].get(last, since))
    far = len(labels)
    return [(KEEP if d.get(KEEP, far) <= d.get(DROP, far) else DROP) if label == OPEN else label for label, d in zip(labels, distance)]


def main_text(html: str) -> str:
    """The kept blocks of a page, one per line."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    in_article = any(place == IN_ARTICLE for _, _, place in parser.found)
    blocks = [(text, linked) for text, linked, place in parser.found if place == (IN_ARTICLE if in_article else PLAIN)]
    labels = inherited([first_label(text, linked, in_article) for text, linked in blocks])
    return "\n".join(text for (text, _), label in zip(blocks, labels) if label == KEEP)


def with_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns, the page's main ``text`` and its length in code points, one row per row of ``pages``.

    A page without HTML (NULL, empty) or without running text has an empty text.
    Cut-off pages give what was read. Pages are independent, so repeats and order don't matter.
    """
    columns = [pages.schema[c] for c in keep]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(page) if page else "" for page in batch.column(len(keep)).to_pylist()]
            out = [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]
            yield pa.RecordBatch.from_arrays(out, names=[*keep, "text", "n_chars"])

    schema = ", ".join([*(f"`{c.name}` {c.dataType.simpleString()}" for c in columns), "text string", "n_chars long"])
    return pages.select(*[f"`{c}`" for c in keep], f"`{html}`").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(corpus_table(spark, tables_dir, "pages"))
