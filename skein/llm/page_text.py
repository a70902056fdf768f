"""Main text of web pages.

A page is read as a stream of blocks.  Where it marks its article or main
part, that part is taken, less anything in it that is marked as a menu,
notice, advert, form or comment; otherwise the whole page is taken, less the
same.  The texts of each site are then compared by sorting their suffixes (see
:mod:`skein.llm.site_text`), and runs of words that most of them share are
removed.  Passages that a few pages copy from each other stay.

Marked parts are compared with marked parts only.  A mark is good evidence, so
it takes more pages to overrule it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.site_text import without_templates
from skein.plans.common import table

#: Different texts of a site that a run of words must stand in to be removed, without and with a marked main part.
LEAST, LEAST_MARKED = 2, 20

#: Elements whose content is not text, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object"}
#: Elements that are never part of the main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "head", "menu"}
#: Elements that may hold other blocks; only these are tracked, so unclosed inline tags do no harm.
CONTAINERS = ASIDE | {"div", "section", "article", "main", "ul", "ol", "table", "blockquote", "figure", "details", "span", "p"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in a class, id or role that mark an element as not part of the main text.
MARKS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "consent",
    "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
    "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[a-z]+")


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks a main part, and the text blocks of that part (else of the whole page)."""
    everything: list[str] = []
    main: list[str] = []
    marked = False
    stack: list[tuple[str, bool, bool]] = []  # name, hidden, within the main part
    pieces: list[str] = []
    hidden = inside = False

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not hidden:
            everything.append(text)
            if inside:
                main.append(text)

    at = 0
    while True:
        tag = _TAG.search(page, at)
        if not hidden:
            pieces.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            flush()
        if name in RAW and not tag[1]:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name in CONTAINERS and name != "p":
            if tag[1]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    if name == "span" and hidden != stack[depth][1]:
                        flush()
                    _, hidden, inside = stack[depth]
                    del stack[depth:]
            elif not tag[3].endswith("/"):
                stack.append((name, hidden, inside))
                words = {w for m in _MARKED.findall(tag[3]) for w in _WORDS.findall(m.lower())}
                if name in ("article", "main") or "main" in words and "role" in tag[3].lower():
                    inside = marked = True
                elif name in ASIDE and not (name == "header" and inside) or words & MARKS:
                    if not hidden:
                        flush()
                    hidden = True
    flush()
    return marked, main if marked else everything


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            rows = batch.slice(lo, 500)
            read = [page_blocks(x or "") for x in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array([m for m, _ in read]),
                 pa.array(["\n".join(b) for _, b in read])],
                ["page_id", "url", "marked", "text"],
            )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space and blocks are joined by line
    feeds.  A page that is NULL, empty or has no text gives an empty text.
    Repeated rows give repeated results, and copies of a text are no reason to
    remove anything.
    """
    read = pages.select("page_id", "url", "html").mapInArrow(_read_pages, "page_id long, url string, marked boolean, text string")
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]+)", 1), F.lit(""))
    compared = read.select(
        "page_id", "url", F.xxhash64(host, "marked").alias("site"),
        F.when(F.col("marked"), LEAST_MARKED).otherwise(LEAST).alias("least"), "text",
    )
    return without_templates(compared).withColumn("n_chars", F.length("text").cast("long"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(table(spark, data_dir, "pages"))
