"""Main text of web pages, by differencing pages with near URLs.

Pages of one site share their frame. Pages are sorted by host and path, so the
neighbour of a page is the one whose path agrees longest. The lines of both are
aligned by their longest common subsequence, and shared lines are deleted as
part of the frame. Two things temper this: elements that are a frame by their
tag, class or role are left out from the start, and lines inside the page's
article element are never deleted, because copies of an article often have
neighbouring URLs. An article is read even if an element around it looks like
a frame, as whole pages are often wrapped in a form or a layout element.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoforge.llm.common import read_table, text_slices

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul".split())
# Never text, and never part of an article.
HIDDEN = set("head script style noscript template iframe object svg canvas button select textarea form nav aside "
             "footer dialog menu".split())
# Words that mark a frame in a class, id or role, and words that only say where or how.
# A name such as "related-posts" marks a frame, but "related-work" doesn't.
FRAME = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
            "consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice "
            "notices popup promo promos promotion related replies search share sharing sidebar social sponsor sponsored "
            "sponsors subscribe toolbar widget widgets".split())
NEUTRAL = set("area articles bar block body bottom box buttons container content float form global group header "
              "holder inner items left links list main mobile module more outer page panel policy posts primary right row "
              "secondary section site slot small stories sub top unit wrap wrapper".split())

# Start tags that close an open element, unless one of the listed elements lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def marks_frame(name: str) -> bool:
    """Whether one of the names in a class, id or role stands for a frame element."""
    for token in name.lower().split():
        words = {w.rstrip("0123456789") for w in re.split(r"[_-]+", token)} - {""}
        if words & FRAME and words <= FRAME | NEUTRAL:
            return True
    return False


HEADING = re.compile("h[1-6]")  # its id is a link target made from its words


class _Lines(HTMLParser):
    """Collects the lines of a page as ``(text, inside an article)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.parts, self.open, self.hidden, self.article = [], [], [], 0, 0

    def _end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.article > 0))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        closed, between = CLOSES.get(tag, (set(), set()))
        if tag in BLOCKS:
            self._end_line()
            closed, between = closed | {"p"}, between | {"td", "th", "button", "object"}
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID and tag not in BLOCKS:
            return
        for name, *_ in reversed(self.open):
            if name in between:
                break
            if name in closed:
                self.handle_endtag(name)
                break
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs}
        article = tag in ("article", "main") or named.get("role") == "main"
        site_header = tag == "header" and not any(name == "article" for name, *_ in self.open)
        names = [named.get(k, "") for k in ("class", "role") + (() if HEADING.fullmatch(tag) else ("id",))]
        hidden = tag in HIDDEN or site_header or "hidden" in named or (
            tag not in ("html", "body") and not article and any(map(marks_frame, names)))
        if article and not self.article:
            hidden -= self.hidden  # counts from zero again until the article ends
        self.open.append((tag, hidden, article))
        self.hidden += hidden
        self.article += article

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_line()
        # An end tag closes what was left open inside its element, and nothing if it has none.
        depth = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        if depth is not None:
            for _, hidden, article in self.open[depth:]:
                self.hidden -= hidden
                self.article -= article
            del self.open[depth:]

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Visible lines of a page outside its frame elements, each with whether an article holds it."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return parser.lines


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places in ``page`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends, chains = [], []  # the smallest end of a common subsequence of each length, and its chain
    for i, line in enumerate(page):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def main_text(page: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """Article lines of ``page``, or without an article the lines its neighbour lacks."""
    if any(inside for _, inside in page):
        return "\n".join(text for text, inside in page if inside)
    shared = shared_lines([t for t, _ in page], [t for t, _ in neighbour]) if neighbour else set()
    return "\n".join(text for i, (text, _) in enumerate(page) if i not in shared)


def _agreement(a: dict, b: dict | None) -> int:
    """How far the paths of two pages of a host agree; -1 for other hosts."""
    if b is None or a["host"] is None or a["host"] != b["host"]:
        return -1
    pair = zip(a["path"] + "\0", b["path"] + "\1")
    return next(k for k, (x, y) in enumerate(pair) if x != y)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pages to their main text; holds the page before and the page in hand."""
    before = page = None

    def finished(after):
        nearest = max((before, after), key=lambda other: _agreement(page, other))
        lines = nearest["lines"] if _agreement(page, nearest) >= 0 else None
        return page["page_id"], page["url"], main_text(page["lines"], lines)

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))],
                                          names=["page_id", "url", "text"])

    for batch in text_slices(batches, "html"):
        done = []
        for row in batch.to_pylist():
            row["lines"] = page_lines(row.pop("html"))
            if page:
                done.append(finished(row))
            before, page = page, row
        if done:
            yield batch_of(done)
    if page:
        yield batch_of([finished(None)])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page, one line per block.

    ``pages``: ``page_id`` (long), ``url``, ``html``. Character references are
    decoded and white space inside a block becomes one blank. Pages that are
    null, empty or without text give an empty text; pages whose URL is null or
    has no host have no neighbour. Sorting by host and path, not grouping by
    host, spreads a large site over many tasks; the first and last page of a
    task have one neighbour.
    """
    parts = r"^[^/?#]*//([^/?#]+)([^?#]*)"
    placed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html",
        F.nullif(F.regexp_extract("url", parts, 1), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", parts, 2), F.lit("")).alias("path"))
    placed = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return placed.mapInArrow(_extract, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
