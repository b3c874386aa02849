"""Main text of web pages by scoring the element tree.

Every paragraph gives points for its length and commas to the element that holds
it, half of them to the next one up, and less to those above.  An element's
points are discounted by the share of its text that lies in links.  The best
element is the article; its neighbours are kept with it unless they are mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import put_back, set_aside

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var".split())
DROPPED = set("head title script style noscript template nav footer aside button select textarea iframe object svg "
              "canvas dialog menu audio video map".split())
IN_HEAD = set("title base link meta script style noscript template object".split())
ARTICLE = {"article", "main"}
PARAGRAPH_ENDS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
SIDE_PART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|cookies?|consent"
    r"|notices?|alert|popup|modal|comments?|disqus|replies|shar(?:e|ing)|social|related|recommend\w*|newsletter"
    r"|subscri\w*|login|widget|pagination|pager|toolbar|masthead)(?:$|[\s_-])", re.IGNORECASE)
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)

COMMAS = re.compile("[,،、，]")
MOST_LENGTH_POINTS = 3
NEIGHBOUR_SHARE = 0.2
NEIGHBOUR_LINKS = 0.25
OUTSIDE_WRAPPER = 0.3
OUTSIDE_DISCUSSION = 0.1


class _Page(HTMLParser):
    """Collects blocks of text (element, text, characters in links) and the elements' parents."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.dropped = [-1], [""], [False]
        self.marked = [0.0]
        self.nested = [0]
        self.articles: list[int] = []
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.pieces: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.pieces.clear()
        self.linked = 0

    def end_head(self) -> None:
        """Close a head that has no end tag, as its first text or element of the body does."""
        if self.tags[self.open[-1]] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.pieces.append(" ")
        if tag == "a":
            self.links = 1
        again = tag == self.tags[self.open[-1]]
        if tag in INLINE and not attrs or tag in VOID - {"hr"} or tag == "a":
            self.nested[self.open[-1]] += again
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        dropped, marked = self._is_dropped(tag, dict(attrs)), self._mark(tag, names)
        if tag in INLINE and not dropped and not marked:
            self.nested[self.open[-1]] += again
            return
        self.end_block()
        if tag == "hr":
            return
        if self.tags[self.open[-1]] in PARAGRAPH_ENDS and tag not in INLINE:
            self.open.pop()
        if tag == "li" and self.tags[self.open[-1]] == "li":
            self.open.pop()
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.dropped.append(self.dropped[self.open[-1]] or dropped)
        self.marked.append(marked)
        self.nested.append(0)
        self.open.append(len(self.tags) - 1)
        if tag in ARTICLE and not DISCUSSION.search(names):
            self.articles.append(self.open[-1])

    def _mark(self, tag: str, names: str) -> float:
        """0, or for a possible side part: the share of its points that text outside it has at most if it is none."""
        if tag in ARTICLE or tag in ("html", "body"):
            return 0.0
        if names and DISCUSSION.search(names):
            return OUTSIDE_DISCUSSION
        return OUTSIDE_WRAPPER if tag == "form" or names and SIDE_PART.search(names) else 0.0

    def _is_dropped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED:
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        if tag == "header":
            return not any(self.tags[k] in ARTICLE for k in self.open)
        return "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (
            attrs.get("style") or "").replace(" ", "")

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE and self.tags[self.open[-1]] != tag:
            return
        if tag in INLINE and self.nested[self.open[-1]]:
            self.nested[self.open[-1]] -= 1
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self.end_block()
                del self.open[depth:]
                return
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.dropped[self.open[-1]]:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def _points(text: str) -> float:
    return 1 + len(COMMAS.findall(text)) + min(len(text) / 100, MOST_LENGTH_POINTS)


def _drop_side_parts(page: _Page, worth: list[float]) -> None:
    """Drop the marked elements and their texts, but not those that wrap the article.

    A wrapper holds the page's only article or main element, or nearly all points.
    Wrappers are opened from the outside in, the ones with most points first.
    """
    if not any(page.marked):
        return
    count = len(page.tags)
    holder, direct, own = [0] * count, [0.0] * count, [0.0] * count
    for k in range(1, count):
        holder[k] = k if page.marked[k] else holder[page.parents[k]]
    for (node, text, in_links), points in zip(page.blocks, worth, strict=True):
        direct[node] += points * (1 - in_links / len(text))
    total = list(direct)
    for k in range(count - 1, 0, -1):
        total[page.parents[k]] += total[k]
    opened = {0}
    full = {k for k in page.articles if total[k] > 0}
    if full and all(holder[k] for k in full):
        k = holder[max(sorted(full), key=lambda k: total[k])]
        while k:
            opened.add(k)
            k = holder[page.parents[k]]
    within = [not full] * count
    for k in range(count):
        within[k] = within[k] or k in full or k > 0 and within[page.parents[k]]
        own[holder[k]] += direct[k] if within[k] else 0
    outside = sum(own[k] for k in opened)
    closed = [k for k in range(1, count) if page.marked[k] and within[k]]
    while True:
        next_ = max((k for k in closed if k not in opened and holder[page.parents[k]] in opened),
                    key=lambda k: (page.marked[k], total[k]), default=0)
        if not next_ or outside >= page.marked[next_] * total[next_]:
            break
        opened.add(next_)
        outside += own[next_]
    for k in range(1, count):
        page.dropped[k] = page.dropped[page.parents[k]] or page.dropped[k] or bool(page.marked[k]) and k not in opened
    page.blocks = [b for b in page.blocks if not page.dropped[b[0]]]


def _main_article(page: _Page, length: list[int], best: int) -> int:
    """The longest article within the best element if its articles hold most of its text, else the element itself."""
    outer = []
    for k in page.articles:
        above = page.parents[k]
        while above not in (best, -1) and page.tags[above] not in ARTICLE:
            above = page.parents[above]
        if above == best and not page.dropped[k]:
            outer.append(k)
    return max(outer, key=lambda k: length[k]) if 2 * sum(length[k] for k in outer) > length[best] else best


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, two line feeds between them."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    count = len(page.tags)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    _drop_side_parts(page, [_points(text) for _, text, _ in page.blocks])
    for node, text, in_links in page.blocks:
        holder = page.parents[node] if page.tags[node] in PARAGRAPH_ENDS | {"li", "pre", "blockquote"} else node
        worth = _points(text)
        level = 0
        while node >= 0:
            length[node] += len(text)
            linked[node] += in_links
            node = page.parents[node]
        while holder >= 0:
            points[holder] += worth / (1, 2)[level] if level < 2 else worth / (3 * level)
            holder, level = page.parents[holder], level + 1
    if not page.blocks:
        return ""
    density = [b / a if a else 0.0 for a, b in zip(length, linked, strict=True)]
    score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
    best = max(range(count), key=lambda k: (score[k], -k))
    best = _main_article(page, length, best)
    above = best
    while above > 0:
        if page.tags[above] in ARTICLE:
            best = above
        above = page.parents[above]
    kept = {best}
    for k in range(1, count):
        if page.parents[k] == page.parents[best] and not page.dropped[k] and (
                score[k] >= NEIGHBOUR_SHARE * score[best] or density[k] < NEIGHBOUR_LINKS):
            kept.add(k)
    inside = [False] * count
    for k in range(count):
        inside[k] = k in kept or (k > 0 and inside[page.parents[k]])
    beside = page.parents[best]
    return "\n\n".join(text for node, text, in_links in page.blocks
                       if inside[node] or node == beside and in_links < NEIGHBOUR_LINKS * len(text))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the html column by text, the page's article, and n_chars, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out; nothing else is dropped or shortened.
    White space inside a block, line breaks included, becomes one blank.  A null
    or empty page, or one without text, gives an empty text.  Other columns,
    repeated rows and empty tables pass through; columns named text or n_chars
    are replaced.
    """
    pages, names = set_aside(pages, html)
    kept = [c for c in pages.columns if c != html]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [main_text(page.as_py()) for page in part["_html"]]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*kept, "text", "n_chars"])

    schema = pages.select(*kept, F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("n_chars")).schema
    made = pages.select(*kept, F.col(html).cast("string").alias("_html")).mapInArrow(run, schema)
    return put_back(made, names, "text", "n_chars")
