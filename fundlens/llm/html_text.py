"""Main text of web pages.

The standard library's parser streams a page as events. Text between two block
boundaries is a line, and its ratio of text to tags tells prose from menus. The
ratios are smoothed over neighbouring lines by a Gaussian, and lines above the
page's threshold form the content clusters. The smallest element around these is
the content region: its lines are kept, short ones too, but for those in menus,
adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "td", "th"}
# Elements that a new one of the same kind closes.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTENT = {"article", "main"}
# Elements that hold one piece of an article, not the whole.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "tr", "table", "tbody",
          "blockquote", "pre", "figure", "figcaption", "header", "hgroup"} | INLINE
OUTSIDE = {"head", "title", "nav", "footer", "aside", "form", "script", "style", "noscript", "template",
           "iframe", "button", "select", "textarea", "svg", "menu", "dialog", "object", "canvas"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
# Names that sites give, as class or id, to what surrounds an article. A name counts as
# a whole: "cookie-banner" and "site-footer" do, "with-sidebar" and "comments-open" do not.
WORD = (r"(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo|banner|cookies?|consent"
        r"|notices?|popup|modal|newsletter|subscribe|subscription|sidebar|menu|nav|navbar|navigation"
        r"|breadcrumbs?|footer|masthead|comments?|respond|disqus|replies|related|share|sharing|social"
        r"|widget|toolbar|pagination|pager|login|signup)")
NAMES = re.compile(rf"(?<!\S)(?:(?:site|page|main|top|bottom|post|entry)[_-])?{WORD}(?:[_-]{WORD})*(?!\S)",
                   re.IGNORECASE)
SPREAD = 1.5
SHARE = 0.9


class Lines(HTMLParser):
    """Splits a page into lines: (text, tags, element, outside).

    Elements are numbered as they open; 0 is the page. Whatever holds for an element and
    all within it is found in one pass over the numbers, however deep they are nested.
    """

    def __init__(self):
        super().__init__()
        # (tag, number, outside, inside an article) of open elements, and how many of each tag.
        self.open: list[tuple[str, int, bool, bool]] = []
        self.kinds: Counter = Counter()
        self.names, self.parents = [""], [0]
        # Elements with a name of what surrounds articles, and those around the article.
        self.named: set[int] = set()
        self.article: tuple[int, ...] = ()
        self.lines: list[tuple[str, int, int, bool]] = []
        self.parts: list[str] = []
        self.tags = 0

    def updatepos(self, i, j):
        return j  # line numbers of the source are not needed

    def held(self, lines: Iterable[tuple[str, int, int, bool]]) -> list[int]:
        """Characters of the lines within each element."""
        out = [0] * len(self.names)
        for text, _, element, _ in lines:
            out[element] += len(text)
        for element in range(len(out) - 1, 0, -1):
            out[self.parents[element]] += out[element]
        return out

    def within(self, marked: set[int]) -> list[bool]:
        """Whether each element is a marked one or lies in one."""
        out = [0 in marked]
        for element in range(1, len(self.names)):
            out.append(element in marked or out[self.parents[element]])
        return out

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            _, element, outside, _ = self.open[-1] if self.open else ("", 0, False, False)
            self.lines.append((text, self.tags, element, outside))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in INLINE:
            if tag in ("br", "td", "th", "img", "wbr"):
                self.parts.append(" " if tag != "wbr" else "")
        else:
            self.end_line()
        if tag in SIBLINGS and any(x[0] == tag for x in self.open[-3:]):
            self.leave(tag)
        if tag in VOID:
            return
        attrs = dict(attrs)
        _, parent, outside, inside = self.open[-1] if self.open else ("", 0, False, False)
        outside = outside or tag in OUTSIDE or (
            tag == "header" and not inside) or "hidden" in attrs or attrs.get("role") in ROLES
        element, kind = len(self.names), "main" if attrs.get("role") == "main" else tag
        self.names.append(kind)
        self.parents.append(parent)
        self.open.append((tag, element, outside, inside or kind in CONTENT))
        self.kinds[tag] += 1
        if attrs and tag not in ("html", "body", "main") and any(
                NAMES.search(attrs.get(x) or "") for x in ("class", "id")):
            self.named.add(element)
        # The first main element, or else the first article; later ones may be comments.
        if kind in CONTENT and not outside and (not self.article or (
                kind == "main" and all(self.names[x] != "main" for x in self.article))):
            self.article = tuple(x[1] for x in self.open)

    def judged(self) -> list[tuple[str, int, int, bool]]:
        """The lines, those in elements named as surroundings marked as outside too.

        A name does not count for an element around the article or, on pages that mark
        none, around most of the text.
        """
        held = self.held(line for line in self.lines if not line[3])
        named = self.within({x for x in self.named if (
            x not in self.article if self.article else 2 * held[x] <= held[0])})
        return [(text, tags, element, outside or named[element]) for text, tags, element, outside in self.lines]

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        closed = None
        while self.kinds[tag] and closed != tag:
            closed = self.open.pop()[0]
            self.kinds[closed] -= 1

    def handle_data(self, data):
        self.parts.append(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Weighted mean of neighbouring ratios, weights falling off as a Gaussian."""
    reach = np.arange(-4, 5)
    weights = np.exp(-reach ** 2 / (2 * SPREAD ** 2))
    around = np.convolve(ratios, weights)[4:4 + len(ratios)]
    return around / np.convolve(np.ones(len(ratios)), weights)[4:4 + len(ratios)]


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, empty if there is none."""
    page, html = Lines(), html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<[A-Za-z/!?]", html[cut:cut + 2]):
        html = html[:cut]  # a page that ends within a tag
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.judged()
    if not lines:
        return ""
    ratios = np.array([0 if outside else len(text) / max(1, tags) for text, tags, _, outside in lines])
    smooth = smoothed(ratios)
    content = (smooth >= smooth.std()) & (ratios > 0)
    if not content.any():
        content = ratios > 0
    held = page.held(line for line, chosen in zip(lines, content, strict=True) if chosen)
    around = [x for x in range(1, len(held)) if held[x]]
    # Elements are numbered as they open, so the last that holds enough is the innermost.
    # A page that marks its article is taken at its word, whatever little is outside.
    region = max((x for x in around if held[x] >= SHARE * held[0] and page.names[x] in CONTENT),
                 default=0) or max((x for x in around if held[x] == held[0]), default=0)
    while page.names[region] in BLOCKS:
        # A single block is no region: its neighbours belong to the article too.
        region = page.parents[region]
    inside = page.within({region})
    return "\n".join(text for text, _, element, outside in lines if not outside and inside[element])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a missing page has no text."""
    extract = F.arrow_udf(lambda html: pa.array([main_text(x) for x in html.to_pylist()], pa.string()),
                          "string")
    return pages.select("page_id", "url", extract("html").alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
