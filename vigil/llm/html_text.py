"""Extracting the main text of web pages."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vigil.llm.common import map_rows
from vigil.sources.tables import read_table

# Elements whose whole content is not part of an article.
DROPPED_TAGS = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split())
# Words that mark such an element when its class, id or role is made of them, alone or with plain words.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice notification overlay pager pagination popup "
    "promo promotion related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split())
PLAIN_NAMES = frozenset(
    "area bar block bottom box btn button buttons container content fixed form global group holder icon icons inner item "
    "items js left link links list main menu outer panel policy post posts reader readers right section side site slot "
    "sticky thread top unit user users wrap wrapper".split())
# Inside an article these hold its title or its sources. So do they beside words such as "section".
ARTICLE_PARTS = frozenset("header footer".split())
PART_OF = frozenset("block box content group item panel post section".split())
# A layout note such as "with-sidebar" describes an element that holds content.
LAYOUT_NOTE = re.compile(r"\b(?:has|no|with|without)[-_]\w+")
NEVER_DROPPED = frozenset("html body article main".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# A start tag of the key ends an open element of the values, up to the nearest container.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
CONTAINERS = frozenset(
    "article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())
SMOOTHING = 1.0
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The region is the smallest element with this share of the dense text.
REGION_SHARE = 0.8
# Elements nested deeper than this are taken as siblings, as browsers do.
DEEPEST = 512


@dataclass
class Element:
    tag: str
    dropped: bool
    number: int
    in_article: bool
    in_link: bool
    in_heading: bool


@dataclass
class Line:
    """A block's text, the tags met in it, the innermost element around it, and if it is only links."""
    text: str
    tags: int
    home: int
    links: bool


@dataclass
class PageLines(HTMLParser):
    """Turns parser events into the lines of a page that may be article text."""
    lines: list[Line] = field(default_factory=list)
    articles: set[int] = field(default_factory=set)
    # The element around each element; the page itself is element 0.
    parents: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", False, 0, False, False, False)]
        self.pieces: list[str] = []
        self.tags = 0
        self.links = True

    def parse_marked_section(self, i, report=1):
        """Take ``<![`` and what follows as a comment, as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def parse_comment(self, i, report=1):
        """``<!-->`` and ``<!--->`` are whole comments."""
        empty = re.compile("<!---?>").match(self.rawdata, i)
        return empty.end() if empty else super().parse_comment(i, report)

    def end_line(self):
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1].number, self.links))
        self.pieces, self.tags, self.links = [], 0, True

    def handle_starttag(self, tag, attrs):
        if tag in INLINE_TAGS:
            if tag == "br":
                self.pieces.append(" ")
        else:
            self.end_line()
            self.close_implied(ENDS.get(tag, {"p"}))
        self.tags += 1
        if tag not in VOID_TAGS:
            if len(self.open) > DEEPEST:
                self.open.pop()
            around = self.open[-1]
            dropped = around.dropped or is_dropped(tag, attrs, around.in_article)
            is_article = tag in ("article", "main") and not dropped
            number = len(self.parents)
            self.parents.append(around.number)
            self.open.append(Element(tag, dropped, number, around.in_article or is_article,
                                     around.in_link or tag == "a", around.in_heading or tag in HEADINGS))
            if is_article:
                self.articles.add(number)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def close_implied(self, ended):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ended:
                del self.open[i:]
            elif self.open[i].tag in CONTAINERS:
                break

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag in INLINE_TAGS and self.open[i].tag not in INLINE_TAGS:
                break

    def handle_data(self, data):
        around = self.open[-1]
        if not around.dropped:
            self.pieces.append(data)
            if self.links and data.strip():
                self.links = around.in_link and not around.in_heading


def is_dropped(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in DROPPED_TAGS and not (in_article and tag in ARTICLE_PARTS):
        return True
    if tag in NEVER_DROPPED and tag != "article":
        return False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and value and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and value:
            names = LAYOUT_NOTE.sub(" ", value.lower()).split()
            if any(marks_boilerplate(set(re.split(r"[^a-z]+", n)) - {""}, in_article) for n in names):
                return True
    return False


def marks_boilerplate(words: set[str], in_article: bool) -> bool:
    """Whether a name such as "cookie-notice" stands for boilerplate; "share-price" does not."""
    marks = words & DROPPED_NAMES
    if marks <= ARTICLE_PARTS and (in_article or words & PART_OF):
        return False
    return bool(marks) and words <= DROPPED_NAMES | PLAIN_NAMES


def smoothed(values: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing; near the ends the weights inside the page are scaled up to one."""
    reach = max(1, round(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, weights)[middle] / np.convolve(np.ones(len(values)), weights)[middle]


def content_lines(page: PageLines) -> list[Line]:
    """The lines of the page's article.

    The characters per tag of the lines are smoothed. Lines at or above one standard deviation are
    dense, and the region is the smallest element with ``REGION_SHARE`` of their characters. If article
    elements hold it, or the same share of the dense text, the text is all that is in those of them
    with dense lines. Else titles, introductions and short sections can stand outside the region, so
    only lines of nothing but links, which are menus there, are left out.
    """
    lines, parents = page.lines, page.parents
    sizes = np.array([len(line.text) for line in lines], float)
    ratio = smoothed(sizes / np.array([max(1, line.tags) for line in lines]))
    dense = ratio >= min(ratio.std(), ratio.max())
    held = [0.0] * len(parents)
    for line, size in zip(lines, sizes * dense, strict=True):
        held[line.home] += size
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    enough = REGION_SHARE * held[0]
    region = max(e for e, size in enumerate(held) if size >= enough)
    in_article, in_region = [False] * len(parents), [False] * len(parents)
    for element, parent in enumerate(parents):
        in_article[element] = in_article[parent] or element in page.articles and held[element] > 0
        in_region[element] = in_region[parent] or element == region
    in_articles = sum(size for line, size in zip(lines, sizes * dense, strict=True) if in_article[line.home])
    if in_article[region] or in_articles >= enough:
        return [line for line in lines if in_article[line.home]]
    return [line for line in lines if in_region[line.home] or not line.links]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    return "\n".join(line.text for line in content_lines(page)) if page.lines else ""


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """One row per page with its id, its address, its main ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out. A null or empty page has an empty text. Repeated pages stay, and other columns of the
    input are not read.
    """
    def extract(page_id, url, html):
        text = main_text(html)
        yield page_id, url, text, len(text)

    read = pages.select(id_column, url_column, F.col(html_column))
    schema = StructType([read.schema[0], read.schema[1], StructField("text", StringType()),
                         StructField("n_chars", LongType())])
    return map_rows(read, extract, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
