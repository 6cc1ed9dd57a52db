"""Main text of web pages, found where most pages of the same host have theirs.

Each page scores its containers and names the best one by a generalised path of
tags and classes.  The paths are counted for each host, and every page of the host
is then read again at the paths that won, so a page whose article is shorter than
its menu still gives its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from horimetro.sources.store import stage

# A path wins on a host when at least this share of the host's pages votes for it.
WINNING_SHARE = 0.1
PATH_DEPTH = 6

# Elements whose content never belongs to the main text.
SKIPPED = {"nav", "footer", "aside", "button", "select", "textarea", "svg", "iframe", "object", "dialog", "menu"}
# Elements whose content is not markup, up to their own end tag.
RAW = "script|style|noscript|template|title|textarea|iframe|svg"
# Elements that hold other blocks; only these make up paths.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "table", "td", "th", "blockquote", "figure", "center", "details"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "ruby", "rb", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
# Elements that are no boxes, whatever their class says.
_PAGE = {"html", "body", "main", "article"}
# Articles with less than this share of a page's text are teasers or comments.
LEAST_ARTICLE = 0.2
# Share of the article text that the container of the main text holds at least.
NEARLY_ALL = 0.9
# Words in a class or id that mark boxes around the main text, or the layout of what holds it.
BOXES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promoted", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "widget",
}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "form"}
_VOID = {"img", "br", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}

# End tags that HTML lets a page leave out: a start tag ends the open elements named first,
# but none outside the nearest of those named second.
_CELLS, _ROWS = ("td", "th"), ("thead", "tbody", "tfoot")
_ENDS = {
    "a": (("a",), _CELLS),
    "li": (("li",), ("ul", "ol")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
    "tr": (("tr", *_CELLS), ("table",)),
    **dict.fromkeys(_ROWS, ((*_ROWS, "tr", *_CELLS), ("table",))),
    **dict.fromkeys(
        "address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(),
        (("p",), _CELLS),
    ),
}

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Container:
    """An element that holds blocks: its path, its parent, and what its own text is worth.

    ``boxed`` elements look like boxes around the main text by their name or classes.
    """

    tag: str
    path: str
    parent: int
    skipped: bool
    boxed: bool = False
    score: float = 0.0
    titles: int = 0


@dataclass
class Page:
    """Containers in page order, and text blocks as (container, text)."""

    containers: list[Container] = field(default_factory=lambda: [Container("", "", -1, False)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """A path step of tag and classes without their digits, and whether it marks a box to skip."""
    classes, boxed = "", False
    for name, *values in _NAMES.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if name.lower() == "role":
            boxed |= value in _ROLES
            continue
        words = _WORD.findall(value)
        boxed |= not BOXES.isdisjoint(words)
        if name.lower() == "class":
            classes = ".".join(sorted(set(words)))
    return f"{tag}.{classes}" if classes else tag, boxed


def _sums(containers: list[Container], own: list[float]) -> list[float]:
    """What each container holds with all that is in it."""
    total = list(own)
    for i in range(len(total) - 1, 0, -1):
        total[containers[i].parent] += total[i]
    return total


def _skip_boxes(page: Page) -> None:
    """Skip what looks like a box, unless it holds the page's article or most of its text."""
    containers = page.containers
    if not any(c.boxed for c in containers):
        return
    held = _sums(containers, [c.score for c in containers])
    # The page's article is the first one that is neither a comment nor a teaser by its class and place.
    article = main = 0
    within = [False] * len(containers)
    for i, c in enumerate(containers):
        within[i] = i > 0 and (within[c.parent] or (c.boxed and c.tag not in _PAGE))
        if held[i] and not c.skipped:
            article = article or i * (c.tag == "article" and not (c.boxed and within[i]))
            main = main or i * (c.tag == "main")
    around = {0}
    for i in (article, main):
        while i > 0:
            around.add(i)
            i = containers[i].parent
    inside = [False] * len(containers)
    for i, c in enumerate(containers):
        inside[i] = article > 0 and (i == article or (i > 0 and inside[c.parent]))
        if c.boxed and c.tag not in _PAGE and i not in around:
            # Long comments below or in an article are a box all the same.
            other = held[article] - held[i] * inside[i] if 0 < article < i else 0
            c.skipped |= 2 * held[i] <= held[0] or other >= LEAST_ARTICLE * held[0]
        c.skipped |= i > 0 and containers[c.parent].skipped
        if c.skipped:
            c.score, c.titles = 0.0, 0
    page.blocks = [(i, words) for i, words in page.blocks if not containers[i].skipped]


def parse(html: str) -> Page:
    """Blocks of text with white space collapsed and references decoded, in their containers."""
    page = Page()
    containers, blocks = page.containers, page.blocks
    stack: list[tuple[str, int]] = []  # open elements, each with the container around it
    places: dict[str, list[int]] = defaultdict(list)  # where each tag name stands on the stack
    here, skipping, links = 0, False, 0
    text: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                blocks.append((here, words))
                containers[here].score += max(0, len(words) - 2 * linked)
                containers[here].titles += bool(places["h1"])
        linked = 0

    def close(depth: int) -> None:
        nonlocal here, skipping
        here = stack[depth][1]
        skipping = containers[here].skipped
        for name, _ in stack[depth:]:
            places[name].pop()
        del stack[depth:]

    at = 0
    for tag in _TAG.finditer(html):
        if tag.start() > at and not skipping:
            piece = html[at : tag.start()]
            text.append(piece)
            linked += len(piece) if links else 0
        at = tag.end()
        name = tag[3]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                links = max(0, links - 1) if tag[2] else links + 1
            # Only boxes are elements of their own here, and what could be taken for their end.
            if not places[name] and (tag[2] or not _label(name, tag[4])[1]):
                continue
        if not skipping:
            if name == "br":
                text.append(" ")
                continue
            end_block()
        if tag[2]:
            if places[name]:
                close(places[name][-1])
            continue
        if name in _ENDS:
            ended, bounds = _ENDS[name]
            inner = max((places[b][-1] for b in bounds if places[b]), default=-1)
            left_open = [places[e][-1] for e in ended if places[e] and places[e][-1] > inner]
            if left_open:
                close(min(left_open))
        label, boxed = _label(name, tag[4])
        boxed |= name == "form"
        # The header of a page is a box; that of an article holds its title.
        boxed |= name == "header" and not (places["article"] or places["main"])
        if name in _VOID or tag[4].endswith("/"):
            continue
        places[name].append(len(stack))
        stack.append((name, here))
        if boxed or name in SKIPPED or name in CONTAINERS:
            path = "/".join([*containers[here].path.split("/")[1 - PATH_DEPTH :], label]) if here else label
            containers.append(Container(name, path, here, skipping or name in SKIPPED, boxed))
            here = len(containers) - 1
            skipping = containers[here].skipped
            links = 0
    if not skipping:
        text.append(html[at:])
        end_block()
    _skip_boxes(page)
    return page


def best_container(page: Page) -> int:
    """The smallest container with nearly all article text and its titles, or the article or main element around it.

    Pages without article and main elements, or with little text in them, count all their text.
    """
    containers = page.containers
    outer = [0] * len(containers)  # the outermost article or main element around each container
    for i, c in enumerate(containers):
        outer[i] = (i and outer[c.parent]) or i * (c.tag in ("article", "main"))
    whole = sum(c.score for c in containers)
    if not whole:
        return 0
    counted = [o > 0 for o in outer]
    if sum(c.score for c, yes in zip(containers, counted, strict=True) if yes) < LEAST_ARTICLE * whole:
        counted = [True] * len(containers)
    text = _sums(containers, [c.score * yes for c, yes in zip(containers, counted, strict=True)])
    titles = _sums(containers, [c.titles * yes for c, yes in zip(containers, counted, strict=True)])
    best = max(i for i in range(len(containers)) if text[i] >= NEARLY_ALL * text[0] and titles[i] == titles[0])
    return outer[best] or best


def main_text(page: Page, paths: list[str]) -> str:
    """Text of the containers at the first of ``paths`` the page has, else of its best container."""
    chosen: set[int] = set()
    for path in paths:
        chosen = {i for i, c in enumerate(page.containers) if c.path == path and not c.skipped}
        if chosen:
            break
    chosen = chosen or {best_container(page)}
    inside = [False] * len(page.containers)
    for i, container in enumerate(page.containers):
        inside[i] = i in chosen or (container.parent >= 0 and inside[container.parent])
    return " ".join(words for container, words in page.blocks if inside[container])


@F.arrow_udf(StringType())
def _vote(pages: pa.Array) -> pa.Array:
    votes = []
    for html in pages.to_pylist():
        page = parse(html or "")
        votes.append(page.containers[best_container(page)].path if page.blocks else None)
    return pa.array(votes, pa.string())


@F.arrow_udf(StringType())
def _extract(pages: pa.Array, paths: pa.Array) -> pa.Array:
    both = zip(pages.to_pylist(), paths.to_pylist(), strict=True)
    return pa.array([main_text(parse(html or ""), won or []) for html, won in both], pa.string())


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null and for text that has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html", share: float = WINNING_SHARE) -> DataFrame:
    """The winning paths of each host (``host``, ``paths``), most votes first.

    At most ``1 / share`` paths can win on a host.
    """
    votes = pages.select(host_of(F.col(url)).alias("host"), _vote(html).alias("path")).where("path is not null")
    counts = stage(votes.groupBy("host", "path").agg(F.count("*").alias("n")), "path-votes")
    totals = counts.groupBy("host").agg(F.sum("n").alias("pages"))
    won = counts.join(totals, "host").where(F.col("n") >= share * F.col("pages"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return won.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every page as column ``output``, empty where a page has none.

    Whole pages are read.  Null pages give empty text; pages without a host vote
    together.  The winning paths are written first, so Spark knows their size when
    it plans the join and broadcasts them only while they are small.
    """
    paths = stage(host_paths(pages, url, html), "host-paths").withColumnRenamed("host", "_host").withColumnRenamed("paths", "_paths")
    return (
        pages.withColumn("_host", host_of(F.col(url)))
        .join(paths, "_host", "left")
        .withColumn(output, _extract(html, "_paths"))
        .drop("_host", "_paths")
    )
