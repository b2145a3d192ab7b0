"""Main text of web pages, found by consensus among the pages of a host.

Every page scores its containers by their running text, which is text outside of
links and labels, and names the smallest one that holds all of it, as a path of
tag names and classes without digits (``body > div.post > article``).  The pages
of a host vote with these paths.  A page whose own choice is rare on its host is
read again at the most-voted path that holds most of its running text, unless
that would cut an ``article``.  An advert that one page carries without a mark
thereby falls outside of the text, while a rare template is read in full.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments are left out by element, role, class or id.  A form
or a marked element stays when it holds an ``article`` or ``main``, or most of
the page's running text: it is then its frame.  Notices about cookies, adverts
and comments never are.  Inside an article a class has to say more: a header
there holds the title, one word of a longer class (``related-work``) says
nothing, and a marked paragraph is text unless it consists of links.

A null or empty page, or one without main text, gives an empty text.  Pages
without a url vote together.  Repeated rows stay repeated rows.  An input column
named ``main_text`` is replaced.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratingscope.llm.storage import table

# Elements that never hold main text.
SKIPPED = {
    "head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "button",
    "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu", "audio", "video",
}
SKIPPED_ROLES = {
    "navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog",
    "menu", "menubar", "toolbar",
}
# Words in a class or id that mark such parts.
SKIPPED_WORDS = re.compile(
    r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|rail|footer|header|masthead|cookies?|"
    r"consent|gdpr|notices?|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|social|share|sharing|"
    r"related|recommended|recommendations|comments?|commentlist|replies|disqus|respond|widget|toolbar|pagination|"
    r"pager|copyright|legal|disclaimer)")
# Those of them that stay marks however much text the element holds.
NEVER_FRAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|newsletter|comments?|commentlist|replies|disqus|respond")
# Classes that tell how a page is laid out, not what the element is: no-sidebar, has-sidebar, comments-open.
LAYOUT_CLASS = re.compile(r"(no|has|with|without)[-_].*|.*[-_](open|closed|enabled|disabled)")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
# A start tag ends an open element of these kinds, up to the element that holds them.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"),
            "option": ("option",)}
CLOSED_BY_SAME = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
                  "th": {"tr", "table"}, "option": {"select"}}

# Words that add nothing to such a mark: comment-list, related-posts.
FILLER_WORDS = re.compile(r"lists?|box|blocks?|sections?|area|bar|wrapper|container|inner|outer|items?|links?|posts?|articles?|buttons?|icons?")
HEADING_WORDS = re.compile(r"header|masthead|banner")
TEXT_ELEMENTS = {"p", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"} | INLINE

# A container with all articles of its parent takes over when it holds this share of the parent's text,
# and a host's path when it holds this share of the page's.
DOMINANT_SHARE = 0.7
# Paths with fewer of a host's votes than this are odd ones.
LEAST_VOTES = 0.2
# The pages of one host are dealt to this many groups, as one host may have a large part of them.
HOST_PARTS = 64


class _Page(HTMLParser):
    """A light tree in lists by element, parents first, and the pieces of text in page order.

    Elements store their parent and a number for their path, never the path
    itself, so memory grows with the page and not with its depth.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.path = [-1], [""], [0]
        self.paths: dict[tuple[int, str], int] = {}      # (path of the parent, label) -> path
        self.skip, self.flagged, self.firm, self.core = [False], [False], [False], [True]
        self.article, self.main, self.link, self.weak = [False], [False], [False], [False]
        self.open = [0]
        self.n_open: defaultdict[str, int] = defaultdict(int)
        self.pieces: list[tuple[int, str]] = []
        self.feed(html)
        self.close()

    def _pop_to(self, depth: int) -> None:
        for i in self.open[depth:]:
            self.n_open[self.tag[i]] -= 1
        del self.open[depth:]

    def _close_before(self, tag: str) -> None:
        """End the elements that a start tag ends without saying so."""
        if tag not in INLINE and self.n_open["p"]:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[depth]]
                if name == "p":
                    self._pop_to(depth)
                if name == "p" or name not in INLINE:
                    break
        ended = ENDED_BY.get(tag)
        if ended and any(self.n_open[name] for name in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[depth]]
                if name in ended:
                    self._pop_to(depth)
                if name in ended or name in CLOSED_BY_SAME[tag]:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        if tag != "br":
            self._close_before(tag)
        if tag in VOID:
            return
        at, up = len(self.tag), self.open[-1]
        in_article = self.article[up]
        label, flagged, firm, skip = tag, tag == "form", False, tag in SKIPPED and not (in_article and tag == "header")
        if attrs:
            known = dict(attrs)
            classes = (known.get("class") or "").lower()
            names = [c for c in f"{classes} {(known.get('id') or '').lower()}".split() if not LAYOUT_CLASS.fullmatch(c)]
            marks = [[w for w in re.split(r"[^a-z]+", name) if w] for name in names]
            if in_article:
                marks = [m for m in marks if all(SKIPPED_WORDS.fullmatch(w) or FILLER_WORDS.fullmatch(w) for w in m)]
            words = [w for m in marks for w in m if SKIPPED_WORDS.fullmatch(w) and not (in_article and HEADING_WORDS.fullmatch(w))]
            flagged |= bool(words) or (known.get("role") or "").lower() == "form"
            firm = any(NEVER_FRAMES.fullmatch(w) for w in words)
            style = (known.get("style") or "").replace(" ", "").lower()
            skip |= ((known.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in known
                     or (known.get("aria-hidden") or "").lower() == "true" or "display:none" in style)
            label += "".join(f".{c}" for c in sorted({re.sub(r"[\d>]+", "", c) for c in classes.split()}) if c)
        self.parent.append(up)
        self.tag.append(tag)
        path = self.path[up]
        self.path.append(self.paths.setdefault((path, label), len(self.paths) + 1) if tag in CONTAINERS else path)
        self.skip.append(skip or self.skip[up])
        self.flagged.append(flagged and tag not in ("html", "body", "main", "article"))
        self.weak.append(in_article and tag in TEXT_ELEMENTS and not firm)
        self.firm.append(self.firm[up] or firm and self.flagged[-1])
        self.link.append(self.link[up] or tag in ("a", "label"))
        self.core.append(False)
        self.article.append(in_article or tag == "article")
        self.main.append(self.main[up] or tag in ("article", "main"))
        if tag in ("article", "main"):  # what holds the article is no menu, whatever its class says
            while not self.core[up]:
                self.core[up] = True
                up = self.parent[up]
        self.open.append(at)
        self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.tag[self.open[depth]] == tag:
                    self._pop_to(depth)
                    break
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def sums(self, counted: Callable[[int], bool]) -> list[int]:
        """Per element, the letters of all text within it whose own element is ``counted``."""
        found = [0] * len(self.tag)
        for at, text in self.pieces:
            if counted(at):
                found[at] += len(text.strip())
        for i in range(len(found) - 1, 0, -1):  # parents come before their children
            found[self.parent[i]] += found[i]
        return found

    def kept(self) -> list[bool]:
        """Per element, whether its text may belong to the main text."""
        running = self.sums(lambda at: not (self.skip[at] or self.link[at] or self.firm[at] and not self.core[at]))
        linked = self.sums(lambda at: self.link[at]) if any(self.weak) else running
        has_main = any(self.main)
        keep = [True]
        for i in range(1, len(self.tag)):
            frame = (self.core[i] or self.weak[i] and running[i] > linked[i]
                     or not self.firm[i] and 2 * running[i] > running[0] and (self.main[i] or not has_main))
            keep.append(keep[self.parent[i]] and not self.skip[i] and (frame or not self.flagged[i]))
        return keep

    def path_text(self, at: int) -> str:
        """The path of an element, as labels joined by ``>``."""
        labels, up = [], {path: key for key, path in self.paths.items()}
        path = self.path[at]
        while path:
            path, label = up[path]
            labels.append(label)
        return ">".join(reversed(labels))

    def path_number(self, text: str) -> int | None:
        """The number of a path, or None if the page has no such container."""
        path = 0
        for label in text.split(">") if text else []:
            path = self.paths.get((path, label))
            if path is None:
                return None
        return path


def _own_container(page: _Page, keep: list[bool]) -> int | None:
    """The smallest container that holds all of the page's main text; None without text."""
    mass = page.sums(keep.__getitem__)
    if not mass[0]:
        return None
    in_main = page.sums(lambda at: keep[at] and page.main[at])
    inner: list[list[int]] = [[] for _ in keep]
    for i in range(1, len(keep)):
        if page.tag[i] in CONTAINERS:
            inner[page.parent[i]].append(i)
    at = 0
    while fitting := [i for i in inner[at] if mass[i] == mass[at] or in_main[i] == in_main[at] > 0
                      and mass[i] >= DOMINANT_SHARE * mass[at]]:
        at = max(fitting, key=mass.__getitem__)
    return at


def best_path(html: str | None) -> str | None:
    """Path of the smallest container that holds all of the page's main text; null without text."""
    if not html:
        return None
    page = _Page(html)
    own = _own_container(page, page.kept())
    return None if own is None else page.path_text(own)


def text_at(html: str | None, paths: list[str]) -> str:
    """The page's main text, at its own container or where its host's ``paths`` say that the text is."""
    if not html:
        return ""
    page = _Page(html)
    keep = page.kept()
    own = _own_container(page, keep)
    if own is None:
        return ""

    def inside(path: int) -> list[bool]:
        found = [path == 0]
        for i in range(1, len(keep)):
            found.append(found[page.parent[i]] or page.path[i] == path)
        return found

    chosen = inside(page.path[own])
    numbers = [page.path_number(path) for path in paths]
    if page.path[own] not in numbers:
        all_text = page.sums(lambda at: keep[at] and chosen[at])[0]
        for number in numbers:
            if number is None:
                continue
            narrower = inside(number)
            held = page.sums(lambda at: keep[at] and chosen[at] and narrower[at])[0]
            cut = page.sums(lambda at: keep[at] and chosen[at] and page.article[at] and not narrower[at])[0]
            if held >= DOMINANT_SHARE * all_text and not cut:
                chosen = [a and b for a, b in zip(chosen, narrower)]
                break
    return " ".join("".join(t for at, t in page.pieces if keep[at] and chosen[at]).split())


@F.pandas_udf(StringType())
def _best_path(html: pd.Series) -> pd.Series:
    return html.map(best_path)


@F.pandas_udf(StringType())
def _text_at(html: pd.Series, winners: pd.Series) -> pd.Series:
    return pd.Series([text_at(h, [] if w is None else list(w)) for h, w in zip(html, winners)], dtype="object")


def host_paths(votes: DataFrame) -> DataFrame:
    """Per host, the paths that at least a fifth of its pages chose, the most-voted first."""
    counts = votes.filter("own_path is not null").groupBy("host", "own_path").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("host"))
    return (counts.withColumn("share", share).filter(F.col("share") >= LEAST_VOTES).groupBy("host")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "own_path"))),
                             lambda x: x["own_path"]).alias("winners")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, and any other columns) with the added column ``main_text``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), _best_path("html").alias("own_path"))
    rows = pages.select(F.struct(*[c for c in pages.columns if c != "main_text"]).alias("page"), host.alias("host"),
                        F.pmod(F.xxhash64("url", F.length("html")), F.lit(HOST_PARTS)).alias("part"))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long"))).alias("part")
    rows = rows.join(host_paths(votes).select("host", "winners", parts), ["host", "part"], "left")
    return rows.select("page.*", _text_at("page.html", "winners").alias("main_text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
