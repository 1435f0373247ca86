"""Main text of web pages by composite text density.

The page is read into its element tree without the parts that never hold an
article. Forms and elements named after surroundings stay in it until it is clear
whether they are surroundings or wrap the article. Every element gets a density: characters per tag, lowered by the share
of characters in links. The element whose children have the largest sum of
densities is the core of the article. On the way from there up to the body,
neighbours join it if they are headings or at least as dense as the thinnest
element on that way; inside an ``article`` or ``main`` element all of it belongs.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form header hr html "
    "legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that never belong to an article, and parts of class, id or role names of elements that seldom do.
DROPPED = frozenset(
    "aside audio button canvas dialog embed footer head iframe input menu nav noscript object script select style svg "
    "template textarea title video".split()
)
DROPPED_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "promoted promotion recommended related replies reply search share sharing sidebar skip social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Names of surroundings that can hold more prose than a short article.
WORDY_NAMES = frozenset("comment comments consent contentinfo cookie cookies disqus footer gdpr replies reply".split())
FORMS = frozenset(["form", "fieldset"])
KEPT = frozenset("html body main article".split())
#: With less than this share of a page's characters, a core is not taken for the article while named parts hold the rest.
LEAST_SHARE = 0.05
#: An element that starts closes an open one of these kinds.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Such closing never goes beyond these.
SCOPES = frozenset("ul ol dl table select body article main section div".split()) | DROPPED | FORMS
TABLE = frozenset(["table"])
#: Anything else ends the head of a page.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
LEFT_OUT = -1


def telling_names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """Class, id and role names with a part that tells of surroundings."""
    names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.lower().split()]
    return {name for name in names if not DROPPED_NAMES.isdisjoint(re.split("[_-]+", name))}


class PageReader(HTMLParser):
    """Element tree of a page as flat lists, with text in page order.

    Unwanted elements are open like all others, so the same tags end them, but
    have no place in the tree. ``named`` has the telling class, id and role names
    of elements that may be surroundings, none for a plain form.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags = ["body"]
        self.parents = [0]
        self.open = [0]
        self.open_tags = ["body"]
        self.texts: list[tuple[int, str]] = []
        self.named: dict[int, set[str]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1] == LEFT_OUT:
            if tag == "body" or (self.open_tags[-1] == "head" and tag not in HEAD_PARTS):
                self._close_open("head", ())
            if tag in BLOCKS and tag != "title":
                self._close_open("svg", ("foreignobject",))
        if tag in BLOCKS and tag != "body":
            self._close_open("p", ())
            for closed in CLOSES.get(tag, ()):
                self._close_open(closed, TABLE if tag in ("tr", "td", "th") else SCOPES)
        if tag in ("html", "body"):
            return
        inside = self.open[-1] != LEFT_OUT
        unwanted = inside and self._unwanted(tag, attrs)
        names = telling_names(attrs) if inside and not unwanted else set()
        if unwanted or (names and tag not in KEPT):
            self._break()
        if tag in VOID:
            if inside and not unwanted and not names:
                self.texts.append((self.open[-1], "\n" if tag == "hr" else " "))
            return
        self.open_tags.append(tag)
        if unwanted or not inside:
            self.open.append(LEFT_OUT)
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)
        if names or tag in FORMS:
            self.named[self.open[-1]] = names
        if tag in BLOCKS:
            self._break()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in DROPPED and tag not in VOID:
            self._close_open(tag, ())

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_open(tag, ())

    def handle_data(self, data: str) -> None:
        if self.open_tags[-1] == "head" and data.strip():
            self._close_open("head", ())
        if self.open[-1] != LEFT_OUT:
            self.texts.append((self.open[-1], data.replace("\n", " ")))

    def _break(self) -> None:
        if self.open[-1] != LEFT_OUT:
            self.texts.append((self.open[-1], "\n"))

    def _unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in KEPT:
            return False
        if tag in DROPPED or (tag == "header" and not any(t in ("article", "main") for t in self.open_tags)):
            return True
        return any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)

    def _close_open(self, tag: str, scopes) -> None:
        """Close the innermost open element of that kind, with all inside it, unless one of ``scopes`` is in between.

        The end of a phrase leaves an unwanted block open that began inside it.
        """
        for depth in range(len(self.open) - 1, 0, -1):
            found = self.open_tags[depth]
            if found == tag:
                inner = range(depth + 1, len(self.open))
                if tag not in BLOCKS and self.open[depth] != LEFT_OUT and any(self.open[i] == LEFT_OUT and self.open_tags[i] in BLOCKS for i in inner):
                    return
                if any(t in BLOCKS for t in self.open_tags[depth:]):
                    self._break()
                del self.open[depth:], self.open_tags[depth:]
                return
            if found in scopes or (tag == "p" and (found in BLOCKS or found in DROPPED)):
                return


def densities(page: PageReader, own: list[int], out: list[bool]) -> tuple[list[float], list[float], list[int]]:
    """Density of every element, the sum over its children, and its characters, without those left ``out``; ``own`` has the characters directly in each."""
    count = len(page.tags)
    chars, linked, links, inside = own.copy(), [0] * count, [0] * count, [0] * count
    for node in range(count - 1, -1, -1):
        if out[node]:
            chars[node] = 0
            continue
        if page.tags[node] == "a":
            linked[node], links[node] = chars[node], links[node] + 1
        if node:
            up = page.parents[node]
            chars[up] += chars[node]
            linked[up] += linked[node]
            links[up] += links[node]
            inside[up] += inside[node] + 1
    share = linked[0] / max(1, chars[0])
    density, total = [0.0] * count, [0.0] * count
    for node in range(count - 1, -1, -1):
        c, t = chars[node], max(1, inside[node])
        if c:
            base = log(c / max(1, c - linked[node]) * linked[node] + share * c + e)
            adjusted = log(max(1.0, c * t / (max(1, linked[node]) * max(1, links[node]))) + 1) / log(base + e)
            density[node] = c / t * adjusted
        if node:
            total[page.parents[node]] += density[node]
    return density, total, chars


def core(density: list[float], total: list[float]) -> int:
    return max(range(len(total)), key=lambda node: (total[node] or density[node] * 0.5, -node))


def upwards(page: PageReader, node: int) -> list[int]:
    """An element and all around it."""
    path = [node]
    while path[-1]:
        path.append(page.parents[path[-1]])
    return path


def surroundings(page: PageReader, own: list[int]) -> list[bool]:
    """Which elements lie in a form or named part that does not wrap the article.

    A part wraps the article if it holds the ``main`` element, the only
    ``article``, or the core of the page. Parts whose whole name is telling, or
    that can be wordy, may hold the core only if they have a main heading or
    next to nothing is left without them.
    """
    count = len(page.tags)
    named = {node: names for node, names in page.named.items() if page.tags[node] not in KEPT}

    def within(parts) -> list[bool]:
        inside = [False] * count
        for node in range(1, count):
            inside[node] = node in parts or inside[page.parents[node]]
        return inside

    if not named:
        return [False] * count
    articles = [node for node, tag in enumerate(page.tags) if tag == "article" and node not in page.named]
    marked = [node for node, tag in enumerate(page.tags) if tag == "main"][:1] or (articles if len(articles) == 1 else [])
    in_marked = within(marked)
    if not any(own[node] for node in range(count) if in_marked[node]):
        marked = []
    wrappers = {node for mark in marked for node in upwards(page, mark)}
    outside = {node for node in named if node not in wrappers and marked and not in_marked[node]}
    unclear = named.keys() - wrappers - outside
    if unclear:
        headed = [tag == "h1" for tag in page.tags]
        for node in range(count - 1, 0, -1):
            headed[page.parents[node]] |= headed[node]
        doubtful = {n for n in unclear if not headed[n] and any(name in DROPPED_NAMES or not WORDY_NAMES.isdisjoint(re.split("[_-]+", name)) for name in named[n])}
        density, total, chars = densities(page, own, within(outside | doubtful))
        best = core(density, total)
        if doubtful:
            every = densities(page, own, within(outside))
            if chars[best] < LEAST_SHARE * every[2][0]:
                best = core(*every[:2])
        wrappers.update(upwards(page, best))
    harmless = {name for node in wrappers & named.keys() for name in named[node]}
    return within({node for node in named.keys() - wrappers if node in outside or not named[node] or not named[node] <= harmless})


def main_text(html: str | None) -> str:
    """The article of a page, one line per block in page order; empty for null, empty or textless pages."""
    page, html = PageReader(), html or ""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[a-zA-Z/!]", html[last : last + 2]):
        html = html[:last]  # the page broke off inside a tag
    page.feed(html)
    page.close()
    own = [0] * len(page.tags)
    for node, text in page.texts:
        own[node] += len("".join(text.split()))
    out = surroundings(page, own)
    density, total, _ = densities(page, own, out)
    best = core(density, total)
    path = upwards(page, best)
    whole = [node for node in path if page.tags[node] in ("article", "main")]
    chosen = [False] * len(page.tags)
    chosen[whole[-1] if whole else best] = True
    on_path = set() if whole else set(path)
    least = min(density[node] for node in path)
    for node in range(1, len(page.tags)):
        up = page.parents[node]
        near = up in on_path and node not in on_path and (page.tags[node] in HEADINGS or density[node] >= least)
        chosen[node] = not out[node] and (chosen[node] or chosen[up] or near)
    text = "".join(text if chosen[node] or (text == "\n") or node in on_path else "\n" for node, text in page.texts)
    return "\n".join(line for line in (" ".join(block.split()) for block in text.split("\n")) if line)


def extracted(html: Column) -> Column:
    """:func:`main_text` of a column of whole pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract.asNondeterministic()(html)
