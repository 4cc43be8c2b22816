"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered as more of them are links.
The element whose children have the largest sum of densities is the core of the article and belongs
to it whole. Menus, forms, adverts, comments and the like are told by tag, role or class name; they never
are part of the text, but they count in the densities. So the lowest density on the way from the core up
to the body tells how thin a page gets where other things surround the article: what stands beside that
way is left out if it is thinner still and mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from math import e, log

from pyspark.sql import Column

from tidymart.llm.texts import map_texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style noscript template iframe object svg canvas audio video".split())
IN_HEAD = set("title base link meta script style noscript template".split())
LEFT_OUT = set("nav footer aside button select textarea dialog menu".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
# Names of other things on a page. The first kind is often given to what surrounds the article as well, as in
# "has-sidebar"; the second kind can be longer than the article.
LAYOUT_NAMES = set("""sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead header share sharing social subscribe
subscription signup login pagination pager widget toolbar skip""".split())
PROSE_NAMES = set("""ad ads advert adverts advertisement banner promo promotion sponsor sponsored cookie cookies consent gdpr notice
notices alert popup modal overlay footer comment comments disqus replies reply respond related recommended newsletter copyright feedback""".split())
LAYOUT, PROSE, ALWAYS = "unless it holds the article", "unless it holds the title or no other text is left", "in any case"  # when to leave out
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
             "li main ol p pre section summary table tbody tfoot thead tr ul caption".split())
CONTAINERS = set("div section table ul ol dl center details figure fieldset article".split())
ARTICLES = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Open elements that a start tag closes when no container lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAMES = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in order, each with its parent, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["body"], [0]
        self.open = [(0, "body")]  # number and tag of the open elements; number -1: unseen
        self.pieces: list[tuple[int, str | None]] = []  # text, or None between blocks
        self.link = [False]
        self.noise: list[str | None] = [None]  # LAYOUT, PROSE or ALWAYS for what may be left out
        self.opened: Counter = Counter()  # how many elements of each tag are open
        self.title = ""

    def left_out(self, tag: str, attributes: dict) -> str | None:
        in_article = self.opened["article"] or self.opened["main"]
        if tag in LEFT_OUT or tag == "header" and not in_article or attributes.get("role") in LEFT_OUT_ROLES:
            return ALWAYS
        names = set(NAMES.findall(f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()))
        if tag not in ARTICLES and names & PROSE_NAMES:
            return PROSE
        return LAYOUT if tag == "form" or attributes.get("role") == "form" or tag not in ARTICLES and names & LAYOUT_NAMES else None

    def in_head(self) -> bool:
        return len(self.open) > 1 and self.open[1][1] == "head"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "html":
            return
        # The end tag of the head may be missing: what cannot stand in it ends it.
        if self.in_head() and tag not in IN_HEAD and (tag == "body" or not any(t in IN_HEAD for _, t in self.open[2:])):
            self.leave(1)
        if tag == "body" or tag == "head" and len(self.open) > 1:
            return
        closed = CLOSES.get(tag, {"p"} if tag in BLOCKS else set())
        for depth in range(len(self.open) - 1, 0, -1) if any(self.opened[t] for t in closed) else ():
            if self.open[depth][1] in closed:
                self.leave(depth)
                break
            if self.open[depth][1] in CONTAINERS or self.open[depth][0] < 0:
                break
        parent = self.open[-1][0]
        if tag in VOID:
            if parent >= 0:
                self.pieces.append((parent, None if tag == "hr" else " "))
            return
        attributes = dict(attrs)
        if parent < 0 or tag in UNSEEN or "hidden" in attributes or attributes.get("aria-hidden") == "true":
            self.push(-1, tag)
            return
        self.tags.append(tag)
        self.parents.append(parent)
        self.link.append(tag == "a" or self.link[parent])
        self.noise.append(self.left_out(tag, attributes))
        self.push(len(self.tags) - 1, tag)
        self.edge(len(self.tags) - 1, tag)

    def push(self, number: int, tag: str) -> None:
        self.open.append((number, tag))
        self.opened[tag] += 1

    def edge(self, number: int, tag: str) -> None:
        if tag in BLOCKS or tag in ("td", "th"):
            self.pieces.append((number, None if tag in BLOCKS else " "))

    def leave(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for number, tag in reversed(self.open[depth:]):
            self.opened[tag] -= 1
            if number >= 0:
                self.edge(number, tag)
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.opened[tag] else ():
            if self.open[depth][1] == tag:
                self.leave(depth)
                return

    def handle_data(self, data: str) -> None:
        if len(self.open) == 2 and self.in_head() and data.strip():
            self.leave(1)
        number, tag = self.open[-1]
        if number >= 0:
            self.pieces.append((number, data))
        elif tag == "title":
            self.title += data


def measure(page: Page) -> tuple[list[float], list[int], list[int]]:
    """Composite text density, characters and characters in links of every element."""
    size = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    for number, text in page.pieces:
        if text:
            found = len("".join(text.split()))
            chars[number] += found
            link_chars[number] += found * page.link[number]
    for n in range(size - 1, 0, -1):  # children come after their parents
        up = page.parents[n]
        chars[up] += chars[n]
        link_chars[up] += link_chars[n]
        tags[up] += tags[n] + 1
        link_tags[up] += link_tags[n] + (page.tags[n] == "a")
    share = link_chars[0] / max(chars[0], 1)
    density = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        base = log(c / max(c - lc, 1) * lc + share * c + e)
        ratio = c / max(lc, 1) * max(t, 1) / max(lt, 1)
        density.append(c / max(t, 1) * log(max(ratio, 1)) / log(max(base, 1.01)) if c else 0.0)
    return density, chars, link_chars


def densest(page: Page, density: list[float], noise: list[bool]) -> int:
    """The element whose children outside of ``noise`` have the largest sum of densities."""
    sums = [0.0] * len(density)
    for n in range(1, len(density)):
        if not noise[n]:
            sums[page.parents[n]] += density[n]
    return max(range(len(sums)), key=sums.__getitem__)


def left_out(page: Page, density: list[float], worded: list[int]) -> list[bool]:
    """Which elements are menus, adverts and the like, or within one; ``worded`` counts characters outside of links.

    An element whose name or form tag says so still is no such thing if it holds the article.
    """
    size = len(density)
    nearest, own = [0] * size, worded[:]  # the innermost element that may be left out, and the text of each without inner ones
    always, titled = [False] * size, [tag in ("h1", "main") for tag in page.tags]
    for n in range(1, size):
        up = page.parents[n]
        nearest[n] = nearest[up] if page.noise[n] is None else n
        always[n] = always[up] or page.noise[n] == ALWAYS
    for n in range(size - 1, 0, -1):
        titled[page.parents[n]] |= titled[n]
    named = [n for n in range(1, size) if nearest[n] == n]
    for n in named:
        own[nearest[page.parents[n]]] -= worded[n]
    holds, up = set(), densest(page, density, always)
    while up:
        holds.add(up)
        up = page.parents[up]
    out, other = [nearest[n] == n and n > 0 for n in range(size)], own[0]
    for n in sorted(named, key=lambda n: -worded[n]):  # outer ones come before what they hold
        article = n in holds or other < worded[n] if page.noise[n] == LAYOUT else titled[n] or not other
        if page.noise[n] != ALWAYS and not out[nearest[page.parents[n]]] and article:
            out[n] = False
            other += own[n]
    for n in range(1, size):
        out[n] = out[n] or out[page.parents[n]]
    return out


def headline(page: Page, noise: list[bool]) -> set[int]:
    """The page's title where it stands in a header that is left out: a main heading with which the title tag begins."""
    if any(tag == "h1" and not out for tag, out in zip(page.tags, noise)):
        return set()
    found: dict[int, list[str]] = {n: [] for n, tag in enumerate(page.tags) if tag == "h1"}
    inside = {n: n for n in found}
    for n in range(1, len(page.tags)) if found else ():
        if page.parents[n] in inside:
            inside[n] = inside[page.parents[n]]
    for number, text in page.pieces:
        if text and number in inside:
            found[inside[number]].append(text)
    title = " ".join(page.title.split())
    best = next((n for n, texts in found.items() if (line := " ".join("".join(texts).split())) and title.startswith(line)), None)
    return {n for n, heading in inside.items() if heading == best}


def main_text(html: str) -> str:
    """The article of a page, one line per block."""
    page = Page()
    page.feed(html)
    page.close()
    density, chars, link_chars = measure(page)
    noise = left_out(page, density, [c - lc for c, lc in zip(chars, link_chars)])
    core = densest(page, density, noise)
    way = {core, 0}
    up = core
    while up:
        up = page.parents[up]
        way.add(up)
    least = min(density[n] for n in way)
    bounds = {n for n in way if page.tags[n] in ARTICLES}  # what lies beside the article's own element is not part of it
    title = headline(page, noise)
    worded = {number for number, text in page.pieces if text and number in way and any(map(str.isalnum, text))}
    kept, within = [True] * len(density), [False] * len(density)
    for n in range(1, len(density)):
        up = page.parents[n]
        within[n] = within[up] or n in bounds
        beside = up in way and n not in way and (up != core or core == 0)  # the body is never an article by itself
        # Headings are often links to their own page, and links within a sentence belong to it.
        judged = beside and page.tags[n] not in HEADINGS and (page.tags[n] in BLOCKS or up not in worded)
        thin = judged and density[n] < least and 2 * link_chars[n] > chars[n]
        outside = beside and bounds and up not in bounds and not within[up] and page.tags[n] != "h1"
        kept[n] = kept[up] and not noise[n] and not thin and not outside or n in title
    blocks, block = [], []
    for number, text in [*page.pieces, (0, None)]:
        if text is None:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
        elif kept[number]:
            block.append(text)
    return "\n".join(blocks)


def page_text(html: Column) -> Column:
    """The main text of ``html``: blocks in page order joined by line breaks, white space made single.

    Character references are decoded. A missing or empty page, and one without text, gives an empty text.
    """
    return map_texts(html, "string", lambda: lambda values: (main_text(v.decode()) if v else "" for v in values))
