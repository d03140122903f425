"""Main text of web pages by composite text density.

A page becomes a tree in which every element knows its characters and tags, and how many of them lie in
links. Its density is characters per tag, lowered where links make up much of the text. The sparsest
element on the way from the subtree with the largest sum of densities up to the body sets a threshold for
the whole page, and the article is the smallest part of the page that holds every block as dense as that.
Inside it, only menus and groups of related links are left out; headings, paragraphs and references stay
even where they are links as a whole. A title and an opening paragraph that stand before that part belong to
the article as well.

Parts without article text (navigation, forms, scripts, adverts, comments and the like) are recognised by
name, role or class and do not count, unless they are wrappers that hold the article itself.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchfold.sources.feeds import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul").split())
TEXT_BLOCKS = frozenset("dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
#: Elements whose content is never article text.
NEVER = frozenset("button head iframe noscript object script select style svg template textarea title".split())
#: Elements beside the article; a header counts only outside an article.
BESIDE = frozenset("aside dialog footer menu nav".split())
ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
#: Words in class or id for parts beside the article, and for parts that may well be longer than it.
NAMES = frozenset("ad ads advert advertisement adverts banner footer modal notice notices popup promo sidebar sponsor sponsored".split())
#: Words for groups of links and buttons. A part with so many characters of text, most of it unlinked, is none of these.
LINK_NAMES = frozenset("breadcrumb breadcrumbs menu nav navbar navigation share sharing social".split())
LEAST_TEXT = 150
LONG_NAMES = frozenset("comment comments consent cookie cookies disqus newsletter related subscribe".split())
#: First words of classes that tell what else is on the page, such as with-sidebar.
MODIFIERS = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in the class, id or heading of lists of references.
CITED = frozenset(("bibliography citations endnotes footnotes literature references reflist sources "
                   "bibliographie einzelnachweise literatur quellen références bibliografía referencias fuentes").split())
#: So many links that stand neither in a heading nor in a paragraph are a group.
GROUPED_LINKS = 3
#: Elements that end when another of the same group starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


def _names_references(text: str) -> bool:
    return bool(text) and not CITED.isdisjoint(re.split(r"[\W_]+", text.lower()))


class Page(HTMLParser):
    """The element tree in page order: parents come before their children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.kinds = ["html"], [-1], [None]
        self.texts: list[tuple[int, str]] = []  # (element, text), with None as text where a block begins or ends
        self.cited, self.under_cited = [False], False  # lists of references, and whether the last heading announces one
        self.open, self.counts = [0], {"html": 1}
        self.feed(html)
        self.close()
        self._measure()

    def _end(self, tag: str) -> None:
        while self.open[-1]:
            closed = self.tags[self.open.pop()]
            self.counts[closed] -= 1
            if closed in BLOCKS:
                self.texts.append((self.open[-1], None))
            if closed == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.counts.get(tag):
            return
        if tag in BLOCKS and self.counts.get("p"):
            self._end("p")
        if self.tags[self.open[-1]] in SIBLINGS.get(tag, ()):
            self._end(self.tags[self.open[-1]])
        if tag in BLOCKS:
            self.texts.append((self.open[-1], None))
        if tag == "br":
            self.texts.append((self.open[-1], " "))
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.kinds.append(self._kind(tag, dict(attrs)))
        if tag in HEADINGS:
            self.under_cited = False
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id"))
        self.cited.append(self.cited[parent] or tag == "ol" or tag in ("ul", "dl") and self.under_cited or _names_references(names))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body") and self.counts.get(tag):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))
        if any(self.counts.get(h) for h in HEADINGS) and _names_references(data):
            self.under_cited = True

    def _kind(self, tag: str, attrs: dict[str, str | None]) -> str | None:
        """Why an element may hold no article text: never, beside, long, named or links; None for all others."""
        if tag in NEVER:
            return "never"
        if tag in BESIDE or tag == "header" and not self.counts.get("article") and not self.counts.get("main"):
            return "beside"
        if tag in ("html", "body", "article", "main"):
            return None
        names = {word for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
                 for words in [re.split(r"[^a-z]+", name)] if words[0] not in MODIFIERS for word in words}
        if not LONG_NAMES.isdisjoint(names):
            return "long"
        if tag == "form" or "hidden" in attrs or (attrs.get("role") or "").lower() in ROLES or not NAMES.isdisjoint(names):
            return "named"
        return None if LINK_NAMES.isdisjoint(names) else "links"

    def _measure(self) -> None:
        """Sets the characters of each element's own text, and which elements lie in links or are skipped.

        An element that may hold no article text is kept if it contains the main element, articles longer
        than all text that counts outside it, or, judged by its name only, most of the page's unlinked text.
        Parts inside it are judged in turn.
        """
        size = len(self.tags)
        self.lengths, self.in_link, never = [0] * size, [False] * size, [False] * size
        for i in range(1, size):
            self.in_link[i] = self.tags[i] == "a" or self.in_link[self.parents[i]]
            never[i] = self.kinds[i] == "never" or never[self.parents[i]]
        for element, text in self.texts:
            if text and not never[element]:
                self.lengths[element] += len("".join(text.split()))

        whole = [0 if linked else length for length, linked in zip(self.lengths, self.in_link)]
        counted, articles, main, total = whole[:], [0] * size, [False] * size, self.lengths[:]
        for i in range(size - 1, 0, -1):
            up = self.parents[i]
            whole[up] += whole[i]
            total[up] += total[i]
            if self.kinds[i] == "links":
                self.kinds[i] = None if whole[i] >= LEAST_TEXT and 2 * whole[i] > total[i] else "named"
            counted[up] += 0 if self.kinds[i] else counted[i]
            if self.kinds[i] == "long":
                articles[i] = 0  # comments and teasers are often articles of their own
            articles[up] += whole[i] if self.tags[i] == "article" else articles[i]
            main[up] |= main[i] or self.tags[i] == "main" and not never[i]

        self.skipped, outside = never, [counted[0]] * size
        for i in range(1, size):
            up, kind = self.parents[i], self.kinds[i]
            outside[i] = outside[up] + (counted[i] if kind else 0)
            if kind and not main[i] and articles[i] <= outside[up]:
                holds = kind == "named" and 2 * whole[i] > whole[0] or kind == "long" and whole[i] and not outside[up]
                self.skipped[i] = self.skipped[i] or not holds
            self.skipped[i] = self.skipped[i] or self.skipped[up]


def densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """Density, sum of the children's densities, characters and link characters of each element."""
    size = len(page.tags)
    chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size
    for i in range(size):
        if not page.skipped[i]:
            chars[i], link_chars[i] = page.lengths[i], page.lengths[i] * page.in_link[i]
    for i in range(size - 1, 0, -1):
        if not page.skipped[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + 1
            link_tags[up] += link_tags[i] + page.in_link[i]
    share = link_chars[0] / max(chars[0], 1)
    density, sums = [0.0] * size, [0.0] * size
    for i in range(size - 1, -1, -1):
        if chars[i]:
            own = max(chars[i] - link_chars[i], 1)
            base = math.log(chars[i] / own * link_chars[i] + share * chars[i] + math.e)
            ratio = chars[i] / max(link_chars[i], 1) * max(tags[i], 1) / max(link_tags[i], 1)
            density[i] = chars[i] / max(tags[i], 1) * max(math.log(ratio) / math.log(base + 1), 0.0)
        if i:
            sums[page.parents[i]] += density[i]
    return density, sums, chars, link_chars


def article_root(page: Page, dense: list[bool], best: int) -> int:
    """The smallest element that holds ``best`` and all dense blocks with text of their own, or the article or main element around it."""
    size = len(page.tags)
    block, held = list(range(size)), [0] * size
    for i in range(1, size):
        if page.tags[i] not in BLOCKS:
            block[i] = block[page.parents[i]]
    held[best] = 1
    for i in range(size):
        if page.lengths[i] and not page.skipped[i] and dense[block[i]]:
            held[block[i]] = 1
    total = sum(held)
    for i in range(size - 1, 0, -1):
        held[page.parents[i]] += held[i]
    root = max(i for i in range(size) if held[i] == total)
    while root and (page.tags[root] not in BLOCKS or page.tags[root] in TEXT_BLOCKS):
        root = page.parents[root]  # one paragraph or a part of it: its neighbours belong to the article too
    at = root
    while at:
        root, at = at if page.tags[at] in ("article", "main") else root, page.parents[at]
    return root


def openings(page: Page, root: int, chars: list[int], link_chars: list[int]) -> set[int]:
    """Blocks before the article's root that open it: headings and paragraphs beside the root, and what follows the page's title."""
    found, at = set(), root
    if page.tags[root] in ("article", "main"):
        return found
    while at and page.tags[at] != "body":
        up, tags = page.parents[at], HEADINGS | {"p"} if at == root else {"h1"}
        before = [i for i in range(up + 1, at) if page.parents[i] == up]
        opening = [i for i, end in zip(before, [*before[1:], at]) if page.tags[i] in BLOCKS and not page.skipped[i]
                   and 2 * link_chars[i] < chars[i] and not tags.isdisjoint(page.tags[i:end])]
        found |= {i for i in before if opening and i >= opening[0] and 2 * link_chars[i] < chars[i]}
        at = up
    return found


def link_groups(page: Page, chars: list[int], link_chars: list[int]) -> list[bool]:
    """Which elements are menus or groups of related links: nearly all their text is links, and several of these stand in no
    heading, paragraph or list of references."""
    size = len(page.tags)
    links, loose = [0] * size, [True] * size
    for i in range(1, size):
        tag, up = page.tags[i], page.parents[i]
        loose[i] = loose[up] and tag not in HEADINGS and tag not in ("p", "pre") and not page.cited[i]
        links[i] = int(tag == "a" and loose[i] and not page.skipped[i])
    for i in range(size - 1, 0, -1):
        links[page.parents[i]] += links[i]
    return [n >= GROUPED_LINKS and 5 * linked > 4 * c and tag in BLOCKS and tag not in TEXT_BLOCKS
            for n, linked, c, tag in zip(links, link_chars, chars, page.tags)]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; empty if the page has no text."""
    page = Page(html or "")
    density, sums, chars, link_chars = densities(page)
    best = max(range(len(sums)), key=sums.__getitem__) if any(sums) else 0
    threshold, at = density[best], best
    while at >= 0:
        threshold, at = min(threshold, density[at]), page.parents[at] if page.tags[at] != "body" else -1
    best = article_root(page, [d >= threshold and 2 * l <= c for d, l, c in zip(density, link_chars, chars)], best)
    inside, groups = [False] * len(sums), link_groups(page, chars, link_chars)
    roots = openings(page, best, chars, link_chars) | {best}
    for i in range(min(roots), len(sums)):
        inside[i] = i in roots or i > 0 and inside[page.parents[i]] and not page.skipped[i] and not groups[i]
    blocks, block = [], []
    for element, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif inside[element]:
            block.append(text)
    return "\n".join(filter(None, blocks))


def extract_main_text(html: Column) -> Column:
    """Main text of a column of pages; null pages have an empty one."""
    @pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
