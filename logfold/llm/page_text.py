"""Main text of web pages through wrappers induced from pages of the same host.

Pages of one host are made from the same templates. Their whole trees are
aligned by simple tree matching, which keeps the order and parents of nodes, and
merged into a wrapper: a tree with a slot for every node that any page has. Text
that pages of different content repeat in a slot belongs to the template; all other
text is content, but for elements whose tag or name says that they are something
else: menus, footers, asides, forms, adverts, notices, reader comments.

Where a host has too few pages for a wrapper, the articles and main elements of
a page are its content, without such elements. No tag or name removes an element
that holds all articles of its page or, where there are none, no name one that
holds most of its text.

A host with very many pages is dealt out in slices of bounded size, each of
which induces its own wrapper, so no host makes a large task.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.common import read_table, written

#: Pages per slice of a host, and pages of different content that must repeat a text before it is template.
SLICE, REPEATS = 64, 4
#: Nesting beyond which elements without a meaning of their own count as part of the one around them.
DEPTH = 150
#: Children without a common text that are compared pairwise.
WIDE = 64

#: Elements that hold no text of a page.
NEVER = frozenset("title script style noscript template button select textarea iframe svg canvas object".split())
#: Elements that by their meaning stand beside the main text.
BESIDE = frozenset("nav footer aside dialog menu".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on inside a line: their borders separate no words.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements whose start ends an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark boilerplate.
HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|signup|"
    r"side-?bar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|related|recommended|comments?|commentlist|respond|replies|disqus|"
    r"pagination|pager|skip|toolbar|widget|search|login|contentinfo|complementary)(?:$|[\s_-])",
    re.I,
)
#: What speaks against an element: its name, or more strongly its tag.
NAMED, ASIDE = 1, 2


class Node:
    """An element with its children in order, or a leaf with text. Plain inline elements are part of the text around them."""

    __slots__ = ("tag", "parts", "mark", "raw", "text", "size", "articles")

    def __init__(self, tag: str, mark: int = 0, raw: str = ""):
        self.tag, self.mark, self.raw, self.text = tag, mark, raw, " ".join(raw.split())
        self.parts: list[Node | str] = []
        self.size = self.articles = 0

    def settle(self) -> None:
        """Turns the strings among the parts into leaves, or the element into one if it has nothing else."""
        parts, run = [], []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
                continue
            if run:
                parts.append(Node("#text", 0, "".join(run)))
                run = []
            if part is not None:
                part.settle()
                parts.append(part)
        if len(parts) == 1 and parts[0].tag == "#text":
            self.raw, self.text, parts = parts[0].raw, parts[0].text, []
        self.parts = parts

    def children(self) -> list[Node]:
        return [p for p in self.parts if p.parts or p.text]

    def leaves(self) -> Iterator[Node]:
        if not self.parts:
            yield self
        for part in self.parts:
            yield from part.leaves()

    def weigh(self, dropped: set[int]) -> None:
        """Notes how much text the element keeps without the leaves ``dropped``, and in how many articles."""
        self.size = 0 if self.parts or id(self) in dropped else len(self.text)
        self.articles = 0
        for part in self.parts:
            part.weigh(dropped)
            self.size += part.size
            self.articles += part.articles
        if self.tag in ("article", "main") and self.size:
            self.articles += 1

    def content(self, page: Node, dropped: set[int]) -> str:
        """The text without ``dropped`` leaves and marked elements, unless those hold the page's content."""
        if id(self) in dropped:
            return " "
        if self.mark and not (page.articles and self.articles == page.articles):
            if self.mark == ASIDE or page.articles or 2 * self.size <= page.size:
                return " "
        inner = self.raw + "".join([p.content(page, dropped) for p in self.parts])
        return inner if self.tag in INLINE or self.tag == "#text" else f" {inner} "


class _Builder(HTMLParser):
    """Builds a tree from any markup, closing what authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.stack: list[tuple[str, Node | None]] = [("root", self.root)]  # open tags, with None where text is not shown
        self.open: dict[str, int] = defaultdict(int)

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        for tag in tags:
            if self.open[tag]:
                break
        else:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                for tag, _ in self.stack[i:]:
                    self.open[tag] -= 1
                del self.stack[i:]
                return
            if self.stack[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" or tag == "hr":
            self.handle_data(" ")
        if tag in EMPTY:
            return
        if tag not in INLINE:
            self._close({"p"}, frozenset({"table", "button", "object"}))
        if tag in CLOSES:
            self._close(CLOSES[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        around = node = self.stack[-1][1]
        names = dict(attrs)
        hidden = "hidden" in names or names.get("aria-hidden") == "true" or "display:none" in (names.get("style") or "").replace(" ", "")
        if around is None or tag in NEVER or hidden:
            self.handle_data(" ")
            node = None
        else:
            said = " ".join([names[a] for a in ("class", "id", "role") if names.get(a)])
            mark = 0
            if tag in BESIDE or (tag == "header" and not self.open["article"] and not self.open["main"]):
                mark = ASIDE
            elif tag == "form" or (said and HINTS.search(said)):
                mark = NAMED
            if mark and len(self.stack) > DEPTH:
                self.handle_data(" ")
                node = None
            elif mark or (tag not in INLINE and len(self.stack) <= DEPTH):
                node = Node(tag, mark)
                around.parts.append(node)
            elif tag not in INLINE:
                self.handle_data(" ")
        self.stack.append((tag, node))
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag not in INLINE else frozenset({"p", "div", "article", "section", "td", "li"}))

    def handle_data(self, data: str) -> None:
        if self.stack[-1][1] is not None:
            self.stack[-1][1].parts.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.root.settle()
    return builder.root


class Slot:
    """A node of a wrapper: its children, and on how many pages it held which text."""

    __slots__ = ("tag", "slots", "texts", "fixed")

    def __init__(self, tag: str):
        self.tag, self.slots, self.texts, self.fixed = tag, [], {}, False

    def add(self, node: Node, matched: dict[int, Slot]) -> None:
        """Merges a page's node: what has no slot yet gets one, in the page's order."""
        children = node.children()
        if not children:
            self.texts[node.text] = n = self.texts.get(node.text, 0) + 1
            self.fixed = n > 1 and 2 * n > sum(self.texts.values())
            return
        merged, old = [], iter(self.slots)
        for child in children:
            slot = matched.get(id(child))
            if slot is None:
                slot = Slot(child.tag)
            else:
                for other in old:
                    if other is slot:
                        break
                    merged.append(other)
            merged.append(slot)
            slot.add(child, matched)
        self.slots = [*merged, *old]


Pairs = list[tuple[Slot, Node]]


def match_trees(slot: Slot, node: Node) -> tuple[int, Pairs]:
    """Simple tree matching of two nodes with the same tag: the weight of the best mapping and its pairs.

    Pairs of nodes count most. Among mappings of equal size, one that finds
    a text where it stood before is better, and one that puts new text
    where pages repeat another is worse.
    """
    children = node.children()
    if not children:
        return 6 if node.text in slot.texts else 3 if slot.fixed else 4, [(slot, node)]
    if not slot.slots:
        return 3, [(slot, node)]
    weight, pairs = match_children(slot.slots, children)
    return weight + 4, [(slot, node), *pairs]


def match_children(x: list[Slot], y: list[Node]) -> tuple[int, Pairs]:
    """The best mapping between two lists of children that keeps their order.

    Equal children at both ends are paired first, then texts that both lists
    have once, as many as keep their order. Between these, of long stretches
    without such a text, the last children are matched with the last ones
    and the others piece by piece, so time and memory grow with the length
    and not its square.
    """
    same = lambda a, b: a.tag == b.tag and not b.parts and b.text in a.texts
    first, last, short = 0, 0, min(len(x), len(y))
    while first < short and same(x[first], y[first]):
        first += 1
    while last < short - first and same(x[-1 - last], y[-1 - last]):
        last += 1
    weight = 6 * (first + last)
    pairs = [*zip(x[:first], y[:first]), *zip(x[len(x) - last :], y[len(y) - last :])]
    x, y = x[first : len(x) - last], y[first : len(y) - last]
    before = 0, 0
    for i, j in [*anchors(x, y), (len(x), len(y))]:
        for a, b in stretches(x[before[0] : i], y[before[1] : j]):
            more, found = _match_all(a, b)
            weight += more
            pairs += found
        if i < len(x):
            weight += 6
            pairs.append((x[i], y[j]))
        before = i + 1, j + 1
    return weight, pairs


def anchors(x: list[Slot], y: list[Node]) -> list[tuple[int, int]]:
    """Places of texts that both lists have exactly once: the longest series that rises in both."""
    if not x or not y or len(x) == len(y) == 1:
        return []
    once: dict[str, int] = {}
    for j, node in enumerate(y):
        if not node.parts:
            once[node.text] = -1 if node.text in once else j
    places: dict[str, int] = {}
    for i, slot in enumerate(x):
        for text in slot.texts.keys() & once.keys():
            places[text] = -1 if text in places else i
    both = sorted((i, once[text]) for text, i in places.items() if i >= 0 and once[text] >= 0 and x[i].tag == y[once[text]].tag)
    ends: list[int] = []  # the lowest place in y at which a series of each length can end, and its last pair
    last: list[int] = []
    before = []
    for at, (i, j) in enumerate(both):
        n = bisect_left(ends, j)
        before.append(last[n - 1] if n else -1)
        ends[n : n + 1], last[n : n + 1] = [j], [at]
    found, at = [], last[-1] if last else -1
    while at >= 0:
        found.append(both[at])
        at = before[at]
    return found[::-1]


def stretches(x: list[Slot], y: list[Node]) -> list[tuple[list[Slot], list[Node]]]:
    """Two lists cut into pieces that are short enough to be compared pairwise."""
    if max(len(x), len(y)) <= 2 * WIDE:
        return [(x, y)]
    ends = max(0, len(x) - WIDE), max(0, len(y) - WIDE)
    parts = [(x[i : min(i + WIDE, ends[0])], y[i : min(i + WIDE, ends[1])]) for i in range(0, min(ends), WIDE)]
    return [*parts, (x[ends[0] :], y[ends[1] :])]


def _match_all(x: list[Slot], y: list[Node]) -> tuple[int, Pairs]:
    if not x or not y:
        return 0, []
    rows, inner = [[0] * (len(y) + 1)], {}
    for i, p in enumerate(x):
        above, row, left = rows[-1], [0], 0
        tag, texts, other = p.tag, p.texts, 3 if p.fixed else 4
        for j, q in enumerate(y):
            if above[j + 1] > left:
                left = above[j + 1]
            if q.tag == tag:
                if q.parts:
                    inner[i, j] = found = match_trees(p, q)
                    both = above[j] + found[0]
                else:
                    both = above[j] + (6 if q.text in texts else other)
                if both > left:
                    left = both
            row.append(left)
        rows.append(row)
    pairs, i, j = [], len(x), len(y)
    while i and j:
        if rows[i][j] == rows[i - 1][j]:
            i -= 1
        elif rows[i][j] == rows[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += inner[i, j][1] if (i, j) in inner else [(x[i], y[j])]
    return rows[-1][-1], pairs


def different(pages: list[Node]) -> list[Node]:
    """Pages that share less than half of their words with each other, not counting words that most pages have.

    Copies of a page would make its content look like template.
    """
    words = [{w for leaf in page.leaves() for w in leaf.text.split()} for page in pages]
    often = Counter(w for own in words for w in own)
    chosen: list[tuple[Node, set[str]]] = []
    for page, own in zip(pages, words):
        own = {w for w in own if 2 * often[w] <= len(pages)}
        if own and all(2 * len(own & seen) < min(len(own), len(seen)) for _, seen in chosen):
            chosen.append((page, own))
    return [page for page, _ in chosen]


def places(node: Node, at: tuple[int, int, int] = (0, 0, 0)) -> Iterator[tuple[Node, tuple[int, int, int]]]:
    """The leaves of a page, each with its place counted from the start, the end and the nearer end of every element around it."""
    children = node.children()
    if not children:
        yield node, at
    for i, child in enumerate(children):
        back = i - len(children)
        yield from places(child, (hash((at[0], i)), hash((at[1], back)), hash((at[2], i if i < -back else back))))


def template(pages: list[Node]) -> dict[int, set[int]] | None:
    """The leaves of every page that belong to the template, or None if too few pages differ in content.

    A text is template where at least four pages of different content, and a
    quarter of those that have the slot, repeat it. If less than half of the
    pages do, as with a notice or one of several layouts, it must also keep
    its place on nine in ten pages that have the text, and a quarter of all
    pages or eight must have it, since common phrases turn up anywhere in
    content.
    """
    models = different(pages)
    if len(models) < REPEATS:
        return None
    wrapper = Slot("root")
    for page in models:
        wrapper.add(page, {id(node): slot for slot, node in match_trees(wrapper, page)[1]})
    found = {id(page): [(id(slot), node) for slot, node in match_trees(wrapper, page)[1] if not node.parts] for page in pages}
    texts = Counter((slot, node.text) for page in models for slot, node in found[id(page)])
    slots = Counter(slot for page in models for slot, _ in found[id(page)])
    having, placed = Counter(), Counter()
    for page in models:
        own = [(leaf.text, i, place) for leaf, at in places(page) for i, place in enumerate(at)]
        having.update({text for text, _, _ in own})
        placed.update(set(own))
    steady = {text for (text, _, _), n in placed.items() if n >= REPEATS and n >= 0.9 * having[text]}
    constant = {
        (slot, text)
        for (slot, text), n in texts.items()
        if n >= max(REPEATS, slots[slot] / 4) and (2 * n >= len(models) or (text in steady and n >= min(2 * REPEATS, len(models) / 4)))
    }
    return {page: {id(node) for slot, node in own if (slot, node.text) in constant} for page, own in found.items()}


def outermost(node: Node) -> list[Node]:
    """The articles and main elements with text that stand in no other one."""
    if node.tag in ("article", "main") and node.size:
        return [node]
    return [found for part in node.parts for found in outermost(part)]


def extract(pages: list[str | None]) -> list[str]:
    """The main text of pages of one host, blocks joined by one space."""
    roots = [parse(html) if html else None for html in pages]
    dropped = template([r for r in roots if r])
    out = []
    for root in roots:
        if root is None:
            out.append("")
            continue
        own = dropped[id(root)] if dropped else set()
        root.weigh(own)
        parts = [root] if dropped else outermost(root) or [root]
        out.append(" ".join(" ".join([p.content(root, own) for p in parts]).split()))
    return out


def main_text(pages: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page, an empty text if there is none.

    Null or empty markup gives an empty text; a page without a usable
    address is treated with others like it; repeated rows give equal texts;
    an empty table gives an empty result.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    counts = rows.groupBy(F.col("host").alias("of")).agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    rows = rows.join(written(counts, "page_text"), F.col("host") == F.col("of"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("key", "url"), F.col("slices")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held = None, []

        def close() -> pd.DataFrame:
            texts = extract([html for _, _, html in held])
            return pd.DataFrame({"key": [k for k, _, _ in held], "url": [u for _, u, _ in held], "text": texts})

        for batch in batches:
            for host, part, *page in zip(batch["host"], batch["slice"], batch["key"], batch["url"], batch["html"]):
                if (host, part) != group:
                    if held:
                        yield close()
                    group, held = (host, part), []
                held.append(page)
        if held:
            yield close()

    dealt = rows.repartition("host", "slice").sortWithinPartitions("host", "slice", "key", "url")
    texts = dealt.select("host", "slice", "key", "url", "html").mapInPandas(run, "key string, url string, text string")
    return texts.select(F.col("key").cast(pages.schema[key].dataType).alias(key), F.col("url").alias(url), "text")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    texts = main_text(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
