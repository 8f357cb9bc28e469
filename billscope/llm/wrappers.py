"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Their trees are aligned by simple
tree matching: two nodes match if their labels do, and their children are aligned
in order so that the most nodes match.  Aligned slots whose text stays the same
from page to page belong to the template; slots that vary hold content.  Inside an
``article`` or ``main`` element the number of blocks varies, so there a slot is
known by the elements around it, and a text that most articles of the host have in
one slot belongs to the template.  Articles with the same longest block are copies or
versions of each other and count as one.  Menus, footers, adverts, forms, comments and
the like are left out wherever they are, by tag, role and class words.

Each task folds the pages it reads into one template per host, and these partial
templates are merged in two steps, so a host with a large part of all pages is
spread over tasks.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
LANDMARK = frozenset(("article", "main"))
#: Elements that never hold an article's text.
DROPPED = frozenset("head nav footer aside form script style noscript template iframe object svg canvas button select "
                    "textarea dialog menu audio video".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words of a class or id that mark what is not the article.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related share sharing "
    "sidebar social sponsor sponsored subscribe".split())
#: An open element that a start tag of the key's kind closes.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements beyond which a start tag closes nothing.
SCOPES = frozenset("article aside body div footer header html main nav ol section table ul".split())
#: Pages a template slot must have been seen on, and how far its most common
#: text must lead all others, as a share of those pages, to count as constant.
LEAST_PAGES, LEAD = 3, 0.6


#: Levels of a tree; elements nested deeper stand side by side on the last one.
DEEPEST = 200
#: A slot seen on less than this share of a host's pages is no template, and one seen
#: on less than half of it is forgotten, so that templates don't grow with the pages.
LEAST_SHARE = 0.001


class Node:
    """An element: its label, children, and the text of its own block.  On the last
    level, ``beside`` is the parent that holds everything nested deeper."""

    __slots__ = ("label", "children", "texts", "kept", "inside", "depth", "beside")

    def __init__(self, label: str, kept: bool, inside: bool) -> None:
        self.label, self.kept, self.inside = label, kept, inside
        self.children: list[Node] = []
        self.texts: list[str] = []
        self.depth, self.beside = 0, None

    def add(self, child: Node) -> Node:
        """Put ``child`` below this node, or beside it on the last level."""
        parent = self.beside or self
        child.depth = parent.depth + 1
        child.beside = parent if child.depth == DEEPEST else None
        parent.children.append(child)
        return child


class TreeBuilder(HTMLParser):
    """Blocks of a page as a tree; inline elements add to the block around them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#", True, False)
        self.open: list[tuple[str, Node]] = [("#", self.root)]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES or tag not in INLINE:
            closes = CLOSES.get(tag, ("p",))
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in closes:
                    del self.open[i:]
                    break
                if self.open[i][0] in SCOPES:
                    break
        around = self.open[-1][1]
        if tag in VOID:
            if tag == "hr":
                around.add(Node("hr", False, False))
            around.texts.append(" ")
            return
        marks = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden")}
        words = re.split(r"[^a-z]+", f"{marks.get('class', '')} {marks.get('id', '')}") if marks else ()
        kept = (around.kept and tag not in DROPPED and "hidden" not in marks and marks.get("role") not in DROPPED_ROLES
                and (tag in ("html", "body", "main") or DROPPED_WORDS.isdisjoint(words))
                and (tag != "header" or around.inside))
        if tag in INLINE and kept == around.kept:
            self.open.append((tag, around))
            return
        node = Node(tag, kept, around.inside or tag in LANDMARK and kept)
        self.open.append((tag, around.add(node)))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` of any kind is a comment in html."""
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        tag, node = self.open[-1]
        if node.beside and node.beside.children[-1] is not node and not data.isspace():
            node = node.add(Node("#text", node.kept, node.inside))
            self.open[-1] = tag, node
        if node.kept:
            # A child between two texts splits the block around it.
            if node.children and (not node.texts or node.children[-1].label != "#text") and not data.isspace():
                node.add(Node("#text", True, node.inside))
            (node.children[-1] if node.children and node.children[-1].label == "#text" else node).texts.append(data)


def block_text(node: Node) -> str:
    return " ".join("".join(node.texts).split())


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of a longest common subsequence of two label lists;
    equal ends are matched first."""
    low, end_a, end_b = 0, len(a), len(b)
    while low < min(end_a, end_b) and a[low] == b[low]:
        low += 1
    while end_a > low and end_b > low and a[end_a - 1] == b[end_b - 1]:
        end_a, end_b = end_a - 1, end_b - 1
    pairs = [(i, i) for i in range(low)]
    best = [[0] * (end_b - low + 1) for _ in range(end_a - low + 1)]
    for i in range(end_a - 1, low - 1, -1):
        for j in range(end_b - 1, low - 1, -1):
            best[i - low][j - low] = 1 + best[i - low + 1][j - low + 1] if a[i] == b[j] else max(
                best[i - low + 1][j - low], best[i - low][j - low + 1])
    i = j = low
    while i < end_a and j < end_b:
        if a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i - low + 1][j - low] >= best[i - low][j - low + 1]:
            i += 1
        else:
            j += 1
    return pairs + [(end_a + k, end_b + k) for k in range(len(a) - end_a)]


#: A template slot: label, pages seen on, hash of the leading text, by how many
#: pages it leads, child slots.
Slot = list


def slot(node: Node) -> Slot:
    text = block_text(node)
    return [node.label, 1, zlib.crc32(text.encode()) if text else 0, 1 if text else 0,
            [slot(c) for c in node.children if c.kept and not c.inside]]


def merge(a: Slot, b: Slot) -> Slot:
    """Align two templates and add them up; unmatched slots stay in place."""
    leads = (a[2], a[3] + b[3]) if a[2] == b[2] else (a[2], a[3] - b[3]) if a[3] >= b[3] else (b[2], b[3] - a[3])
    children, i, j = [], 0, 0
    for m, n in [*align([c[0] for c in a[4]], [c[0] for c in b[4]]), (len(a[4]), len(b[4]))]:
        children += a[4][i:m] + b[4][j:n]
        if m < len(a[4]):
            children.append(merge(a[4][m], b[4][n]))
        i, j = m + 1, n + 1
    return [a[0], a[1] + b[1], *leads, children]


def without_rare(template: Slot, pages: int) -> Slot:
    """The template without slots that hardly any of its ``pages`` have."""
    return [*template[:4], [without_rare(c, pages) for c in template[4] if 2 * c[1] >= LEAST_SHARE * pages]]


def article_blocks(root: Node) -> list[tuple[int, str]]:
    """Blocks within ``article`` or ``main`` elements in page order, each with a hash
    of its text and the labels of the elements around it."""
    found, todo = [], [(root, 0)]
    while todo:
        node, place = todo.pop()
        place = zlib.crc32(node.label.encode(), place) if node.inside else 0
        text = block_text(node) if node.kept and node.inside else ""
        if text:
            found.append(((place >> 1) << 32 | zlib.crc32(text.encode()), text))
        todo += [(c, place) for c in reversed(node.children) if c.kept]
    return found


def main_text(root: Node, template: Slot | None, constant: Collection[int] = ()) -> str:
    """Blocks of the page's ``article`` or ``main`` elements, one a line, without those
    whose hash is ``constant``; without such elements, the blocks that vary between
    pages of the host."""
    article = article_blocks(root)
    if article:
        return "\n".join(text for block, text in article if block not in constant)
    varying = []

    def walk(node: Node, known: Slot | None) -> None:
        text = block_text(node) if node.kept else ""
        if text and not (known and known[1] >= max(LEAST_PAGES, LEAST_SHARE * template[1]) and known[2] == zlib.crc32(text.encode())
                           and known[3] >= LEAD * known[1]):
            varying.append(text)
        shown = [c for c in node.children if c.kept]
        outside = [k for k, c in enumerate(shown) if not c.inside] if known else []
        slots = {outside[m]: known[4][n] for m, n in align([shown[k].label for k in outside], [c[0] for c in known[4]])} \
            if known else {}
        for k, child in enumerate(shown):
            walk(child, slots.get(k))

    walk(root, template)
    return "\n".join(varying)


def _partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[str, Slot] = {}
    seen = set()
    for batch in batches:
        for host, html in zip(batch["host"], batch["html"]):
            if (host, hash(html)) not in seen:  # copies of a page say nothing about what varies
                seen.add((host, hash(html)))
                own = slot(TreeBuilder(html).root)
                found[host] = merge(found[host], own) if host in found else own
    yield pd.DataFrame({"host": list(found), "template": [json.dumps(without_rare(t, t[1])) for t in found.values()]}, dtype=object)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hosts, articles, blocks = [], [], []
        for host, html in zip(batch["host"], batch["html"]):
            found = article_blocks(TreeBuilder(html).root)
            if found:
                longest = zlib.crc32(max((text for _, text in found), key=len).encode())
                own = {block for block, _ in found}
                hosts += [host] * len(own)
                articles += [longest] * len(own)
                blocks += own
        yield pd.DataFrame({"host": pd.Series(hosts, dtype=object), "article": pd.Series(articles, dtype="int64"),
                            "block": pd.Series(blocks, dtype="int64")})


def constant_blocks(pages: DataFrame) -> DataFrame:
    """Per ``host``, the hashes of the blocks (``constant``) that most of its different
    articles have; from ``host`` and ``html``."""
    found = pages.mapInPandas(_blocks, "host string, article long, block long").distinct()
    articles = found.groupBy("host", "article").agg(F.count(F.lit(1)).alias("blocks")).groupBy("host").agg(F.count(F.lit(1)).alias("articles"))
    shared = found.groupBy("host", "block").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= LEAST_PAGES)
    return shared.join(articles, "host").where(F.col("seen") >= LEAD * F.col("articles")) \
        .groupBy("host").agg(F.collect_list("block").alias("constant"))


def _merged(templates: pd.DataFrame) -> pd.DataFrame:
    total = None
    for template in sorted(templates["template"]):
        total = merge(total, json.loads(template)) if total else json.loads(template)
    return pd.DataFrame({"host": [templates["host"].iloc[0]], "template": [json.dumps(without_rare(total, total[1]))]}, dtype=object)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known: dict[str, Slot] = {}
    for batch in batches:
        texts = []
        for html, template, constant in zip(batch["html"], batch["template"], batch["constant"]):
            if template and template not in known:
                known = known if len(known) < 1000 else {}
                known[template] = json.loads(template)
            texts.append(main_text(TreeBuilder(html or "").root, known.get(template),
                                   () if constant is None else frozenset(constant)))
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"].astype(object),
                            "text": pd.Series(texts, batch.index, object), "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``,
    ``url``, ``html``).

    Character references are decoded; white space within a block becomes one
    space; blocks are joined by line breaks in page order.  Null or empty html,
    or a page without an article, gives an empty text.  Pages without a host
    (null url) are read without a template.
    """
    own = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)).alias("host"))
    hosted = own.where("host <> '' and html <> ''").select("host", "html")
    partial = hosted.mapInPandas(_partial, "host string, template string")
    salted = partial.withColumn("part", F.pmod(F.xxhash64("template"), F.lit(32)))
    merged = salted.groupBy("host", "part").applyInPandas(
        lambda t: _merged(t), "host string, template string")
    templates = merged.groupBy("host").applyInPandas(_merged, "host string, template string") \
        .join(constant_blocks(hosted), "host", "left")
    return own.join(templates, "host", "left").select("page_id", "url", "html", "template", "constant") \
        .mapInPandas(_extract, "page_id long, url string, text string, n_chars long")
