"""The main text of web pages, chosen node by node.

A page is read into a tree of its block elements. A boosted classifier scores
each node from its place and shape: text and link density of its subtree, tag,
words in its class and id, depth, siblings. The scores then decide together: a
node can only be kept below kept ancestors, and of all choices that respect this
the one with the largest summed score wins. So no paragraph is rescued out of a
rejected sidebar, and no menu hides in an accepted article unless it scores so.

The classifier learns from pages that this module lays out itself, with articles
and the usual furniture around them in many arrangements.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.boosting import BoostedTrees, fit_boosted_trees

TRAINING_PAGES = 700
PAGES_AT_ONCE = 100

# A comment or tag that never ends goes on to the end of the page. No character is read again for a later
# match, so the time needed grows with the length of the page.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)|<", re.S)
ATTRIBUTE = re.compile(r"(?<![\w:-])([\w:-]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))")
WORD = re.compile(r"[a-z]+")

# Elements whose content is never page text.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "head", "title",
          "textarea", "select", "button"}
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"html", "body", "address", "article", "aside", "blockquote", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "li", "main", "menu", "nav",
          "ol", "p", "pre", "section", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | HIDDEN
# The only elements that a head holds; any other one, or text, ends it.
HEAD_PARTS = {"title", "style", "script", "noscript", "template", "base", "link", "meta"}
# An opening tag closes the open element of these kinds (implied end tags).
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
KINDS = [{"p", "pre", "blockquote"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dd", "dt"},
         {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer", "address"}, {"aside"},
         {"div", "section", "body", "html"}, {"table", "tbody", "thead", "tr", "td", "th"}, {"form"}]
CONTENT_WORDS = {"article", "content", "post", "entry", "story", "main", "text", "body", "blog", "news"}
FURNITURE_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "menu", "nav",
                   "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
                   "related", "replies", "reply", "search", "share", "sharing", "sidebar", "signup", "social",
                   "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget", "copyright", "legal", "modal"}
# Names such as no-sidebar, tag-social or comments-closed tell of a page's state or subject, not what an element is.
STATE_STARTS = {"has", "no", "not", "with", "without", "is", "single", "tag", "category", "type", "format", "status"}
STATE_ENDS = {"open", "closed", "enabled", "disabled", "active", "inactive", "on", "off"}


def name_words(names: str) -> frozenset:
    """The words in the names of an element that may say what it is."""
    parts = [WORD.findall(name) for name in names.lower().split()]
    return frozenset(word for words in parts if words and (
        len(words) == 1 or (words[0] not in STATE_STARTS and words[-1] not in STATE_ENDS)) for word in words)


@dataclass
class Node:
    tag: str
    words: frozenset = frozenset()
    parent: Node | None = None
    keep: bool | None = None
    children: list = field(default_factory=list)  # nodes and strings, in page order
    text: int = 0
    links: int = 0
    blocks: int = 1


def read_tree(page: str) -> Node:
    """The block elements of a page; inline markup dissolves into text.

    Text that stands directly in the body forms paragraphs of its own.
    """
    root = Node("html")
    at, link, pos, end = root, False, 0, len(page)
    opened: Counter = Counter()  # open elements of each tag, so that a stray end tag needs no search

    def leave(last: Node) -> Node:
        """Close all elements from the current one up to ``last``."""
        node = at
        while node is not last:
            opened[node.tag] -= 1
            node = node.parent
        opened[last.tag] -= 1
        return last.parent

    def enter(node: Node) -> Node:
        node.parent.children.append(node)
        opened[node.tag] += 1
        return node

    def innermost(tag: str) -> Node:
        node = at
        while node.tag != tag:
            node = node.parent
        return node

    def add_text(text: str) -> Node:
        """Add text to the current element, or to a new paragraph if it stands in no block."""
        node = at
        if (node is root or node.tag == "head") and text.strip():
            node = enter(Node("p", parent=root if node is root else leave(node)))
        node.children.append(text)
        node.text += len(text)
        node.links += len(text) * link
        return node

    while pos < end:
        found = TOKEN.search(page, pos)
        stop = found.start() if found else end
        if stop > pos:
            at = add_text(page[pos:stop])
        if not found:
            break
        pos = found.end()
        tag = found[2]
        if tag is None:
            if found[0] == "<":
                at = add_text("<")
            continue
        tag = tag.lower()
        if found[1]:
            if tag == "a":
                link = False
            elif opened[tag]:
                at, link = leave(innermost(tag)), False
            continue
        if tag == "body":
            if opened["head"]:
                at = leave(innermost("head"))
        elif at.tag == "head" and tag not in HEAD_PARTS:
            at = leave(at)
        if tag == "a":
            link = True
        if tag == "br":
            at = add_text(" ")
        if tag in VOID or tag not in BLOCKS or tag in ("html", "body"):
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, pos)
            pos = close.end() if close else end
            continue
        if at.tag == "p":
            at = leave(at)
        elif at.tag in CLOSES.get(tag, ()):
            while at.tag in CLOSES[tag]:
                at = leave(at)
        given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found[3])} if found[3] else {}
        named = " ".join(given.get(k, "") for k in ("class", "id", "role", "aria-label"))
        at, link = enter(Node(tag, name_words(named), at, {"1": True, "0": False}.get(given.get("data-keep")))), False
    return root


def _listed(root: Node) -> list[Node]:
    """Nodes in page order without hidden subtrees, with subtree totals filled in."""
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Node) and c.tag not in HIDDEN)
    for node in reversed(order[1:]):
        node.parent.text += node.text
        node.parent.links += node.links
        node.parent.blocks += node.blocks
    return order


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row of features per node of a page, as listed."""
    rows = np.zeros((len(nodes), len(KINDS) + 16))
    depth: dict[int, tuple[int, bool, bool]] = {}
    whole = max(nodes[0].text, 1)
    before = 0
    for i, node in enumerate(nodes):
        up = node.parent
        level, inside, outside = depth.get(id(up), (0, False, False))
        content = node.tag in ("article", "main") or bool(node.words & CONTENT_WORDS)
        furniture = node.tag in ("nav", "aside", "footer", "header") or bool(node.words & FURNITURE_WORDS)
        depth[id(node)] = (level + 1, inside or content, outside or furniture)
        for k, tags in enumerate(KINDS):
            if node.tag in tags:
                rows[i, k] = 1
                break
        near = up if up is not None else node
        rows[i, len(KINDS):] = (
            level, log1p(node.text), log1p(node.text / node.blocks), node.links / max(node.text, 1),
            node.text / whole, before / whole, log1p(node.blocks),
            bool(node.words & CONTENT_WORDS), bool(node.words & FURNITURE_WORDS), inside, outside, inside and not outside,
            log1p(len(near.children)), near.links / max(near.text, 1), log1p(near.text / near.blocks),
            node.text / max(near.text, 1))
        if not any(isinstance(c, Node) for c in node.children):
            before += node.text
    return rows


def consistent_choice(nodes: list[Node], scores: np.ndarray) -> set[int]:
    """Nodes to keep: the best summed score with no kept node below a rejected one."""
    gain = {id(node): float(score) for node, score in zip(nodes, scores)}
    for node in reversed(nodes[1:]):
        # A child adds to its kept parent only if its own subtree is worth keeping.
        if gain[id(node)] > 0:
            gain[id(node.parent)] += gain[id(node)]
    kept = {id(nodes[0])}
    for node in nodes[1:]:
        if id(node.parent) in kept and gain[id(node)] > 0:
            kept.add(id(node))
    return kept


def kept_text(root: Node, kept: set[int]) -> str:
    """Texts of the kept blocks in page order, an empty line between them."""
    blocks, run = [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append(text)

    waiting = [root]
    while waiting:
        part = waiting.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            run.append(part)
        else:
            close()
            waiting.append(None)
            own = id(part) in kept
            waiting.extend(c for c in reversed(part.children)
                           if (isinstance(c, Node) and id(c) in kept) or (own and isinstance(c, str)))
    close()
    text = "\n\n".join(blocks)
    # Stray signs alone are no article.
    return text if any(map(str.isalnum, text)) else ""


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; all their nodes are scored at once."""
    listed = [_listed(read_tree(page or "")) for page in pages]
    if not listed:
        return []
    scores = model.log_odds(np.concatenate([node_features(nodes) for nodes in listed]))
    ends = np.cumsum([len(nodes) for nodes in listed])
    return [kept_text(nodes[0], consistent_choice(nodes, own))
            for nodes, own in zip(listed, np.split(scores, ends[:-1]))]


def training_page(chance: random.Random) -> str:
    """A made-up page whose elements say in ``data-keep`` whether they are main text."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(chance.choices("abcdefghiklmnoprstuvw", k=chance.randint(2, 9)))
                        for _ in range(chance.randint(low, high))).capitalize() + chance.choice([".", ".", "", "!"])

    def element(tag: str, keep: int, inner: str, named: str = "") -> str:
        key = chance.choice(["class", "class", "id"])
        return f'<{tag} data-keep="{keep}"' + (f' {key}="{named}"' if named else "") + f">{inner}</{tag}>"

    def links(n: int) -> str:
        return element("ul", 0, "".join(element("li", 0, f'<a href="#">{words(1, 3)}</a>') for _ in range(n)))

    def paragraphs(keep: int, low: int, high: int, longest: int) -> str:
        return "".join(element("p", keep, words(1, longest) + chance.choice(["", "", f' <a href="#">{words(1, 3)}</a>']))
                       for _ in range(chance.randint(low, high)))

    def container(tag: str, inner: str, names: list[str], share: float) -> str:
        """An element around main text; some have a name that is common for furniture too."""
        named = [chance.choice(names)] * (chance.random() < share)
        if chance.random() < 0.15:
            named.append(chance.choice(["header", "tags", "sidebar", "comments", "social", "notice", "widget", "search"]))
        return element(tag, 1, inner, " ".join(named))

    def furniture(tags: list[str], names: list[str], inside: bool = False) -> str:
        tag = chance.choice([*tags, "div", "section"])
        named = chance.choice(names) if tag in ("div", "section") or chance.random() < 0.4 else ""
        if not inside and chance.random() < 0.25:
            # Names tell nothing here; a list of links shows what it is by itself.
            return element(chance.choice(["div", "section"]), 0, links(chance.randint(3, 12)), chance.choice(["", "c1", "box"]))
        inner = chance.choice([lambda: links(chance.randint(2, 12)), lambda: words(2, 25),
                               lambda: paragraphs(0, 1, 3, 30), lambda: element("h3", 0, words(1, 4)) + links(4)])()
        return element(tag, 0, inner, named)

    def comments() -> str:
        one = lambda: element(chance.choice(["div", "article", "li", "p"]), 0, words(2, 60), chance.choice(["comment", "reply", ""]))
        return element(chance.choice(["section", "div"]), 0, element("h3", 0, words(1, 3)) * chance.randint(0, 1)
                       + "".join(one() for _ in range(chance.randint(1, 8))), chance.choice(["comments", "replies", "disqus"]))

    inner = [element("h1", 1, words(1, 12))] if chance.random() < 0.85 else []
    if inner and chance.random() < 0.3:
        # The article's own header.
        inner = [element("header", 1, inner[0] + paragraphs(1, 0, 1, 12), chance.choice(["", "header", "entry-header", "post-header"]))]
    for _ in range(chance.choice([0, 1, 2, 3, 5, 9, 15])):
        inner.append(chance.choice([lambda: paragraphs(1, 1, 4, 120), lambda: paragraphs(1, 1, 3, 12),
                                    lambda: element("h2", 1, words(1, 8)),
                                    lambda: element("ul", 1, "".join(element("li", 1, words(1, 20)) for _ in range(3))),
                                    lambda: element("blockquote", 1, words(5, 40))])())
    inner = inner or [paragraphs(1, 1, 1, 40)]
    if chance.random() < 0.3:
        # Sources and further links that belong to the text.
        listed = "".join(element("li", 1, f'<a href="#">{words(1, 12)}</a>' + chance.choice(["", " " + words(1, 6)]))
                         for _ in range(chance.randint(1, 12)))
        inner.insert(chance.randint(1, len(inner)), element("h2", 1, words(1, 3)) * chance.randint(0, 1)
                     + element(chance.choice(["ul", "ol"]), 1, listed))
    # Furniture also stands inside articles.
    for names in (["ad", "advert", "sponsored"], ["share", "social"], ["related", "newsletter", "promo"]):
        if chance.random() < 0.2:
            inner.insert(chance.randint(0, len(inner)), furniture(["aside"], names, inside=True))
    if chance.random() < 0.1:
        inner.append(comments())
    body = "".join(inner)
    tag = chance.choice(["article", "article", "article", "main", "div", "section"])
    # Some pages have their text directly in the body.
    bare = chance.random() < 0.15
    if not bare:
        body = container(tag, body, ["post", "content", "entry", "article", "story"], 0.8 if tag in ("div", "section") else 0.3)
    if not bare and chance.random() < 0.4:
        body = container(chance.choice(["main", "div"]), body, ["content", "main", "page", "wrapper"], 1)
    top = [furniture(["nav", "nav", "header"], ["menu", "nav", "navbar", "header", "breadcrumbs"])
           for _ in range(chance.randint(0, 2))]
    top += [furniture(["aside"], ["ad", "banner", "cookie", "consent", "notice", "popup", "login", "search"])
            for _ in range(chance.randint(0, 2))]
    low = [furniture(["aside"], ["sidebar", "related", "widget", "newsletter", "social"])
           for _ in range(chance.randint(0, 2))]
    low += [comments()] * (chance.random() < 0.35)
    low += [furniture(["footer"], ["footer", "copyright", "legal"])] * (chance.random() < 0.8)
    # Short forms and stray words are furniture; a form around the page is not.
    for part in (top, low):
        if chance.random() < 0.3:
            part.append(element("form", 0, words(1, 12), chance.choice(["", "search", "login", "newsletter"])))
        if chance.random() < 0.2:
            part.append(element("p", 0, chance.choice([words(1, 3), f'<a href="#">{words(1, 4)}</a>', "|"])))
    page = "".join(top) + body + "".join(low)
    return "<body>" + (element("form", 1, page) if chance.random() < 0.15 else page)


def training_nodes(pages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the nodes of made-up pages."""
    chance = random.Random(seed)
    rows, keep = [], []
    for _ in range(pages):
        nodes = _listed(read_tree(training_page(chance)))
        labelled = [i for i, node in enumerate(nodes) if node.keep is not None]
        rows.append(node_features(nodes)[labelled])
        keep += [nodes[i].keep for i in labelled]
    return np.concatenate(rows), np.array(keep, dtype=float)


@lru_cache(maxsize=1)
def fit_page_model(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    return fit_boosted_trees(*training_nodes(pages, seed), trees=70, depth=5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of ``pages`` (page_id, url, html), one row per row.

    Character references are decoded, white space inside a block is one space.
    A null or empty page has an empty text.
    """
    model = fit_page_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch.pop("html").tolist()
            text = [t for i in range(0, len(pages), PAGES_AT_ONCE)
                    for t in main_texts(pages[i:i + PAGES_AT_ONCE], model)]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInPandas(extract, schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
