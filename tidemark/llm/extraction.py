"""Extract the main text of web pages with boosted trees over DOM nodes.

Every block element of a page is judged by its subtree (text, links, tags per
character), its attribute tokens, its depth and its siblings.  One choice per
node alone could keep a paragraph of a dropped sidebar.  The nodes are therefore
decoded together: a node is kept only if its parent is, and of all such choices
the one with the highest total log-odds is taken.

The trees are trained on laid-out copies of a bounded sample of the pages: their
own paragraphs, placed in varying templates among menus, notices, adverts, forms
and comments whose place is known.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|aria-label|data-part)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HEAD_END = re.compile(r"(?=</head\b|<body\b)", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
#: Elements whose text is never part of a page's prose.  All that may stand in a head is among them or has no
#: text, so the head itself is not: its end tag and the body's start tag may be omitted, and any text is the body's.
SILENT = frozenset("script style noscript template textarea select button svg iframe object title math".split())
RAW = frozenset("script style textarea title noscript iframe".split())
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in attributes and tags that tell what a part of a page is for.
NAMES = {
    "content": "article content post entry story main text prose body",
    "menu": "nav navigation menu navbar breadcrumb toolbar tabs",
    "header": "header masthead logo topbar branding",
    "footer": "footer copyright colophon legal imprint",
    "sidebar": "sidebar aside widget related recommended trending rail complementary",
    "notice": "notice cookie consent alert banner popup modal warning",
    "advert": "ad ads advert advertisement promo sponsor sponsored adsense",
    "form": "form subscribe newsletter signup login search contact",
    "comments": "comment comments reply replies discussion respond disqus feedback",
}
KINDS = list(NAMES)
KIND_OF = {word: k for k, kind in enumerate(KINDS) for word in NAMES[kind].split()}
TAGS = ["p", "div", "section", "li", "ul", "table", "form", "h1"]


class Page:
    """Block elements of a page in document order, and its text by element and block."""

    def __init__(self, html: str) -> None:
        self.tag, self.parent, self.names = ["html"], [-1], [""]
        self.text: list[tuple[int, int, str, bool]] = []  # element, block, text, in a link
        self.block = 0
        stack, links, silent, at = [0], 0, "", 0
        while m := _MARKUP.search(html, at):
            if m.start() > at and not silent:
                self.text.append((stack[-1], self.block, unescape(html[at:m.start()]), links > 0))
            at = m.end()
            closing, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
            if not tag:
                continue
            tag = tag.lower()
            if silent:
                silent = "" if closing and tag in (silent, "head") or tag == "body" else silent
                if silent or closing:
                    continue
            if tag in SILENT and not closing and not attributes.endswith("/"):
                silent = tag
                if tag in RAW:  # what looks like markup in here is text
                    end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(html, at) or _HEAD_END.search(html, at)
                    silent, at = "", end.end() if end else len(html)
            elif tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                self.text.append((stack[-1], self.block, " ", False))
            elif tag in BLOCKS:
                self.block += 1
                links = 0
                if closing:
                    for depth in range(len(stack) - 1, 0, -1):
                        if self.tag[stack[depth]] == tag:
                            del stack[depth:]
                            break
                elif tag not in ("html", "hr"):
                    self._close_before(stack, tag)
                    self.tag.append(tag)
                    self.parent.append(stack[-1])
                    self.names.append(" ".join(v for _, v in _ATTRIBUTE.findall(attributes)) if attributes else "")
                    stack.append(len(self.tag) - 1)
        if at < len(html) and not silent:
            self.text.append((stack[-1], self.block, unescape(html[at:]), links > 0))

    def _close_before(self, stack: list[int], tag: str) -> None:
        """End elements that a start tag closes: an open paragraph, or the cell or entry before."""
        ends = CLOSED_BY_NEXT.get(tag, {"p"})
        for depth in range(len(stack) - 1, 0, -1):
            if (open_tag := self.tag[stack[depth]]) in ends:
                del stack[depth:]
            elif open_tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th"):
                break

    def features(self) -> np.ndarray:
        """One row of numbers per element."""
        n = len(self.tag)
        parent = self.parent
        chars, linked, parts = [0] * n, [0] * n, [0] * n
        size, depth, index, children = [1] * n, [0] * n, [0] * n, [0] * n
        for node, _, text, in_link in self.text:
            if length := len(text.strip()):
                chars[node] += length
                parts[node] += 1
                linked[node] += length * in_link
        for i in range(n - 1, 0, -1):
            up = parent[i]
            chars[up] += chars[i]
            linked[up] += linked[i]
            parts[up] += parts[i]
            size[up] += size[i]
        rows = []
        kinds: list[list[int]] = []
        total = chars[0] + 1
        for i in range(n):
            own = [0] * len(KINDS)
            for token in [self.tag[i], *_TOKEN.findall(self.names[i])] if self.names[i] else [self.tag[i]]:
                if (k := KIND_OF.get(token.lower())) is not None and self.tag[i] != "body":
                    own[k] = 1
            up = parent[i]
            if i:
                depth[i] = depth[up] + 1
                index[i] = children[up]
                children[up] += 1
                kinds.append([2 if a else min(b, 1) for a, b in zip(own, kinds[up])])
            else:
                kinds.append(own)
            c = chars[i]
            rows.append([math.log1p(c), c / total, linked[i] / (c + 1), size[i] / (c + 1) * 100, c / (parts[i] + 1),
                         depth[i], index[i], size[i], c / (chars[up] + 1) if i else 1.0,
                         *kinds[i], *(self.tag[i] == t for t in TAGS)])
        table = np.array(rows, np.float64)
        siblings = np.array([children[p] if p >= 0 else 1 for p in parent], np.float64)
        return np.column_stack([table, siblings])

    def kept_text(self, log_odds: np.ndarray) -> str:
        """Text of the elements kept by the best consistent choice, a line per block."""
        keep = decode(np.asarray(self.parent), log_odds)
        lines: list[str] = []
        last, pieces = -1, []
        for node, block, text, _ in self.text:
            if keep[node]:
                if block != last:
                    lines.append(" ".join("".join(pieces).split()))
                    last, pieces = block, []
                pieces.append(text)
        lines.append(" ".join("".join(pieces).split()))
        return "\n".join(line for line in lines if line)


def decode(parent: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Keep or drop each node so that no kept node has a dropped parent, at the highest total.

    Parents come before their children; the root is always kept.
    """
    up, odds = parent.tolist(), log_odds.tolist()
    kept, dropped = odds.copy(), [-x for x in odds]
    for i in range(len(up) - 1, 0, -1):
        kept[up[i]] += max(kept[i], dropped[i])
        dropped[up[i]] += dropped[i]
    keep = [True] * len(up)
    for i in range(1, len(up)):
        keep[i] = keep[up[i]] and kept[i] > dropped[i]
    return keep


def lay_out(paragraphs: list[str], others: list[str], rng: random.Random) -> str:
    """A page around an article, its other parts marked with ``data-part="drop"``.

    ``others`` are texts for the parts that are not the article.
    """
    some = lambda low, high: [rng.choice(others)[:rng.choice([30, 80, 300, 2000])] for _ in range(rng.randint(low, high))]

    def part(kind: str) -> str:
        tag = rng.choice({"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"],
                          "sidebar": ["aside", "div"], "form": ["form", "div"]}.get(kind, ["div", "section", "div"]))
        name = rng.choice(NAMES[kind].split())
        attribute = "" if tag not in ("div", "section", "ul") and rng.random() < 0.7 else (
            f'{rng.choice(["class", "id"])}="{name}{rng.choice(["", "", "-list", "-box", " box"])}"')
        if kind == "menu":
            inside = "".join(f'<li><a href="#">{escape(t[:25])}</a></li>' for t in some(3, 9))
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>"
        elif kind == "comments":
            inside = "".join(f"<{t}>{escape(x)}</{t}>" for x in some(1, 8) for t in [rng.choice(["p", "div", "li"])])
        else:
            inside = "".join(escape(x) if rng.random() < 0.4 else f"<p>{escape(x)}</p>" for x in some(1, 3))
        return f'<{tag} {attribute} data-part="drop">{inside}</{tag}>'

    body = [f"<h1>{escape(paragraphs[0][:60])}</h1>" if rng.random() < 0.8 else ""]
    for p in paragraphs:
        tag = rng.choice(["p"] * 12 + ["h2", "blockquote", "li", "div"])
        body.append(f"<{tag}>{escape(p)}</{tag}>")
        if rng.random() < 0.04:
            body.append(part(rng.choice(["advert", "notice", "form", "sidebar"])))
    tag = rng.choice(["article", "article", "main", "div", "section"])
    name = "" if tag in ("article", "main") and rng.random() < 0.6 else f' class="{rng.choice(NAMES["content"].split())}"'
    if rng.random() < 0.2:
        body.append(part("comments"))
    article = f"<{tag}{name}>{''.join(body)}</{tag}>"
    if rng.random() < 0.3:
        article = f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}">{article}</div>'
    before = [part(k) for k in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.5]
    after = [part(k) for k in ("comments", "sidebar", "form", "advert", "footer") if rng.random() < 0.5]
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def training_rows(pages: list[str], copies: int = 3, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels (1: belongs to the article) of the nodes of laid-out pages."""
    rng = random.Random(seed)
    blocks = []
    for html in pages:
        page = Page(html)
        lines = page.kept_text(np.ones(len(page.tag))).split("\n")
        blocks.append([x for x in lines if len(x) > 20] or ["Text of a page that has none."])
    others = [x for b in blocks for x in b]
    x, y = [], []
    for own in blocks * copies:
        page = Page(lay_out(own[:60], others, rng))
        dropped: list[bool] = []
        for i, names in enumerate(page.names):
            dropped.append("drop" in names or i > 0 and dropped[page.parent[i]])
        page.names = [n.replace('"drop"', "") for n in page.names]
        x.append(page.features())
        y.append(~np.array(dropped))
    return np.concatenate(x), np.concatenate(y).astype(float)


class Trees:
    """Boosted trees as arrays, so that a task judges all nodes of a batch at once."""

    def __init__(self, model) -> None:
        self.trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            nodes: list[tuple[int, float, int, int]] = []  # feature, threshold or value, left, right

            def add(node) -> int:
                at = len(nodes)
                nodes.append((-1, 0.0, at, at))
                if node.subtreeDepth() == 0:
                    nodes[at] = (0, node.prediction() * weight, at, at)
                else:
                    split = node.split()
                    nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
                return at

            add(tree._java_obj.rootNode())
            self.trees.append(tuple(np.array(c) for c in zip(*nodes)))
        self.depth = max(t.depth for t in model.trees)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, value, left, right in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                at = np.where(x[rows, feature[at]] <= value[at], left[at], right[at])
            total += value[at]
        return 2 * total


def fit_trees(spark: SparkSession, pages: DataFrame, html_col: str = "html", max_pages: int = 200,
              trees: int = 12, depth: int = 5) -> Trees:
    """Train on laid-out copies of at most ``max_pages`` pages, chosen by a hash of their text."""
    checkpoint_root(spark)
    html = pages.select(F.col(html_col).alias("html")).where(F.length("html") > 0)
    sample = [r.html for r in html.orderBy(F.xxhash64("html"), "html").limit(max_pages).collect()]
    x, y = training_rows(sample or ["<p>Text of a page that has none.</p>"])
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x.tolist(), y)], ["features", "label"])
    return Trees(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows.coalesce(2).checkpoint()))


def main_text(html: Column, trees: Trees) -> Column:
    """Main text of whole pages; empty for null, empty or textless ones."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for at in range(0, len(batch), 500):
                pages = [Page(h or "") for h in batch.iloc[at:at + 500]]
                rows = [p.features() for p in pages]
                odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                found += [p.kept_text(o) for p, o in zip(pages, odds)]
            yield pd.Series(found, dtype=object)
    return run(html)
