"""Main text of web pages, by boosted trees over the nodes of the document tree.

Every block element, and every run of text directly in one, is a node. Boosted trees
judge from its size, links, names, depth, ancestors and siblings whether a node holds
main text. The nodes kept are the best choice in which none lies under one that was
dropped: a node pays for itself with what its kept children are worth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoguard.llm.layouts import MAIN, made_up_page
from thermoguard.llm.storage import stored, table

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base head link meta noframes noscript script style template title".split())
SILENT = frozenset("script style title noscript template svg iframe object select textarea button".split())
# Elements that end an open one of the same group.
ENDS = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td"}
GOOD_TAGS, BAD_TAGS = frozenset(["article", "main"]), frozenset(["nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"])
GOOD_NAMES = re.compile(r"\b(content|article|post|entry|story|main|body|text)", re.I)
BAD_NAMES = re.compile(r"(\bads?\b|advert|sponsor|promo|banner|side-?bar|widget|related|recommend|share|social|\btags?\b|author|breadcrumb|cookie|consent|notice|alert|popup|modal|newsletter|subscri|comment|disqus|respon|repl(y|ies)|\bmenu|\bnav|foot|header|copyright|links|login|bottom)", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?]")


class PageTree(HTMLParser):
    """Nodes in page order: parallel lists of parent, element, names and text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.text, self.links = [-1], ["html"], [""], [""], [0]
        self.open, self.silent, self.in_head, self.in_link, self.run = [0], "", False, False, -1
        self.feed(html)
        self.close()

    def _add(self, tag: str, names: str) -> int:
        for row, value in ((self.parent, self.open[-1]), (self.tag, tag), (self.names, names), (self.text, ""), (self.links, 0)):
            row.append(value)
        return len(self.tag) - 1

    def handle_starttag(self, tag, attrs):
        if self.in_head and (tag == "body" or not self.silent and tag not in HEAD):
            self.in_head, self.silent = False, ""  # </head> may be left out
        if self.silent:
            return
        if tag == "head":
            self.in_head = True
        elif tag in SILENT or self.in_head and tag not in VOID:
            self.silent = tag
        elif self.in_head:
            return
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.in_link = True
        elif tag not in INLINE:
            self.run, self.in_link = -1, False
            if tag in ("html", "body") or tag in VOID:
                return
            if group := ENDS.get(tag):
                top = self.tag[self.open[-1]]
                if ENDS.get(top) == group:
                    self.open.pop()
            self.open.append(self._add(tag, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in INLINE:
            self.handle_starttag(tag, attrs)
            self.in_link = self.in_link and tag != "a"

    def handle_endtag(self, tag):
        if self.in_head and tag in ("head", "body", "html"):
            self.in_head, self.silent = False, ""
        elif self.silent:
            self.silent = "" if tag == self.silent or tag in ("body", "html") else self.silent
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self.run, self.in_link = -1, False
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.tag[self.open[i]] == tag), 0)
            if at:
                del self.open[at:]

    def handle_data(self, data):
        if self.silent or self.run < 0 and not data.strip():
            return
        self.in_head = False
        if self.run < 0:
            self.run = self._add("", "")
        self.text[self.run] += data
        self.links[self.run] += len(data) * self.in_link


def node_features(tree: PageTree) -> np.ndarray:
    """A row of numbers for each node."""
    n = len(tree.tag)
    parent = np.array(tree.parent)
    own = np.zeros((n, 5))  # characters, those in links, punctuation, runs of text, paragraphs
    flags = np.zeros((n, 8))
    for i, (tag, names, text) in enumerate(zip(tree.tag, tree.names, tree.text, strict=True)):
        if not tag:
            own[i, :4] = len(text), tree.links[i], len(_PUNCTUATION.findall(text)), 1
        own[i, 4] = tag == "p"
        flags[i] = (tag in GOOD_TAGS, tag in BAD_TAGS, bool(names and GOOD_NAMES.search(names)), bool(names and BAD_NAMES.search(names)), tag == "p", tag[:1] == "h" and tag[1:].isdigit(), tag in ("ul", "ol", "li"), not tag)
    total, depth, above = own.copy(), np.zeros(n), np.zeros((n, 4))
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        above[i] = above[p] + flags[p, :4]
    before = np.concatenate([[0], np.cumsum(own[:, 0])[:-1]])
    size, page = np.maximum(total[:, 0], 1), max(total[0, 0], 1)
    siblings = np.bincount(parent[1:], minlength=n)
    return np.column_stack([
        np.log1p(total), total[:, 1] / size, total[:, 2] / size, total[:, 0] / np.maximum(total[:, 3], 1), size / page, before / page,
        (before + total[:, 0]) / page, size / size[parent], depth, siblings, siblings[parent], flags, flags[parent], above,
    ])


class PageModel:
    """Boosted trees as arrays, one row for each tree."""

    def __init__(self, fitted):
        self.weights = np.array(fitted.treeWeights)
        self.trees = [self._flat(t._java_obj.rootNode()) for t in fitted.trees]

    @staticmethod
    def _flat(root) -> tuple[np.ndarray, ...]:
        rows, todo = [], [(root, -1, 0)]
        while todo:
            node, parent, side = todo.pop()
            if parent >= 0:
                rows[parent][2 + side] = len(rows)
            if node.subtreeDepth() > 0:
                rows.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
                todo += [(node.leftChild(), len(rows) - 1, 0), (node.rightChild(), len(rows) - 1, 1)]
            else:
                rows.append([0, np.inf, len(rows), len(rows), node.prediction()])
        feature, threshold, left, right, value = map(np.array, zip(*rows, strict=True))
        return feature.astype(int), threshold, left.astype(int), right.astype(int), value

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees, strict=True):
            at = np.zeros(len(x), dtype=int)
            while True:
                to = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
                if (to == at).all():
                    break
                at = to
            out += 2 * weight * value[at]
        return out


def kept_nodes(parent: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which every kept node's parent is kept."""
    worth = log_odds.copy()
    for i in range(len(worth) - 1, 0, -1):
        if worth[i] > 0:
            worth[parent[i]] += worth[i]
    kept = worth > 0
    for i in range(1, len(kept)):
        kept[i] &= kept[parent[i]]
    return kept


def fit_page_model(spark: SparkSession, *, pages: int = 1500, trees: int = 24) -> PageModel:
    """Learn from ``pages`` made-up pages whose main text is known."""

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                tree = PageTree(made_up_page(int(seed)))
                label = np.array([float(MAIN in t) for t in tree.text])
                for i in range(len(label) - 1, 0, -1):
                    label[tree.parent[i]] = max(label[tree.parent[i]], label[i])
                yield pd.DataFrame({"x": list(node_features(tree)), "label": label})

    rows = stored(spark.range(0, pages, 1, 6).mapInPandas(examples, "x array<double>, label double"), "page_text")
    learner = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=1, cacheNodeIds=False)
    return PageModel(learner.fit(rows.select(array_to_vector("x").alias("features"), "label")))


def main_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """Add ``text`` to ``pages`` (html), replacing a column of that name.

    Blocks of main text are joined by an empty line; white space inside a block becomes
    one space. Null and empty pages, and pages without main text, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 64):
                trees = [PageTree(h or "") for h in batch.iloc[at : at + 64]]
                features = list(map(node_features, trees))
                odds = np.split(shared.value.log_odds(np.concatenate(features)), np.cumsum(list(map(len, features)))[:-1])
                for tree, own in zip(trees, odds, strict=True):
                    blocks = [" ".join(t.split()) for t, keep in zip(tree.text, kept_nodes(tree.parent, own), strict=True) if keep]
                    texts.append("\n\n".join(filter(None, blocks)))
            yield pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_texts(table(spark, data_dir, "pages"), fit_page_model(spark))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
