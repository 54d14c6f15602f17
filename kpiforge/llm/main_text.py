"""Main text of web pages: gradient-boosted trees over the features of block elements.

The trees give each element the chance that it belongs to the article. A decoding over the whole
page then picks the most likely consistent choice: nothing inside a dropped element is kept, and
an element is kept, dropped or only a way to kept ones.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.dom import Page, parse

# The trees are fitted on about this many pages, chosen by hash.
FITTED_PAGES = 400
TREES = 12
DEPTH = 4

# Words in tags, classes, ids and roles that sites use for the article and for what surrounds it.
MAIN_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright dialog "
    "disclaimer footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion "
    "recommended related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)

_TAGS = ("p", "h1", "li", "td", "div", "section")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FEATURES = 22


def features(page: Page) -> np.ndarray:
    """A row per element: subtree density, attribute words, depth and sibling statistics."""
    elements = page.elements
    n = len(elements)
    characters, linked, size = ([getattr(e, x) for e in elements] for x in ("characters", "linked", "characters"))
    size = [1] * n
    for i in range(n - 1, 0, -1):
        parent = elements[i].parent
        characters[parent] += characters[i]
        linked[parent] += linked[i]
        size[parent] += size[i]
    total = max(1, characters[0])
    rows, before = [], 0
    main_near, other_near = [99] * n, [99] * n
    for i, e in enumerate(elements):
        words = {e.tag, *e.tokens}
        main, other = len(words & MAIN_WORDS) if e.tag != "body" else 0, len(words & OTHER_WORDS)
        parent = max(e.parent, 0)
        main_near[i] = 0 if main else min(99, main_near[parent] + 1)
        other_near[i] = 0 if other else min(99, other_near[parent] + 1)
        siblings = max(1, elements[parent].children)
        rows.append(
            (
                characters[i],
                characters[i] / size[i],
                linked[i] / max(1, characters[i]),
                characters[i] / total,
                before / total,
                size[i],
                e.depth,
                e.children,
                siblings,
                characters[parent] / siblings,
                linked[parent] / max(1, characters[parent]),
                e.characters,
                main,
                other,
                main_near[i],
                other_near[i],
                e.tag in _HEADINGS,
                *(e.tag == t for t in _TAGS[:1] + _TAGS[2:]),
            )
        )
        before += e.characters
    return np.array(rows, float)


def _variant(page: Page, dice: random.Random) -> str:
    """The page's own blocks set in another layout, each part marked as main or other."""
    texts = [text.replace("&", "&amp;").replace("<", "&lt;") for _, text in page.blocks] or ["Some words.", "More words, and others."]
    long = sorted(texts, key=len, reverse=True)[: dice.randint(1, 12)]

    def pick(most: int) -> list[str]:
        return [" ".join(dice.choice(texts).split()[: dice.randint(1, most)]) for _ in range(dice.randint(1, 6))]

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="#">{t}</a></li>' for t in pick(4)) + "</ul>"

    def prose(most: int) -> str:
        return "".join(f"<p>{t}</p>" for t in pick(most))

    def other(names: str, body: str) -> str:
        name = dice.choice(names.split())
        tag = name if name in ("nav", "header", "footer", "aside", "form") else dice.choice(("div", "div", "section", "ul" if body.startswith("<li") else "div"))
        label = "" if tag == name and dice.random() < 0.7 else dice.choice((' class="{}"', ' id="{}"', ' class="site-{} wide"')).format(name)
        return f'<{tag}{label} data-part="other">{body}</{tag}>'

    above = [other("nav menu navbar navigation header breadcrumb", links()), other("header banner masthead", prose(5)), other("cookie notice alert consent", prose(25)), other("ad advert promo sponsored", prose(15))]
    below = [other("comments comment replies", prose(60)), other("footer copyright", prose(15)), other("aside sidebar related widget", links() + prose(20)), other("form newsletter search login subscribe", prose(10)), other("share social tags", links())]
    inside = other("ad related share promo newsletter", prose(20)) if dice.random() < 0.3 else ""
    body = [f"<h{dice.randint(1, 3)}>{dice.choice(texts)[:60]}</h1>", *(dice.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>")).format(t) for t in long)]
    body.insert(dice.randint(1, len(body)), inside)
    frame = dice.choice(("<article{}>", "<main{}>", '<div class="content"{}>', '<div id="post"{}>', '<div class="entry-text"{}>', "<div{}>", "<section{}>"))
    article = frame.format(' data-part="main"') + "".join(body) + f"</{frame[1:].split('{')[0].split(' ')[0]}>"
    if dice.random() < 0.4:
        article = f"<div>{article}{other('comments sidebar related', prose(40))}</div>"
    dice.shuffle(above)
    dice.shuffle(below)
    return "<body>" + "".join(above[: dice.randint(0, 4)]) + article + "".join(below[: dice.randint(0, 5)]) + "</body>"


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features and labels of elements with text: of each page if it has one article, and of its
    blocks in three other layouts."""
    for batch in batches:
        rows, labels = [], []
        for html in batch.column("html").to_pylist():
            page = parse(html or "")
            dice = random.Random(len(html or "") * 1_000_003 + len(page.blocks))
            marked = [parse(_variant(page, dice)) for _ in range(3)]
            articles = [e for e in page.elements if e.tag == "article"]
            if len(articles) == 1:
                for e in page.elements:
                    e.part = "main" if e.tag == "article" else "other" if e.tag in ("nav", "header", "footer", "aside", "form") or set(e.tokens) & OTHER_WORDS else ""
                marked.append(page)
            for known in marked:
                parts: list[str] = []
                for e, row in zip(known.elements, features(known), strict=True):
                    inherited = parts[e.parent] if parts else ""
                    parts.append("other" if inherited == "other" else e.part or inherited)
                    if parts[-1] and row[0] > 0:
                        rows.append(row)
                        labels.append(float(parts[-1] == "main"))
        flat = pa.array(np.concatenate(rows) if rows else np.zeros(0))
        columns = [pa.FixedSizeListArray.from_arrays(flat, _FEATURES).cast(pa.list_(pa.float64())), pa.array(labels, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["values", "label"])


@dataclass
class Tree:
    """A binary tree in arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def _tree(root, weight: float) -> Tree:
    nodes: list[list[float]] = []

    def add(node) -> int:
        place = len(nodes)
        nodes.append([0, 0.0, place, place, weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[place][:2] = split.featureIndex(), split.threshold()
            nodes[place][2] = add(node.leftChild())
            nodes[place][3] = add(node.rightChild())
        return place

    add(root)
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes, strict=True))
    return Tree(feature.astype(int), threshold, left.astype(int), right.astype(int), value)


def fit_trees(pages: DataFrame) -> list[Tree]:
    """Boosted trees fitted on a bounded number of ``pages`` (page_id, html)."""
    share = min(1.0, FITTED_PAGES / max(1, pages.count()))
    chosen = pages.filter(F.pmod(F.xxhash64("page_id", "html"), F.lit(1_000_000)) < int(share * 1_000_000)).select("html")
    rows = chosen.mapInArrow(_examples, "values array<double>, label double").coalesce(4).checkpoint()
    if rows.isEmpty():
        return []
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows.select(array_to_vector("values").alias("features"), "label"))
    return [_tree(tree._call_java("rootNode"), weight) for tree, weight in zip(trees.trees, trees.treeWeights, strict=True)]


def chances(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """The chance that each row's element belongs to the article."""
    total = np.zeros(len(rows))
    for tree in trees:
        at = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            lower = rows[np.arange(len(rows)), tree.feature[at]] <= tree.threshold[at]
            at = np.where(lower, tree.left[at], tree.right[at])
        total += tree.value[at]
    return 1 / (1 + np.exp(-2 * total))


def decode(page: Page, chance: np.ndarray) -> list[bool]:
    """Which elements' own text to keep: the most likely choice without contradictions.

    An element is kept (its children are kept or dropped), dropped (so are all in it) or a way
    (without kept text of its own; its children are anything).
    """
    elements = page.elements
    kept = -np.log(np.clip(chance, 1e-6, 1))
    dropped = -np.log(np.clip(1 - chance, 1e-6, 1))
    way = [dropped[i] if e.characters else 0.05 for i, e in enumerate(elements)]
    kept, dropped = kept.tolist(), dropped.tolist()
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        kept[parent] += min(kept[i], dropped[i])
        way[parent] += min(kept[i], dropped[i], way[i])
        dropped[parent] += dropped[i]
    states = ["way" if way[0] <= dropped[0] else "dropped"]
    for i, e in enumerate(elements[1:], 1):
        above = states[e.parent]
        if above == "dropped" or dropped[i] <= kept[i] and (above == "kept" or dropped[i] <= way[i]):
            states.append("dropped")
        else:
            states.append("way" if above == "way" and way[i] < kept[i] else "kept")
    return [state == "kept" for state in states]


def _extract(trees: list[Tree], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 128):
            part = batch.slice(low, 128)
            pages = [parse(html or "") for html in part.column("html").to_pylist()]
            rows = [features(page) for page in pages]
            found = np.split(chances(trees, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            texts = []
            for page, chance in zip(pages, found, strict=True):
                keep = decode(page, chance)
                texts.append("\n".join(text for element, text in page.blocks if keep[element]))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """page_id, url and the main text of every page.

    Blocks of the article follow in page order, one per line, each with single spaces. A NULL or
    empty page, and one without an article, has an empty text. Repeated rows stay; only page_id,
    url and html are read.
    """
    return pages.select("page_id", "url", "html").mapInArrow(partial(_extract, trees), "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in characters."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    return extract_main_text(pages, fit_trees(pages)).withColumn("n_chars", F.length("text").cast("long"))
