"""Extract the main text of web pages with boosted trees over their block structure.

Every block of a page, and every run of text in one, gets the probability that it
holds main text. The choice for the page is the most probable one without
contradictions: a block that is left out takes all it contains with it, and a block
with kept parts is kept. It is found from the innermost blocks outwards.

The trees are trained on generated pages whose main text is known: articles in many
layouts among menus, headers, footers, side columns, adverts, notices, forms and
reader comments, with random texts. Some articles have no block of their own, and some lie
in forms, layout tables or blocks with misleading names. Repeated rows each get their text. NULL and empty pages give an empty text.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tardy.llm.page_nodes import FEATURES, features, parse

#: Parts of generated pages beside the article: how they are written, and with what inside.
SURROUNDINGS = [
    (['<nav>', '<div class="menu">', '<ul id="navigation">', '<div class="breadcrumbs">', '<div role="navigation">', '<nav class="pagination">'], "links"),
    (['<header>', '<div class="site-header">', '<div id="masthead">', '<div class="banner">'], "short"),
    (['<aside>', '<div class="sidebar">', '<div id="related">', '<div class="widget">', '<aside class="more">', '<div class="share">', '<div class="social">'], "mixed"),
    (['<div class="ad">', '<div class="advert">', '<div id="promo">', '<div class="sponsored">', '<aside class="ads">', '<p class="ad">'], "text"),
    (['<div class="notice">', '<div id="cookie-consent">', '<div class="alert">', '<div role="dialog" class="popup">', '<p class="cookie-notice">'], "text"),
    (['<form>', '<form class="search">', '<div class="newsletter">', '<form id="login">', '<div class="subscribe">'], "form"),
    (['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<ol class="commentlist">', '<div class="comment">'], "comments"),
    (['<footer>', '<div class="footer">', '<div id="page-footer">', '<div class="copyright">', '<div class="legal">'], "short"),
]
ARTICLES = ['<article>', '<main>', '<div class="content">', '<div id="article-body">', '<div class="post">', '<section class="entry-content">',
            '<div class="story">', '<div>', '<article class="post">', '<div itemprop="articleBody">']
#: Names of layouts that hold the article although they speak of other parts.
MISLEADING = ["has-sidebar", "layout-with-sidebar", "ad-free", "no-ads", "comments-enabled", "with-menu", "header-fixed", "sticky-footer", "search-open",
              "comment-guide", "share-on", "privacy-report", "form-page", "related-left", "no-cookie-banner", "menu-story", "aspnetForm", "newsletter-text"]


def _words(rng: random.Random, most: int) -> str:
    return " ".join("x" * rng.randint(1, 11) for _ in range(rng.randint(1, most)))


def _misnamed(rng: random.Random, start: str) -> str:
    """A start tag with one more name that speaks of another part."""
    name = rng.choice(MISLEADING)
    if 'class="' in start:
        return start.replace('class="', f'class="{name} ')
    return start.replace(">", f' {rng.choice(["class", "id"])}="{name}">', 1)


def _closed(start: str, inside: str) -> str:
    return f"{start}{inside}</{start[1:].split()[0].rstrip('>')}>"


def _inside(rng: random.Random, kind: str) -> str:
    links = "".join(f'<li><a href="/{i}">{_words(rng, 3)}</a></li>' for i in range(rng.randint(2, 9)))
    if kind == "links":
        return rng.choice([f"<ul>{links}</ul>", links, links.replace("<li>", "").replace("</li>", " ")])
    if kind == "form":
        return f"{rng.choice(['', '<label>'])}{_words(rng, 6)} <input name=q><button>{_words(rng, 2)}</button>"
    if kind == "comments":
        return "".join(rng.choice([f"<p>{_words(rng, 60)}</p>", f'<div class="comment"><b>{_words(rng, 2)}</b><p>{_words(rng, 60)}</p></div>',
                                   f"<li>{_words(rng, 50)}</li>"]) for _ in range(rng.randint(1, 5)))
    if kind == "mixed":
        return rng.choice([f"<h3>{_words(rng, 4)}</h3><ul>{links}</ul>", f"<p>{_words(rng, 40)}</p>", _words(rng, 25)])
    return rng.choice(["", "<p>", "<p>"]) + _words(rng, 30 if kind == "text" else 14)


def _part(rng: random.Random, starts: list[str], kind: str) -> str:
    start, inside = rng.choice(starts), _inside(rng, kind)
    return _closed(start, inside.removeprefix("<p>") if start.startswith("<p") else inside)  # a paragraph ends the one around it


def _article(rng: random.Random) -> str:
    """An article whose text consists of the letter m."""
    parts = [f"<h1>{_words(rng, 10)}</h1>"] * (rng.random() < 0.85)
    for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
        text = _words(rng, rng.choice([3, 20, 80, 200]))
        parts.append(rng.choice([f"<p>{text}</p>"] * 9 + [f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{_words(rng, 8)}</h2>", f"<blockquote>{text}</blockquote>",
                                 f"<ul><li>{_words(rng, 12)}</li><li>{_words(rng, 12)}</li></ul>", f'<p>{text} <a href="/">{_words(rng, 4)}</a></p>',
                                 f"<table><tr><td>{_words(rng, 5)}</td><td>{_words(rng, 5)}</td></tr></table>", f"<pre>{text}</pre>", f"<div>{text}</div>"]))
    return "".join(parts or [f"<p>{_words(rng, 60)}</p>"]).replace("x", "m")


def generated_page(rng: random.Random) -> str:
    """A page whose main text consists of the letter m and whose other text of the letter x."""
    before = [_part(rng, starts, kind) for starts, kind in SURROUNDINGS[:6] if rng.random() < 0.45]
    after = [_part(rng, starts, kind) for starts, kind in SURROUNDINGS[2:] if rng.random() < 0.45]
    rng.shuffle(before)
    body = _article(rng)
    if rng.random() < 0.35:
        inner = _part(rng, *rng.choice(SURROUNDINGS[2:7]))
        cut = body.find("<p>", rng.randint(0, len(body)))
        body = f"{body[:cut]}{inner}{body[cut:]}" if cut > 0 and "<b>" not in body else body + inner
    # A few words in a misnamed block could as well be a notice.
    long = body.count("m") > 400
    misnamed = lambda start, chance: _misnamed(rng, start) if long and rng.random() < chance else start
    if long and rng.random() < 0.2:
        cut = body.find("<p>")
        body = f"{body[:cut]}{_closed(_misnamed(rng, '<div>'), body[cut:])}" if cut >= 0 else body
    article = body if long and rng.random() < 0.2 else _closed(misnamed(rng.choice(ARTICLES), 0.25), body)
    if rng.random() < 0.4:
        start = misnamed(rng.choice(['<div class="wrapper">', '<div id="page">', "<main>", "<div>", "<form>"]), 0.4)
        article = _closed(start, article + after.pop() if after and rng.random() < 0.7 else article)
    if rng.random() < 0.12:
        side = _closed(rng.choice(["<td>", '<td class="menu">', '<td width="150">']), _inside(rng, "links"))
        article = f"<table><tr>{side}<td>{article}</td></tr></table>"
    everything = f"{''.join(before)}{article}{''.join(after)}"
    if rng.random() < 0.08:
        everything = _closed(misnamed("<form>", 0.5), everything)
    body_tag = misnamed("<body>", 0.2)
    return f"<html><head><title>{_words(rng, 5)}</title></head>{body_tag}{everything}</body></html>"


@lru_cache(maxsize=1)
def fit_trees(spark: SparkSession, pages: int = 2000, trees: int = 16, depth: int = 6, seed: int = 7) -> list[np.ndarray]:
    """Boosted trees as tables with a row per node: feature, threshold, left, right, value. They are fitted once per session."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        nodes, texts = parse(generated_page(rng))
        main = ["m" in text for text in texts]
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i][0]] |= main[i]
        rows += [(*map(float, row), float(m)) for row, m in zip(features(nodes, {}), main)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*FEATURES, "label"])).coalesce(1)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))
    return [_tree_table(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]


def _tree_table(root, weight: float) -> np.ndarray:
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, np.inf, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = [split.featureIndex(), split.threshold()]
            rows[at][2:4] = [add(node.leftChild()), add(node.rightChild())]
        return at

    add(root)
    return np.array(rows)


def main_odds(rows: np.ndarray, trees: list[np.ndarray]) -> np.ndarray:
    """Log odds of main text for every row of features."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for tree in trees:
        at, feature, left, right = np.zeros(len(rows), np.int64), *(tree[:, i].astype(np.int64) for i in (0, 2, 3))
        while (feature_at := left[at] != at).any():
            low = rows[every, feature[at]] <= tree[at, 1]
            at = np.where(feature_at, np.where(low, left[at], right[at]), at)
        total += tree[at, 4]
    return 2 * total


def choose(nodes: list[list], odds: list[float]) -> list[bool]:
    """The most probable choice of nodes in which every kept node lies in a kept one."""
    gain = list(odds)
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i][0]] += gain[i]
    kept = [gain[0] > 0] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i][0]] and gain[i] > 0
    return kept


def _extract(trees) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[bool, int]] = {}
        for whole in batches:
            for start in range(0, whole.num_rows, 128):
                batch = whole.slice(start, 128)
                parsed = [parse(html or "") for html in batch.column("html").to_pylist()]
                rows = [row for nodes, _ in parsed for row in features(nodes, known)]
                odds, at, found = main_odds(np.array(rows, float), trees.value).tolist(), 0, []
                for nodes, texts in parsed:
                    kept = choose(nodes, odds[at:at + len(nodes)])
                    found.append(" ".join(text for text, keep in zip(texts, kept) if keep and text))
                    at += len(nodes)
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                                 ["page_id", "url", "text"])
    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``; blocks are joined by one blank."""
    spark = pages.sparkSession
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    trees = spark.sparkContext.broadcast(fit_trees(spark))
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(trees), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
