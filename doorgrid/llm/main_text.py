"""The main text of web pages, without menus, adverts, comments and the like.

Gradient-boosted trees give each node of a page, elements and runs of text alike,
the odds that it holds main text. Decisions are then taken for the whole tree: a
node can only be kept with its parent, so of all choices without contradiction the
one with the best sum of log odds is found from the leaves upward.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from doorgrid.llm.page_lessons import MARK, PageWriter
from doorgrid.llm.page_tree import PageTrees, describe
from doorgrid.llm.scratch import stored

#: The model learns from so many made-up pages, written in packs, with so many trees of this depth.
LESSONS, PACK, TREES, DEPTH = 1500, 50, 30, 5
#: Characters of pages that are read together.
TOGETHER = 1 << 21

#: A tree as feature, threshold, left, right and value of each node; a leaf leads to itself.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def labelled_nodes(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all nodes of pages with marked main text, and whether there is any in them."""
    trees = PageTrees()
    for page in pages:
        trees.add(page)
    label = np.zeros(len(trees.parent))
    for node, _, text in trees.runs:
        trees.chars[node] -= text.count(MARK)
        while MARK in text and node >= 0 and not label[node]:
            label[node], node = 1, trees.parent[node]
    return describe(trees), label


def _read_tree(text: str) -> Tree:
    """A fitted tree from Spark's description of it, in which branches are indented."""
    lines = [line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)]
    nodes: list[list[float]] = []

    def read(at: int) -> int:
        me = len(nodes)
        if lines[at].startswith("Predict"):
            nodes.append([0, 0, me, me, float(lines[at].split(":")[1])])
            return at + 1
        feature, threshold = re.match(r"If \(feature (\d+) <= (.+)\)", lines[at]).groups()
        nodes.append([int(feature), float(threshold), me + 1, 0, 0])
        at = read(at + 1)
        nodes[me][3] = len(nodes)
        return read(at + 1)

    read(0)
    feature, threshold, left, right, value = np.array(nodes).T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for seed in batch.column("id").to_pylist():
            writer = PageWriter(seed)
            features, label = labelled_nodes([writer.page() for _ in range(PACK)])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(features.astype(float).ravel()), features.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([lists, pa.array(label)], ["features", "label"])


def learn(spark: SparkSession) -> list[Tree]:
    """Boosted trees from made-up pages, which are written and described by the executors."""
    nodes = stored(spark.range(0, LESSONS // PACK, 1, 4).mapInArrow(_lessons, "features array<double>, label double"))
    lessons = nodes.select(array_to_vector("features").alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=5).fit(lessons)
    trees = [_read_tree(tree.toDebugString) for tree in model.trees]
    return [(*tree[:4], tree[4] * weight) for tree, weight in zip(trees, model.treeWeights)]


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    rows, total = np.arange(len(features)), np.zeros(len(features))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(features), int)
        for _ in range(DEPTH):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 2 * total


def kept_nodes(parent: list[int], odds: np.ndarray, is_run: np.ndarray) -> np.ndarray:
    """The choice of nodes with the best sum of log odds in which every kept node's parent is kept.

    An element is kept with one of its children at least, the best if none is worth it alone.
    """
    n, gain, runs = len(parent), odds.tolist(), is_run.tolist()
    within, best = [0.0] * n, [-1] * n
    for i in range(n - 1, -1, -1):
        if not runs[i]:
            gain[i] += within[i] or (gain[best[i]] if best[i] >= 0 else -np.inf)
        p = parent[i]
        if p >= 0:
            within[p] += max(0.0, gain[i])
            if best[p] < 0 or gain[i] >= gain[best[p]]:
                best[p] = i
    kept = [False] * n
    for i, p in enumerate(parent):
        kept[i] = gain[i] > 0 if p < 0 else kept[p] and (gain[i] > 0 or best[p] == i)
    return np.array(kept, bool)


def main_texts(trees: list[Tree], pages: list[str | None]) -> list[str]:
    """The main text of each page: its kept blocks, each with single spaces, with an empty line between."""
    nodes = PageTrees()
    for page in pages:
        nodes.add(page or "")
    features = describe(nodes)
    kept = kept_nodes(nodes.parent, log_odds(trees, features), features[:, 0] == 1)
    page_of = np.searchsorted(nodes.pages, [node for node, _, _ in nodes.runs], "right") - 1
    blocks: dict[int, list[str]] = {}
    owner: dict[int, int] = {}
    for (node, block, text), page in zip(nodes.runs, page_of.tolist()):
        if kept[node]:
            blocks.setdefault(block, []).append(text)
            owner[block] = page
    out: list[list[str]] = [[] for _ in pages]
    for block, parts in blocks.items():
        out[owner[block]].append(" ".join("".join(parts).split()))
    return ["\n\n".join(lines) for lines in out]


def extract_main_text(pages: DataFrame, trees: list[Tree] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    Character references are decoded. A null or empty page, and one without main
    text, gives an empty text. Rows with nulls and repeated rows come back one for
    one; further columns are left out.
    """
    if trees is None:
        trees = learn(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column("html")
            sizes = np.cumsum([len(h.as_buffer()) if h.is_valid else 0 for h in html])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    part = batch.slice(a, b - a)
                    texts = main_texts(trees, part.column("html").to_pylist())
                    lengths = pa.array([len(t) for t in texts], pa.int64())
                    yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
