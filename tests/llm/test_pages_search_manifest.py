"""Main text of pages, ranked search and the dataset manifest, against plain versions of themselves."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import Counter

import numpy as np
import pytest

from doorgrid.llm import ranked_search
from doorgrid.llm.main_text import extract_main_text, kept_nodes, labelled_nodes, learn, log_odds, main_texts
from doorgrid.llm.manifest import fold, merkle_paths, record_digest
from doorgrid.llm.page_lessons import MARK, PageWriter
from doorgrid.llm.page_tree import PageTrees
from doorgrid.llm.queries import dataset_manifest, documents_for_items, page_texts
from doorgrid.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---------------------------------------------------------------- main text

@pytest.fixture(scope="module")
def trees(spark):
    return learn(spark)


def test_most_main_text_of_unseen_layouts_is_found(trees):
    writer = PageWriter(12345)
    pages = [writer.page() for _ in range(300)]
    features, _ = labelled_nodes(pages)
    nodes = PageTrees()
    for page in pages:
        nodes.add(page)
    kept = kept_nodes(nodes.parent, log_odds(trees, features), features[:, 0] == 1)
    right = sum(len(t) for n, _, t in nodes.runs if kept[n] and MARK in t)
    assert right / sum(len(t) for n, _, t in nodes.runs if kept[n]) > 0.97
    assert right / sum(len(t) for _, _, t in nodes.runs if MARK in t) > 0.88


def test_kept_nodes_are_the_best_choice_without_contradiction():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = 9
        parent = [-1, *(int(rng.integers(0, i)) for i in range(1, n))]
        is_run = np.array([i not in parent for i in range(n)])
        odds = rng.normal(size=n)

        def worth(choice: int) -> float:
            on = [choice >> i & 1 for i in range(n)]
            if any(on[i] and parent[i] >= 0 and not on[parent[i]] for i in range(n)):
                return -math.inf
            if any(on[i] and not is_run[i] and not any(on[j] for j in range(n) if parent[j] == i) for i in range(n)):
                return -math.inf
            return sum(o for o, x in zip(odds, on) if x)

        kept = kept_nodes(parent, odds, is_run)
        assert worth(sum(int(x) << i for i, x in enumerate(kept))) == pytest.approx(max(map(worth, range(1 << n))))


def test_text_of_odd_pages(spark, trees):
    article = "<article><h1>A  title</h1><p>One &amp; <b>two</b>,<br>th<i>r</i>ee &#233;&lt;p&gt;<p>Next\n line</article>"
    pages = [
        (1, "u", f"<html><body><nav><a href=x>Home</a></nav>{article}<footer>&copy; me</footer><script>var a='<p>no</p>'</script></body></html>"),
        (1, "u", f"<html><body><nav><a href=x>Home</a></nav>{article}<footer>&copy; me</footer><script>var a='<p>no</p>'</script></body></html>"),
        (2, None, None), (None, "u", ""), (3, "u", "<!-- only a comment"), (4, "u", f"<body>{article}<p"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as text", "1 as n_chars")
    found = sorted(map(tuple, extract_main_text(table, trees).collect()), key=repr)
    text = "A title\n\nOne & two, three é<p>\n\nNext line"
    want = [(1, "u", text), (1, "u", text), (2, None, ""), (None, "u", ""), (3, "u", ""), (4, "u", text)]
    assert found == sorted(((*row, len(row[2])) for row in want), key=repr)
    assert extract_main_text(table.limit(0), trees).count() == 0


def test_blocks_come_in_page_order_and_whole(trees):
    lines = [f"Line {i} of a long text, which has many words." for i in range(3000)]
    page = "<body><div class=menu><a href=x>a</a></div><main><div>" + "".join(f"<p>{x}</p>" for x in lines) + "</div></main></body>"
    assert main_texts(trees, [page, None]) == ["\n\n".join(lines), ""]


def test_every_page_has_its_text(spark, small_dir):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    found = page_texts(spark, small_dir).collect()
    assert {r["page_id"] for r in found} == set(pages) and len(found) == len(pages)
    for r in found:
        assert r["n_chars"] == len(r["text"]) > 0 and r["url"] == pages[r["page_id"]]["url"]
        assert "track(" not in r["text"] and "©" not in r["text"]


# ---------------------------------------------------------------- ranked search

def _terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def _ranked(documents, items, k=10):
    counts = [(doc, Counter(_terms(text))) for doc, text in documents]
    n = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in _terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in asked if df[t]}
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(1, words)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(heapq.nsmallest(k, scores), 1)]
    return sorted(out, key=repr)


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "日本", "X1"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 40), p=weights / weights.sum())) for _ in range(700)]
    documents = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (900, texts[5]), (None, texts[7]), (901, None), (902, " .,\n"), (903, "w1, W1;w2 " * 5000)]
    items = [(1, "w3 w50 w12"), (1, "W7"), (2, "été x1"), (3, "日本"), (4, None), (5, "nowhere"), (None, "w59"), (6, " ".join(vocabulary))]
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, term string").repartition(3)
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    want = _ranked(documents, items)
    assert sorted(map(tuple, best_documents(docs, queries).collect()), key=repr) == want
    # Small segments and blocks of queries take the same rows through other paths.
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", 20)
    assert sorted(map(tuple, best_documents(docs, queries).collect()), key=repr) == want
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0


def test_items_find_what_scoring_all_documents_finds(spark, small_dir):
    documents, items = (spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, documents_for_items(spark, small_dir).collect()), key=repr) == _ranked(documents, items)


# ---------------------------------------------------------------- manifest

def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_paths_lead_to_the_root_of_a_plain_tree(spark):
    sizes = {None: 1, "": 17, "a": 5000, "b": 16, "é": 257, **{f"s{i:02}": 1 for i in range(20)}}
    rows = [(3 * i - 700 if source == "a" else i * 1000, source) for source, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame([(*r, "x", "x") for r in rows], "doc_id long, source string, tree string, path string").drop("path")
    leaves = leaves.withColumn("leaf", record_digest(*(leaves[c] for c in ("doc_id", "source")))).repartition(5)
    found = merkle_paths(leaves)
    found = found.withColumn("folded", fold(found["leaf"], found["path"])).collect()
    assert len(found) == len(rows)

    def leaf(doc, source):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source)))

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: _tree([leaf(d, s) for d, other in sorted(rows, key=lambda r: r[0]) if other == s]) for s in order}
    root = _tree([subroots[s] for s in order])
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf(r["doc_id"], r["source"]), subroots[r["source"]], root, root)


def test_copies_and_missing_ids(spark):
    rows = [(1, "a", "11"), (1, "a", "11"), (1, "a", "22"), (2, "a", "33"), (None, "a", "44"), (1, "b", "55")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    found = merkle_paths(leaves)
    led = found.withColumn("led", fold(found["leaf"], found["path"]) == found["root"]).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["led"]) for r in led), key=repr) == sorted(
        [(1, "11", True), (1, "11", True), (1, "22", False), (2, "33", True), (None, "44", None), (1, "55", True)], key=repr
    )
    assert merkle_paths(leaves.limit(0)).count() == 0


def test_only_changed_documents_fail(spark, small_dir):
    found = dataset_manifest(spark, small_dir).collect()
    assert len({r["root"] for r in found}) == 1 and {r["verified"] for r in found} == {True, False}
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)
    assert len(found) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
