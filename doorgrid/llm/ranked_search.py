"""The best documents for each of many queries, by weighted words.

Documents lie in segments of neighbouring ids. A segment keeps, for each word that
any query uses, a posting list of the documents that hold it, and over the impacts
in these lists a sparse table that tells the largest impact between any two places.

A query looks at intervals of a segment's documents, the most promising first.
The sum of its words' largest impacts there bounds the score of every document
inside. The interval is split at the document with the largest impact: the few
documents around it are scored, and what lies left and right gets bounds of its own.
The search ends when no bound reaches the worst of the best documents so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from doorgrid.llm.batches import Prefixes, ragged, word_slices, word_spans
from doorgrid.llm.scratch import stored

#: Documents in a segment, and neighbours that are scored together.
SEGMENT_ROWS, GROUP = 16384, 64
#: Words of queries that are searched for at once.
QUERY_WORDS = 1_000_000
#: Words that no query uses are left out by a table of so many bits, whatever the number of queries.
FILTER_BITS = 23

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_SEGMENT = "terms array<long>, holders array<long>, n_documents long, n_words long, index binary"
_NO_ID = np.iinfo(np.int64).max


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and 64-bit hash of every word, small and capital letters A to Z being equal."""
    for rows, data, bounds in word_slices(column, _BETWEEN):
        starts, ends, before = word_spans(data, bounds, _BETWEEN)
        yield np.repeat(rows, np.diff(before)), Prefixes(data, ignore_case=True).of(starts, ends).view(np.int64)


def _counted(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and term, ordered by row, and how often each occurs."""
    known, at = np.unique(terms, return_inverse=True)
    pairs, counts = np.unique(rows * np.int64(max(1, len(known))) + at, return_counts=True)
    return pairs // max(1, len(known)), known[pairs % max(1, len(known))] if len(known) else terms, counts


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct words of each query, as hashes. Queries that share an id are one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, terms in _words(batch.column("text")):
                rows, terms, _ = _counted(rows, terms)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(terms)], ["item_id", "term"])

    texts = queries.select("item_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(split, f"item_id {queries.schema['item_id'].dataType.simpleString()}, term long").distinct()


def _slots(terms: DataFrame) -> np.ndarray:
    """For each value of a hash's last bits, whether any term has it."""
    slot = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    maps = terms.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.expr(f"bitmap_construct_agg(term & {(1 << 15) - 1})").alias("bits"))
    used = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in maps.collect():  # 4 KB for each of 256 parts at most
        used[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return used.reshape(-1)


def _segment(ids: np.ndarray, sizes: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict:
    rows, terms, counts = (np.concatenate([part[k] for part in found]) if found else np.zeros(0, np.int64) for k in range(3))
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    by_term = np.lexsort((place[rows], terms))
    rows, terms, counts = place[rows][by_term], terms[by_term], counts[by_term]
    # A long text comes in parts, so a word of it may be there several times.
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])])) if len(rows) else np.zeros(0, np.int64)
    rows, terms, counts = rows[first], terms[first], np.add.reduceat(counts, first) if len(first) else counts
    known, holders = np.unique(terms, return_counts=True)
    arrays = {"ids": ids[order], "sizes": sizes[order], "rows": rows.astype(np.int32), "counts": counts.astype(np.int32)}
    batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays.values()], list(arrays))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return {"terms": known, "holders": holders, "n_documents": int((sizes > 0).sum()), "n_words": int(sizes.sum()), "index": sink.getvalue().to_pybytes()}


def _build(used: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(used, bitorder="little").view(bool)
        mask = np.int64((1 << FILTER_BITS) - 1)
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_ROWS):
                part = batch.slice(at, SEGMENT_ROWS)
                ids = part.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                sizes, found = np.zeros(len(ids), np.int64), []
                for rows, terms in _words(part.column("text")):
                    sizes += np.bincount(rows, minlength=len(ids))
                    asked = wanted[terms & mask]
                    found.append(_counted(rows[asked], terms[asked]))
                yield pa.RecordBatch.from_pylist([_segment(ids, sizes, found)], schema)

    schema = pa.schema({"terms": pa.list_(pa.int64()), "holders": pa.list_(pa.int64()), "n_documents": pa.int64(), "n_words": pa.int64(), "index": pa.binary()})
    return build


class Segment:
    """Posting lists of neighbouring documents, with the largest impact between any two places of a list."""

    def __init__(self, terms: np.ndarray, holders: np.ndarray, index: bytes, documents: int, words: int):
        arrays = next(iter(pa.ipc.open_stream(index)))
        self.ids, sizes, self.rows, counts = (arrays.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("ids", "sizes", "rows", "counts"))
        length = np.array([10 + 90 * n * documents // words for n in sizes.tolist()], np.int64) if words else sizes
        self.terms, self.starts = terms, np.concatenate([[0], np.cumsum(holders)])
        counts = counts.astype(np.int64)
        self.impact = 1_000_000_000 * counts // (1000 * counts + 8 * length[self.rows])
        levels = [self.impact.astype(np.int32)]  # an impact is below 1,000,000
        for k in range(int(max(holders, default=1)).bit_length() - 1):
            last, step = levels[-1], 1 << k
            levels.append(np.concatenate([np.maximum(last[:-step], last[step:]), last[-step:]]))
        self.largest = np.stack(levels)
        self.edges = np.arange(0, len(self.ids) + GROUP, GROUP)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Adds this segment's documents to ``best``, the ``k`` best so far as (minus score, id)."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        here = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[here], weights[here]
        if not len(at):
            return best
        edges = np.stack([a + np.searchsorted(self.rows[a:b], self.edges) for a, b in zip(self.starts[at], self.starts[at + 1])])

        def bound(i: int, j: int) -> tuple[int, int, int, int, int]:
            low, high = edges[:, i], edges[:, j]
            level = np.frexp(np.maximum(high - low, 1))[1] - 1
            some = high > low
            top = np.maximum(self.largest[level, np.minimum(low, len(self.rows) - 1)], self.largest[level, np.maximum(high - (1 << level), 0)])
            top = np.where(some, top, 0) * weights
            return -int(top.sum()), int(self.ids[i * GROUP]), i, j, int(top.argmax())

        heap = [bound(0, len(self.edges) - 1)]
        while heap:
            least, lowest, i, j, term = heapq.heappop(heap)
            if least == 0 or len(best) == k and (least, lowest) > best[-1]:
                break
            a, b = edges[term, i], edges[term, j]
            g = int(self.rows[a + int(self.impact[a:b].argmax())]) // GROUP
            inside = edges[:, g + 1] - edges[:, g]
            places = ragged(edges[:, g], inside)
            scores = np.zeros(GROUP, np.int64)
            np.add.at(scores, self.rows[places] - g * GROUP, self.impact[places] * np.repeat(weights, inside))
            scored = np.flatnonzero(scores)
            best = heapq.nsmallest(k, [*best, *zip((-scores[scored]).tolist(), self.ids[scored + g * GROUP].tolist())])
            for x, y in ((i, g), (g + 1, j)):
                if x < y:
                    heapq.heappush(heap, bound(x, y))
        return best


def _search(asked: list[tuple[object, np.ndarray, np.ndarray]], kind: pa.DataType, documents: int, words: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for n in range(batch.num_rows):
                terms, holders = (batch.column(c)[n].values.to_numpy(zero_copy_only=False) for c in ("terms", "holders"))
                segment = Segment(terms, holders, batch.column("index")[n].as_py(), documents, words)
                best = [segment.search(terms, weights, k, found) for (_, terms, weights), found in zip(asked, best)]
        rows = [(item, None if doc == _NO_ID else doc, -score) for (item, _, _), found in zip(asked, best) for score, doc in found]
        if rows:
            items, docs, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(items, kind), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return search


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``documents(doc_id, text)`` for each of ``queries(item_id, text)``.

    Words are runs of letters, digits and characters beyond ASCII. A document gains
    by how often it holds a query's words, by how rare these are and by being short;
    scores are whole numbers. Only scores above 0 count, and of equal ones the
    smaller id comes first, a missing id last. Null and empty texts have no words and
    are never found; a query without words finds nothing. A document that is there
    twice is found twice. Queries are taken in blocks of bounded size.
    """
    terms = stored(query_terms(queries))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    segments = stored(texts.mapInArrow(_build(_slots(terms)), _SEGMENT))
    totals = segments.agg(F.sum("n_documents"), F.sum("n_words")).first()
    n, words = (int(t or 0) for t in totals)
    held = segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holders").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(terms.join(held, "term").select("item_id", "term", weight.alias("weight")))
    blocks = -(-weighted.count() // QUERY_WORDS)
    kind = queries.schema["item_id"].dataType.simpleString()
    found = documents.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for block in range(blocks):
        mine = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        table = mine.orderBy("item_id", "term").toArrow()  # about QUERY_WORDS rows
        items = table.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        cuts = np.flatnonzero(np.diff(items.indices.to_numpy(), prepend=-1, append=-1))
        hashes, weights = (table.column(c).to_numpy() for c in ("term", "weight"))
        asked = [(items[int(a)].as_py(), hashes[a:b], weights[a:b]) for a, b in zip(cuts, cuts[1:])]
        near = segments.select("terms", "holders", "index").mapInArrow(_search(asked, items.type.value_type, n, words, k), found.schema)
        found = found.unionByName(stored(near))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
