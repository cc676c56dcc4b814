"""Nearest vectors by inner product, with a navigable small-world graph per shard.

Vectors are dealt out to shards of bounded size. Each shard builds a hierarchy
of proximity graphs, kept as flat arrays of neighbours, and stores it as one
row. Every query descends the hierarchy of every shard, and the shards' best
are merged. Building and searching treat a few hundred points at a time, so
each step is a few numpy calls.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from doorgrid.llm.batches import runs_of
from doorgrid.llm.scratch import stored

SHARD_ROWS = 16_384
#: Queries that one task answers from one shard.
QUERY_ROWS = 50_000
LINKS, SEARCH_WIDTH, BUILD_WIDTH, TOGETHER = 16, 96, 64, 256


class SmallWorld:
    """A hierarchical navigable small-world graph over the rows of ``points``.

    To find the largest inner products, points get one more dimension that
    brings them all to the same length; then the nearest is the one with the
    largest product, and no point is a dead end for being short.
    """

    def __init__(self, points: np.ndarray, seed: int = 7):
        squares = (points.astype(np.float64) ** 2).sum(axis=1)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0))
        points = np.column_stack([points, rest]) / np.sqrt(squares.max())
        self.points = points.astype(np.float32)
        n = len(points)
        rng = np.random.default_rng(seed)
        level = np.floor(-np.log(1 - rng.random(n)) / np.log(LINKS)).astype(int)
        order = rng.permutation(n)
        order = np.concatenate([[top := order[np.argmax(level[order])]], order[order != top]])
        self.top, self.entry = int(level[top]), int(top)
        self.links = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k in range(self.top + 1)]
        done = 1
        while done < n:
            new = order[done : done + min(TOGETHER, max(1, done // 2))]
            self._insert(new, level[new])
            done += len(new)

    def _insert(self, new: np.ndarray, level: np.ndarray) -> None:
        at = np.full((len(new), 1), self.entry)
        for k in range(self.top, -1, -1):
            here = level >= k
            found, _ = self._search(self.points[new], at, k, BUILD_WIDTH if here.any() else 4)
            at = found[:, :8]
            if here.any():
                rows = new[here]
                near = np.concatenate([found[here], np.broadcast_to(rows, (len(rows), len(rows)))], axis=1)
                chosen = self._diverse(rows, near, LINKS)
                self.links[k][rows, :LINKS] = chosen
                self._link_back(rows, chosen, k)

    def _link_back(self, rows: np.ndarray, chosen: np.ndarray, k: int) -> None:
        source, target = np.repeat(rows, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.points[source], self.points[target]), target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        width = self.links[k].shape[1]
        place = np.arange(len(target)) - np.repeat(first, count)
        added = np.full((len(nodes), min(width, count.max(initial=0))), -1, np.int32)
        near = place < added.shape[1]
        added[np.repeat(np.arange(len(nodes)), count)[near], place[near]] = source[near]
        self.links[k][nodes] = self._diverse(nodes, np.concatenate([self.links[k][nodes], added], axis=1), width)

    def _diverse(self, rows: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` of ``near`` for each row: the nearest first, passing over those closer to one already
        taken, which it leads to anyway; places left over go to the nearest of the others."""
        out = np.full((len(rows), width), -1, np.int32)
        for a in range(0, len(rows), 64):
            row, ids = rows[a : a + 64], near[a : a + 64]
            likeness = np.einsum("ijk,ik->ij", self.points[ids], self.points[row])
            likeness[(ids < 0) | (ids == row[:, None])] = -np.inf
            order = np.argsort(-likeness, axis=1, kind="stable")[:, : BUILD_WIDTH + 8]
            ids, likeness = np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
            again = np.zeros(ids.shape, bool)
            again[:, 1:] = (ids[:, 1:] == ids[:, :-1]) & (likeness[:, 1:] == likeness[:, :-1])
            likeness[again] = -np.inf
            vectors = self.points[ids]
            between = vectors @ vectors.transpose(0, 2, 1)
            closest = np.full(ids.shape, -np.inf)
            taken = np.zeros(ids.shape, bool)
            for j in range(ids.shape[1]):
                take = (likeness[:, j] > closest[:, j]) & np.isfinite(likeness[:, j]) & (taken.sum(axis=1) < width)
                taken[:, j] = take
                closest[take] = np.maximum(closest[take], between[take, j])
            rank = np.where(np.isfinite(likeness), np.arange(ids.shape[1]) + np.where(taken, 0, 1000), 10_000)
            best = np.argsort(rank, axis=1, kind="stable")[:, :width]
            picked = np.where(np.take_along_axis(rank, best, 1) < 10_000, np.take_along_axis(ids, best, 1), -1)
            out[a : a + 64, : picked.shape[1]] = picked
        return out

    def _search(self, queries: np.ndarray, at: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` points of level ``k`` found nearest to each query, and their products, nearest first."""
        b = len(queries)
        rows = np.arange(b)[:, None]
        ids, value = np.full((b, width), -1, np.int64), np.full((b, width), -np.inf, np.float32)
        visited, opened = np.zeros((b, len(self.points) + 1), bool), np.ones((b, width), bool)  # -1 is the extra column
        visited[:, -1] = True
        fresh = at
        while True:
            new = ~visited[rows, fresh]
            visited[rows, fresh] = True
            products = np.where(new, np.einsum("ijk,ik->ij", self.points[fresh], queries), -np.inf)
            order = np.argsort(-products, axis=1, kind="stable")
            same = np.take_along_axis(fresh, order, 1)
            products = np.take_along_axis(products, order, 1)
            repeat = np.zeros(same.shape, bool)
            repeat[:, 1:] = (same[:, 1:] == same[:, :-1]) & np.isfinite(products[:, 1:])
            products[repeat] = -np.inf
            ids, value = np.concatenate([ids, same], axis=1), np.concatenate([value, products], axis=1)
            opened = np.concatenate([opened, ~np.isfinite(products)], axis=1)
            best = np.argsort(-value, axis=1, kind="stable")[:, :width]
            ids, value, opened = (np.take_along_axis(x, best, 1) for x in (ids, value, opened))
            if opened.all():
                return np.where(np.isfinite(value), ids, -1), value
            nxt = np.argsort(opened, axis=1, kind="stable")[:, :4]
            shut = np.take_along_axis(opened, nxt, 1)
            np.put_along_axis(opened, nxt, True, 1)
            nodes = np.where(shut, -1, np.take_along_axis(ids, nxt, 1))
            fresh = np.where(nodes[:, :, None] >= 0, self.links[k][nodes], -1).reshape(b, -1).astype(np.int64)

    def nearest(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Places of about the ``count`` points with the largest inner products with each query; -1 where there are fewer."""
        width = max(SEARCH_WIDTH, 2 * count)
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1, keepdims=True))
        queries = np.column_stack([queries / length, np.zeros(len(queries))]).astype(np.float32)
        at = np.full((len(queries), 1), self.entry)
        for k in range(self.top, 0, -1):
            at = self._search(queries, at, k, 8)[0]
        return self._search(queries, at, 0, width)[0]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _indexes(keep: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, "shard"):
            vectors, ids = _matrix(rows.column("vector")), rows.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            vectors, ids = vectors[order] + 0.0, ids[order]  # + 0.0: one form of zero
            # Copies share one point of the graph. More of them than a result has places can't be asked for.
            _, first, which = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel(), return_index=True, return_inverse=True)
            by_copy = np.argsort(which, kind="stable")
            bounds = np.concatenate([[0], np.cumsum(np.bincount(which))])
            copies = [ids[by_copy[a : min(b, a + keep)]] for a, b in zip(bounds, bounds[1:])]
            index = pickle.dumps((SmallWorld(vectors[first]), vectors[first], copies))
            yield pa.RecordBatch.from_arrays([rows.column("shard").combine_chunks()[:1], pa.array([index], pa.large_binary()).cast(pa.binary())], ["shard", "index"])

    return build


def _answers(count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            shards = batch.column("task").to_numpy()
            stored_index = batch.column("index")
            cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b and stored_index[a].is_valid:
                    index, a = pickle.loads(stored_index[a].as_py()), a + 1
                for c in range(a, b, TOGETHER):
                    part = batch.slice(c, min(b, c + TOGETHER) - c)
                    yield _answer(*index, part.column("id").to_numpy(), _matrix(part.column("vector")), count)

    return search


def _answer(graph: SmallWorld, vectors: np.ndarray, copies: list, own: np.ndarray, queries: np.ndarray, count: int) -> pa.RecordBatch:
    found = graph.nearest(queries, count + 1)
    out = ([], [], [])
    for query, vector, places in zip(own.tolist(), queries, found):
        places = places[places >= 0]
        scores = (vectors[places].astype(np.float64) * vector.astype(np.float64)).sum(axis=1)
        ids = np.concatenate([copies[p] for p in places])
        scores = np.repeat(scores, [len(copies[p]) for p in places])
        scores, ids = scores[ids != query], ids[ids != query]
        best = np.lexsort((ids, -scores))[:count]
        for column, values in zip(out, (np.full(len(best), query), ids[best], scores[best])):
            column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors nearest to each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id, embedding``. The score is the inner product in
    double precision; equal scores rank by ``vec_id``. A row with the query's
    own ``vec_id`` is no candidate. Rows with a null id, and embeddings that
    are null, empty, all zero or hold a null or non-finite number, take no part
    on either side. Rows that repeat a ``vec_id`` count once, with the smallest
    embedding. Only embeddings of equal dimension are compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
        fit = "id is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))"
        return df.where(fit).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    candidates, queries = stored(usable(vectors)), stored(usable(queries))
    shards = candidates.groupBy("size").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    shard = F.xxhash64("size", F.pmod(F.xxhash64("id"), F.col("shards")))
    placed = candidates.join(F.broadcast(shards), "size").select(shard.alias("shard"), "id", "vector")  # a row for each dimension
    indexes = stored(placed.repartition("shard").sortWithinPartitions("shard").mapInArrow(_indexes(count + 1), "shard long, index binary"))

    tasks = queries.groupBy("size").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("tasks"))
    places = shards.join(tasks, "size")
    everywhere = places.select("size", "tasks", F.explode(F.expr("sequence(0, shards - 1)")).alias("n")).withColumn("shard", F.xxhash64("size", F.col("n").cast("long")))
    task = F.xxhash64("shard", F.col("k").cast("int"))
    asked = queries.join(everywhere, "size").withColumn("k", F.pmod(F.hash("id"), F.col("tasks"))).select(task.alias("task"), "id", "vector")
    held = indexes.join(everywhere, "shard").withColumn("k", F.explode(F.expr("sequence(0, tasks - 1)"))).select(task.alias("task"), "index")
    both = asked.unionByName(held, allowMissingColumns=True)
    found = both.repartition("task").sortWithinPartitions("task", F.col("index").isNull()).mapInArrow(_answers(count), "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
