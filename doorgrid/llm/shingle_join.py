"""Similarity join of documents on their word shingles, with signature trees.

Documents whose shingle sets have a Jaccard similarity of at least a threshold
are linked, and linked documents form groups:

1. Documents with equal sets collapse into one representative.
2. Steep min-hash bands put each representative together with those it may be
   similar to. Only the groups they form go on, each document once.
3. Inside a group, a signature tree finds the links. Its leaves are token
   bitmaps; a node holds the OR of the bitmaps below it and the range of their
   set sizes. A traversal of the tree against itself skips two nodes when their
   largest possible overlap is too small, or when all documents under both are
   already linked. What is left is decided on the full sets, so links are exact.

Large groups are dealt out as pairs of blocks, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import Prefixes, constants, mix, ragged, runs_of, text_slices, word_spans
from doorgrid.llm.components import connected_components
from doorgrid.llm.scratch import stored

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
#: Min-hash values of a set, and bands of BAND_WIDTH of them. Two sets at the threshold share
#: no band, and are missed, with a probability near one in 1,000; sets with a similarity below 0.2 hardly ever share one.
MIN_HASHES, BANDS, BAND_WIDTH = 128, 64, 8
#: Documents of one group that a task compares with another such block.
BLOCK_ROWS = 20_000
FAN_OUT = 16

_PERMUTATIONS = constants("minhash", MIN_HASHES)
_BAND_PLACES = np.random.default_rng(5).permuted(np.tile(np.arange(MIN_HASHES), (BANDS, 1)), axis=1)[:, :BAND_WIDTH]
_BAND_FACTORS = constants("bands", BANDS * BAND_WIDTH).reshape(BANDS, BAND_WIDTH)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes: of five words, or of all words if there are fewer."""
    places = constants("places", SHINGLE_WORDS)
    for _, data, bounds in text_slices(column):
        starts, ends, before = word_spans(data, bounds)
        words = Prefixes(data, ignore_case=True).of(starts, ends)
        counts = np.diff(before)
        last = np.repeat(before[1:], counts)
        at = np.arange(len(words))
        hashes = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            n = max(0, len(words) - k)
            hashes[:n] += np.where(at[:n] + k < last[:n], mix(words[k:] + places[k]) * places[k], np.uint64(0))
        hashes = mix(hashes)
        shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        for a, n in zip(before[:-1].tolist(), shingles.tolist()):
            yield np.unique(hashes[a : a + n])


def _band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band of each row of ``minima``."""
    return mix((minima[:, _BAND_PLACES] * _BAND_FACTORS).sum(axis=2, dtype=np.uint64))


def _minima(shingles: np.ndarray) -> np.ndarray:
    out = np.full(MIN_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2048):
        np.minimum(out, (_PERMUTATIONS[:, None] * shingles[a : a + 2048]).min(axis=1), out=out)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, minima = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            sums.append((s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)))
            minima.append(_minima(s))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        for a in range(0, len(sizes), 2000):
            keys = _band_keys(np.array(minima[a : a + 2000], np.uint64)).view(np.int64)
            part = slice(a, a + 2000)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(a, 2000),
                    pa.array(sizes[part], pa.int64()),
                    pa.array(sums[part, 0]),
                    pa.array(sums[part, 1]),
                    pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("part"), batch.column("doc_id"), pa.array(sets, pa.binary())], ["part", "doc_id", "shingles"]
        )


class SignatureTree:
    """Token bitmaps of sets, and above them nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray], percent: int = THRESHOLD_PERCENT):
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        self.order = order.tolist()
        self.sets = [sets[i] for i in self.order]
        bits = 1 << int(np.clip(np.ceil(np.log2(max(2 * sizes.max(), 64))), 6, 14))
        flags = np.zeros((len(sets), bits), bool)
        for row, s in zip(flags, self.sets):
            row[(s >> np.uint64(20)) & np.uint64(bits - 1)] = True
        maps = np.packbits(flags, axis=1).view(np.uint64)
        sizes = sizes[order]
        #: Several elements may share a bit; so many more than its common bits can two sets share at most.
        extra = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, extra)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(maps), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(maps, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))
        self.parent = list(range(len(sets)))
        self.whole: dict[tuple[int, int], bool] = {}

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _linked(self, level: int, node: int) -> bool:
        """True when all documents under the node are linked with one another; this never becomes false again."""
        if level == 0 or self.whole.get((level, node)):
            return True
        width = FAN_OUT**level
        first = node * width
        below = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0])))
        found = all(self._linked(level - 1, c) for c in below) and len({self.root(c * width // FAN_OUT) for c in below} | {self.root(first)}) == 1
        if found:
            self.whole[level, node] = True
        return found

    def _may_overlap(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of nodes whether two sets below them can be similar."""
        maps, low, high, extra = self.levels[level]
        common = np.bitwise_count(maps[left] & maps[right]).sum(axis=1) + np.minimum(extra[left], extra[right])
        most = np.minimum(common, np.minimum(high[left], high[right]))
        needed = self.percent * (low[left] + low[right])  # 100 * common >= percent * (both sizes - common)
        near = (100 * high[left] >= self.percent * low[right]) & (100 * high[right] >= self.percent * low[left])
        return near & ((100 + self.percent) * most >= needed)

    def _compare(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a == b:
            return
        x, y = self.sets[i], self.sets[j]
        common = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * common >= self.percent * (len(x) + len(y) - common) and common:
            self.parent[max(a, b)] = min(a, b)

    def link(self) -> list[tuple[int, int]]:
        """Links all similar sets; gives each set's place and the place of one that stands for its group."""
        # Near copies mostly resemble their middle one, which joins most of them at once.
        middle = len(self.sets) // 2
        for i in range(len(self.sets)):
            self._compare(middle, i)
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, a, b = todo.pop()
            if level == 0:
                self._compare(a, b)
                continue
            if self._linked(level, a) and self._linked(level, b) and self.root(a * FAN_OUT**level) == self.root(b * FAN_OUT**level):
                continue
            n = len(self.levels[level - 1][0])
            left, right = (np.arange(x * FAN_OUT, min((x + 1) * FAN_OUT, n)) for x in (a, b))
            left, right = np.repeat(left, len(right)), np.tile(right, len(left))
            if a == b:
                keep = left < right if level == 1 else left <= right
                left, right = left[keep], right[keep]
            keep = self._may_overlap(level - 1, left, right)
            pairs = sorted(zip(left[keep].tolist(), right[keep].tolist()), key=lambda p: p[1] - p[0], reverse=True)
            todo += [(level - 1, x, y) for x, y in pairs]  # the nearest pairs, on top of the stack, come first
        return [(self.order[i], self.order[self.root(i)]) for i in range(len(self.sets))]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in runs_of(batches, "part"):
        ids = rows.column("doc_id").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        found = [(ids[i], ids[j]) for i, j in SignatureTree(sets).link() if i != j]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def similar_groups(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document itself included. A null or empty text, or one without words, has
    no shingles and no links. Rows that repeat a ``doc_id`` stay separate rows;
    rows with a null ``doc_id`` are counted but not linked. Other columns play
    no part.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["set_a", "set_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    firsts = sketches.join(classes.withColumnRenamed("rep", "doc_id"), [*same, "doc_id"], "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top").drop("top")
    candidates = stored(connected_components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), "b")))

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    members = (
        candidates.join(blocks, "component")
        .select("component", F.col("node").alias("doc_id"), "blocks", own.alias("own"), other.alias("other"))
        .where("blocks = 1 or own != other")
        .select("doc_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part"))
    )
    sets = texts.join(members.hint("shuffle_hash"), "doc_id").mapInArrow(_set_rows, "part long, doc_id long, shingles binary")
    links = sets.repartition("part").sortWithinPartitions("part").mapInArrow(_links, "a long, b long")
    groups = connected_components(links)

    named = classes.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
    named = named.select(*same, F.coalesce("component", "rep").alias("component_id"))
    return sketches.drop("bands").join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
