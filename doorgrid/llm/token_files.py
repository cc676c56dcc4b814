"""Token files: ids of whole documents, compressed by an adaptive context-mixing coder.

Ids are coded in blocks of 2,048. Every block starts from a fresh model, so it
can be read without the others, and has a checksum. The model makes three
predictions for each id: the one that last followed the two ids before it
(order 2), the one that last followed the id before it (order 1), and how large
it is, by how often ids of each magnitude occurred (order 0). How sure the first
two have been lately decides how their chances are mixed. Chances drive a range
coder, in its form with one number as state (rANS), which codes in reverse and
decodes forwards.

Blocks don't depend on each other, so all blocks of a file part are coded
together: one step of the coder is a few numpy calls for thousands of blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from doorgrid.llm.batches import ragged
from doorgrid.llm.byte_level import ByteLevelIds

BLOCK = 2048
#: Ids whose blocks are coded together, and then make one row of a file.
PART_IDS = 4_000_000
#: Contexts that a block's model tells apart. More would predict little better, but leave the processor's cache.
_SLOTS = 1 << 9
_BITS = 12
_ONE = 1 << _BITS
#: The state of a coder stays below 2**63; below this bound it takes in 32 more bits.
_LOWEST = 1 << 31
#: Steps before which the chances are brought in line with the counts: soon at first, when each id tells most.
_REFRESH = {8, 16, 32, 64, 128, *range(256, BLOCK, 256)}
#: What the chances of magnitudes are multiples of, so that a small table tells the magnitude that a state stands for.
_UNIT = 16

#: An id's magnitude is its length in bits. The first of them is known, the rest are coded as they are.
_MAGNITUDE = np.array([i.bit_length() for i in range(1 << 16)])
_KINDS = 17
_FIRST_BIT = np.array([0, *(1 << k for k in range(_KINDS - 1))])
_REST = np.array([0, *range(_KINDS - 1)])


class _Chances:
    """Adaptive chances of ``kinds`` events, in each of ``n`` contexts. Event ``k`` of context ``c`` is at ``c * (kinds + 1) + k``.

    Chances are multiples of ``unit``.
    """

    def __init__(self, n: int, kinds: int, unit: int = 1):
        self.unit = unit
        self.counts = np.ones((n, kinds + 1), np.int32)
        self.low = np.zeros((n, kinds + 1), np.int64)
        self.refresh()

    def refresh(self) -> None:
        counts = self.counts[:, :-1]
        ends = np.cumsum(counts, axis=1)
        kinds = counts.shape[1]
        self.low[:, 1:] = (ends * (_ONE // self.unit - kinds) // ends[:, -1:] + np.arange(1, kinds + 1)) * self.unit
        self.share = np.diff(self.low, axis=1, append=0).ravel()
        self.flat, self.seen = self.low.ravel(), self.counts.ravel()

    def learn(self, at: np.ndarray) -> None:
        self.seen[at] += 16


class _Model:
    """Predictions for the next id of each of ``n`` blocks."""

    def __init__(self, n: int):
        self.base, self.contexts = np.arange(n) * _SLOTS, np.arange(n) * 64
        #: The id that last followed, above two bits that tell whether the last two predictions from here were right.
        self.first, self.second = np.zeros(n * _SLOTS, np.int32), np.zeros(n * _SLOTS, np.int32)
        self.hits, self.kinds = _Chances(n * 16, 3), _Chances(n, _KINDS, _UNIT)
        self.one, self.two = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.steps = 0

    def predict(self) -> None:
        if self.steps in _REFRESH:
            self.hits.refresh()
            self.kinds.refresh()
        self.steps += 1
        self.at_first = self.base + (self.one & _SLOTS - 1)
        self.at_second = self.base + ((self.one * 1297 ^ self.two) & _SLOTS - 1)
        self.by_one, self.by_two = self.first[self.at_first], self.second[self.at_second]
        self.guess_one, self.guess_two = self.by_one >> 2, self.by_two >> 2
        self.context = self.contexts + (((self.by_two & 3) << 2 | self.by_one & 3) << 2)

    def learn(self, found: np.ndarray, event: np.ndarray) -> None:
        """``found`` are the ids, ``event`` the places of what happened among the chances of hits."""
        self.hits.learn(event)
        entry = found.astype(np.int32) << 2
        self.first[self.at_first] = entry | (self.by_one & 1) << 1 | (self.guess_one == found)
        self.second[self.at_second] = entry | (self.by_two & 1) << 1 | (self.guess_two == found)
        self.two, self.one = self.one, found


def encode_blocks(blocks: np.ndarray) -> list[bytes]:
    """Codes each row of ``blocks``, ids below 65,536."""
    n, length = blocks.shape
    model = _Model(n)
    columns = np.ascontiguousarray(blocks.T)
    steps = []
    for column in columns:
        found = column.astype(np.int64)
        model.predict()
        right = found == model.guess_two
        missed = (found != model.guess_one) & ~right
        miss = np.flatnonzero(missed)
        event = model.context + np.where(right, 0, 1) + missed
        kind = _MAGNITUDE[found[miss]]
        place = miss * (_KINDS + 1) + kind
        kinds, hits = model.kinds, model.hits
        steps.append([x.astype(np.uint16) for x in (hits.flat[event], hits.share[event], miss, kinds.flat[place], kinds.share[place])])
        kinds.learn(place)
        model.learn(found, event)

    state = np.full(n, _LOWEST)
    lanes, words = [], []

    def push(rows: np.ndarray | None, now: np.ndarray, most: np.ndarray) -> None:
        """Moves the lower half of a state out where the next step would overflow it."""
        full = np.flatnonzero(now >= most)
        over = now[full]
        lanes.append((full if rows is None else rows[full]).astype(np.uint16))
        words.append(over.astype(np.uint32))
        now[full] = over >> 32

    def code(now: np.ndarray, low: np.ndarray, share: np.ndarray) -> np.ndarray:
        whole = (now.view(np.uint64) // share.view(np.uint64)).view(np.int64)
        return now + whole * (_ONE - share) + low

    for column, step in zip(columns[::-1], reversed(steps)):
        low, share, miss, kind_low, kind_share = (x.astype(np.int64) for x in step)
        ids = column[miss].astype(np.int64)
        kind = _MAGNITUDE[ids]
        rest, now = _REST[kind], state[miss]
        push(miss, now, kind_share << 63 - _BITS - rest)
        state[miss] = code(now << rest | ids ^ _FIRST_BIT[kind], kind_low, kind_share)
        push(None, state, share << 63 - _BITS)
        state = code(state, low, share)
    lane = np.concatenate(lanes)[::-1]
    order = np.argsort(lane, kind="stable")
    ends = np.cumsum(np.bincount(lane, minlength=n))
    coded = np.concatenate(words)[::-1][order]
    return [s.tobytes() + coded[a:b].tobytes() for s, a, b in zip(state, [0, *ends[:-1].tolist()], ends.tolist())]


def decode_blocks(coded: list[bytes], length: int = BLOCK) -> np.ndarray:
    n = len(coded)
    sizes = np.array([len(c) // 4 for c in coded])
    words = np.frombuffer(b"".join(coded) + bytes(8), np.uint32).astype(np.int64)
    at = np.cumsum(sizes) - sizes
    state = words[at] | words[at + 1] << 32
    at += 2
    model, out = _Model(n), np.zeros((length, n), np.uint16)

    def pull(rows: np.ndarray | None, now: np.ndarray) -> None:
        low = np.flatnonzero(now < _LOWEST)
        short = low if rows is None else rows[low]
        places = at[short]
        now[low] = now[low] << 32 | words[places]
        at[short] = places + 1

    for t in range(length):
        model.predict()
        if t == 0 or t in _REFRESH:
            shares = np.diff(model.kinds.low, axis=1).ravel() // _UNIT
            table = np.repeat(np.tile(np.arange(_KINDS, dtype=np.uint8), n), shares)
        hits, kinds, context = model.hits, model.kinds, model.context
        place = state & _ONE - 1
        missed = place >= hits.flat[context + 2]
        wrong = place >= hits.flat[context + 1]
        event = context + wrong + missed
        state = hits.share[event] * (state >> _BITS) + place - hits.flat[event]
        pull(None, state)
        found = np.where(wrong, model.guess_one, model.guess_two).astype(np.int64)
        miss = np.flatnonzero(missed)
        if len(miss):
            now = state[miss]
            place = now & _ONE - 1
            kind = table[miss * (_ONE // _UNIT) + place // _UNIT].astype(np.int64)
            event_kind = miss * (_KINDS + 1) + kind
            now = kinds.share[event_kind] * (now >> _BITS) + place - kinds.flat[event_kind]
            rest, top = _REST[kind], _FIRST_BIT[kind]
            found[miss] = now & np.maximum(top, 1) - 1 | top
            now >>= rest
            pull(miss, now)
            state[miss] = now
            kinds.learn(event_kind)
        out[t] = found
        model.learn(found, event)
    return np.ascontiguousarray(out.T)


@lru_cache(maxsize=1)
def _codes(vocabulary: str) -> ByteLevelIds:
    """One for all tasks of a Python worker; the vocabulary is the content of a tokenizers file."""
    return ByteLevelIds(vocabulary)


def _file_rows(vocabulary, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, earlier = _codes(vocabulary.value), TaskContext.get().partitionId(), 0
        docs, lengths, held = [], [], []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            blocks = np.zeros(-(-len(ids) // BLOCK) * BLOCK, np.uint16)
            blocks[: len(ids)] = ids
            blocks = blocks.reshape(-1, BLOCK)
            coded = encode_blocks(blocks)
            sums = [zlib.crc32(b.tobytes()) for b in blocks]
            columns = [[part], [earlier], [len(ids)], [pa.concat_arrays(docs)], [np.concatenate(lengths)], [list(map(len, coded))], [sums], [b"".join(coded)]]
            return pa.RecordBatch.from_arrays([_one(c[0]) for c in columns], ["part", "earlier", "n_ids", "doc_ids", "lengths", "sizes", "sums", "coded"])

        for batch in batches:
            for first, ids, before in codes(batch.column("text")):
                counts = np.diff(before)
                out = np.full(len(ids) + len(counts), end, np.uint16)
                out[ragged(before[:-1] + np.arange(len(counts)), counts)] = ids
                docs.append(batch.column("doc_id").slice(first, len(counts)))
                lengths.append(counts + 1)
                held.append(out)
                if sum(map(len, held)) >= PART_IDS:
                    yield row()
                    earlier += sum(map(len, held))
                    docs, lengths, held = [], [], []
        if held:
            yield row()

    return write


def _one(value) -> pa.Array:
    """An array that holds just ``value``."""
    if isinstance(value, (pa.Array, np.ndarray, list)):
        value = value if isinstance(value, pa.Array) else pa.array(value, pa.int64())
        return pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value)
    return pa.array([value], pa.binary() if isinstance(value, bytes) else pa.int64())


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, end: int) -> None:
    """Writes the ids of every text of ``documents(doc_id, text)``, each followed by ``end``, to ``folder``.

    ``vocabulary`` is the content of a tokenizers file with at most 65,536 ids.
    Documents stand in ascending order of ``doc_id``, a null one first. A null
    text counts as empty. Files are Parquet; each row holds whole documents,
    their lengths, the number of ids ``earlier`` in the file, and coded blocks
    with sizes and checksums.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # one file of a few MB
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"part long, earlier long, n_ids long, doc_ids array<{kind}>, lengths array<long>, sizes array<long>, sums array<long>, coded binary"
    ordered.mapInArrow(_file_rows(shared, end), schema).write.parquet(folder)


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            sizes, coded = row["sizes"].values.to_numpy(), memoryview(row["coded"].as_buffer())
            ends = np.cumsum(sizes)
            blocks = decode_blocks([bytes(coded[a:b]) for a, b in zip(ends - sizes, ends)])
            if [zlib.crc32(b.tobytes()) for b in blocks] != row["sums"].values.to_pylist():
                raise ValueError(f"damaged block in part {row['part']}, after {row['earlier']} ids")
            ids = blocks.ravel()[: row["n_ids"].as_py()]
            ends = np.cumsum(row["lengths"].values.to_numpy())
            bounds = np.concatenate([[0], ends])
            for a in range(0, len(ends), 2000):
                some = bounds[a : a + 2001]
                lists = pa.ListArray.from_arrays((some - some[0]).astype(np.int32), ids[some[0] : some[-1]].astype(np.int32))
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values.slice(a, len(some) - 1), pa.array(some[:-1] + row["first"].as_py() + row["earlier"].as_py()), lists], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str, then: Callable | None = None, columns: str = "ids array<int>") -> DataFrame:
    """``doc_id, start, ids`` of each document in ``folder``; ``start`` counts the ids of all documents before it.

    ``then`` may turn the Arrow batches into others that have ``columns`` in
    place of ``ids``, in the Python worker that decodes them.
    """
    rows = spark.read.parquet(folder)
    kind = rows.schema["doc_ids"].dataType.elementType.simpleString()
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = rows.join(F.broadcast(parts), "part")
    return rows.mapInArrow(lambda batches: then(_read_rows(batches)) if then else _read_rows(batches), f"doc_id {kind}, start long, {columns}")
