"""Removal of passages that occur more than once in a corpus, to the byte.

Every string of 200 bytes that also starts elsewhere goes. Comparing all such
windows would move 200 times the corpus, so each window is filed under an
anchor: of the short strings inside it, the one with the smallest hash. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so
about one row in 80 bytes is left, a segment:

1. Segments are sorted by anchor and then by the hash of their bytes. Equal
   neighbours are repeated whole. Segments with an anchor of their own are unique.
2. The rest agree around their anchor and differ further out, where a passage
   begins or ends. Only for them the bytes are fetched, and their windows sorted
   by polynomial prefix hashes. Equal neighbours are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import Prefixes, mix, ragged, runs_of, text_slices
from doorgrid.llm.scratch import stored

WINDOW = 200
ANCHOR = 40
#: Segments with one anchor that a task sorts at once. Of more, several tasks take a share of the windows each.
GROUP_ROWS = 50_000
#: Bytes whose windows are sorted at once, if their groups are small.
SORTED_TOGETHER = 2_000_000

_REPEATED, _COMPARE, _PARTNER = 1, 2, 3


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of windows, anchor hash and content hash of every segment of a slice of texts."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 5
    prefixes = Prefixes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = prefixes.of(at, at + ANCHOR)
    # The place in the lower half lets the leftmost of equal hashes win.
    lowest = _sliding_minimum(hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), WINDOW - ANCHOR + 1)
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    windows = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    start = ragged(bounds[:-1], windows)
    text = np.repeat(np.arange(len(windows)), windows)
    anchor = anchor[start]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[: len(start)])
    count = np.diff(np.append(first, len(start)))
    start, text, anchor = start[first], text[first], anchor[first]
    content = prefixes.of(start, start + count + WINDOW - 1) ^ (anchor - start).astype(np.uint64)
    return text, start - bounds[text], count, hashes[anchor].view(np.int64), content.view(np.int64)


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for at, data, bounds in text_slices(batch.column("text")):
            text, *columns = segments(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array(keys[at + text]), *map(pa.array, columns)], ["key", "start", "count", "anchor", "content"])


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tells segments apart by their neighbours in the order of anchor and content; unique ones are left out.

    The last segment with a content also stands for it, as a partner of the
    others with that anchor. Only one row is held back from batch to batch.
    """
    held, held_same, held_before = None, False, False
    for batch in chain((b for b in batches if b.num_rows), [None]):
        tables = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None]
        if not tables:
            return
        rows = pa.concat_tables(tables).combine_chunks()
        anchor, content = rows.column("anchor").to_numpy(), rows.column("content").to_numpy()
        n = len(anchor)
        near = np.zeros(n + 1, bool)  # same anchor as the row before
        near[1:n] = anchor[1:] == anchor[:-1]
        same = near.copy()  # same content, too
        same[1:n] &= content[1:] == content[:-1]
        begin = np.maximum.accumulate(np.where(near[:n], 0, np.arange(n)))
        changes = np.cumsum(near[:n] & ~same[:n])
        before = (changes > changes[begin]) | ((begin == 0) & held_before)  # the anchor had another content before
        same[0] = held_same
        repeated = same[:n] | same[1:]
        among = ~same[1:] & (before | near[1:])
        done = n if batch is None else n - 1
        for kind, chosen in ((_REPEATED, repeated), (_COMPARE, among & ~repeated), (_PARTNER, among & repeated)):
            some = rows.take(pa.array(np.flatnonzero(chosen[:done]))).select(["key", "start", "count", "anchor"])
            yield from some.append_column("kind", pa.array(np.full(len(some), kind, np.int32))).combine_chunks().to_batches()
        held, held_same, held_before = rows.slice(n - 1), bool(same[n - 1]), bool(before[n - 1])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, with what the result says of a document that stays whole."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for at, data, bounds in text_slices(batch.column("text")):
            texts = [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(at, len(texts)) for c in ("doc_id", "key")),
                    pa.array(np.diff(bounds)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                    pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                ],
                ["doc_id", "key", "n_bytes", "kept_sha256", "packed"],
            )


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(packed, size, asbytes=True) if size else b""


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments to compare, once for each task that sorts a share of their windows."""
    for batch in batches:
        rows, held = [], 0
        for key, size, packed, marks in zip(*(batch.column(c).to_pylist() for c in ("key", "n_bytes", "packed", "marks"))):
            text = _unpack(packed, size)
            for m in marks:
                if m["kind"] != _REPEATED:
                    part = text[m["start"] : m["start"] + m["count"] + WINDOW - 1]
                    rows += [(m["anchor"] ^ share, share, m["shares"], key, m["start"], m["kind"], part) for share in range(m["shares"])]
                    held += len(part) * m["shares"]
            if held > 16 << 20:
                yield _as_batch(rows)
                rows, held = [], 0
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ("task", "share", "shares", "key", "start", "kind", "bytes")
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 6 else pa.int64()) for k, c in enumerate(zip(*rows))], names)


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for rows in runs_of(batches, "task"):
        held.append(rows)
        size += pc.sum(pc.binary_length(rows.column("bytes"))).as_py()
        if size > SORTED_TOGETHER:
            yield _sort_windows(pa.concat_tables(held))
            held, size = [], 0
    if held:
        yield _sort_windows(pa.concat_tables(held))


def _sort_windows(rows: pa.Table) -> pa.RecordBatch:
    """Runs of windows that equal another one with the same task."""
    texts = rows.column("bytes").to_pylist()
    task, share, shares, key, start, kind = (rows.column(c).to_numpy() for c in ("task", "share", "shares", "key", "start", "kind"))
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    count = lengths - WINDOW + 1
    at = ragged(np.cumsum(lengths) - lengths, count)
    row = np.repeat(np.arange(len(texts)), count)
    hashes = Prefixes(data).of(at, at + WINDOW)
    own = np.flatnonzero(hashes % shares[row].astype(np.uint64) == share[row].astype(np.uint64))
    hashes = hashes[own] ^ mix(task.view(np.uint64))[row[own]]
    order = np.argsort(hashes)
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    repeated = np.zeros(len(at), bool)
    for a in range(0, len(equal), 10_000):  # equal hashes must stand for equal bytes
        left, right = own[order[equal[a : a + 10_000]]], own[order[equal[a : a + 10_000] + 1]]
        span = np.arange(WINDOW)
        true = (data[at[left][:, None] + span] == data[at[right][:, None] + span]).all(axis=1)
        repeated[left[true]] = repeated[right[true]] = True
    repeated &= kind[row] == _COMPARE
    begin = np.flatnonzero(repeated & ~(np.concatenate([[False], repeated[:-1]]) & np.concatenate([[False], row[1:] == row[:-1]])))
    end = np.flatnonzero(repeated & ~(np.concatenate([repeated[1:], [False]]) & np.concatenate([row[1:] == row[:-1], [False]])))
    first = (np.cumsum(count) - count)[row[begin]]
    return pa.RecordBatch.from_arrays([pa.array(key[row[begin]]), pa.array(start[row[begin]] + begin - first), pa.array(end - begin + 1)], ["key", "start", "count"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, digests = [], []
        for size, packed, marks, more in zip(*(batch.column(c).to_pylist() for c in ("n_bytes", "packed", "marks", "more"))):
            edges = np.zeros(size + 1, np.int64)
            for m in chain((m for m in marks if m["kind"] == _REPEATED), more or ()):
                edges[m["start"]] += 1
                edges[m["start"] + m["count"] + WINDOW - 1] -= 1
            gone = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
            spans.append([{"start": a, "end": b} for a, b in zip(np.flatnonzero(gone[1:] & ~gone[:-1]).tolist(), np.flatnonzero(gone[:-1] & ~gone[1:]).tolist())])
            text = np.frombuffer(_unpack(packed, size), np.uint8)
            digests.append(hashlib.sha256(text[~gone[1:-1]].tobytes()).hexdigest())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, kind), pa.array(digests, pa.string())], ["doc_id", "n_bytes", "spans", "kept_sha256"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """What to remove from each row of ``documents(doc_id, text)``: ``doc_id, n_bytes, spans, kept_sha256``.

    ``spans`` are the ``start`` and ``end`` of the maximal runs of bytes that
    some string of 200 bytes covers which also starts elsewhere, in the same
    document or another. The digest is that of the other bytes, joined. Texts
    are judged as given, in UTF-8, and matches never cross documents. Null,
    empty and short texts stay whole. Repeated rows repeat each other, so long
    ones go entirely.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    found = texts.select("key", "text").mapInArrow(_segment_rows, "key long, start long, count long, anchor long, content long")
    marked = found.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(_classify, "key long, start long, count long, anchor long, kind int")
    marked = stored(marked)

    compared = marked.where(F.col("kind") != _REPEATED).groupBy("anchor").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("shares"))
    shares = F.coalesce("shares", F.lit(1)).alias("shares")
    marks = marked.join(compared.where("shares > 1"), "anchor", "left").groupBy("key")
    marks = marks.agg(F.collect_list(F.struct("start", "count", "anchor", "kind", shares)).alias("marks"))  # as many as the text has room for
    packed = texts.mapInArrow(_pack, f"doc_id {id_type}, key long, n_bytes long, kept_sha256 string, packed binary")
    held = stored(packed.join(marks, "key", "left").withColumn("packed", F.when(F.col("marks").isNotNull(), F.col("packed"))))

    unclear = held.where(F.exists("marks", lambda m: m["kind"] != _REPEATED)).select("key", "n_bytes", "packed", "marks")
    cut = unclear.mapInArrow(_cut_out, "task long, share long, shares long, key long, start long, kind long, bytes binary")
    runs = cut.repartition("task").sortWithinPartitions("task").mapInArrow(_repeated_windows, "key long, start long, count long")
    more = runs.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("more"))
    result = f"doc_id {id_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string"
    touched = held.where("marks is not null").join(more, "key", "left").mapInArrow(_remove, result)
    whole = held.where("marks is null").select("doc_id", "n_bytes", F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"), "kept_sha256")
    return touched.unionByName(whole)
