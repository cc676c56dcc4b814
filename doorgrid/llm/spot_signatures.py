"""Document fingerprints from spot signatures.

A spot is a common word with the next two content words after it. Text that
was copied keeps its spots, while menus, tables and other matter without common
words hardly add any. How alike two texts are is counted on all their spots. A
fingerprint holds the number of different spots, a digest of all of them and the
smallest of their hashes, which tell roughly how alike it is to any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import Prefixes, constants, mix, text_slices, word_spans

#: Frequent function words of English, French, German and Spanish, where spots start.
COMMON_WORDS = (
    "the of and to in is that it for was on are as with by be this at from an a or not "
    "le la les de des du et un une en que qui dans pour par sur est au aux avec "
    "der die das und zu den mit von ist ein eine für auf dem nicht sich auch "
    "el los las del y para con por una se no su al lo como"
).split()
CHAIN = 2
#: Smallest hashes that a fingerprint shows. Comparisons in this module use all spots.
SHOWN = 64

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_PLACES = constants("spots", CHAIN + 1)


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return Prefixes(data, ignore_case=True).of(np.concatenate([[0], ends[:-1]]), ends)


_COMMON = np.sort(_word_hashes(COMMON_WORDS))


def spots(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct spots of each text as sorted 64-bit numbers.

    A text with no spot gives chains that start at any word; one of fewer words
    than a chain, or none, gives one number for the whole of it. An empty text
    gives nothing.
    """
    for _, data, bounds in text_slices(texts):
        prefixes = Prefixes(data, ignore_case=True)
        starts, ends, before = word_spans(data, bounds, _BETWEEN)
        words = prefixes.of(starts, ends)
        common = _COMMON[np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)] == words
        content = np.append(np.flatnonzero(~common), [len(words)] * CHAIN)
        text_end = np.repeat(before[1:], np.diff(before))
        after = np.searchsorted(content, np.arange(len(words)), "right")
        last = content[np.minimum(after + CHAIN - 1, len(content) - 1)]
        chained = words * _PLACES[0]
        padded = np.append(words, np.uint64(0))
        for k in range(CHAIN):
            chained = chained + mix(padded[content[np.minimum(after + k, len(content) - 1)]]) * _PLACES[k + 1]
        chained = mix(chained)
        whole = last < text_end
        entire = prefixes.of(bounds[:-1], bounds[1:])
        for i, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist())):
            found = chained[a:b][common[a:b] & whole[a:b]]
            if not len(found):
                found = chained[a:b][whole[a:b]]
            if not len(found) and bounds[i] < bounds[i + 1]:
                found = entire[i : i + 1]
            yield np.unique(found)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two whole spot sets; two empty ones are alike."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (len(left) + len(right) - common)


def _text_of(found: np.ndarray) -> str:
    digest = hashlib.blake2b(found.astype("<u8").tobytes(), digest_size=16).hexdigest()
    return f"{len(found):x}:{digest}:{(found[:SHOWN] >> np.uint64(32)).astype('>u4').tobytes().hex()}"


def _deal(splits: list[int], lowest: int):
    """Adds to each row its range of ids. The first row of a range also goes to the range before, as its end."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array(splits, np.int64)
        for batch in batches:
            key = batch.column("key").to_numpy()
            part = np.searchsorted(bounds, key, "right").astype(np.int32)
            heads = np.flatnonzero((part > 0) & (key == np.append(lowest, bounds)[part]) | (key == lowest))
            for rows, parts, extra in ((np.arange(len(key)), part, False), (heads, np.where(key[heads] == lowest, len(bounds), part[heads] - 1), True)):
                if len(rows):
                    some = batch if not extra else batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*some.columns, pa.array(parts.astype(np.int32)), pa.array(np.full(len(rows), extra))], ["doc_id", "key", "text", "part", "extra"])

    return deal


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        texts = [t or "" for t in rows.column("text").to_pylist()]
        part, extra = rows.column("part").to_numpy(), rows.column("extra").to_numpy()
        sets = list(spots(pa.array(texts, pa.large_string())))
        edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
        out = []
        for i, new in enumerate(spots(pa.array(edited, pa.large_string()))):
            if extra[i] or part[i] != part[i + 1]:
                continue
            own, nxt = sets[i], sets[i + 1]
            out.append((
                len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), _text_of(own), _text_of(new),
                likeness(own, new), likeness(own, nxt), i,
            ))
        if out:
            *columns, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").combine_chunks().take(pa.array(kept)), *map(pa.array, columns)], names)
        held = rows.slice(len(rows) - 1)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text has the last half of the characters replaced by the first
    as many of the next document by ``doc_id``; after the last comes the first.
    Returns for each row of ``documents(doc_id, text)``: ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    A null text counts as empty; two empty texts are alike. A null ``doc_id``
    comes before all others, and rows that repeat one follow by text.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = documents.select("doc_id", key.alias("key"), F.col("text").cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    lowest, splits = rows.agg(F.min("key"), F.percentile_approx("key", shares, 100 * parts)).first()
    splits = sorted(set(splits or []) - {lowest})
    dealt = rows.mapInArrow(_deal(splits, lowest or 0), f"doc_id {kind}, key long, text string, part int, extra boolean")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "extra", "key", "text")
    return ordered.mapInArrow(
        _compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
