"""Encoding texts into SentencePiece pieces, and decoding them.

An Aho-Corasick automaton over all pieces reads a text once. At each character
it follows the output links to every piece that ends there, and each of them
may improve the best score of a segmentation up to that character. Going back
from the end then gives the best segmentation.

In the usual vocabularies a piece has the space mark only at its start, so the
best segmentation of a text is that of its words, and each word is read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from doorgrid.llm.batches import ragged, text_slices
from doorgrid.llm.chunk_codes import ChunkCodes

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 single bytes for characters without a piece."""

    texts: tuple[str, ...]
    ids: tuple[int, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def from_model(cls, path: str) -> Vocabulary:
        """Reads a SentencePiece model file.

        Unigram models have log probabilities as scores. In a BPE model they are
        only ranks; a piece of rank r then counts as having a probability in
        proportion to 1 / (r + 10), as word frequencies do.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(len(model))
        normal = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == np.round(scores)).all():
            ranks = np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log((ranks + 10) * (np.log(len(ranks) + 10) - np.log(10)))
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(tuple(map(model.id_to_piece, normal)), tuple(normal), tuple(scores.tolist()), tuple(byte_ids))


class PieceCoder:
    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece in zip(vocabulary.texts, vocabulary.ids, vocabulary.scores):
            self.automaton.add_word(piece[0], (piece[1], len(piece[0]), piece[2]))
        self.automaton.make_automaton()
        self.single = {t for t in vocabulary.texts if len(t) == 1}
        self.by_word = not any(SPACE in t.lstrip(SPACE) for t in vocabulary.texts)
        self.byte_ids = vocabulary.byte_ids
        self.unknown = min(vocabulary.scores, default=0.0) - _UNKNOWN_PENALTY
        self.codes = ChunkCodes(lambda chunks: [self.segment(c) for c in chunks])

        spelled = {i: t.replace(SPACE, " ").encode() for t, i in zip(vocabulary.texts, vocabulary.ids)}
        spelled |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.lengths = np.array([len(spelled.get(i, b"")) for i in range(max(spelled) + 1)])
        self.bytes = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(max(spelled) + 1)), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def segment(self, text: str) -> list[int]:
        """The best-scoring segmentation of ``text``, in which spaces are already marks."""
        n = len(text)
        # Best score up to each character, and the piece that ends there. The extra last place, which
        # index -1 also means, stands for the start of the text.
        best, last = [-np.inf] * n + [0.0], [None] * n
        if not self.single.issuperset(text):
            return self._segment_rare(text, best, last)
        for end, piece in self.automaton.iter(text):
            score = best[end - piece[1]] + piece[2]
            if score > best[end]:
                best[end], last[end] = score, piece
        return self._walk_back(text, last)

    def _segment_rare(self, text: str, best: list, last: list) -> list[int]:
        """Like ``segment``, where some characters have no piece and may be spelled in bytes."""
        ready = 0  # up to here the best scores are final

        def settle(until: int) -> None:
            nonlocal ready
            for at in range(ready, until):
                if text[at] not in self.single and best[at - 1] + self.unknown > best[at]:
                    best[at], last[at] = best[at - 1] + self.unknown, (None, 1)
            ready = max(ready, until)

        for end, piece in self.automaton.iter(text):
            settle(end)
            score = best[end - piece[1]] + piece[2]
            if score > best[end]:
                best[end], last[end] = score, piece
        settle(len(text))
        return self._walk_back(text, last)

    def _walk_back(self, text: str, last: list) -> list[int]:
        out, at = [], len(text) - 1
        while at >= 0:
            piece = last[at]
            if piece[0] is None:
                out += [self.byte_ids[b] for b in reversed(text[at].encode())]
            else:
                out.append(piece[0])
            at -= piece[1]
        return out[::-1]

    def chunks(self, text: str) -> list[str]:
        if not text:
            return []
        if self.by_word and SPACE not in text:
            words = text.split(" ")
            if "" not in words:
                return [SPACE + w for w in words]
        marked = SPACE + text.replace(" ", SPACE)
        return _CHUNK.findall(marked) if self.by_word else [marked]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and for each text the number of ids before it."""
        return self.codes([self.chunks(t) for t in texts])

    def decode(self, ids: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and the bounds of each, without the space put before a text."""
        lengths = self.lengths[ids]
        starts = self.starts[ids]
        first = before[:-1][np.diff(before) > 0]
        starts[first] += 1
        lengths[first] -= 1
        return self.bytes[ragged(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])[before]


@lru_cache(maxsize=1)
def _coder(vocabulary: Vocabulary) -> PieceCoder:
    """One coder for all tasks of a Python worker, so that later tasks know the chunks of earlier ones."""
    return PieceCoder(vocabulary)


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_pieces, pieces, restored`` for each row of ``documents(doc_id, text)``.

    ``pieces`` are the ids of the text's best segmentation, spelling characters
    without a piece as bytes. ``restored`` tells whether decoding them gave the
    text back; only a text that itself holds the space mark isn't, as the mark
    comes back as a space. A null or empty text has no pieces. Repeated rows
    each get a row. Other columns play no part.
    """
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(known.value)
        for batch in batches:
            texts = batch.column("text")
            for at, data, bounds in text_slices(texts):
                n = len(bounds) - 1
                ids, before = coder.encode([t or "" for t in texts.slice(at, n).to_pylist()])
                again, ends = coder.decode(ids, before)
                same = np.diff(ends) == np.diff(bounds)
                if len(again) != len(data) or not np.array_equal(again, data):
                    same &= [np.array_equal(again[a:b], data[c:d]) for a, b, c, d in zip(ends, ends[1:], bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), pa.array(np.diff(before)), pa.ListArray.from_arrays(before.astype(np.int32), ids), pa.array(same)],
                    ["doc_id", "n_pieces", "pieces", "restored"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, n_pieces long, pieces array<int>, restored boolean")
