"""Token ids of texts under a byte-level vocabulary, found chunk by chunk.

No token of such a vocabulary spans the place between a character and the white
space after it, or between a letter and a punctuation mark, so texts are cut
before white space and before the mark that ends a word. Most chunks of a
corpus, a space and the word after it, occur again and again; the tokenizer sees
a new one once, and after that its ids are looked up by the chunk's 64-bit hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from doorgrid.llm.batches import Prefixes, ragged, text_slices

#: Slots of the lookup table, as a power of two, and chunks after which a task starts over, to bound its memory.
_SLOT_BITS = 23
_REMEMBERED = 3_000_000
#: New chunks that the tokenizer gets as one string.
_TOGETHER = 500

_IS_LETTER, _IS_MARK = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _solid(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely not white space.

    White space beyond ASCII starts with one of the bytes C2, E1, E2 and E3; all characters that do are left out.
    """
    third = data[ends - 3] if len(data) > 2 else np.zeros(len(ends), np.uint8)
    second = data[ends - 2] if len(data) > 1 else third
    return (data[ends - 1] > 32) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))


class ByteLevelIds:
    """Encodes texts with a tokenizers file, given as its content; ids must be below 65,536."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        #: A token's text has one character for each byte that it stands for.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(1 << _SLOT_BITS, np.uint64), np.zeros(1 << _SLOT_BITS, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, apart: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks, and how many each has. Unless ``apart``, many chunks go to the tokenizer as one string."""
        text = data[ragged(starts, ends - starts)]
        ends = np.cumsum(ends - starts)
        last = ends if apart else np.append(ends[_TOGETHER - 1 : -1 : _TOGETHER], ends[-1:])
        found = self._encode([text[a:b].tobytes().decode() for a, b in zip([0, *last[:-1].tolist()], last.tolist())])
        ids = np.fromiter(chain.from_iterable(found), np.uint16)
        if apart:
            return ids, np.fromiter(map(len, found), np.int64, len(found))
        covered = np.concatenate([[0], np.cumsum(self.bytes[ids])])
        upto = np.searchsorted(covered, ends)
        if len(ends) and (upto[-1] >= len(covered) or (covered[upto] != ends).any()):
            raise ValueError("the vocabulary is not a byte-level one")
        return ids, np.diff(upto, prepend=0)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encodes new chunks and gives their places."""
        joins = (data[starts] <= 32) & _solid(data, ends)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        cut = int(joins.sum())
        parts = [self._ids(data, starts[o], ends[o], apart) for o, apart in ((order[:cut], False), (order[cut:], True))]
        places = np.empty(len(starts), np.int64)
        places[order] = len(self.starts) - 1 + np.arange(len(starts))
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([counts for _, counts in parts]))])
        return places

    def __call__(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields ``(first row, ids, before)`` for slices of ``column``: text ``i`` has ``ids[before[i]:before[i + 1]]``."""
        for first, data, bounds in text_slices(column):
            if len(self.starts) > _REMEMBERED:
                self._forget()
            spaces = data <= 32
            cuts = np.flatnonzero(spaces[1:] & ~spaces[:-1]) + 1
            begins = np.zeros(len(data) + 1, bool)
            begins[cuts[_solid(data, cuts)]] = True
            marks = cuts[cuts > 1] - 1
            begins[marks[_IS_MARK[data[marks]] & _IS_LETTER[data[marks - 1]]]] = True
            begins[bounds] = True
            edges = np.flatnonzero(begins)
            starts, ends = edges[:-1], edges[1:]
            hashes = Prefixes(data).of(starts, ends) | np.uint64(1)
            slots = hashes >> np.uint64(64 - _SLOT_BITS)
            places = self.places[slots]
            new = np.flatnonzero(self.keys[slots] != hashes)
            if len(new):
                _, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
                example = new[example]
                found = self._learn(data, starts[example], ends[example])
                places[new] = found[which]
                # Of chunks that share a slot one stays; the others are encoded again when they return.
                self.places[slots[new]] = places[new]
                self.keys[slots[new]] = hashes[new]
            lengths = self.starts[places + 1] - self.starts[places]
            before = np.concatenate([[0], np.cumsum(lengths)])
            yield first, self.ids[ragged(self.starts[places], lengths)], before[np.searchsorted(starts, bounds)]
