"""Token ids of texts by way of their distinct chunks.

Most chunks of a corpus, a space and the word after it, occur again and again.
Each task encodes a new chunk once and then looks it up.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from doorgrid.llm.batches import ragged

#: Chunks remembered before a task starts over, to bound its memory.
REMEMBERED = 300_000


class ChunkCodes:
    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each given as its chunks, and for each text the number of ids before it."""
        if len(self.places) > REMEMBERED:
            self._forget()
        chunks = list(chain.from_iterable(texts))
        places = list(map(self.places.get, chunks))
        if None in places:
            new = list(dict.fromkeys(c for c, p in zip(chunks, places) if p is None))
            found = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
            places = list(map(self.places.get, chunks))
        at = np.array(places, np.int64)
        lengths = self.starts[at + 1] - self.starts[at]
        ids = self.ids[ragged(self.starts[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])]
