"""Token ids of short strings, remembered between batches.

A corpus repeats its words, so a tokenizer need only see each distinct one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

from .text_arrays import gather

#: A worker starts afresh once it knows this many strings, or this many bytes of them.
MOST_KNOWN, MOST_BYTES = 1_000_000, 32 << 20


class TokenCache:
    """``encode`` turns a list of UTF-8 strings into (all ids in a row, number of ids of each)."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.bytes = 0
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def ids_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches [start, end) of ``data``, in a row, and the number of ids of each."""
        if len(self.number) > MOST_KNOWN or self.bytes > MOST_BYTES:
            self._clear()
        raw = data.tobytes()
        strings = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        at = np.fromiter(map(self.number.get, strings, repeat(-1)), np.int64, len(strings))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            missed = [strings[i] for i in unknown.tolist()]
            new = list(set(missed))
            ids, count = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.bytes += sum(map(len, new))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at[unknown] = np.fromiter(map(self.number.__getitem__, missed), np.int64, len(missed))
        count = self.count[at]
        return gather(self.ids, self.begin[at], count), count
