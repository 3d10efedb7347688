"""Word shingles of whole texts as 64-bit hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_BATCH_BYTES = 1 << 18

_random = np.random.default_rng(20240521)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``h`` over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(count - 1, base, dtype=np.uint64))])


class Shingler:
    """Distinct shingles of texts; keeps tables for the longest stretch so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the words of ``data``, which begins and ends with white space."""
        if len(data) > len(self.up):
            size = max(len(data), 2 * _BATCH_BYTES)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        white = _WHITE[data]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        if not len(edges):
            return edges, np.zeros(0, dtype=np.uint64)
        sums = np.add.reduceat(_BYTE[data] * self.up[: len(data)], edges)[::2]
        starts = edges[::2]
        return starts, mix(sums * self.down[starts] + (edges[1::2] - starts).astype(np.uint64))

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text its distinct shingles in ascending order.

        A text of fewer than ``WORDS`` words has one shingle of all its words;
        one without words has none.
        """
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            waiting.append(text.encode("utf-8", "replace"))
            size += len(waiting[-1])
            if size >= _BATCH_BYTES:
                yield from self._sets(waiting)
                waiting, size = [], 0
        yield from self._sets(waiting)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        starts, words = self._word_hashes(data)
        bounds = np.searchsorted(starts, np.cumsum([1, *[len(t) + 1 for t in texts]]))
        h = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
        for k in range(WORDS):
            h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(h)]
        h = mix(h)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if high - low >= WORDS:
                yield np.unique(h[low : high - WORDS + 1])
            elif high > low:
                whole = words[low:high] * _powers(_BASE, high - low)
                yield mix(np.array([whole.sum(dtype=np.uint64) ^ np.uint64(high - low)]))
            else:
                yield words[:0]
