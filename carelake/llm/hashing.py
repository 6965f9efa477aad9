"""Seeded 64-bit hashing of symbol runs over whole batches of texts, in numpy.

Python's own ``hash`` differs between processes; these values do not, so rows hashed on
different executors can be joined. A run's hash is a polynomial over its symbols, taken
from running sums, so any run costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Texts are joined up to this many bytes before numpy works on them.
CHUNK_BYTES = 1 << 19

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64, for i < n."""
    out = []
    for base in (int(BASE), pow(int(BASE), -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


class Runs:
    """Hashes of runs ``[start, end)`` of a symbol sequence."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << max(CHUNK_BYTES.bit_length(), int(len(symbols) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` symbols."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding up to ``limit`` bytes together; a longer text stands alone."""
    start = total = 0
    for i, t in enumerate(texts):
        if i > start and total + len(t) > limit:
            yield start, i
            start, total = i, 0
        total += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words (runs without ASCII white space) of several texts, as hashes and byte ranges."""

    def __init__(self, texts: list[bytes]):
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        white = _WHITE[joined]
        edges = np.flatnonzero(np.diff(white, prepend=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.hash = Runs(_BYTE_VALUES[joined]).hash(self.start, self.end)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        #: First byte of each text, and one past the last.
        self.text_at = np.concatenate(([0], np.cumsum(lengths)))
        #: Number of the first word of each text, and one past the last.
        self.first = np.searchsorted(self.start, self.text_at)


def byte_values(data: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(data, np.uint8)]


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs Spark stores."""
    return x.view(np.int64)
