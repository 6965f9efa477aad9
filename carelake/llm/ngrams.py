"""Hashed character n-grams of whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters that numpy works on at once; a longer text stands alone.
CHUNK_CHARS = 1 << 18
#: Characters put behind each text, so that no n-gram holds letters of two texts.
GAP = 6


class Characters:
    """The lower-cased characters of some texts, each text followed by a gap of line ends."""

    def __init__(self, texts: list[str]):
        lowered = [t.lower() for t in texts]
        self.codes = np.frombuffer("".join(t + "\n" * GAP for t in lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.past = np.cumsum([len(t) + GAP for t in lowered])
        self.first = np.concatenate(([0], self.past[:-1]))

    def grams(self, longest: int, bits: int) -> Iterator[np.ndarray]:
        """For n = 1 to ``longest``: the bucket, below 2**bits, of the n-gram at each position."""
        h = np.zeros(len(self.codes), np.uint32)
        for n in range(longest):
            h *= np.uint32(0x01000193)
            h[: len(h) - n] ^= self.codes[n:]
            yield ((h + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def batches(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    batch: list[str] = []
    size = 0
    for t in texts:
        if batch and size + len(t) > limit:
            yield batch
            batch, size = [], 0
        batch.append(t)
        size += len(t)
    if batch:
        yield batch
