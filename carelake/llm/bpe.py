"""Byte-pair encoding and decoding as streaming transducers with constant memory.

How a text splits into tokens at some place depends only on a bounded number of bytes behind
it. That lookahead follows from the merge list: a merge ``(a, b)`` is only upset if an earlier
merge takes ``b`` first, which in turn only an earlier one upsets, and so on. Long stretches
without a break are therefore encoded through a window; tokens that end before the lookahead
are final and leave it. Decoding feeds the tokens' bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import json
import struct
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import bound_batches

#: How byte-level vocabularies cut a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded stretches that a worker remembers, each at most this many characters.
REMEMBERED, REMEMBERED_CHARS = 150_000, 64
#: White space that only the pattern above cuts right; elsewhere a text can be cut at its spaces.
_WIDE_SPACE = regex.compile(r"\s\s")
#: Tokens that are decoded at once.
DECODE_BLOCK = 1 << 16


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}


class _AfterSpace(dict):
    """What stands between two spaces, to the packed ids of it and the space before it."""

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, part: str) -> bytes:
        packed = b"".join(map(self.coder.__getitem__, SPLIT.findall(" " + part)))
        if len(part) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = packed
        return packed


class BytePairCoder(dict):
    """Encodes and decodes with one vocabulary. As a mapping: a stretch of text to its packed ids."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text of a byte-level BPE tokenizer."""
        super().__init__()
        spec = json.loads(vocabulary)
        byte_of = byte_symbols()
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        self.size = 1 + max([*vocab.values(), *special.values()])
        self.bytes_of = [b""] * self.size
        for token, i in [*vocab.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes_of[i] = token
        self.of_byte = [vocab[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(byte_of[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self._cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.lookahead = self._sufficient_lookahead()
        self.after_space = _AfterSpace(self)

    def _sufficient_lookahead(self) -> int:
        """Bytes behind a token that can still change it, by one pass over the merges in order."""
        formed, taken, longest = [0] * self.size, [0] * self.size, 1
        for (a, b), (_, merged) in self.merges.items():
            beyond = max(formed[b], taken[b])
            formed[merged] = max(formed[merged], beyond)
            taken[a] = max(taken[a], len(self.bytes_of[b]) + beyond)
            longest = max(longest, taken[a])
        return longest

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges, best first and from the left, until none fits."""
        ids = [self.of_byte[b] for b in data]
        find, none = self.merges.get, (len(self.merges), 0)
        fits = [find(pair, none) for pair in zip(ids, ids[1:])]
        while fits and (best := min(fits)) is not none:
            i = fits.index(best)
            ids[i : i + 2] = [best[1]]
            del fits[i]
            if i:
                fits[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(fits):
                fits[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def _stream(self, data: bytes) -> list[int]:
        """Encode one stretch through a window, emitting tokens once they are stable."""
        window, at, out = 4 * self.lookahead, 0, []
        while at < len(data):
            ids = self._merge(data[at : at + window])
            if at + window >= len(data):
                return out + ids
            end, n = 0, 0
            while n < len(ids) and end + len(self.bytes_of[ids[n]]) <= window - self.lookahead:
                end += len(self.bytes_of[ids[n]])
                n += 1
            out += ids[:n]
            at += end
        return out

    def __missing__(self, stretch: str) -> bytes:
        ids = self._stream(stretch.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def _encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens."""
        if _WIDE_SPACE.search(text):
            return b"".join(map(self.__getitem__, SPLIT.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.__getitem__, SPLIT.findall(first)), *map(self.after_space.__getitem__, rest)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for m in self._cut.finditer(text) if self._cut else ():
            out.append(self._encode_plain(text[at : m.start()]))
            out.append(self.special[m[0]])
            at = m.end()
        out.append(self._encode_plain(text[at:]))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        decoder, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(packed), 4 * DECODE_BLOCK):
            ids = np.frombuffer(packed[at : at + 4 * DECODE_BLOCK], "<u4").tolist()
            out.append(decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids))))
        return "".join(out) + decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> BytePairCoder:
    return BytePairCoder(vocabulary)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, from any store that Spark reads."""
    return "".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def encoder(spark: SparkSession, vocabulary: str):
    """A function from a text column to its token ids, packed as little-endian unsigned 32-bit integers.

    Strings of special tokens become those tokens. Null counts as empty.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def encode(text: pd.Series) -> pd.Series:
        coder = _coder(shared.value)
        return pd.Series([coder.encode(t or "") for t in text], dtype=object)

    return encode


def decoder(spark: SparkSession, vocabulary: str):
    """The inverse of ``encoder``: a function from packed ids to text. Null counts as empty."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        coder = _coder(shared.value)
        return pd.Series([coder.decode(i or b"") for i in ids], dtype=object)

    return decode


def recoder(spark: SparkSession, vocabulary: str):
    """A function from a text column to a struct of its packed ``ids`` and the text ``decoded`` from them.

    It encodes once. With ``decoder`` applied to the result of ``encoder``, Spark would run the
    encoder a second time for the column of ids. Null counts as empty.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("ids binary, decoded string")
    def recode(text: pd.Series) -> pd.DataFrame:
        coder = _coder(shared.value)
        ids = [coder.encode(t or "") for t in text]
        return pd.DataFrame({"ids": ids, "decoded": [coder.decode(i) for i in ids]}, dtype=object)

    return recode
