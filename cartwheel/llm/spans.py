"""Rabin-Karp hashes of many spans of a sequence at once, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACES = b" \t\n\x0b\x0c\r"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all 64 bits, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; sizes are rounded up so that few are kept."""
    return _powers(base, 1 << max(n, 1 << 16).bit_length())[:n]


class SpanHashes:
    """Hashes any span of `symbols` (64-bit integers) from prefix sums.

    Equal spans have equal hashes wherever they lie.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(pow(BASE, -1, 2**64), n), out=self.sums[1:])
        self.shifts = powers(BASE, n + 1)

    def every(self, length: int) -> np.ndarray:
        """The hash of each span of `length` symbols, by its start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:-length]) * self.shifts[:len(self.sums) - length])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashed = (self.sums[ends] - self.sums[starts]) * self.shifts[starts]
        return mixed(hashed + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Texts:
    """The texts of an Arrow table as one array of UTF-8 bytes, in order of doc_id.

    A null text is empty. A null doc_id orders after all others.
    """

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max)
        texts = table["text"].combine_chunks().fill_null("").cast(pa.large_binary())
        table = pa.table({"doc_id": ids, "text": texts, "was": table["doc_id"]})
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = pa.concat_arrays(table["text"].chunks or [pa.array([], pa.large_binary())])
        self.given_ids = table["was"].combine_chunks()
        self.ids = table["doc_id"].to_numpy()
        _, offsets, data = texts.buffers()
        self.edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[self.edges[0]:self.edges[-1]]
        self.edges = self.edges - self.edges[0]

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: what stands between ASCII white space."""
        inside = np.ones(256, bool)
        inside[list(SPACES)] = False
        word = inside[self.data]
        n = len(word)
        border = np.zeros(n + 1, bool)
        border[self.edges] = True
        before = np.concatenate([[False], word[:-1]]) if n else word
        after = np.concatenate([word[1:], [False]]) if n else word
        starts = np.flatnonzero(word & (~before | border[:-1]))
        ends = np.flatnonzero(word & (~after | border[1:])) + 1
        return starts, ends
