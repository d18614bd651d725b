"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cartwheel.llm.spans import BYTE_SYMBOLS, SpanHashes, Texts

KNOWN_PIECES = 3_000_000
ENDS_PIECE = b".,;:!?"


class WordTokens:
    """Encodes texts with a tokenizer that drops white space and ends each word.

    With such a tokenizer the ids of a text are those of its pieces in turn,
    where a piece ends at ASCII white space or between an ASCII letter or digit
    and one of ENDS_PIECE. The ids of the pieces seen so far are kept, by hash,
    in flat arrays (about 30 bytes a piece) that start anew beyond KNOWN_PIECES.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self):
        self.known, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's ids begin and the last one's end."""
        data = texts.data
        if b"<|" not in data.tobytes():  # else upper case tells special tokens from plain text
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends = texts.word_bounds()
        plain, closing = np.zeros(256, bool), np.zeros(256, bool)
        plain[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
        closing[list(ENDS_PIECE)] = True
        inner = np.flatnonzero(plain[data[:-1]] & closing[data[1:]]) + 1
        inner = inner[~np.isin(inner, texts.edges, assume_unique=True)]
        starts, ends = np.sort(np.append(starts, inner)), np.sort(np.append(ends, inner))
        names, first, which = np.unique(SpanHashes(BYTE_SYMBOLS[data]).of(starts, ends), return_index=True, return_inverse=True)
        at = self._find(names, data.tobytes(), starts[first], ends[first])
        at = at[which]
        sizes = self.sizes[at].astype(np.int64)
        edges = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[at] - edges[:-1], sizes) + np.arange(edges[-1])]
        return ids, edges[np.searchsorted(starts, texts.edges)]

    def _find(self, names, data, starts, ends) -> np.ndarray:
        if len(self.known) + len(names) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.known, names)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != names) if len(self.known) else np.arange(len(names))
        if len(new):
            found = self._encode_pieces([data[i:j].decode() for i, j in zip(starts[new].tolist(), ends[new].tolist())])
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32, sizes.sum()))
            self.known, self.sizes = np.append(self.known, names[new]), np.append(self.sizes, sizes)
            order = np.argsort(self.known, kind="stable")
            self.known, self.starts, self.sizes = self.known[order], self.starts[order], self.sizes[order]
            at = np.searchsorted(self.known, names)
        return at

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Pieces of ASCII letters are single words to the tokenizer's model and go to it directly."""
        out = [[t.id for t in self.tokenizer.model.tokenize(p)] if p.isascii() and p.isalpha() and p.islower() else None
               for p in pieces]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, found in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = found.ids
        return out


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One per Python worker, so that what it has learnt serves all its tasks."""
    return WordTokens(path)
