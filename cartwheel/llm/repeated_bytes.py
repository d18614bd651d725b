"""Remove strings of bytes that an earlier document also has.

The search follows prefix-free parsing. Wherever the rolling hash of a short
trigger string meets a fixed condition, a new phrase begins, so equal passages
fall into equal phrases in every document that holds them. The parse says which
documents hold a phrase; the dictionary holds each distinct phrase once, in the
document with the smallest id. A phrase overlaps the next one by one byte less
than the match length, so each match lies within the phrase where it starts,
and copies are settled by the parse alone. Only the dictionary is searched
byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.holders import Blocks, questions, told
from cartwheel.llm.spans import BYTE_SYMBOLS, SpanHashes, Texts, mixed

LENGTH = 50
TRIGGER = 24
PHRASE = 256


class _Parse:
    """A block of documents cut into phrases; `at` has each place where a match can start."""

    def __init__(self, table: pa.Table, length: int):
        self.texts, self.length = Texts(table), length
        self.hashes = SpanHashes(BYTE_SYMBOLS[self.texts.data])
        self.triggers = self.hashes.every(min(TRIGGER, length))
        edges = self.texts.edges
        ends = np.maximum(edges[1:] - length + 1, edges[:-1])
        change = np.zeros(edges[-1] + 1, np.int32)
        np.add.at(change, edges[:-1], 1)
        np.add.at(change, ends, -1)
        self.can_start = np.cumsum(change)[:-1] > 0
        new = self.triggers % np.uint64(PHRASE) == 0
        new = np.append(new, np.zeros(len(self.can_start) - len(new), bool))
        new[edges[:-1][ends > edges[:-1]]] = True
        self.phrase_starts = np.flatnonzero(new & self.can_start)
        doc = np.searchsorted(edges, self.phrase_starts, side="right") - 1
        stops = np.minimum(np.append(self.phrase_starts[1:], edges[-1]), ends[doc])
        self.phrase_sizes = stops - self.phrase_starts
        self.phrase_docs = self.texts.ids[doc]
        self.names, self.first, self.which = np.unique(
            self.hashes.of(self.phrase_starts, stops + length - 1), return_index=True, return_inverse=True)

    def copied(self, earlier: np.ndarray) -> np.ndarray:
        """By start: whether the phrase there is held by an earlier document."""
        copied = earlier[self.which] | (self.phrase_docs > self.phrase_docs[self.first][self.which])
        out = np.zeros(len(self.can_start), bool)
        out[self.can_start] = np.repeat(copied, self.phrase_sizes)
        return out

    def anchors(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each start in `at` the least trigger hash within the match.

        Equal matches have equal anchors. Gives the distinct anchors, how many
        runs of adjacent starts have each, and the anchor of each start.
        """
        width = self.length - min(TRIGGER, self.length) + 1
        least, reach = self.triggers, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        least = least[at]
        new = np.append(True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1))[:len(least)]
        names, which, count = np.unique(mixed(least[new]), return_inverse=True, return_counts=True)
        return names, count, which[np.cumsum(new) - 1]

    def matches(self, at: np.ndarray):
        """The distinct strings that start in `at`, the first place and document of each, and which is where."""
        names, first, which = np.unique(self.hashes.of(at, at + self.length), return_index=True, return_inverse=True)
        doc = self.texts.ids[np.searchsorted(self.texts.edges, at, side="right") - 1]
        return names, doc[first], which, doc


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop each byte covered by a string of `length` bytes that also starts in
    a document with a smaller doc_id; overlaps count.

    Four steps over blocks of documents: name the phrases and find the earliest
    holder of each; within the dictionary, find the anchors that more than one
    place has; compare the strings around these in full; cut the texts.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the other bytes; a cut may split a character) per row. A null text is
    empty; a null doc_id counts as larger than all others; rows that share a
    doc_id don't remove each other's bytes. Other columns are ignored. A block
    needs about 80 bytes of memory for each byte of text.
    """
    blocks = Blocks(docs)
    n = blocks.n_buckets

    def name_phrases(block, table):
        p = _Parse(table, length)
        return questions(block, n, p.names, p.phrase_docs[p.first])

    def name_anchors(block, table, answers):
        p = _Parse(table, length)
        copied = p.copied(told(answers)[0])
        names, _, _ = p.anchors(np.flatnonzero(p.can_start & ~copied))
        return questions(block, n, names, kept=copied)

    def name_matches(block, table, answers):
        p = _Parse(table, length)
        elsewhere, copied = told(answers)
        at = np.flatnonzero(p.can_start & ~copied)
        _, count, which = p.anchors(at)
        shared = (elsewhere | (count > 1))[which]
        names, docs_, _, _ = p.matches(at[shared])
        kept = np.zeros((2, len(copied)), bool)
        kept[0], kept[1, at[shared]] = copied, True
        return questions(block, n, names, docs_, kept=kept)

    def cut(block, table, answers):
        texts, hashed = Texts(table), None
        earlier, kept = told(answers)
        copied, open_ = kept.reshape(2, -1)
        repeated = copied.copy()
        at = np.flatnonzero(open_)
        if len(at):
            p = _Parse(table, length)
            _, first_doc, which, doc = p.matches(at)
            repeated[at] = earlier[which] | (doc > first_doc[which])
        return _without(texts, np.flatnonzero(repeated), length)

    phrases = blocks.ask(name_phrases)
    anchors = blocks.ask_again(phrases, name_anchors)
    matches = blocks.ask_again(anchors, name_matches)
    return blocks.finish(matches, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(texts: Texts, repeated: np.ndarray, length: int) -> pa.Table:
    change = np.zeros(len(texts.data) + 1, np.int32)
    change[repeated] += 1
    change[repeated + length] -= 1
    gone = np.cumsum(change)[:-1] > 0
    removed = np.append(0, np.cumsum(gone))[texts.edges]
    starts = gone & ~np.append(False, gone[:-1])[:len(gone)]
    starts[texts.edges[:-1][texts.edges[:-1] < len(gone)]] = gone[texts.edges[:-1][texts.edges[:-1] < len(gone)]]
    spans = np.append(0, np.cumsum(starts))[texts.edges]
    kept = pa.Array.from_buffers(pa.large_binary(), len(texts.ids), [
        None, pa.py_buffer((texts.edges - removed).astype(np.int64)), pa.py_buffer(texts.data[~gone])])
    return pa.table({"doc_id": texts.given_ids, "n_bytes": np.diff(texts.edges), "n_removed": np.diff(removed),
                     "n_spans": np.diff(spans), "kept": kept.cast(pa.binary())})
