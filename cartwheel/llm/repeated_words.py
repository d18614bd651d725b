"""Remove passages of words that an earlier document also has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartwheel.llm.holders import Blocks, questions, told
from cartwheel.llm.spans import BYTE_SYMBOLS, SpanHashes, Texts

WINDOW = 50


class _Windows:
    """Every window of a block of documents with its Rabin-Karp hash."""

    def __init__(self, table: pa.Table, length: int):
        self.texts = Texts(table)
        starts, ends = self.texts.word_bounds()
        words = SpanHashes(BYTE_SYMBOLS[self.texts.data]).of(starts, ends)
        self.length = length
        self.word_edges = np.searchsorted(starts, self.texts.edges)
        n_words = np.diff(self.word_edges)
        doc_of_word = np.repeat(np.arange(len(n_words)), n_words)
        hashes = SpanHashes(words).every(length)
        whole = doc_of_word[:len(hashes)] == doc_of_word[length - 1:]
        self.at = np.flatnonzero(whole)
        self.doc = self.texts.ids[doc_of_word[self.at]]
        self.names, self.first, self.which, self.count = np.unique(
            hashes[self.at], return_index=True, return_inverse=True, return_counts=True)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by `window` consecutive words that also start in
    a document with a smaller doc_id.

    Words are what stands between ASCII white space. The hashes of all windows
    are counted over the corpus at 32 bits first; only windows counted more
    than once are then told apart at full length, where the smallest doc_id
    keeps them. Overlapping windows merge into maximal removal intervals.

    Returns doc_id, n_words, n_removed, kept (the other words, joined by one
    space) and removed (an array of [first word, end) intervals) per row.
    A null text has no words; a null doc_id counts as larger than all others;
    rows that share a doc_id don't remove each other's words. Other columns
    are ignored. A block needs about 40 bytes of memory for each byte of text.
    """
    blocks = Blocks(docs)
    n_buckets = blocks.n_buckets

    def count(block, table):
        return questions(block, n_buckets, _Windows(table, window).names)

    def find_holders(block, table, answers):
        w = _Windows(table, window)
        shared = told(answers)[0] | (w.count > 1)
        return questions(block, n_buckets, w.names[shared], w.doc[w.first[shared]], kept=shared)

    def cut(block, table, answers):
        w = _Windows(table, window)
        earlier, shared = told(answers)
        held_before = np.zeros(len(w.names), bool)
        held_before[np.flatnonzero(shared)] = earlier
        repeated = held_before[w.which] | (w.doc > w.doc[w.first][w.which])
        return _without(w, w.at[repeated])

    shared = blocks.ask(count)
    holders = blocks.ask_again(shared, find_holders)
    return blocks.finish(holders, cut, "doc_id long, n_words long, n_removed long, kept string, "
                                       "removed array<array<long>>")


def _without(w: _Windows, repeated: np.ndarray) -> pa.Table:
    change = np.zeros(w.word_edges[-1] + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + w.length, -1)
    gone = np.cumsum(change)[:-1] > 0
    kept, intervals, n_removed = [], [], []
    data = w.texts.data.tobytes()
    for (i, j), (a, b) in zip(zip(w.texts.edges, w.texts.edges[1:]), zip(w.word_edges, w.word_edges[1:])):
        words, cut = data[i:j].split(), gone[a:b]
        n_removed.append(int(cut.sum()))
        if n_removed[-1]:
            turns = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]])))
            intervals.append(turns.reshape(-1, 2).tolist())
            words = [x for x, is_cut in zip(words, cut.tolist()) if not is_cut]
        else:
            intervals.append([])
        kept.append(b" ".join(words))
    return pa.table({"doc_id": w.texts.given_ids, "n_words": np.diff(w.word_edges), "n_removed": pa.array(n_removed, pa.int64()),
                     "kept": pa.array(kept, pa.binary()).cast(pa.string()), "removed": pa.array(intervals, pa.list_(pa.list_(pa.int64())))})
