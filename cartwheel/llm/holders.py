"""Ask, for very many short names, whether another block of documents has them.

Documents are dealt into blocks of a few MB. A block names what it holds (a
window, a phrase) by 64-bit hashes and sends each distinct name once, packed
into one binary row per range of names. Each range is answered on its own, with
one byte per name, and the answers go back to the blocks. A name that a third
of all documents share thus counts once per block, no task holds more than a
range or a block, and a name costs 4 or 8 bytes of shuffle instead of a row.

One plan holds all rounds of questions, so Spark shuffles the texts once and
reuses that exchange in every round.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

ASKED = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("names", pa.binary()), ("docs", pa.binary())])
ASKED_DDL = "block int, bucket int, names binary, docs binary"
ANSWERED_DDL = "block int, bucket int, flags binary"


class Blocks:
    """Documents dealt into blocks by the hash of their id and text, so ids may be null or repeated."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.n_blocks = size // block_bytes + 1
        self.n_buckets = self.n_blocks // 2 + 1
        self.rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.n_blocks)).cast("int").alias("block"),
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def ask(self, questions: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """First round: `questions(block, its documents)` gives rows of ASKED."""
        return _answer(self.rows.groupBy("block").applyInArrow(
            lambda key, docs: questions(key[0].as_py(), docs), ASKED_DDL))

    def ask_again(self, answers: DataFrame,
                  questions: Callable[[int, pa.Table, pa.Table], pa.Table]) -> DataFrame:
        """A later round, which also sees the block's answers of the one before."""
        return _answer(self._with(answers, questions, ASKED_DDL))

    def finish(self, answers: DataFrame, result: Callable[[int, pa.Table, pa.Table], pa.Table],
               schema: str) -> DataFrame:
        return self._with(answers, result, schema)

    def _with(self, answers, function, schema):
        return self.rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            lambda key, docs, told: function(key[0].as_py(), docs, told), schema)


def questions(block: int, n_buckets: int, names: np.ndarray, docs: np.ndarray | None = None,
              kept: np.ndarray | None = None) -> pa.Table:
    """Rows that ask about sorted distinct `names`.

    Without `docs`, the question is whether any other block has the name, and
    32 bits of it are sent: a few in a thousand are wrongly said to be shared.
    With `docs`, the smallest doc_id with each name in this block, it is
    whether a smaller doc_id elsewhere has it, and all 64 bits are sent beside
    those that the bucket implies. `kept` comes back unchanged with the answers.
    """
    edges = np.searchsorted(names, np.array([b * 2**64 // n_buckets for b in range(n_buckets)], np.uint64))
    edges = np.append(edges, len(names))
    rows = [(block, b, names[i:j].astype(np.uint32 if docs is None else np.uint64).tobytes(),
             b"" if docs is None else docs[i:j].tobytes())
            for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if j > i]
    if kept is not None:
        rows.append((block, -1 - block, kept.tobytes(), b""))
    return pa.Table.from_pylist([dict(zip(ASKED.names, row)) for row in rows], schema=ASKED)


def told(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A flag for each name asked about, in the order of the names, and what was kept."""
    answers = answers.sort_by("bucket")
    flags = dict(zip(answers["bucket"].to_pylist(), answers["flags"].to_pylist()))
    kept = b"".join(v for k, v in flags.items() if k < 0)
    return (np.frombuffer(b"".join(v for k, v in flags.items() if k >= 0), bool), np.frombuffer(kept, bool))


def _answer(asked: DataFrame) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(_flags, ANSWERED_DDL)


def _flags(asked: pa.Table) -> pa.Table:
    names, docs = asked["names"].to_pylist(), b"".join(asked["docs"].to_pylist())
    if asked["bucket"][0].as_py() < 0:
        flags = names
    else:
        width = 8 if docs else 4
        every = np.frombuffer(b"".join(names), f"u{width}")
        order = np.argsort(every, kind="stable")
        new = np.append(True, np.diff(every[order]) != 0)
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        flag = np.zeros(len(every), bool)
        if docs:
            holders = np.frombuffer(docs, np.int64)[order]
            flag[order] = holders > np.minimum.reduceat(holders, starts)[group]
        else:
            flag[order] = np.diff(np.append(starts, len(every)))[group] > 1
        ends = np.cumsum([len(x) // width for x in names])
        flags = [flag[j - len(x) // width:j].tobytes() for x, j in zip(names, ends)]
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "flags": pa.array(flags, pa.binary())})
