"""Pack documents into sequences of tokens, best fit first, from a histogram of lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.spans import Texts
from cartwheel.llm.tables import stored
from cartwheel.llm.tokens import word_tokens

SLICE_BYTES = 1 << 20
RANKED_TOGETHER = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, end_rank long, in_each long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's token ids and `end_id`, cut into pieces of `capacity`
    tokens; the last may be shorter. ids_crc32 is taken over the ids as
    little-endian 32-bit integers. A null text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_path)
        for part in _slices(batches):
            texts = Texts(part)
            ids, edges = encoder.encode(texts)
            rows = []
            for doc_id, i, j in zip(texts.given_ids.to_pylist(), edges, edges[1:]):
                own = np.append(ids[i:j], np.uint32(end_id)).astype("<u4").tobytes()
                rows += [(doc_id, k, k * capacity, len(x) // 4, crc32(x)) for k, x in enumerate(
                    own[a:a + 4 * capacity] for a in range(0, len(own), 4 * capacity))]
            names = PIECES.replace(",", "").split()[::2]
            yield pa.RecordBatch.from_pydict(dict(zip(names, (
                pa.array(x, pa.int32() if n == "piece" else pa.int64()) for n, x in zip(names, zip(*rows))))))

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(cut, PIECES)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sizes = np.cumsum(np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64))
        at = 0
        while at < len(sizes):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
            yield table.slice(at, end - at)
            at = end


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of equal lengths: rows of PLAN.

    The documents of one length with ranks from first_rank on lie in sequences
    from first_sequence on, in_each in a row in each, from first_offset on. The
    steps depend on the number of distinct lengths, not of documents.
    """
    plan, open_, rooms, sequences = [], defaultdict(list), [], 0

    def put(room: int, first: int, n: int):
        if room and n:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            tightest = bisect_left(rooms, length)
            if tightest < len(rooms):
                room = rooms[tightest]
                first, n = open_[room].pop()
                if not open_[room]:
                    rooms.pop(tightest)
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            in_each = min(room // length, left)
            filled = min(n, left // in_each)
            plan.append((length, rank, rank + filled * in_each, in_each, first, capacity - room))
            rank, left = rank + filled * in_each, left - filled * in_each
            put(room - in_each * length, first, filled)
            put(room, first + filled, n - filled)
    return plan


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, its place in that sequence, without gaps.

    Only documents of more than `capacity` tokens are cut. The plan is made
    from the number of pieces of each length, so its size is bounded by
    `capacity`; each piece then takes the slot of its rank among those of its
    length. Ranks are counted in groups of about RANKED_TOGETHER, so a length
    that many pieces share is no single task's work. Rows that repeat a doc_id
    are packed each. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    groups = pieces.count() // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    counts = stored(pieces.groupBy("length", "group").count(), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(best_fit(histogram, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(within) - 1).join(bases, ["length", "group"]).withColumn(
        "rank", F.col("base") + F.col("nth"))
    slot = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), "length").where("first_rank <= rank and rank < end_rank").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(slot / F.col("in_each"))).alias("sequence_id"),
        (F.col("first_offset") + slot % F.col("in_each") * F.col("length")).alias("offset"))
