"""Draw documents so that their words come to resemble a target text collection.

Importance resampling over hashed word runs: a run is worth more the more often
its bucket occurs in the target than in the corpus, a document weighs what its
runs are worth on average, and random noise added to the weights (the Gumbel
trick) turns "take the highest" into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
PIECE_BYTES = 1 << 20

# Lower case for A to Z; what is neither a letter, a digit nor part of a non-ASCII character becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def hashed_runs(text: str | None, longest: int = RUN_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words and the CRC-32 of every run of 1 to `longest` words that ends in it.

    The words of a run are joined by one space. Pieces bound the memory that a long text takes.
    """
    data = (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
    before: list[bytes] = []
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        new = data[start:end].split()
        words = before + new
        spaced = [b" " + word for word in words]
        runs = list(map(crc32, words))
        hashes = runs[len(before):]
        for length in range(2, longest + 1):
            runs = list(map(crc32, spaced[length - 1:], runs))
            hashes += runs[max(0, len(before) - length + 1):]
        yield len(new), np.array(hashes, np.int64)
        before, start = words[len(words) - min(longest - 1, len(words)):], end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = RUN_WORDS) -> np.ndarray:
    """How many runs of all rows' `text` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, hashes in hashed_runs(text.as_py(), longest):
                    counts.update((hashes % buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["bucket", "runs"])

    found = np.zeros(buckets, np.int64)
    for row in texts.selectExpr("cast(text as string) text").mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        found[row[0]] = row[1]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier it is in the target; each bucket counts one run more."""
    corpus_all, target_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_all / ((s + 1.0) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """1000 times a Gumbel-distributed number that depends on seed and id alone; a null id counts as an empty one."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Per row of `docs`: doc_id, n_features, weight, score and rank, all long.

    Of the documents with at least LEAST_WORDS words, `percent` in 100 are
    drawn; rank orders them from 1 by score, ties by doc_id, and is null for
    all others. `target` has the texts to resemble. Both tables are read whole.

    Null and wordless texts have no features and weight 0. Rows that repeat a
    doc_id share their noise but are drawn one by one. An empty target makes
    rare words worth most. Other columns are ignored.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = features = total = 0
                for n, hashes in hashed_runs(text.as_py()):
                    words, features = words + n, features + len(hashes)
                    total += int(gains.value[hashes % BUCKETS].sum())
                weight = total // features if features else 0
                rows.append((doc_id, features, weight, weight + noise(doc_id, seed), words >= LEAST_WORDS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.bool_()])],
                ["doc_id", "n_features", "weight", "score", "eligible"])

    weighed = stored(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long, score long, eligible boolean"), "weights")
    eligible = weighed.where("eligible")
    drawn = ranked(eligible, [F.desc("score"), F.asc_nulls_last("doc_id")]).withColumn(
        "rank", F.when(F.col("rank") <= percent * eligible.count() // 100, F.col("rank")))
    return drawn.unionByName(weighed.where("not eligible").withColumn("rank", F.lit(None).cast("long"))).drop("eligible")


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """`rows` with rank, their place from 1 in `order`; no task sees more than its share of them.

    Rows are sorted over all tasks and stored; each then adds its place within
    its task's part to the sizes of the parts before. Rows that `order` cannot
    tell apart are spread too and ranked in any order.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.withColumn("_row", place).orderBy(*order, "_row").drop("_row").withColumn("_place", place), "ranking")
    # monotonically_increasing_id counts from 0 in each part, below the number of the part in the upper bits.
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).count().withColumn(
        "_before", F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return placed.withColumn("_part", part).join(F.broadcast(sizes.drop("count")), "_part").withColumn(
        "rank", F.col("_place") - F.shiftleft("_part", 33) + F.col("_before") + 1).drop("_part", "_place", "_before")
