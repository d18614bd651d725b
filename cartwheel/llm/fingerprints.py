"""SimHash fingerprints of texts from the words they share in order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

SEED = 42
BYTE_ROWS = np.arange(0, 2048, 256, dtype=np.uint16)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each 1 if it is set in over half of the hashes of all runs of
    `shingle` words, repeats included. Fewer words count as one run; without
    any word the fingerprint is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    runs = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(
        (xxh64_intdigest(line[i:j], SEED)
         for i, j in zip(starts[:runs].tolist(), ends[-runs:].tolist())), np.uint64, runs)
    # Counting the values of each of the eight bytes is cheaper than counting 64 bits of each hash.
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_ROWS).ravel(), minlength=2048)
    over_half = 2 * (values.reshape(8, 256) @ BYTE_BITS) > runs
    return int(np.packbits(over_half.ravel(), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """doc_id, `key` if it is another column, and the fingerprint as a signed 64-bit integer."""
    columns = {"doc_id": "long", key: key_type}

    def batches(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            found = np.array([fingerprint(x.as_py(), shingle) for x in t["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(t[c] for c in columns), pa.array(found.view(np.int64))], [*columns, "fingerprint"])

    return docs.selectExpr(*(f"cast({c} as {kind}) {c}" for c, kind in columns.items()), "cast(text as string) text").mapInArrow(
        batches, ", ".join(f"{c} {kind}" for c, kind in columns.items()) + ", fingerprint long")
