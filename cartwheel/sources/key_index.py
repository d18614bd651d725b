"""An index of stored keys, so that a small batch looks up its keys without reading all of them.

Keys lie in buckets by their hash, one folder and about KEYS_PER_BUCKET keys to
a bucket. A lookup opens only the buckets that its own keys fall into: with ten
times the history there are ten times the buckets, and a batch opens as many.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import read_or_empty

KEYS_PER_BUCKET = 50_000
MOST_BUCKETS = 100_000
RUNS = "table STRING, path STRING, buckets INT, writes ARRAY<STRING>, history BOOLEAN"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class KeyIndex:
    """Runs of bucketed keys below `root`. A run counts once its row in the list of runs is written, after its keys."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def runs(self, table: str) -> list[Row]:
        """What is indexed: per run its folder, buckets and the writes whose keys it has; few rows, as runs are large."""
        return read_or_empty(self.spark, f"{self.root}/runs", RUNS).where(F.col("table") == table).collect()

    def add(self, table: str, keys: DataFrame, writes: Iterable[str], history: bool) -> None:
        """Index the only column of `keys`, which are those of `writes` and, if so, of the stored history."""
        buckets = min(MOST_BUCKETS, keys.count() // KEYS_PER_BUCKET + 1)
        path = f"{self.root}/{table}-{uuid.uuid4().hex[:12]}"
        keys.distinct().withColumn("bucket", bucket_of(keys.columns[0], buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)
        self.spark.createDataFrame([(table, path, buckets, list(writes), history)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def near(self, run: Row, wanted: DataFrame) -> DataFrame:
        """All keys of the buckets of a run into which the only column of `wanted` falls; the others are not opened."""
        key = wanted.columns[0]
        buckets = sorted(r[0] for r in wanted.select(bucket_of(key, run.buckets)).distinct().collect())  # numbers of buckets only
        return self.spark.read.schema(f"{key} STRING, bucket INT").parquet(run.path).where(F.col("bucket").isin(buckets)).select(key)
