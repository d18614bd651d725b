"""Streaming ingest: the feed merged into the store, one micro-batch at a time.

Each micro-batch goes through `ShopStore.merge_batch` under an id built from
the checkpoint location and the batch's epoch, so a batch replayed after a
restart rewrites its own directories and commits once; a batch that already
committed is skipped. The callback only builds plans: rows stay on the
executors and shuffle on the deduplication keys.

Running reports are kept current as per-batch "derived" tables written with
the batch (see `ShopStore.merge_batch`) and reduced when read.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions.columns import as_timestamp
from cartwheel.session import new_work_dir
from cartwheel.sources.store import Derivation, ShopStore
from cartwheel.sources.tables import ShopTables, read_or_empty


def stream_tag(checkpoint: str) -> str:
    """A short, stable name for a checkpoint: batch ids restart at 0 with a
    fresh checkpoint, so the tag keeps two streams' batches apart."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def start_stream_ingest(source: DataFrame, store: ShopStore, checkpoint: str,
                        trigger: dict | None = None,
                        derived: dict[str, Derivation] | None = None,
                        after_batch=None,
                        query_name: str | None = None,
                        read_messages: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start merging a streaming DataFrame of feed envelopes into `store`.

    `trigger` defaults to a 5-second processing-time trigger; pass
    {"availableNow": True} to drain what is there and stop. When the source
    only names parts of a stored feed, `read_messages` turns a micro-batch of
    these names into its messages.
    """
    tag = stream_tag(checkpoint)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"s{tag}-{epoch_id:012d}"
        store.merge_batch(read_messages(batch) if read_messages else batch, batch_id, derived)
        if after_batch is not None:
            after_batch(store, batch_id)

    writer = (source.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def stop_after_current_batch(query: StreamingQuery) -> None:
    """Stop a stream between micro-batches, however long the running batch takes."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(0.2)
    query.stop()


SLICE = "day DATE, partition INT, first BIGINT, last BIGINT, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ"


class FeedStreamRun:
    """A streaming ingest of a stored feed table in order of arrival.

    The stream's source is a list of arrivals below the work folder: one small
    file per ingest day, with the offsets that arrived that day in each
    partition of the feed. A micro-batch takes at most `days_per_batch` of them,
    oldest first, and reads their messages where they lie. A message thus never
    arrives after a later day's, however the table's rows are spread over
    files, and each table keeps the rows that one merge of the whole feed would
    keep.

    The list is also the stream's position. Listing again, after a restart or
    while the stream runs, adds only what lies beyond it, so nothing is taken
    twice and messages that are added later, on whatever day, are taken too.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                 days_per_batch: int = 4):
        self.spark = spark
        self.tables = ShopTables(tables_dir)
        self.work = work_dir or new_work_dir(spark, "stream")
        self.arrivals_dir = f"{self.work}/arrivals"
        self.checkpoint = f"{self.work}/checkpoint"
        self.store = ShopStore(spark, f"{self.work}/store", tables_dir)
        self.days_per_batch = days_per_batch

    def list_arrivals(self) -> int:
        """List what has arrived since the last time; returns the number of ingest days listed.

        A day is one file that appears as a whole, so a listing that was cut off
        is taken up where it ended. An empty feed is listed as a day without rows.
        """
        listed = read_or_empty(self.spark, self.arrivals_dir, SLICE)
        position = listed.groupBy("partition").agg(F.max("last").alias("taken"))  # one row per partition of the feed
        messages = self.tables.messages(self.spark).select("partition", "offset", "ingest_ts")
        new = messages.join(F.broadcast(position), "partition", "left").where("taken is null or offset > taken").groupBy(
            F.to_date("ingest_ts").alias("day"), "partition").agg(
            F.min("offset").alias("first"), F.max("offset").alias("last"),
            F.min("ingest_ts").alias("since"), F.max("ingest_ts").alias("until"))
        slices = sorted(map(tuple, new.collect()))  # one row per day and partition
        days = [list(rows) for _, rows in groupby(slices, key=lambda row: row[0])]
        for rows in days or ([[]] if listed.isEmpty() else []):
            self.spark.createDataFrame(rows, SLICE).coalesce(1).write.mode("append").parquet(self.arrivals_dir)
        return len(days)

    def source(self) -> DataFrame:
        self.list_arrivals()
        return (self.spark.readStream.schema(SLICE).option("latestFirst", "false")
                .option("maxFilesPerTrigger", str(self.days_per_batch)).parquet(self.arrivals_dir))

    def messages_of(self, slices: DataFrame) -> DataFrame:
        """The messages that a few rows of the list stand for; the time bounds reach the scan."""
        messages = self.tables.messages(self.spark)
        since, until = slices.selectExpr("min(since)", "max(until)").first()
        if since is None:
            return messages.limit(0)
        wanted = slices.select(F.col("partition").alias("_partition"), "first", "last")
        arrived = messages.where((F.col("ingest_ts") >= as_timestamp(since)) & (F.col("ingest_ts") <= as_timestamp(until)))
        return arrived.join(F.broadcast(wanted), (F.col("partition") == F.col("_partition")) & F.col("offset").between(F.col("first"), F.col("last")),
                            "left_semi")

    def messages(self) -> DataFrame:
        """The feed as a stream of messages, for queries that keep Spark's own state.

        A micro-batch has all messages of its ingest days, however many files the
        feed has, so their number does not grow with it.
        """
        slices = self.source().select("day", F.col("partition").alias("_partition"), "first", "last")
        messages = self.tables.messages(self.spark)
        return messages.join(F.broadcast(slices), (F.to_date("ingest_ts") == F.col("day")) & (F.col("partition") == F.col("_partition"))
                             & F.col("offset").between(F.col("first"), F.col("last"))).select(messages.columns)

    def run(self, derived: dict[str, Derivation] | None = None, after_batch=None) -> ShopStore:
        """Consume everything available, then stop."""
        q = start_stream_ingest(self.source(), self.store, self.checkpoint,
                                {"availableNow": True}, derived, after_batch, read_messages=self.messages_of)
        q.awaitTermination()
        if q.exception():
            raise q.exception()
        return self.store

    def run_batches(self, batches: int, derived: dict[str, Derivation] | None = None,
                    after_batch=None, timeout_s: float = 600.0) -> ShopStore:
        """Consume `batches` micro-batches, then stop between batches."""
        q = start_stream_ingest(self.source(), self.store, self.checkpoint,
                                {"processingTime": "0 seconds"}, derived, after_batch,
                                read_messages=self.messages_of)
        deadline = time.monotonic() + timeout_s
        try:
            while time.monotonic() < deadline and q.isActive:
                progress = q.lastProgress
                if progress and progress.get("batchId", -1) >= batches - 1:
                    break
                time.sleep(0.2)
        finally:
            stop_after_current_batch(q)
        return self.store

    def follow(self, stop: Callable[[], bool], every_seconds: float = 5.0, derived: dict[str, Derivation] | None = None,
               after_batch=None) -> ShopStore:
        """Keep merging what arrives, looking every few seconds, until `stop()` holds; then finish the running batch."""
        q = start_stream_ingest(self.source(), self.store, self.checkpoint, {"processingTime": f"{every_seconds} seconds"},
                                derived, after_batch, read_messages=self.messages_of)
        try:
            while q.isActive and not stop():
                time.sleep(every_seconds)
                self.list_arrivals()
        finally:
            stop_after_current_batch(q)
        if q.exception():
            raise q.exception()
        return self.store
