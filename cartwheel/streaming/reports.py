"""Streaming jobs: the ingest stream and the running reports it keeps current.

Each job consumes the feed as a stream into a fresh store and returns the
report's final state after the feed is consumed. The running reports are
kept as small per-batch contributions (written atomically with the batch)
that are reduced on read, so state per key stays a handful of numbers, or a
set of distinct ids where the count must be exact, or a fixed-size
HyperLogLog sketch where an estimate is enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.columns import is_exactly
from cartwheel.operators import activity, feed, ingest, journeys, sales
from cartwheel.plans import serving
from cartwheel.plans.serving import as_records
from cartwheel.session import fresh_folder, new_work_dir
from cartwheel.sources import feed_files
from cartwheel.sources.running_totals import RunningTotals
from cartwheel.sources.store import ShopStore
from cartwheel.sources.tables import ShopTables
from cartwheel.streaming.ingest_stream import FeedStreamRun, stream_tag

FEED_AS_OF = "2026-12-10 12:00:00"
REVENUE = "decimal(20,2)"


# Per-batch contributions, computed from the rows a batch added.

HOURLY_USERS = T.StructType([
    T.StructField("hour", schemas.TS), T.StructField("user_id", schemas.STR),
    T.StructField("events", T.LongType()), T.StructField("purchases", T.LongType()),
])


def hourly_users_delta(added: dict[str, DataFrame]) -> DataFrame:
    """Per (hour, user) of the batch's new events: events and purchases."""
    return added["events"].groupBy(activity.hour_of().alias("hour"), "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_exactly("event_type", "purchase")).alias("purchases"))


EVENT_TYPES = T.StructType([T.StructField("event_type", schemas.STR), T.StructField("events", T.LongType())])


def event_types_delta(added: dict[str, DataFrame]) -> DataFrame:
    return added["events"].groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


HOURLY_REVENUE = T.StructType([
    T.StructField("hour", schemas.TS), T.StructField("transactions", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2)),
])


def hourly_revenue_delta(added: dict[str, DataFrame]) -> DataFrame:
    return added["transactions"].groupBy(activity.hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"))


PRODUCT_SALES = T.StructType([
    T.StructField("product_id", schemas.STR), T.StructField("sales", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DecimalType(20, 2)),
])


def product_sales_delta(added: dict[str, DataFrame]) -> DataFrame:
    p = sales.per_product(added["transactions"])
    return p.select("product_id", "sales", F.col("quantity").cast("bigint").alias("quantity"),
                    F.col("revenue").cast(REVENUE).alias("revenue"))


SLIDING = T.StructType([
    T.StructField("window_start", schemas.TS), T.StructField("window_end", schemas.TS),
    T.StructField("events", T.LongType()), T.StructField("purchases", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)),
])


def sliding_minute_delta(added: dict[str, DataFrame], length: str = "1 minute",
                         slide: str = "5 seconds") -> DataFrame:
    """Per sliding window (start at every `slide` since the epoch, `length`
    long, start included): new events, new transactions, their revenue."""
    ev = added["events"].select(F.window("ts", length, slide).alias("w"),
                                F.lit(1).alias("e"), F.lit(0).alias("p"),
                                F.lit(0).cast(REVENUE).alias("r"))
    tx = added["transactions"].select(F.window("ts", length, slide).alias("w"),
                                      F.lit(0).alias("e"), F.lit(1).alias("p"),
                                      F.col("total_amount").cast(REVENUE).alias("r"))
    return ev.unionByName(tx).groupBy(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
    ).agg(F.sum("e").cast("bigint").alias("events"), F.sum("p").cast("bigint").alias("purchases"),
          F.sum("r").cast(REVENUE).alias("revenue"))


HOURLY_SKETCH = T.StructType([
    T.StructField("hour", schemas.TS), T.StructField("events", T.LongType()),
    T.StructField("users_sketch", T.BinaryType()),
])
SKETCH_LG_K = 14


def hourly_sketch_delta(added: dict[str, DataFrame]) -> DataFrame:
    """Per hour of the batch's new events: exact count and a HyperLogLog
    sketch of users, mergeable across batches at a fixed size."""
    return added["events"].groupBy(activity.hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg(activity.sketch_key("user_id"), SKETCH_LG_K).alias("users_sketch"))


CART_STEPS = T.StructType([
    *(schemas.EVENTS[name] for name in ("event_id", "event_type", "ts", "user_id", "session_id")),
    T.StructField("product_id", schemas.STR), *(schemas.ENVELOPE[name] for name in ingest.ARRIVAL_ORDER),
])


def cart_steps_delta(added: dict[str, DataFrame]) -> DataFrame:
    """The first accepted message of each event id of the batch, whatever its type, stored before or not."""
    steps = ingest.accepted_events(added["messages"]).withColumn("product_id", F.when(F.col("has_product"), F.col("product_id")))
    return ingest.first_per_key(steps, "event_id", [name for name in CART_STEPS.names if name != "event_id"]).select(CART_STEPS.names)


# Reductions on read.

def _run(spark: SparkSession, tables_dir: str, derived=None, after_batch=None,
         work_dir: str | None = None) -> ShopStore:
    return FeedStreamRun(spark, tables_dir, work_dir).run(derived, after_batch)


def stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the feed as a stream and return the merged events table."""
    return _run(spark, tables_dir, work_dir=work_dir).events()


def stream_resume(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  first_batches: int = 2) -> DataFrame:
    """Run the ingest stream for a few micro-batches, stop it, then restart
    it from the same checkpoint and drain the rest; returns merged events."""
    run = FeedStreamRun(spark, tables_dir, work_dir)
    run.run_batches(first_batches)
    return FeedStreamRun(spark, tables_dir, run.work).run().events()


def stream_daily_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily counter after the stream, as kept current per micro-batch."""
    return _run(spark, tables_dir).counter()


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with reasons, appended by every micro-batch."""
    return _run(spark, tables_dir).quarantine()


RUNNING_REPORTS = {
    "hourly_users": hourly_users_delta,
    "event_types": event_types_delta,
    "hourly_revenue": hourly_revenue_delta,
    "sliding_minute": sliding_minute_delta,
    "product_sales": product_sales_delta,
    "hourly_sketch": hourly_sketch_delta,
}


def timeline_of(store: ShopStore) -> DataFrame:
    """Per clock hour of new events: events, exact distinct users, purchases."""
    pairs = store.derived("hourly_users", HOURLY_USERS)
    return pairs.groupBy("hour").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("purchases").cast("bigint").alias("purchases"))


def event_type_counts_of(store: ShopStore) -> DataFrame:
    return store.derived("event_types", EVENT_TYPES).groupBy("event_type").agg(
        F.sum("events").cast("bigint").alias("events"))


def hourly_revenue_of(store: ShopStore) -> DataFrame:
    return store.derived("hourly_revenue", HOURLY_REVENUE).groupBy("hour").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def realtime_of(store: ShopStore) -> DataFrame:
    return store.derived("sliding_minute", SLIDING).groupBy("window_start", "window_end").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def history_totals(store: ShopStore) -> DataFrame:
    """Per product: sales, units and revenue of the stored history, which no batch changes."""
    return sales.per_product(store.base.transactions(store.spark)).select(
        "product_id", "sales", F.col("quantity").cast("bigint").alias("quantity"),
        F.col("revenue").cast(REVENUE).alias("revenue"))


def written_history_totals(store: ShopStore) -> DataFrame:
    """`history_totals` computed once, for reports that every micro-batch renews."""
    out = fresh_folder(store.spark, store.root, "history-totals")
    history_totals(store).write.parquet(out)
    return store.spark.read.parquet(out)


def renewing(results: dict[str, Callable[[ShopStore], DataFrame]], out_dir: str | None = None):
    """A callback that writes each result anew after every micro-batch, to
    <folder of the batch>/<name> below `out_dir` or the store's results."""
    def write(store: ShopStore, batch_id: str) -> None:
        folder = fresh_folder(store.spark, out_dir or f"{store.root}/results", batch_id)
        for name, result in results.items():
            result(store).write.parquet(f"{folder}/{name}")

    return write


def _product_totals(store: ShopStore, history: DataFrame | None = None) -> DataFrame:
    """Per product: stored history plus every batch's new sales."""
    history = history_totals(store) if history is None else history
    deltas = store.derived("product_sales", PRODUCT_SALES).drop("batch_id")
    return history.unionByName(deltas).groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def sales_of(store: ShopStore, history: DataFrame | None = None) -> DataFrame:
    """Category sales over stored and new transactions, against the catalogue
    as grown by the feed (products first seen in the feed count)."""
    joined = _product_totals(store, history).join(store.products().select("product_id", "category"), "product_id")
    return joined.groupBy("category").agg(
        F.sum("sales").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


def top_products_of(store: ShopStore, limit: int = 10, history: DataFrame | None = None) -> DataFrame:
    catalogue = store.products().select("product_id", "product_name", "category")
    joined = _product_totals(store, history).join(catalogue, "product_id")
    return joined.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(limit).select(
        "product_id", "product_name", "category",
        F.col("sales").alias("total_sales"), F.col("quantity").alias("total_quantity"),
        F.col("revenue").alias("total_revenue"))


def approx_hourly_users_of(store: ShopStore) -> DataFrame:
    """Per clock hour of new events: exact count and estimated users from
    merged per-batch HyperLogLog sketches (fixed size per hour)."""
    merged = store.derived("hourly_sketch", HOURLY_SKETCH).groupBy("hour").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.hll_union_agg("users_sketch").alias("sketch"))
    return merged.select("hour", "events", F.hll_sketch_estimate("sketch").alias("users"))


def stream_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour of newly ingested events: events, exact users, purchases.
    Every micro-batch renews the results table."""
    return timeline_of(_run(spark, tables_dir, {"hourly_users": hourly_users_delta}, renewing({"timeline": timeline_of})))


def stream_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of newly ingested events per exact event type."""
    return event_type_counts_of(_run(spark, tables_dir, {"event_types": event_types_delta}))


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour of newly ingested transactions: count, units, revenue."""
    return hourly_revenue_of(_run(spark, tables_dir, {"hourly_revenue": hourly_revenue_delta}))


def stream_realtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-minute windows sliding every five seconds over new data."""
    return realtime_of(_run(spark, tables_dir, {"sliding_minute": sliding_minute_delta}))


def stream_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category sales over stored and newly ingested sales. Every micro-batch
    renews them and the top products, both from the same totals per product."""
    run = FeedStreamRun(spark, tables_dir)
    history = written_history_totals(run.store)
    current = lambda store: sales_of(store, history)
    return current(run.run({"product_sales": product_sales_delta}, renewing(
        {"sales": current, "top_products": lambda store: top_products_of(store, history=history)})))


def stream_top_products(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The best-selling products by revenue over stored and new sales."""
    return top_products_of(_run(spark, tables_dir, {"product_sales": product_sales_delta}), limit)


def stream_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date over stored and new events, with exact distinct counts."""
    return activity.daily_metrics(_run(spark, tables_dir).events())


def stream_approx_hourly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour of new events: exact count and estimated distinct users."""
    return approx_hourly_users_of(_run(spark, tables_dir, {"hourly_sketch": hourly_sketch_delta}))


def stream_cart_outcomes(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF, limit_hours: int = 24,
                         work_dir: str | None = None) -> DataFrame:
    """What became of each product put into a cart. Every micro-batch renews
    the outcomes, which late events can still change."""
    outcomes = lambda store: journeys.cart_outcomes(store.derived("cart_steps", CART_STEPS), as_of, limit_hours)
    return outcomes(_run(spark, tables_dir, {"cart_steps": cart_steps_delta}, renewing({"cart_outcomes": outcomes}), work_dir))


def stream_snapshot(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF) -> DataFrame:
    """After every micro-batch, publish the summary and event-type mix at
    one as_of as JSON; returns the last snapshot. The summary comes from
    running totals, so a batch does not read all rows before it."""
    snapshots: list[str] = []

    def publish(store: ShopStore, batch_id: str) -> None:
        totals = RunningTotals(store)
        totals.update()
        panels = as_records("summary", totals.summary_metrics(as_of)).unionByName(
            as_records("event_types", activity.event_type_distribution(store.events(), as_of)))
        out = fresh_folder(spark, f"{store.root}/snapshots", batch_id)
        panels.write.json(out)
        snapshots.append(out)

    _run(spark, tables_dir, after_batch=publish)
    return spark.read.schema("panel STRING, record STRING").json(snapshots[-1])


def live_dashboard(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream and keep the dashboard current over what is merged.

    Every micro-batch writes the hourly timeline and the top products anew,
    each to a folder of its own. Once the feed is drained, all panels and the
    analysis reports are published as JSON at one as_of, and the session's SQL
    views read the merged tables. Returns the numbers of all panels.
    """
    out_dir = out_dir or new_work_dir(spark, "live-dashboard")
    run = FeedStreamRun(spark, tables_dir)
    history = written_history_totals(run.store)
    store = run.run({"product_sales": product_sales_delta}, renewing({
        "timeline": lambda store: activity.hourly_timeline(store.events(), as_of),
        "top_products": lambda store: top_products_of(store, history=history)}, out_dir))
    events, products, transactions = store.events(), store.products(), store.transactions()
    serving.register_tables({"shop_events": events, "shop_products": products, "shop_transactions": transactions,
                             "shop_metrics": store.counter()})
    published = fresh_folder(spark, out_dir, "published")
    serving.dashboard_panels(events, products, transactions, as_of).write.partitionBy("panel").json(f"{published}/dashboard")
    serving.analysis_panels(events, products, transactions, as_of).write.partitionBy("panel").json(f"{published}/analysis")
    return serving.dashboard_values(events, products, transactions, as_of)


def read_event_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subscribe to the raw feed from the earliest position with the declared
    envelope schema; every message is delivered as received (here into a
    Parquet sink, read back once the stream has drained)."""
    work = out_dir or new_work_dir(spark, "feed-copy")
    source = feed_files.read_feed_stream(spark, f"{tables_dir}/event_messages.parque[t]")
    q = (source.writeStream.format("parquet").option("path", f"{work}/data")
         .option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(schemas.ENVELOPE).parquet(f"{work}/data")


def stream_watermarked_timeline(spark: SparkSession, tables_dir: str, lateness: str = "2 hours",
                                out_dir: str | None = None) -> DataFrame:
    """Hourly counts of new accepted events, each hour emitted once when the
    watermark closes it; events later than the watermark are dropped, so the
    state held is bounded by the lateness allowed."""
    run = FeedStreamRun(spark, tables_dir, out_dir)
    stored_ids = ShopTables(tables_dir).events(spark).select("event_id")
    accepted = ingest.accepted_events(feed.classify_feed(run.messages())).select(
        "event_id", F.col("ts").cast("timestamp").alias("event_time"))
    fresh = accepted.join(stored_ids, "event_id", "left_anti")
    hourly = (fresh.withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["event_id"])
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count(F.lit(1)).alias("events")))
    out = hourly.select(F.col("window.start").cast("timestamp_ntz").alias("hour"), "events")
    q = (out.writeStream.outputMode("append").format("parquet")
         .option("path", f"{run.work}/timeline")
         .option("checkpointLocation", f"{run.work}/timeline-checkpoint-{stream_tag(run.work)}")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema("hour TIMESTAMP_NTZ, events BIGINT").parquet(f"{run.work}/timeline")
