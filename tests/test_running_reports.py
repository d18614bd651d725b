"""Running reports kept by the streaming ingest equal the same aggregation
computed in one batch over the rows the feed adds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import activity, feed, ingest, sales
from cartwheel.sources.tables import ShopTables
from cartwheel.streaming import reports as running
from cartwheel.streaming.ingest_stream import FeedStreamRun
from tests.feedrows import envelopes, event
from tests.oracle import same_rows


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    run = FeedStreamRun(spark, odd_dir, str(tmp_path_factory.mktemp("running")), days_per_batch=3)
    store = run.run(derived=running.RUNNING_REPORTS)
    assert len(store.committed_batches()) > 1
    return store


@pytest.fixture(scope="module")
def batch_new(spark, odd_dir):
    t = ShopTables(odd_dir)
    c = feed.classify_feed(t.messages(spark)).cache()
    events = ingest.ingest_events(c, t.events(spark)).cache()
    txs = ingest.ingest_transactions(c, t.transactions(spark)).cache()
    prods = ingest.ingest_products(c, t.products(spark)).cache()
    return t, events, txs, prods


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(got, expected):
    problem = same_rows(rows(got), rows(expected))
    assert problem is None, problem


def test_timeline(streamed, batch_new):
    _, events, _, _ = batch_new
    expected = events.groupBy(activity.hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    check(running.timeline_of(streamed), expected)


def test_event_type_counts(streamed, batch_new):
    _, events, _, _ = batch_new
    check(running.event_type_counts_of(streamed), events.groupBy("event_type").count())


def test_hourly_revenue(streamed, batch_new):
    _, _, txs, _ = batch_new
    expected = txs.groupBy(activity.hour_of().alias("hour")).agg(
        F.count(F.lit(1)), F.sum("quantity").cast("bigint"), F.sum("total_amount").cast("decimal(20,2)"))
    check(running.hourly_revenue_of(streamed), expected)


def test_sliding_minute_windows(streamed, batch_new):
    _, events, txs, _ = batch_new
    def w(df):
        return df.select(F.window("ts", "1 minute", "5 seconds").alias("w"), "*")

    ev = w(events).groupBy("w").agg(F.count(F.lit(1)).alias("e"))
    tx = w(txs).groupBy("w").agg(F.count(F.lit(1)).alias("p"), F.sum("total_amount").alias("r"))
    expected = ev.join(tx, "w", "full").select(
        F.col("w.start").cast("timestamp_ntz"), F.col("w.end").cast("timestamp_ntz"),
        F.coalesce("e", F.lit(0)).cast("bigint"), F.coalesce("p", F.lit(0)).cast("bigint"),
        F.coalesce("r", F.lit(0)).cast("decimal(20,2)"))
    check(running.realtime_of(streamed), expected)
    starts = running.realtime_of(streamed).select(
        (F.unix_micros(F.col("window_start").cast("timestamp")) % 5_000_000).alias("m")).distinct()
    assert rows(starts) == [(0,)]


def test_sales_and_top_products(streamed, batch_new):
    t, _, txs, prods = batch_new
    spark = txs.sparkSession
    all_tx = t.transactions(spark).distinct().unionByName(txs)
    catalogue = t.products(spark).unionByName(prods)
    expected = sales.category_sales(all_tx, catalogue)
    check(running.sales_of(streamed), expected)
    expected_top = sales.top_products(all_tx, catalogue)
    problem = same_rows(rows(running.top_products_of(streamed)), rows(expected_top), ordered=True)
    assert problem is None, problem


def test_daily_metrics_and_counter(streamed, batch_new):
    t, events, _, _ = batch_new
    spark = events.sparkSession
    merged = t.events(spark).distinct().unionByName(events)
    check(activity.daily_metrics(streamed.events()), activity.daily_metrics(merged))
    check(streamed.counter(), ingest.merge_counter(t.metrics(spark), ingest.counter_deltas(events)))


def test_approx_hourly_users_within_five_percent(streamed, batch_new):
    _, events, _, _ = batch_new
    exact = {r.hour: (r.events, r.users) for r in events.groupBy(activity.hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    got = {r.hour: (r.events, r.users) for r in running.approx_hourly_users_of(streamed).collect()}
    assert set(got) == set(exact)
    for hour, (n, users) in got.items():
        assert n == exact[hour][0]
        assert abs(users - exact[hour][1]) <= 0.05 * exact[hour][1]


def test_watermarked_timeline_runs_on_a_stream(spark, sf_small, tmp_path):
    out = running.stream_watermarked_timeline(spark, sf_small, out_dir=str(tmp_path))
    rows_ = out.collect()
    assert rows_ and all(r.events > 0 for r in rows_)
    assert len({r.hour for r in rows_}) == len(rows_)


def test_watermark_moves_by_whole_days(spark, tmp_path):
    """A day's messages lie in twelve files, the latest event first. All are made up for the test."""
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics"):
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = envelopes(spark, [event(f"e{hour}", timestamp=f"2026-12-01T{hour:02}:30:00") for hour in range(11, -1, -1)])
    for i in range(12):
        rows.where(f"offset = {i}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/event_messages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        out = running.stream_watermarked_timeline(spark, str(tmp_path), out_dir=f"{tmp_path}/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.hour.hour, r.events) for r in out) == [(hour, 1) for hour in range(9)]
