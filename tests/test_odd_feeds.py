"""Malformed messages, made up for the test, and feeds spread over many files, with results written by hand."""

import datetime as dt
import json

import pytest

from cartwheel.operators import activity, feed
from cartwheel.plans import feed_jobs
from cartwheel.schemas import ENVELOPE
from cartwheel.streaming import reports as streams
from cartwheel.streaming.ingest_stream import FeedStreamRun

PRODUCT = {"id": "P1", "name": "Cup", "category": "Home", "price": 2.5}


def event(**changes):
    return {"event_id": "e1", "event_type": "purchase", "timestamp": "2026-12-01T10:00:00", "user_id": "u", "session_id": "s",
            "product": PRODUCT, "quantity": 2, "total_amount": 5.0} | changes


def messages(spark, values):
    start = dt.datetime(2026, 12, 1)
    return spark.createDataFrame([("k", v, 0, i, start + dt.timedelta(minutes=i)) for i, v in enumerate(values)], ENVELOPE)


@pytest.mark.parametrize("value, decoded, accepted", [
    (json.dumps(event()), True, True),
    ("\n" + json.dumps(event()) + " \r\n", True, True),
    (json.dumps(event()) * 2, False, False),
    (json.dumps(event()) + " x", False, False),
    (json.dumps(event()) + ',"a":1', False, False),
    ("[1]", False, False),
    (json.dumps(event(product="{}")), True, False),
    (json.dumps(event(product=json.dumps(PRODUCT))), True, False),
    (json.dumps(event(product={})), True, True),
    (json.dumps(event(timestamp="2026-12-01T10:00:00\n")), True, False),
    (json.dumps(event(quantity=3.0)), True, True),
    (json.dumps(event(quantity=2.5)), True, False),
    (json.dumps(event(quantity="2")), True, False),
    (json.dumps(event(product=PRODUCT | {"price": "2.5"})), True, False),
])
def test_acceptance(spark, value, decoded, accepted):
    feed_ = messages(spark, [value])
    assert feed.decode_events(feed_).count() == decoded
    assert feed.quarantine_events(feed_).count() == (not accepted)


def test_numbers_and_texts(spark):
    got = feed.decode_events(messages(spark, [json.dumps(event(quantity=q)) for q in (3.0, "2", 2.5, 7)])).orderBy("offset")
    assert [r.quantity for r in got.collect()] == [3, None, None, 7]
    ids = messages(spark, [json.dumps(event(event_id=i)) for i in (5, 5, "5a", "5a")])
    assert [r.event_id for r in feed.duplicate_deliveries(ids).collect()] == ["5a"]


def test_hours_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00' ts").select(activity.hour_of().cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-08 02:00:00"


@pytest.fixture
def many_files(spark, sf_small, tmp_path):
    """The small tables with a feed in ten shuffled files, each event sent again later by another user."""
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics", "seed_catalogue"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    values = [json.dumps(event(event_id=f"new{i % 8}", user_id=f"u{i}")) for i in range(80)] + ["{", "{"]
    messages(spark, values).repartition(10).write.parquet(f"{tmp_path}/event_messages.parquet")
    return str(tmp_path)


def test_streams_keep_the_first_message_of_each_event(spark, many_files):
    assert streams.read_event_stream(spark, many_files).count() == 82
    merged = sorted(map(tuple, feed_jobs.ingest_events(spark, many_files).collect()), key=str)
    run = FeedStreamRun(spark, many_files, f"{many_files}/work", days_per_batch=1)
    streamed = run.run().added("events").where("event_id like 'new%'").collect()
    assert {(r.event_id, r.user_id) for r in streamed} == {(f"new{i}", f"u{i}") for i in range(8)}
    assert len(merged) >= 8 and run.store.quarantine().count() == 2


def test_single_file_and_empty_feed(spark, sf_small, many_files, tmp_path):
    stored = spark.read.parquet(f"{sf_small}/event_messages.parquet").count()
    assert streams.read_event_stream(spark, sf_small).count() == stored
    empty = tmp_path / "empty"
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics", "seed_catalogue"):
        spark.read.parquet(f"{many_files}/{name}.parquet").write.parquet(f"{empty}/{name}.parquet")
    messages(spark, []).write.parquet(f"{empty}/event_messages.parquet")
    assert FeedStreamRun(spark, str(empty), f"{empty}/work").run().added("events").count() == 0
