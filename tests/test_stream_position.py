"""A stream takes each message once: over restarts, while messages arrive, and after a listing that was cut off.

All messages are made up for the test.
"""

import datetime as dt
import json
import time

import pytest

from cartwheel.plans import reports
from cartwheel.schemas import ENVELOPE
from cartwheel.streaming import reports as streams
from cartwheel.streaming.ingest_stream import FeedStreamRun
from tests.feedrows import event

START = dt.datetime(2026, 12, 1, 12)


@pytest.fixture
def shop(spark, sf_small, tmp_path):
    """Tables whose feed grows with `add(numbers, day)`; partitions take turns."""
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(20).write.parquet(f"{tmp_path}/{name}.parquet")

    def add(numbers, day):
        rows = [("k", json.dumps(event(f"new{i}")) if i % 5 else "{", i % 3, i, START + dt.timedelta(days=day, seconds=i)) for i in numbers]
        spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(f"{tmp_path}/event_messages.parquet")

    add(range(30), 0)
    add(range(30, 60), 1)
    return str(tmp_path), add


def received(store):
    return sum(r.received for r in store.ingest_stats().collect())


def test_restarts_and_late_additions(spark, shop):
    tables, add = shop
    work = f"{tables}/work"
    first = streams.stream_ingest(spark, tables, work).count()
    run = FeedStreamRun(spark, tables, work)
    assert received(run.store) == 60 and first == 20 + 48
    assert streams.stream_ingest(spark, tables, work).count() == first and received(run.store) == 60
    add(range(60, 80), 1)  # more of a day that is already listed
    add(range(80, 90), 2)
    assert streams.stream_ingest(spark, tables, work).count() == 20 + 72 and received(run.store) == 90
    assert run.store.quarantine().count() == 18


def test_listing_that_was_cut_off(spark, shop, monkeypatch):
    tables, _ = shop
    run = FeedStreamRun(spark, tables, f"{tables}/work", days_per_batch=1)
    create, calls = type(spark).createDataFrame, []

    def fail_on_second_day(self, rows, *args, **options):
        calls.append(rows)
        if len(calls) == 3:  # the empty list, the first day, then this one
            raise RuntimeError("simulated crash")
        return create(self, rows, *args, **options)

    monkeypatch.setattr(type(spark), "createDataFrame", fail_on_second_day)
    with pytest.raises(RuntimeError):
        run.list_arrivals()
    monkeypatch.undo()
    assert received(FeedStreamRun(spark, tables, f"{tables}/work").run()) == 60


def test_messages_that_arrive_while_the_stream_runs(spark, shop):
    tables, add = shop
    run, deadline = FeedStreamRun(spark, tables, f"{tables}/work"), time.monotonic() + 120
    steps = iter([lambda: add(range(60, 75), 1)])

    def stop():
        if received(run.store) >= 60:
            next(steps, lambda: None)()
        return received(run.store) == 75 or time.monotonic() > deadline

    assert received(run.follow(stop, every_seconds=1)) == 75


def test_quarantine_is_a_table(spark, shop):
    tables, _ = shop
    found = reports.quarantine_events(spark, tables, f"{tables}/out")
    assert found.count() == 12 and all(r.reasons for r in found.collect())
    assert spark.read.parquet(f"{tables}/out/*").count() == 12
