"""Merge laws: reruns change nothing, slicing does not matter, streams equal
batches, and a batch that failed half-way is redone without duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import feed
from cartwheel.sources.store import ShopStore, day_batch_id
from cartwheel.sources.tables import ShopTables
from cartwheel.streaming.ingest_stream import FeedStreamRun

TABLES = ("events", "products", "transactions", "counter", "quarantine")


def snapshot(store: ShopStore) -> dict:
    out = {}
    for name in TABLES:
        df = getattr(store, name)()
        out[name] = sorted(tuple(r) for r in df.collect())
    return out


@pytest.fixture(scope="module")
def one_batch(spark, sf_small, tmp_path_factory):
    store = ShopStore(spark, str(tmp_path_factory.mktemp("one")), sf_small)
    assert store.merge_batch(ShopTables(sf_small).messages(spark), "whole")
    return store, snapshot(store)


def test_rerun_adds_nothing(spark, sf_small, one_batch):
    store, before = one_batch
    assert store.merge_batch(ShopTables(sf_small).messages(spark), "again")
    for table in ("events", "products", "transactions", "counter_deltas"):
        assert store.batch_rows(table, "again").count() == 0
    assert not store.merge_batch(ShopTables(sf_small).messages(spark), "whole")
    after = snapshot(store)
    assert after == before


def test_day_slices_equal_one_batch(spark, sf_small, one_batch, tmp_path):
    _, expected = one_batch
    store = ShopStore(spark, str(tmp_path), sf_small)
    messages = ShopTables(sf_small).messages(spark)
    day = F.to_date("ingest_ts")
    for (d,) in messages.select(day).distinct().orderBy(day).collect():
        store.merge_batch(messages.where(day == F.lit(d)), day_batch_id(d))
    assert snapshot(store) == expected


def test_every_message_accepted_or_quarantined(spark, sf_small, one_batch):
    store, _ = one_batch
    stats = store.ingest_stats().where("batch_id = 'whole'").first()
    received = feed.distinct_envelopes(ShopTables(sf_small).messages(spark)).count()
    assert stats.received == received
    assert stats.accepted + store.batch_rows("quarantine", "whole").count() == received


def test_counter_grows_by_new_events(spark, sf_small, one_batch):
    store, _ = one_batch
    base = ShopTables(sf_small).metrics(spark).agg(F.sum("metric_value")).first()[0]
    merged = store.counter().agg(F.sum("metric_value")).first()[0]
    assert merged - base == store.batch_rows("events", "whole").count()


def test_stream_equals_batch(spark, sf_small, one_batch, tmp_path):
    _, expected = one_batch
    run = FeedStreamRun(spark, sf_small, str(tmp_path), days_per_batch=1)
    store = run.run()
    assert len(store.committed_batches()) > 1
    assert snapshot(store) == expected


def test_failed_batch_is_redone_on_restart(spark, sf_small, one_batch, tmp_path):
    _, expected = one_batch
    calls = {"n": 0}

    def fail_on_second_batch(added):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash between table writes")
        return added["events"].select("event_id")

    run = FeedStreamRun(spark, sf_small, str(tmp_path), days_per_batch=1)
    with pytest.raises(Exception):
        run.run(derived={"probe": fail_on_second_batch})
    restarted = FeedStreamRun(spark, sf_small, str(tmp_path), days_per_batch=1)
    store = restarted.run(derived={"probe": lambda added: added["events"].select("event_id")})
    assert snapshot(store) == expected


def test_replaying_the_feed_changes_nothing(spark, sf_small, one_batch, tmp_path):
    store, _ = one_batch
    before = snapshot(store)
    replay = FeedStreamRun(spark, sf_small, str(tmp_path), days_per_batch=2)
    replay.store = store
    replay.run()
    after = snapshot(store)
    assert after == before


def test_compaction_then_more_batches_equals_one_batch(spark, sf_small, one_batch, tmp_path):
    from cartwheel.sources.store import compact_store

    _, expected = one_batch
    store = ShopStore(spark, str(tmp_path / "first"), sf_small)
    messages = ShopTables(sf_small).messages(spark)
    day = F.to_date("ingest_ts")
    days = [d for (d,) in messages.select(day).distinct().orderBy(day).collect()]
    half = len(days) // 2
    for d in days[:half]:
        store.merge_batch(messages.where(day == F.lit(d)), day_batch_id(d))
    compacted = compact_store(store, str(tmp_path / "compacted"))
    assert not compacted.merge_batch(messages.where(day == F.lit(days[0])), day_batch_id(days[0]))
    for d in days[half:]:
        compacted.merge_batch(messages.where(day == F.lit(d)), day_batch_id(d))
    got = snapshot(compacted)
    assert {k: v for k, v in got.items() if k != "counter"} == \
        {k: v for k, v in expected.items() if k != "counter"}
    assert sorted((r[0], r[1], r[2]) for r in got["counter"]) == \
        sorted((r[0], r[1], r[2]) for r in expected["counter"])
