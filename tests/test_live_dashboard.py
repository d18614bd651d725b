"""New events of the feed show on the dashboard, in the SQL views and after a repair."""

from __future__ import annotations

import json

from cartwheel.plans import serving
from cartwheel.sources.store import ShopStore
from cartwheel.streaming import reports as streams
from tests.feedrows import BASE_TS, empty_tables, envelopes, event, product

AS_OF = "2026-12-01 13:00:00"


def write_tables(spark, folder, messages) -> str:
    for name, rows in {**empty_tables(spark), "event_messages": messages}.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def numbers(rows) -> dict:
    return {(r.panel, r.item, r.metric): r.value for r in rows.collect()}


def test_a_new_sale_shows_on_the_dashboard(spark, tmp_path):
    sale = event("E1", "purchase", product=product(), quantity=2, total_amount=20.0)
    tables = write_tables(spark, tmp_path / "tables", envelopes(spark, [sale, sale, event("E2")]))
    found = numbers(streams.live_dashboard(spark, tables, AS_OF, str(tmp_path / "out")))
    assert found["summary", "", "total_events"] == 2
    assert found["summary", "", "revenue_24h"] == 20.0
    assert found["timeline", "2026-12-01 11:00:00", "purchases"] == 1
    assert found["top_products", "P1", "quantity"] == 2
    assert found["categories", "Home", "revenue"] == 20.0
    assert found["event_types", "page_view", "count"] == 1
    assert spark.sql("SELECT count(*) FROM shop_events").first()[0] == 2
    assert list((tmp_path / "out").glob("s*/timeline")) and list((tmp_path / "out").glob("s*/top_products"))


def test_an_empty_feed_leaves_the_stored_panels(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "tables", envelopes(spark, [event("E1")]).limit(0))
    found = numbers(streams.live_dashboard(spark, tables, AS_OF, str(tmp_path / "out")))
    t = empty_tables(spark)
    assert found == numbers(serving.dashboard_values(t["shop_events"], t["shop_products"], t["shop_transactions"], AS_OF))


def test_rejects_are_recovered_once(spark, tmp_path):
    half = {"id": "P1", "category": None, "price": 12.5}
    messages = envelopes(spark, [
        event("E1", product=product()),
        event("E2", "purchase", product=half, quantity=1, total_amount=12.5),
        event("E3", product={"id": "unknown"}),
        event("E4", product={"id": "P1", "price": "cheap"}),
        event("E1", "search", product={"id": "P1"}),
        json.dumps(event("E5", product={"id": "P1"}))[:-1],
    ])
    tables = write_tables(spark, tmp_path / "tables", messages)
    store = ShopStore(spark, str(tmp_path / "store"), tables)
    store.merge_batch(messages, "feed")
    assert store.quarantine().count() == 5
    assert store.recover_rejects("repair")
    assert [r.event_id for r in store.batch_rows("events", "repair").collect()] == ["E2"]
    assert [(r.transaction_id, r.total_amount) for r in store.transactions().collect()] == [("TXN_E2", 12.5)]
    assert {r.offset for r in store.quarantine().collect()} == {2, 3, 5}
    assert store.counter().first().metric_value == 2
    assert store.recover_rejects("again") and store.batch_rows("events", "again").isEmpty()
    store.merge_batch(messages, "replay")
    assert {r.offset for r in store.quarantine().collect()} == {2, 3, 5}
    assert store.products().count() == 1 and store.products().first().created_at == BASE_TS
