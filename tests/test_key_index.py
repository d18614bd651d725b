"""A batch finds its stored keys through the index and reads about as much with ten times the history."""

import os
from urllib.parse import unquote, urlparse

from cartwheel.schemas import EVENTS
from cartwheel.sources import key_index, store
from cartwheel.sources.key_index import KeyIndex
from cartwheel.sources.store import ShopStore
from tests.feedrows import BASE_TS, envelopes, event, product


def test_bytes_read_do_not_grow_with_the_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 500)
    index, read = KeyIndex(spark, str(tmp_path)), {}
    wanted = spark.createDataFrame([(f"e{i * 37}",) for i in range(5)] + [("new",)], "event_id string")
    for size in (20_000, 200_000):
        index.add(str(size), spark.range(size).selectExpr("concat('e', id) event_id"), ["w"], True)
        keys = index.near(index.runs(str(size))[0], wanted)
        assert keys.join(wanted, "event_id").count() == 5
        files = keys.inputFiles() and [f for f in keys.select("event_id", "_metadata.file_path").select("file_path").distinct().collect()]
        read[size] = sum(os.path.getsize(unquote(urlparse(f[0]).path)) for f in files)
    assert read[200_000] < 1.5 * read[20_000]


def test_merging_through_the_index_changes_no_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "INDEX_AFTER", 2)
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 3)
    old = [(f"old{i}", "page_view", BASE_TS, "u", "s", BASE_TS) for i in range(20)]
    spark.createDataFrame(old, EVENTS).write.parquet(f"{tmp_path}/history/shop_events.parquet")
    for name, schema in (("shop_products", "PRODUCTS"), ("shop_transactions", "TRANSACTIONS"), ("shop_metrics", "METRICS")):
        spark.createDataFrame([], getattr(store.schemas, schema)).write.parquet(f"{tmp_path}/history/{name}.parquet")
    shop = ShopStore(spark, f"{tmp_path}/store", f"{tmp_path}/history")
    purchase = lambda i: event(f"e{i}", "purchase", product=product(f"P{i % 4}"), quantity=1, total_amount=2.0)
    for batch in range(5):  # each repeats half of the batch before and some of the history
        shop.merge_batch(envelopes(spark, [purchase(i) for i in range(batch * 5, batch * 5 + 10)] + [event(f"old{batch}")]), f"b{batch}")
    assert len(shop.index.runs("events")) == 2 and [r.history for r in shop.index.runs("events")].count(True) == 1
    assert shop.events().count() == shop.events().select("event_id").distinct().count() == 20 + 30
    assert shop.transactions().count() == 30 and shop.products().count() == 4
