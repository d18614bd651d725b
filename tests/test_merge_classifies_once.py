"""A merge classifies its messages before the jobs that share them start. All messages are made up for the test."""

from cartwheel import schemas
from cartwheel.sources.store import ShopStore
from tests.feedrows import envelopes, event


def test_messages_are_classified_before_tables_are_written(spark, tmp_path, monkeypatch):
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics"):
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    cached, write = [], ShopStore._write_new_rows

    def watched(self, *args):
        cached.append(sum(x.numCachedPartitions() for x in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        write(self, *args)

    spark.catalog.clearCache()
    monkeypatch.setattr(ShopStore, "_write_new_rows", watched)
    store = ShopStore(spark, f"{tmp_path}/store", str(tmp_path))
    assert store.merge_batch(envelopes(spark, [event("a"), event("b"), event("a")]), "first")
    assert len(cached) == 3 and min(cached) > 0
    assert store.events().count() == 2
