"""Products that go together: nothing that grows with the feed or the sales is broadcast. All rows are made up for the test."""

from cartwheel.operators.feed import classify_feed
from cartwheel.operators.journeys import also_viewed
from cartwheel.operators.recommend import related_products
from tests.feedrows import envelopes, event, product


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_also_viewed_broadcasts_nothing(spark, tmp_path):
    seen = [("S1", "P1"), ("S1", "P2"), ("S2", "P1"), ("S2", "P2"), ("S2", "P3"), ("S3", "P1")]
    envelopes(spark, [event(f"e{i}", session_id=s, product=product(p)) for i, (s, p) in enumerate(seen)]).write.parquet(f"{tmp_path}/feed")
    found = also_viewed(classify_feed(spark.read.parquet(f"{tmp_path}/feed")))
    assert "Broadcast" not in plan_of(found)
    assert {(r.product_id, r.position, r.related_id, r.sessions_together, round(r.share, 3)) for r in found.collect()} == {
        ("P1", 1, "P2", 2, 0.667), ("P1", 2, "P3", 1, 0.333), ("P2", 1, "P1", 2, 1.0), ("P2", 2, "P3", 1, 0.5),
        ("P3", 1, "P1", 1, 1.0), ("P3", 2, "P2", 1, 1.0)}


def test_baskets_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([("B1", "P1"), ("B1", "P2"), ("B2", "P1")], "basket string, product_id string").write.parquet(f"{tmp_path}/bought")
    plan = plan_of(related_products(spark.read.parquet(f"{tmp_path}/bought"), 5))
    assert "SortMergeJoin [basket" in plan and "BroadcastHashJoin [basket" not in plan
