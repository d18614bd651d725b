"""Reports that join single sales to the catalogue, where one product has half
of all sales and the catalogue is too large to broadcast."""

from __future__ import annotations

import pytest

from cartwheel import schemas
from cartwheel.operators import sales, sketches
from cartwheel.sources import feed_files

N = 40_000
# Limits fit for the small tables of this test; a cluster keeps Spark's own.
SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_limits(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL_LIMITS}
    for name, value in SMALL_LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def shop(spark, tmp_path):
    """Sales and their events; every second sale is of product P0, the others are of P1 to P499."""
    sold = spark.range(0, N, 1, 8).selectExpr(
        "concat('TXN_E', id) transaction_id", "concat('E', id) event_id",
        "concat('P', if(id % 2 = 0, 0, id % 500)) product_id", "int(1 + id % 3) quantity",
        "cast(10 * (1 + id % 3) + if(id % 100 = 0, 1, 0) as decimal(10,2)) total_amount",
        "'paypal' payment_method", "timestamp_ntz '2026-11-01 10:00:00' ts", "timestamp_ntz '2026-11-01 10:00:01' created_at")
    events = sold.selectExpr("event_id", "'purchase' event_type", "ts", "'u' user_id", "'s' session_id", "created_at")
    products = spark.range(500).selectExpr(
        "concat('P', id) product_id", "'Name' product_name", "concat('C', id % 4) category",
        "cast(10 as decimal(10,2)) price", "timestamp_ntz '2026-01-01 00:00:00' created_at")
    tables = []
    for name, rows, schema in (("events", events, schemas.EVENTS), ("sold", sold, schemas.TRANSACTIONS),
                               ("products", products, schemas.PRODUCTS)):
        rows.select(schema.fieldNames()).write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.schema(schema).parquet(f"{tmp_path}/{name}"))
    return tables


def collect_split(report):
    """The rows of `report`, whose plan must have split the hot product's part of a join."""
    rows = report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan, plan
    return rows


def test_category_performance(small_limits, shop):
    _, sold, products = shop
    got = {r.category: r for r in collect_split(sales.category_performance(sold, products))}
    assert {c: r.total_sales for c, r in got.items()} == {"C0": N // 2, "C1": N // 4, "C3": N // 4}
    assert all(r.unique_transactions == r.total_sales for r in got.values())


def test_amount_mismatches(small_limits, shop):
    _, sold, products = shop
    got = collect_split(sales.amount_mismatch_audit(sold, products))
    assert len(got) == N // 100 and {(r.product_id, r.difference) for r in got} == {("P0", 1)}


def test_amount_quantiles(small_limits, shop):
    _, sold, products = shop
    got = {r.category: r for r in collect_split(sketches.approx_amount_quantiles(sold, products))}
    assert got["C0"].n == N // 2 and 20 <= got["C0"].p50 <= 21 and 30 <= got["C0"].p99 <= 31


def test_published_events(small_limits, shop):
    assert len(collect_split(feed_files.publish_events(*shop))) == N
