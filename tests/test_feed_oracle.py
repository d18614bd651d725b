"""Feed rules and merges equal their reference SQL on sample and odd tables."""

from __future__ import annotations

import pytest

from cartwheel.operators import feed, ingest
from cartwheel.sources.tables import ShopTables
from tests.oracle import duck_rows, same_rows

DIRS = ["sf_small", "sf_mid", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_quarantine_matches_reference(spark, request, which):
    d = request.getfixturevalue(which)
    got = feed.quarantine_events(ShopTables(d).messages(spark)).select("partition", "offset")
    _, expected = duck_rows(feed.QUARANTINE_KEYS_SQL, d)
    problem = same_rows([tuple(r) for r in got.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("name,sql,stored", [
    ("ingest_events", ingest.INGEST_EVENTS_SQL, "events"),
    ("ingest_products", ingest.INGEST_PRODUCTS_SQL, "products"),
    ("ingest_transactions", ingest.INGEST_TRANSACTIONS_SQL, "transactions"),
])
def test_merge_matches_reference(spark, request, which, name, sql, stored):
    d = request.getfixturevalue(which)
    t = ShopTables(d)
    classified = feed.classify_feed(t.messages(spark))
    df = getattr(ingest, name)(classified, getattr(t, stored)(spark))
    cols, expected = duck_rows(sql, d)
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
