"""Suggestions follow taste, never repeat a purchase and fill up with best sellers."""

from __future__ import annotations

from cartwheel import schemas
from cartwheel.operators.recommend import recommend_products
from tests.feedrows import BASE_TS


def suggested(spark, sales: list[tuple[str, str, str]], catalogue: str, **options) -> dict[str, list[str]]:
    """Suggestions for made-up sales (user, session, product)."""
    events = [(f"E{i}", "purchase", BASE_TS, u, s, BASE_TS) for i, (u, s, _) in enumerate(sales)]
    transactions = [(f"TXN_E{i}", f"E{i}", p, 1, None, None, BASE_TS, BASE_TS) for i, (_, _, p) in enumerate(sales)]
    rows = recommend_products(
        spark.createDataFrame(transactions * 2, schemas.TRANSACTIONS), spark.createDataFrame(events * 2, schemas.EVENTS),
        spark.createDataFrame([(p, p, "x", None, BASE_TS) for p in catalogue.split()], schemas.PRODUCTS), **options).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.position)):
        out.setdefault(r.user_id, []).append(r.product_id)
        assert r.position == len(out[r.user_id])
    return out


def test_buyers_get_what_like_minded_people_bought(spark):
    tea = [(f"t{i}", "s", p) for i in range(5) for p in ("tea", "pot", "cup")]
    bikes = [(f"b{i}", "s", p) for i in range(9) for p in ("bike", "lock", "bell")]
    found = suggested(spark, [*tea, *bikes, ("new", "s", "tea"), ("new", "s", "gone")], "tea pot cup bike lock bell", limit=3)
    assert found["new"] == ["cup", "pot", "bell"]
    assert found["t0"] == ["bell", "bike", "lock"]


def test_anonymous_sessions_are_different_people(spark):
    sales = [("guest", "s1", "tea"), ("guest", "s1", "cup"), ("guest", "s2", "bike"), ("guest", "s3", "bike"), ("u", "s4", "tea")]
    found = suggested(spark, sales, "tea cup bike")
    assert found == {"u": ["cup", "bike"]}


def test_every_buyer_gets_all_that_the_catalogue_has(spark):
    catalogue = " ".join(f"p{i:03d}" for i in range(130))
    sales = [("much", f"s{i}", f"p{i:03d}") for i in range(115)] + [("all", "s", f"p{i:03d}") for i in range(127)] + [("one", "s", "p129")]
    found = suggested(spark, sales, catalogue)
    assert {user: len(products) for user, products in found.items()} == {"much": 10, "all": 3, "one": 10}
    assert found["all"] == ["p129", "p127", "p128"]


def test_unsold_products_and_no_sales(spark):
    assert suggested(spark, [("u", "s", "gone")], "tea") == {"u": ["tea"]}
    assert suggested(spark, [], "tea") == {}
