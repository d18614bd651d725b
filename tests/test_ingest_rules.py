"""Ingest acceptance and first-write-wins rules on hand-built messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import feed, ingest
from tests.feedrows import empty_tables, envelopes, event, product

LONG_97 = "e" * 97


def _cases():
    p = product()
    no_price = {k: v for k, v in product("P9").items() if k != "price"}
    return [
        event("c1"),                                                            # plain
        event("c2", "purchase", product=p, quantity=2, total_amount=20.0),      # purchase
        event("c2", "purchase", product=p, quantity=2, total_amount=20.0),      # the same again
        event("c4", "purchase"),                                                # no product
        event("c5", "purchase", product=p),                                     # defaults
        event("c6", "purchase", product=product("P6"), quantity=None),          # null quantity
        event("c7", "page_view", quantity=None),                                # null qty on a view
        event("c8", product=no_price),                                          # no price
        event("c9", product=product(price=99.0)),                               # new price ignored
        event("c1", "purchase", product=product("P10")),                        # stored id, new product
        event("c11", session_id=None),                                          # null session
        event("c11"),                                                           # now valid
        event(LONG_97),                                                         # long id, view
        event("f" * 97, "purchase", product=p),                                 # long id, purchase
        event("c15", product=product("P15", price=100000000)),                  # price out of range
        event("c16", timestamp="not a date"),                                   # bad timestamp
        event("c17", timestamp="2026-12-01T10:00:00+03:00"),                    # zone ignored
        event("c18", "wishlist_add", timestamp="2025-12-01T10:00:00"),          # unknown type
        event("c19", "purchase", product=p, quantity=-1, total_amount=-10.0),   # negative
        "{broken",                                                              # not JSON
        [1],                                                                    # not an object
        event("c22", product={}),                                               # empty product
        event("c23", "purchase", product=None),                                 # null product
    ]


def test_edge_cases_in_arrival_order(spark):
    tables = empty_tables(spark)
    c = feed.classify_feed(envelopes(spark, _cases())).cache()
    accepted = [r.accepted for r in c.orderBy("offset").select("accepted").collect()]
    assert accepted == [True, True, True, True, True, False, True, False, True, True, False, True,
                        True, False, False, False, True, True, True, False, False, True, True]
    events = {r.event_id: r for r in ingest.ingest_events(c, tables["shop_events"]).collect()}
    assert sorted(events) == sorted(["c1", "c2", "c4", "c5", "c7", "c9", "c11", LONG_97, "c17",
                                     "c18", "c19", "c22", "c23"])
    assert events["c1"].event_type == "page_view"
    assert events["c17"].ts == dt.datetime(2026, 12, 1, 10, 0, 0)
    products = {r.product_id: r for r in ingest.ingest_products(c, tables["shop_products"]).collect()}
    assert sorted(products) == ["P1", "P10"]
    assert str(products["P1"].price) == "10.00"
    txs = {r.transaction_id: r for r in ingest.ingest_transactions(c, tables["shop_transactions"]).collect()}
    assert sorted(txs) == ["TXN_c1", "TXN_c19", "TXN_c2", "TXN_c5"]
    assert (txs["TXN_c5"].quantity, str(txs["TXN_c5"].total_amount), txs["TXN_c5"].payment_method) == (
        1, "0.00", None)
    assert (txs["TXN_c19"].quantity, str(txs["TXN_c19"].total_amount)) == (-1, "-10.00")


def test_first_accepted_message_wins_within_a_batch(spark):
    msgs = [
        event("d1", session_id=None),                     # rejected, arrives first
        event("d1", user_id="first accepted"),
        event("d1", user_id="later copy"),
    ]
    c = feed.classify_feed(envelopes(spark, msgs))
    new = ingest.ingest_events(c, empty_tables(spark)["shop_events"]).collect()
    assert [r.user_id for r in new] == ["first accepted"]


def test_stored_rows_win_and_rejects_need_reasons(spark):
    stored = spark.createDataFrame(
        [("s1", "page_view", dt.datetime(2026, 1, 1), "U", "S", dt.datetime(2026, 1, 1))], schemas.EVENTS)
    msgs = [event("s1", user_id="changed"), event("s2"), None, "{'event_id': 'x'}", '{"event_id": "y"} trailing']
    c = feed.classify_feed(envelopes(spark, msgs)).cache()
    new = ingest.ingest_events(c, stored)
    assert sorted(r.event_id for r in new.collect()) == ["s2"]
    rejected = c.where(~F.col("accepted")).select("offset", "reasons").collect()
    assert sorted(r.offset for r in rejected) == [2, 3, 4]
    assert all(len(r.reasons) >= 1 for r in rejected)
    assert c.count() == c.where("accepted").count() + len(rejected)


def test_validate_is_presence_only(spark):
    base = event("v1")
    without_session = {k: v for k, v in base.items() if k != "session_id"}
    msgs = [base, without_session, {}, dict(base, extra="x"), dict(base, session_id=None), "[1]", None]
    rows = {r.offset: (r.valid, r.missing) for r in feed.validate_events(envelopes(spark, msgs)).collect()}
    assert rows[0] == (True, [])
    assert rows[1] == (False, ["session_id"])
    assert rows[2] == (False, ["event_id", "event_type", "timestamp", "user_id", "session_id"])
    assert rows[3] == (True, [])
    assert rows[4] == (True, [])
    assert rows[5] == (False, None)
    assert rows[6] == (False, None)


def test_sanitize_order_of_steps(spark):
    """NULs go first, then what exceeds the width, then outer white space, also at the cut."""
    cases = {
        "\r\n Cart/2.1 \x00\t": "Cart/2.1",
        "\x00": "",
        "a\x00 b": "a b",
        "é" * 254 + " tail": "é" * 254,
        "🛒" * 256: "🛒" * 255,
        None: "",
    }
    msgs = [event(f"u{i}", user_agent=agent) for i, agent in enumerate(cases)]
    got = feed.sanitize_columns(envelopes(spark, msgs)).orderBy("offset").collect()
    assert [r.user_agent_clean for r in got] == list(cases.values())


def test_decoded_schema_is_declared(spark):
    decoded = feed.decode_events(envelopes(spark, [event("x1", product=product(), quantity=2)]))
    assert decoded.schema.simpleString() == schemas.DECODED.simpleString()
    row = decoded.first()
    assert (row.product_id, str(row.product_price), row.quantity) == ("P1", "10.00", 2)
