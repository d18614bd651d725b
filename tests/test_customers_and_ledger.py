"""Customers, anonymous copies, delivery regions and the revenue ledger on small made-up shops."""

import datetime as dt
import hashlib
import hmac
from decimal import Decimal

from cartwheel import schemas
from cartwheel.operators import customers, feed, ledger
from cartwheel.plans import feed_jobs
from tests.feedrows import BASE_TS, empty_tables, envelopes, event, product


def test_ids_are_joined_over_any_number_of_sessions(spark):
    chain = [(f"s{i}", user) for i in range(40) for user in (f"u{i:02d}", f"u{i + 1:02d}")]
    others = [("s0", "guest"), ("x", "guest"), ("x", "U00"), ("x", "U00"), ("y", " U00"), ("z", "Ä"), ("z", "z")]
    events = spark.createDataFrame(chain + others, "session_id string, user_id string")
    got = {r.user_id: (r.customer_id, r.user_ids) for r in customers.customer_identities(events).collect()}
    assert got == {f"u{i:02d}": ("u00", 41) for i in range(41)} | {"U00": ("U00", 1), " U00": (" U00", 1), "Ä": ("z", 2), "z": ("z", 2)}
    assert customers.customer_identities(events.where("user_id = 'guest'")).count() == 0


def test_tokens_stand_for_ids_and_nothing_personal_is_left(spark, tmp_path):
    address = {"street": "Road 1", "city": "Town", "state": "TX", "zip_code": "12345", "country": "USA"}
    sent = [event("e1", "purchase", product=product(), quantity=2, total_amount=20.0, shipping_address=address, ip_address="10.0.0.1"),
            event("e1", "search"), event("e2", user_id="S1"), event("e3", user_id=None)]
    envelopes(spark, sent).write.parquet(f"{tmp_path}/event_messages.parquet")
    copy = lambda secret=None: feed_jobs.anonymised_feed(spark, str(tmp_path), secret, str(tmp_path / "out"))
    rows = {r.event_type: r for r in copy("key").collect()}
    token = lambda purpose, text: hmac.new(hmac.digest(b"key", purpose, hashlib.sha256), text, hashlib.sha256).hexdigest()
    assert set(rows) == {"purchase", "page_view"}
    assert rows["purchase"].user_token == token(b"user", b"USER001") and rows["purchase"].session_token == token(b"session", b"S1")
    assert rows["page_view"].user_token == token(b"user", b"S1") != rows["page_view"].session_token
    assert tuple(rows["purchase"])[4:] == ("P1", "Home", Decimal("10.00"), 2, Decimal("20.00"), None, "USA", "TX")
    assert sorted(copy("key").collect()) == sorted(rows.values())
    assert not {r.user_token for r in copy().collect()} & {r.user_token for r in copy().collect()}


def test_places_that_are_no_texts_count_as_missing(spark):
    places = [{"country": "USA", "state": "TX"}, {"country": "USA", "state": 7}, {"country": None}, '{"country": "USA"}', 5, None, {"country": "usa "}]
    sales = [event(f"e{i}", "purchase", product=product(), shipping_address=place) for i, place in enumerate(places)]
    sales += [event("none", "purchase", product=product(), total_amount=1.5, quantity=3, user_id="other"), event("empty", "purchase", product={}),
              event("e0", "purchase", product=product(), shipping_address={"country": "later"})]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in ledger.regional_sales(feed.classify_feed(envelopes(spark, sales))).collect()}
    nothing = Decimal("0.00")
    assert got == {("USA", "TX"): (1, 1, 1, nothing), ("USA", None): (1, 1, 1, nothing), ("usa ", None): (1, 1, 1, nothing),
                   (None, None): (5, 2, 7, Decimal("1.50"))}


def test_closed_booking_dates_stay_as_they_are(spark, tmp_path):
    day = lambda n: BASE_TS + dt.timedelta(days=n)
    sale = lambda name, n: event(name, "purchase", product=product(), total_amount=10.0, timestamp=day(n).isoformat())
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    for name, rows in empty_tables(spark).items():
        if name == "shop_refunds":
            rows = spark.createDataFrame([("r1", "TXN_unknown", day(0), Decimal("4.00"), day(1))] * 2,
                                         "refund_id string, transaction_id string, ts timestamp_ntz, amount decimal(10,2), created_at timestamp_ntz")
        if name != "event_messages":
            rows.select(schemas.TABLE_SCHEMAS[name].names).write.parquet(f"{tables}/{name}.parquet")

    def run(*feeds) -> dict:
        for messages in feeds:
            messages.write.mode("append").parquet(f"{tables}/event_messages.parquet")
        return {tuple((date - BASE_TS.date()).days for date in row[:2]): [int(x) for x in row[2:]]
                for row in feed_jobs.revenue_ledger(spark, tables, store).collect()}

    first = run(envelopes(spark, [sale("a", 0)], day(0)), envelopes(spark, [sale("b", 0)], day(2), 1))
    assert first == {(0, 0): [1, 10, 0, 10, 10], (1, 0): [0, 0, 4, -4, 6], (2, 0): [1, 10, 0, 10, 16]}
    assert run() == first
    late = run(envelopes(spark, [sale("c", 0)], day(1), 2), envelopes(spark, [sale("d", 3)], day(3), 3))
    assert late == first | {(2, 0): [2, 20, 0, 20, 26], (3, 3): [1, 10, 0, 10, 10]}
