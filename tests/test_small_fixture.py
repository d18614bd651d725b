"""Reports on a tiny hand-checked shop (made up for the tests).

as_of is 2024-01-10 12:30:00. e3 sits exactly on the 24-hour boundary and is
out; e8 lies in the future and is in; e8 is a purchase event without a
transaction. P1 and P2 share a name and stay apart; P4 never sells.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cartwheel import schemas
from cartwheel.operators import activity, sales

AS_OF = "2024-01-10 12:30:00"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


EVENTS = [
    ("e1", "u1", "s1", "page_view", "2024-01-01 09:00:00"),
    ("e2", "u2", "s2", "page_view", "2024-01-01 10:00:00"),
    ("e3", "u1", "s3", "page_view", "2024-01-09 12:30:00"),
    ("e4", "u1", "s3", "purchase", "2024-01-09 12:45:00"),
    ("e5", "u3", "s4", "page_view", "2024-01-10 08:00:00"),
    ("e6", "u3", "s4", "purchase", "2024-01-10 08:05:00"),
    ("e7", "u3", "s5", "purchase", "2024-01-10 12:29:30"),
    ("e8", "u1", "s3", "purchase", "2024-01-10 13:00:00"),
]
TRANSACTIONS = [
    ("e4", "P1", 1, "10.00", "2024-01-09 12:45:00"),
    ("e6", "P3", 1, "5.00", "2024-01-10 08:05:00"),
    ("e7", "P2", 2, "40.00", "2024-01-10 12:29:30"),
]
PRODUCTS = [("P1", "Lamp", "Home", "10.00"), ("P2", "Lamp", "Home", "20.00"),
            ("P3", "Atlas", "Books", "5.00"), ("P4", "Ball", "Sports", "7.00")]


@pytest.fixture(scope="module")
def shop(spark):
    created = ts("2024-01-11 00:00:00")
    events = spark.createDataFrame(
        [(e, t, ts(w), u, s, created) for e, u, s, t, w in EVENTS], schemas.EVENTS)
    txs = spark.createDataFrame(
        [("TXN_" + e, e, p, q, Decimal(a), None, ts(w), created) for e, p, q, a, w in TRANSACTIONS],
        schemas.TRANSACTIONS)
    products = spark.createDataFrame(
        [(p, n, c, Decimal(pr), created) for p, n, c, pr in PRODUCTS], schemas.PRODUCTS)
    return events, txs, products


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_by_category(shop):
    _, txs, products = shop
    got = {r[0]: r[1:] for r in rows(sales.sales_by_category(txs, products))}
    assert got == {"Home": (2, 3, Decimal("50.00"), 25.0), "Books": (1, 1, Decimal("5.00"), 5.0)}


def test_top_products_keep_equal_names_apart(shop):
    _, txs, products = shop
    got = [(r.product_id, r.total_revenue) for r in sales.top_products(txs, products).collect()]
    assert got == [("P2", Decimal("40.00")), ("P1", Decimal("10.00")), ("P3", Decimal("5.00"))]


def test_daily_metrics(shop):
    events, _, _ = shop
    got = [(str(r.date), r.total_events, r.unique_users, r.total_sessions, r.total_purchases)
           for r in activity.daily_metrics(events).collect()]
    assert got == [("2024-01-10", 4, 2, 3, 3), ("2024-01-09", 2, 1, 1, 1), ("2024-01-01", 2, 2, 2, 0)]


def test_summary_metrics(shop):
    events, txs, _ = shop
    assert rows(activity.summary_metrics(events, txs, AS_OF)) == [(8, 5, 3, 55.0, 55.0, 3, 3, 37.5)]


def test_hourly_timeline_has_no_gap_filling(shop):
    events, _, _ = shop
    got = [(str(r.hour), r.events, r.users, r.purchases) for r in activity.hourly_timeline(events, AS_OF).collect()]
    assert got == [("2024-01-09 12:00:00", 1, 1, 1), ("2024-01-10 08:00:00", 2, 1, 1),
                   ("2024-01-10 12:00:00", 1, 1, 1), ("2024-01-10 13:00:00", 1, 1, 1)]


def test_realtime_counts_transactions_not_purchase_events(shop):
    events, txs, _ = shop
    r = activity.realtime_metrics(events, txs, AS_OF).first()
    assert (r.events_per_minute, r.purchases_per_minute, r.revenue_per_minute) == (2, 1, 40.0)


def test_user_behavior(shop):
    events, _, _ = shop
    got = [(r.user_id, r.total_sessions, r.total_events, r.total_purchases, str(r.first_seen))
           for r in activity.user_behavior(events, AS_OF).collect()]
    assert got == [("u3", 2, 3, 2, "2024-01-10 08:00:00"), ("u1", 1, 2, 2, "2024-01-09 12:45:00")]


def test_funnel_and_rate_can_exceed_one_hundred(shop):
    events, _, _ = shop
    funnel = [(r.event_type, r.event_count, r.unique_users)
              for r in activity.conversion_funnel(events, AS_OF).collect()]
    assert funnel == [("purchase", 4, 2), ("page_view", 1, 1)]
    assert rows(activity.view_to_purchase_rate(events, AS_OF)) == [(1, 4, 400.0)]


def test_revenue_by_hour_merges_days(shop):
    _, txs, _ = shop
    got = {r.hour: (r.transactions, r.revenue, r.avg_ticket) for r in sales.revenue_by_hour(txs, AS_OF).collect()}
    assert got == {8: (1, Decimal("5.00"), 5.0), 12: (2, Decimal("50.00"), 25.0)}
    assert rows(sales.revenue_totals(txs, AS_OF)) == [(Decimal("55.00"), 15.0)]


def test_cohort_retention_ignores_inactive_users(shop):
    events, _, _ = shop
    got = [(str(r.cohort_date), r.cohort_size, r.retained_users, r.retention_rate)
           for r in activity.cohort_retention(events, AS_OF).collect()]
    assert got == [("2024-01-10", 1, 0, 0.0), ("2024-01-01", 1, 1, 100.0)]


def test_empty_input(spark):
    events = spark.createDataFrame([], schemas.EVENTS)
    txs = spark.createDataFrame([], schemas.TRANSACTIONS)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    assert rows(activity.summary_metrics(events, txs, AS_OF)) == [(0, 0, 0, 0.0, 0.0, 0, 0, 0.0)]
    r = activity.realtime_metrics(events, txs, AS_OF).first()
    assert (r.events_per_minute, r.purchases_per_minute, r.revenue_per_minute) == (0, 0, 0.0)
    assert rows(sales.sales_by_category(txs, products)) == []
    assert rows(activity.view_to_purchase_rate(events, AS_OF)) == []
    assert rows(sales.revenue_totals(txs, AS_OF)) == [(Decimal("0.00"), None)]
