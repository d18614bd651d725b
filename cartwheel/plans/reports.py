"""Report jobs over a folder of shop tables.

Each job takes a SparkSession and the folder holding the shop tables (one
Parquet dataset per table, named as in `cartwheel.schemas.TABLE_SCHEMAS`),
reads what it needs with declared schemas, and returns a DataFrame.
Nothing is collected; callers decide whether to show, write or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas
from cartwheel.operators import activity, alerts, audiences, feed, ingest, journeys, recommend, refunds, sales, sketches
from cartwheel.session import fresh_folder
from cartwheel.sources.tables import ShopTables

STORED_AS_OF = "2026-11-30 12:00:00"


def _t(tables_dir: str) -> ShopTables:
    return ShopTables(tables_dir)


# Sales over transactions and the catalogue.

def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per category with the average transaction value."""
    t = _t(tables_dir)
    return sales.sales_by_category(t.transactions(spark), t.products(spark))


def top_products(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The `limit` products with the highest revenue, ties by id ascending."""
    t = _t(tables_dir)
    return sales.top_products(t.transactions(spark), t.products(spark), limit)


def product_leaderboard(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The dashboard's top products by revenue, shown by name, money as floats."""
    t = _t(tables_dir)
    return sales.product_leaderboard(t.transactions(spark), t.products(spark), limit)


def category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's per-category totals, highest revenue first."""
    t = _t(tables_dir)
    return sales.category_metrics(t.transactions(spark), t.products(spark))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's percentage of all sales revenue (unrounded)."""
    t = _t(tables_dir)
    return sales.category_revenue_share(t.transactions(spark), t.products(spark))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: sales, units, revenue, average sale and distinct events."""
    t = _t(tables_dir)
    return sales.category_performance(t.transactions(spark), t.products(spark))


def category_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and purchase date: count, units and exact revenue."""
    t = _t(tables_dir)
    return sales.category_daily_sales(t.transactions(spark), t.products(spark))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase date (no catalogue join): count, units, revenue, ticket."""
    return sales.daily_revenue(_t(tables_dir).transactions(spark))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment method (null is its own row): count, revenue and share."""
    return sales.payment_method_mix(_t(tables_dir).transactions(spark))


def top_users_by_revenue(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The users who spent most, linking transactions to their stored events."""
    t = _t(tables_dir)
    return sales.top_users_by_revenue(t.transactions(spark), t.events(spark), limit)


def amount_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose amount differs from catalogue price times quantity."""
    t = _t(tables_dir)
    return sales.amount_mismatch_audit(t.transactions(spark), t.products(spark))


def revenue_by_hour(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Per hour of day (0-23) in the trailing window: count, revenue, ticket."""
    return sales.revenue_by_hour(_t(tables_dir).transactions(spark), as_of)


def revenue_totals(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Window revenue and the unweighted mean of the hourly average tickets."""
    return sales.revenue_totals(_t(tables_dir).transactions(spark), as_of)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: exact sale count and approximate p50, p90, p99 amounts."""
    t = _t(tables_dir)
    return sketches.approx_amount_quantiles(t.transactions(spark), t.products(spark))


def approx_top_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all transactions."""
    return sketches.approx_top_products(_t(tables_dir).transactions(spark), min_share)


def category_hourly_sales(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Per category and hour of day (0-23) in the trailing window: sales and revenue, to time
    promotions and staffing. Aggregated per (product, hour) before the catalogue join."""
    t = _t(tables_dir)
    return sales.category_hourly_sales(t.transactions(spark), t.products(spark), as_of)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many buying users bought more than once over all time, and their share of buyers in
    percent (transactions linked to stored events)."""
    t = _t(tables_dir)
    return sales.repeat_purchase_rate(t.transactions(spark), t.events(spark))


def refund_reversal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase date: revenue, refunds after a change of cart, other refunds and net revenue."""
    t = _t(tables_dir)
    return refunds.refund_reversal(t.transactions(spark), t.refunds(spark), t.events(spark))


def metric_alerts(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF, days: int = 28, limit: float = 3.0) -> DataFrame:
    """Clock hours whose events or revenue are far from usual for that hour of day."""
    t = _t(tables_dir)
    return alerts.metric_alerts(t.events(spark), t.transactions(spark), as_of, days, limit)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten catalogue products for each buyer that they have not bought yet."""
    t = _t(tables_dir)
    return recommend.recommend_products(t.transactions(spark), t.events(spark), t.products(spark))


# Sessions in the feed.

def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products left in carts, with user, units and value, as the base for reminders."""
    return journeys.abandoned_carts(feed.classify_feed(_t(tables_dir).messages(spark)))


def also_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product the ten others that most often occur in the same session."""
    return journeys.also_viewed(feed.classify_feed(_t(tables_dir).messages(spark)))


def referrer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, purchases and revenue per referrer, to see which sites bring buyers."""
    return journeys.referrer_revenue(feed.classify_feed(_t(tables_dir).messages(spark)))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each text was searched, found nothing and led to a purchase."""
    return journeys.search_report(feed.classify_feed(_t(tables_dir).messages(spark)))


# Activity over stored events.

def session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: sessions active that day, sessions with a purchase event that day, and
    the share that converted, in percent."""
    return activity.session_conversion(_t(tables_dir).events(spark))


def summary_metrics(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """One row of headline figures; zeros on empty input."""
    t = _t(tables_dir)
    return activity.summary_metrics(t.events(spark), t.transactions(spark), as_of)


def realtime_metrics(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Events, transactions and revenue in the trailing minute; always one row."""
    t = _t(tables_dir)
    return activity.realtime_metrics(t.events(spark), t.transactions(spark), as_of)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, distinct users and sessions, purchase events."""
    return activity.daily_metrics(_t(tables_dir).events(spark))


def hourly_timeline(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Per clock hour with events in the trailing window; empty hours omitted."""
    return activity.hourly_timeline(_t(tables_dir).events(spark), as_of)


def event_type_distribution(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Events per exact event type in the trailing window, largest first."""
    return activity.event_type_distribution(_t(tables_dir).events(spark), as_of)


def user_behavior(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """The users with most events in the window, ties by user id."""
    return activity.user_behavior(_t(tables_dir).events(spark), as_of)


def conversion_funnel(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Events and distinct users per exact event type in the window."""
    return activity.conversion_funnel(_t(tables_dir).events(spark), as_of)


def view_to_purchase_rate(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Purchase events per hundred page views; no row unless both occur."""
    return activity.view_to_purchase_rate(_t(tables_dir).events(spark), as_of)


def cohort_retention(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Recently active users by the date of their first-ever event."""
    return activity.cohort_retention(_t(tables_dir).events(spark), as_of)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per upstream session id: users, events, span and purchases."""
    return activity.session_summary(_t(tables_dir).events(spark))


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and event date: events, sessions and purchase events."""
    return activity.user_daily_activity(_t(tables_dir).events(spark))


def user_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: first/last activity, events, sessions, purchases, spend."""
    t = _t(tables_dir)
    return activity.user_lifetime(t.events(spark), t.transactions(spark))


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the Monday of their first event's week, and how many are active in each later
    week."""
    return activity.weekly_cohort_retention(_t(tables_dir).events(spark))


def counter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily counter next to events counted by processing date and by event date,
    one row per date appearing in any of the three."""
    t = _t(tables_dir)
    return activity.counter_reconciliation(t.metrics(spark), t.events(spark))


def approx_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: exact events, estimated distinct users and sessions."""
    return activity.approx_daily_activity(_t(tables_dir).events(spark))


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of session duration and size."""
    return activity.approx_session_length_quantiles(_t(tables_dir).events(spark))


def sampled_event_type_mix(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 17) -> DataFrame:
    """Estimated all-time events per type from a uniform sample of events."""
    return activity.sampled_event_type_mix(_t(tables_dir).events(spark), fraction, seed)


def check_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows: repeated keys, and transactions pointing to unstored rows."""
    t = _t(tables_dir)
    return ingest.check_integrity(t.events(spark), t.products(spark), t.transactions(spark))


def ordered_funnel(spark: SparkSession, tables_dir: str, limit_hours: int = 24) -> DataFrame:
    """Per date: sessions that viewed, then filled a cart, then bought, in that order."""
    return audiences.ordered_funnel(_t(tables_dir).events(spark), limit_hours)


def active_users(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """Daily, weekly and monthly active users per date."""
    return audiences.active_users(_t(tables_dir).events(spark), as_of)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users that buyers of categories and visitors of weeks share."""
    t = _t(tables_dir)
    return audiences.audience_overlap(t.events(spark), t.transactions(spark), t.products(spark))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by date, category and payment method with all subtotals."""
    t = _t(tables_dir)
    return sales.sales_totals(t.transactions(spark), t.products(spark))


# The raw feed, message by message.

def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, flattened wire events, one per distinct message that is a JSON object; nothing is
    rejected and other messages give no row."""
    return feed.decode_events(_t(tables_dir).messages(spark))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag messages lacking any of the five required keys (presence only)."""
    return feed.validate_events(_t(tables_dir).messages(spark))


def quarantine_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every distinct message that ingest must reject, with its reasons,
    to a quarantine table and return it."""
    out = fresh_folder(spark, out_dir, "quarantine")
    feed.quarantine_events(_t(tables_dir).messages(spark)).write.parquet(out)
    return spark.read.schema(schemas.QUARANTINE).parquet(out)


def sanitize_columns(spark: SparkSession, tables_dir: str, max_length: int = 255) -> DataFrame:
    """Clean each message's user_agent for storage (see `sanitize_text`)."""
    return feed.sanitize_columns(_t(tables_dir).messages(spark), max_length)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids carried by two or more distinct envelopes, and how many different texts those
    envelopes hold (compared by SHA-256 of the text)."""
    return feed.duplicate_deliveries(_t(tables_dir).messages(spark))


def read_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events table as scanned by every report (all four tables
    are checked against their declared schemas)."""
    from cartwheel.sources.tables import read_tables as scan

    return scan(spark, tables_dir)["shop_events"]
