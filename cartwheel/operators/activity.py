"""Activity analytics over the stored events table.

Stored events may repeat (identical copies), so counts are taken over one row
per event_id. Trailing-window reports filter on ts first (the bound is a
constant, so it reaches the Parquet scan) and deduplicate only what is left.
Reports that need only distinct counts, minima or maxima skip the
deduplication altogether, since copies cannot change those.

The hot anonymous user ('guest', about a tenth of all rows) is harmless here:
every per-user aggregate is partially aggregated before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import (
    as_timestamp,
    in_trailing_window,
    is_exactly,
    percent,
    round_half_even,
)
from cartwheel.functions.frames import side_by_side, trailing_rows
from cartwheel.operators.sales import distinct_transactions

DEFAULT_AS_OF = "2026-11-30 12:00:00"
REVENUE = "decimal(20,2)"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Stored rows that share an event_id are identical copies, so removing
    duplicate rows of the (already narrowed) projection is the same as
    keeping one row per id, and runs as a code-generated hash aggregate with
    map-side pre-aggregation instead of a sort-based first-value aggregate.
    """
    return events.distinct()


def is_purchase(col: str = "event_type") -> F.Column:
    return is_exactly(col, "purchase")


def hour_of(ts: str = "ts") -> F.Column:
    """The clock hour of a TIMESTAMP_NTZ, kept as TIMESTAMP_NTZ."""
    day = F.to_date(ts)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.hour(ts), F.lit(0), F.lit(0))


def summary_metrics(events: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF,
                    window: str = "24 hours") -> DataFrame:
    """One row of headline figures; zeros on empty input."""
    ev = distinct_events(events.select("event_id", "ts", "user_id")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(in_trailing_window("ts", as_of, window)).alias("events_24h"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    tx = distinct_transactions(
        transactions.select("transaction_id", "product_id", "total_amount", "ts")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(in_trailing_window("ts", as_of, window), F.col("total_amount"))),
                   F.lit(0)).alias("revenue_24h"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    return headline_figures(ev, tx)


def headline_figures(*totals: DataFrame) -> DataFrame:
    """The summary's columns, rounded, from one-row aggregates that hold them between them."""
    rate = F.coalesce(percent(F.col("total_transactions"), F.col("total_events")), F.lit(0.0))
    return reduce(side_by_side, totals).select(
        "total_events", "events_24h", "total_transactions",
        round_half_even(F.col("total_revenue")).alias("total_revenue"),
        round_half_even(F.col("revenue_24h")).alias("revenue_24h"),
        "unique_users", "unique_products",
        round_half_even(rate).alias("conversion_rate"),
    )


SUMMARY_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
ea AS (SELECT count(*) AS total_events,
              count(*) FILTER (WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR) AS events_24h,
              count(DISTINCT user_id) AS unique_users FROM e),
ta AS (SELECT count(*) AS total_transactions, coalesce(sum(total_amount), 0) AS total_revenue,
              coalesce(sum(total_amount) FILTER (WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR), 0) AS revenue_24h,
              count(DISTINCT product_id) AS unique_products FROM t)
SELECT total_events::BIGINT AS total_events, events_24h::BIGINT AS events_24h,
       total_transactions::BIGINT AS total_transactions,
       round_even(total_revenue::DOUBLE * 100, 0) / 100 AS total_revenue,
       round_even(revenue_24h::DOUBLE * 100, 0) / 100 AS revenue_24h,
       unique_users::BIGINT AS unique_users, unique_products::BIGINT AS unique_products,
       CASE WHEN total_events = 0 THEN 0.0
            ELSE round_even(total_transactions::DOUBLE / total_events * 100 * 100, 0) / 100 END AS conversion_rate
FROM ea, ta
"""


def realtime_metrics(events: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF,
                     window: str = "1 minute") -> DataFrame:
    """Events, transactions and revenue in the trailing minute; always one row."""
    recent_events = distinct_events(
        trailing_rows(events, as_of, window).select("event_id", "ts")
    ).agg(F.count(F.lit(1)).alias("events_per_minute"))
    recent_tx = distinct_transactions(
        transactions.select("transaction_id", "total_amount", "ts")
        .where(in_trailing_window("ts", as_of, window))
    ).agg(F.count(F.lit(1)).alias("purchases_per_minute"),
          F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    both = side_by_side(recent_events, recent_tx)
    return both.select(
        "events_per_minute", "purchases_per_minute",
        round_half_even(F.col("revenue")).alias("revenue_per_minute"),
        as_timestamp(as_of).alias("timestamp"),
    )


REALTIME_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 1 MINUTE),
t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
      WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 1 MINUTE)
SELECT (SELECT count(*) FROM e)::BIGINT AS events_per_minute,
       (SELECT count(*) FROM t)::BIGINT AS purchases_per_minute,
       round_even((SELECT coalesce(sum(total_amount), 0) FROM t)::DOUBLE * 100, 0) / 100 AS revenue_per_minute,
       TIMESTAMP '2026-11-30 12:00:00' AS timestamp
"""


def _distinct_per_date(events: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of `column` per event date, as two partial aggregations."""
    pairs = events.select(F.to_date("ts").alias("date"), column).distinct()
    return pairs.groupBy("date").agg(F.count(F.col(column)).alias(name))


def daily_metrics(events: DataFrame) -> DataFrame:
    """Per event date: events, distinct users and sessions, purchase events.

    Copies matter only to the two counts, so only (date, event, is-purchase)
    triples are deduplicated; users and sessions are counted from their own
    distinct (date, id) pairs. Every shuffle carries two or three narrow
    columns, and the three per-date results are joined on the date.
    """
    per_event = events.select(F.to_date("ts").alias("date"), "event_id", is_purchase().alias("p")).distinct()
    counts = per_event.groupBy("date").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if("p").alias("total_purchases"))
    users = _distinct_per_date(events, "user_id", "unique_users")
    sessions = _distinct_per_date(events, "session_id", "total_sessions")
    return counts.join(users, "date", "left").join(sessions, "date", "left").select(
        "date", "total_events",
        F.coalesce("unique_users", F.lit(0)).alias("unique_users"),
        F.coalesce("total_sessions", F.lit(0)).alias("total_sessions"),
        "total_purchases",
    ).orderBy(F.col("date").desc())


DAILY_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events)
SELECT ts::DATE AS date, count(*)::BIGINT AS total_events, count(DISTINCT user_id)::BIGINT AS unique_users,
       count(DISTINCT session_id)::BIGINT AS total_sessions,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases
FROM e GROUP BY ts::DATE ORDER BY date DESC
"""


def hourly_timeline(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Per clock hour with events in the trailing window; empty hours omitted."""
    recent = trailing_rows(events, as_of, window).select("event_id", "event_type", "ts", "user_id")
    return distinct_events(recent).groupBy(hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_purchase()).alias("purchases"),
    ).orderBy("hour")


HOURLY_TIMELINE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT date_trunc('hour', ts)::TIMESTAMP AS hour, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM e GROUP BY 1 ORDER BY 1
"""


def event_type_distribution(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Events per exact event type in the trailing window, largest first."""
    recent = trailing_rows(events, as_of, window).select("event_id", "event_type", "ts")
    return distinct_events(recent).groupBy(F.col("event_type").alias("type")).agg(
        F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col("type").asc())


EVENT_TYPE_DISTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT event_type AS type, count(*)::BIGINT AS count FROM e GROUP BY event_type ORDER BY count DESC, type
"""


def user_behavior(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours",
                  limit: int = 20) -> DataFrame:
    """The users with most events in the window, ties by user id."""
    recent = trailing_rows(events, as_of, window).select(
        "event_id", "event_type", "ts", "user_id", "session_id")
    per_user = distinct_events(recent).groupBy("user_id").agg(
        F.count_distinct("session_id").alias("total_sessions"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_purchase()).alias("total_purchases"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    return per_user.orderBy(F.col("total_events").desc(), F.col("user_id").asc()).limit(limit)


USER_BEHAVIOR_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT user_id, count(DISTINCT session_id)::BIGINT AS total_sessions, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS total_purchases,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM e GROUP BY user_id ORDER BY total_events DESC, user_id ASC LIMIT 20
"""


def conversion_funnel(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Events and distinct users per exact event type in the window."""
    recent = trailing_rows(events, as_of, window).select("event_id", "event_type", "ts", "user_id")
    return distinct_events(recent).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
    ).orderBy(F.col("event_count").desc(), F.col("event_type").asc())


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT event_type, count(*)::BIGINT AS event_count, count(DISTINCT user_id)::BIGINT AS unique_users
FROM e GROUP BY event_type ORDER BY event_count DESC, event_type
"""


def view_to_purchase_rate(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Purchase events per hundred page views; no row unless both occur."""
    recent = trailing_rows(events, as_of, window).select("event_id", "event_type", "ts").where(
        F.col("event_type").isin("page_view", "purchase"))
    counts = distinct_events(recent).agg(
        F.count_if(is_exactly("event_type", "page_view")).alias("views"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    return counts.where((F.col("views") > 0) & (F.col("purchases") > 0)).select(
        "views", "purchases",
        round_half_even(percent(F.col("purchases"), F.col("views"))).alias("conversion_rate"))


VIEW_TO_PURCHASE_RATE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR),
c AS (SELECT count(*) FILTER (WHERE event_type = 'page_view') AS views,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e)
SELECT views::BIGINT AS views, purchases::BIGINT AS purchases,
       round_even(purchases::DOUBLE / views * 100 * 100, 0) / 100 AS conversion_rate
FROM c WHERE views > 0 AND purchases > 0
"""


def cohort_retention(events: DataFrame, as_of=DEFAULT_AS_OF, window: str = "7 days",
                     cohorts: int = 7) -> DataFrame:
    """Recently active users by the date of their first-ever event.

    One pass per user suffices: a user is active when their latest event is
    in the window, and retained when that latest event falls on a later date
    than their first. Copies cannot change a minimum or maximum, so the events
    are not deduplicated. Cohorts older than the window count only recently
    active users, so they can show full retention.
    """
    per_user = events.groupBy("user_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    active = per_user.where(in_trailing_window("last_ts", as_of, window)).select(
        F.to_date("first_ts").alias("cohort_date"),
        (F.to_date("last_ts") > F.to_date("first_ts")).alias("retained"),
    )
    per_cohort = active.groupBy("cohort_date").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if("retained").alias("retained_users"),
    )
    return per_cohort.select(
        "cohort_date", "cohort_size", "retained_users",
        round_half_even(percent(F.col("retained_users"), F.col("cohort_size"))).alias("retention_rate"),
    ).orderBy(F.col("cohort_date").desc()).limit(cohorts)


COHORT_RETENTION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
firsts AS (SELECT user_id, min(ts)::DATE AS cohort_date FROM e GROUP BY user_id),
recent AS (SELECT * FROM e WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 7 DAY),
u AS (SELECT f.user_id, f.cohort_date, max(CASE WHEN r.ts::DATE > f.cohort_date THEN 1 ELSE 0 END) AS retained
      FROM firsts f JOIN recent r ON r.user_id = f.user_id GROUP BY f.user_id, f.cohort_date)
SELECT cohort_date, count(*)::BIGINT AS cohort_size, sum(retained)::BIGINT AS retained_users,
       round_even(sum(retained)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS retention_rate
FROM u GROUP BY cohort_date ORDER BY cohort_date DESC LIMIT 7
"""


def session_summary(events: DataFrame) -> DataFrame:
    """One row per upstream session id: users, events, span and purchases."""
    e = distinct_events(events.select("event_id", "event_type", "ts", "user_id", "session_id"))
    s = e.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    duration = F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / F.lit(1e6)
    return s.select(
        "session_id", "users", "events", "first_ts", "last_ts",
        duration.cast("double").alias("duration_seconds"),
        "purchases", (F.col("purchases") > 0).alias("has_purchase"),
    )


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events)
SELECT session_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts)))::DOUBLE / 1e6 AS duration_seconds,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(*) FILTER (WHERE event_type = 'purchase') > 0 AS has_purchase
FROM e GROUP BY session_id
"""


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and event date: events, sessions and purchase events."""
    e = distinct_events(events.select("event_id", "event_type", "ts", "user_id", "session_id"))
    return e.groupBy("user_id", F.to_date("ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_purchase()).alias("purchases"),
    )


USER_DAILY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events)
SELECT user_id, ts::DATE AS activity_date, count(*)::BIGINT AS events,
       count(DISTINCT session_id)::BIGINT AS sessions,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM e GROUP BY user_id, ts::DATE
"""


def user_lifetime(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per user: first/last activity, events, sessions, purchases, spend."""
    e = distinct_events(events.select("event_id", "event_type", "ts", "user_id", "session_id"))
    per_user = e.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    per_event = (
        distinct_transactions(transactions.select("transaction_id", "event_id", "total_amount"))
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    )
    spend = per_event.join(e.select("event_id", "user_id"), "event_id", "inner").groupBy("user_id").agg(
        F.sum("n").alias("transactions"), F.sum("r").alias("revenue"))
    joined = per_user.join(spend, "user_id", "left")
    return joined.select(
        "user_id", "first_ts", "last_ts", "events", "sessions", "purchases",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


USER_LIFETIME_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
u AS (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
             count(DISTINCT session_id) AS sessions,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases FROM e GROUP BY user_id),
s AS (SELECT e.user_id, count(*) AS transactions, sum(t.total_amount) AS revenue
      FROM t JOIN e ON t.event_id = e.event_id GROUP BY e.user_id)
SELECT u.user_id, first_ts, last_ts, events::BIGINT AS events, sessions::BIGINT AS sessions,
       purchases::BIGINT AS purchases, coalesce(s.transactions, 0)::BIGINT AS transactions,
       coalesce(s.revenue, 0)::DECIMAL(20,2) AS revenue
FROM u LEFT JOIN s ON u.user_id = s.user_id
"""


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Users by the Monday of their first event's week, and how many are
    active in each later week.

    Distinct (user, week) pairs are formed first; that collapses even the
    hottest user to one row per active week before the per-user window.
    """
    weeks = events.select(
        "user_id", F.date_sub(F.to_date("ts"), F.weekday("ts")).alias("week")).distinct()
    per_user = Window.partitionBy("user_id")
    with_cohort = weeks.select("user_id", "week", F.min("week").over(per_user).alias("cohort_week"))
    cells = with_cohort.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count(F.lit(1)).alias("active_users"))
    per_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(per_cohort)
    return cells.select("cohort_week", "week_offset", "active_users", size.alias("cohort_size"))


WEEKLY_COHORT_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM shop_events),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
cells AS (SELECT c.cohort_week, ((w.week - c.cohort_week) // 7)::INT AS week_offset, count(*) AS active_users
          FROM w JOIN c ON w.user_id = c.user_id GROUP BY 1, 2),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cells.cohort_week, week_offset, active_users::BIGINT AS active_users, cohort_size::BIGINT AS cohort_size
FROM cells JOIN sizes ON cells.cohort_week = sizes.cohort_week
"""


def counter_reconciliation(metrics: DataFrame, events: DataFrame) -> DataFrame:
    """The stored daily counter next to events counted by processing date and
    by event date, one row per date appearing in any of the three."""
    counter = (
        metrics.where(F.col("metric_name") == F.lit("total_events"))
        .select("metric_date", F.col("metric_value").cast("bigint").alias("counter"))
        .distinct()
    )
    e = distinct_events(events.select("event_id", "ts", "created_at"))
    by_processing = e.groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("by_processing_date"))
    by_event = e.groupBy(F.to_date("ts").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("by_event_date"))
    joined = counter.join(by_processing, "metric_date", "full").join(by_event, "metric_date", "full")
    return joined.select(
        "metric_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("counter", "by_processing_date", "by_event_date")],
    )


COUNTER_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
c AS (SELECT metric_date, any_value(metric_value)::BIGINT AS counter FROM shop_metrics
      WHERE metric_name = 'total_events' GROUP BY metric_date),
p AS (SELECT created_at::DATE AS metric_date, count(*) AS n FROM e GROUP BY 1),
v AS (SELECT ts::DATE AS metric_date, count(*) AS n FROM e GROUP BY 1),
d AS (SELECT metric_date FROM c UNION SELECT metric_date FROM p UNION SELECT metric_date FROM v)
SELECT d.metric_date, coalesce(c.counter, 0)::BIGINT AS counter,
       coalesce(p.n, 0)::BIGINT AS by_processing_date, coalesce(v.n, 0)::BIGINT AS by_event_date
FROM d LEFT JOIN c ON d.metric_date = c.metric_date LEFT JOIN p ON d.metric_date = p.metric_date
LEFT JOIN v ON d.metric_date = v.metric_date
"""


def sketch_key(name: str) -> F.Column:
    """An id for a sketch, which would leave out an empty text."""
    return F.concat(F.lit("="), F.col(name))


def approx_daily_activity(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per event date: exact events, estimated distinct users and sessions.

    Distinct counts come from HyperLogLog sketches (2**lg_k buckets, about
    0.8% relative error at the default) built over the raw rows, since copies
    cannot change a distinct count; the sketches merge map-side, so the cost
    per date is a fixed-size sketch instead of a set of ids. Only the narrow
    (date, event id) pairs are deduplicated, for the exact event count.
    """
    day = F.to_date("ts").alias("date")
    counts = events.select(day, "event_id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("events"))
    sketches = events.groupBy(day).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("user_id"), lg_k)).alias("unique_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("session_id"), lg_k)).alias("sessions"),
    )
    return counts.join(sketches, "date", "inner").select("date", "events", "unique_users", "sessions")


def approx_session_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of session duration and size."""
    e = distinct_events(events.select("event_id", "ts", "session_id"))
    sessions = e.groupBy("session_id").agg(
        (F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")) / F.lit(1e6)).cast("double").alias("dur"),
        F.count(F.lit(1)).alias("events"),
    )
    d = F.percentile_approx("dur", [0.25, 0.5, 0.75, 0.95], accuracy)
    n = F.percentile_approx("events", [0.5, 0.95], accuracy)
    q = sessions.agg(F.count(F.lit(1)).alias("n"), d.alias("d"), n.alias("k"))
    return q.select(
        "n",
        F.col("d")[0].alias("dur_p25"), F.col("d")[1].alias("dur_p50"),
        F.col("d")[2].alias("dur_p75"), F.col("d")[3].alias("dur_p95"),
        F.col("k")[0].cast("bigint").alias("events_p50"), F.col("k")[1].cast("bigint").alias("events_p95"),
    )


def sampled_event_type_mix(events: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimated all-time events per type from a uniform sample of events.

    Each event id enters the sample independently with probability
    `fraction`, decided by a seeded hash of the id. The decision depends only
    on the id and seed, so copies of an event are kept or dropped together,
    the sample is drawn before any shuffle, and a seed always gives the same
    sample whatever the partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    span = 1 << 53
    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("event_id")), F.lit(span)).cast("double") / F.lit(float(span))
    sample = events.select("event_id", "event_type").where(unit < F.lit(fraction))
    counts = distinct_events(sample).groupBy("event_type").agg(F.count(F.lit(1)).alias("sampled"))
    return counts.select("event_type", "sampled",
                         (F.col("sampled") / F.lit(float(fraction))).alias("estimated_events"))


def session_conversion(events: DataFrame) -> DataFrame:
    """Per event date: sessions active that day, sessions with a purchase
    event that day, and the share that converted, in percent."""
    per_session = events.select(F.to_date("ts").alias("date"), "session_id", is_purchase().alias("p")) \
        .groupBy("date", "session_id").agg(F.max(F.col("p").cast("int")).alias("bought"))
    per_day = per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("bigint").alias("converted"))
    return per_day.select("date", "sessions", "converted",
                          round_half_even(percent(F.col("converted"), F.col("sessions"))).alias("conversion_rate"))


SESSION_CONVERSION_SQL = """
WITH s AS (SELECT ts::DATE AS date, session_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
           FROM shop_events GROUP BY 1, 2)
SELECT date, count(*)::BIGINT AS sessions, sum(bought)::BIGINT AS converted,
       round_even(sum(bought)::DOUBLE / count(*) * 100 * 100, 0) / 100 AS conversion_rate
FROM s GROUP BY date
"""
