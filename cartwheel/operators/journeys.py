"""What shoppers do within a session, from the events of the feed.

All reports take the output of `feed.classify_feed` and count each event id
once, through its first accepted message. Every step groups or orders rows of
one session, so nothing gathers more than a session's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import WHITESPACE_CHARS, as_timestamp, is_exactly
from cartwheel.operators import ingest
from cartwheel.operators.asof import join_as_of
from cartwheel.operators.feed import CLASSIFIED_FEED_SQL, is_text


def feed_events(classified: DataFrame, *columns: str | Column) -> DataFrame:
    """event_id and `columns` of the first accepted message of each event id."""
    rows = ingest.accepted_events(classified).select("event_id", *columns, *ingest.ARRIVAL_ORDER)
    return ingest.first_per_key(rows, "event_id", rows.columns[1:-len(ingest.ARRIVAL_ORDER)])


def abandoned_carts(classified: DataFrame) -> DataFrame:
    """Products left in carts: put in, and neither removed nor bought in that
    session from then on. units adds up what was put in (1 where the message
    has no whole number); user and price are those of the latest addition."""
    rows = feed_events(classified, "event_type", "ts", "user_id", "session_id", "has_product", "product_id",
                       "product_price", "quantity").where("has_product")
    settled = F.max(F.when(F.col("event_type").isin("remove_from_cart", "purchase"), F.col("ts"))).over(
        Window.partitionBy("session_id", "product_id"))
    left = rows.withColumn("settled", settled).where(
        is_exactly("event_type", "add_to_cart") & (F.col("settled").isNull() | (F.col("ts") > F.col("settled"))))
    carts = left.groupBy("session_id", "product_id").agg(
        F.max_by(F.struct("user_id", "product_price"), F.struct("ts", "event_id")).alias("latest"),
        F.sum(F.coalesce("quantity", F.lit(1))).alias("units"), F.max("ts").alias("last_added"))
    price = F.col("latest.product_price")
    return carts.select("session_id", "product_id", "latest.user_id", "units", price.alias("price"),
                        (F.col("units").cast("decimal(18,0)") * price).cast("decimal(20,2)").alias("value"), "last_added")


def cart_outcomes(steps: DataFrame, as_of, limit_hours: int = 24) -> DataFrame:
    """What became of each product put into a cart: bought, removed, expired or, until then, open.

    `steps` has event_id, event_type, ts, user_id, session_id, product_id (null
    without a product) and the order of arrival; the first of each event id
    counts. The next purchase or removal of that product in its session decides,
    if it comes within `limit_hours`; at one moment a purchase wins.
    """
    events = ingest.first_per_key(steps, "event_id", ["event_type", "ts", "user_id", "session_id", "product_id"]).where("product_id is not null")
    bought = is_exactly("event_type", "purchase")
    closing = events.where(bought | is_exactly("event_type", "remove_from_cart")).select(
        "session_id", "product_id", "ts", F.struct(bought.alias("bought"), F.col("ts").alias("closed_at")).alias("fact"))
    carts = events.where(is_exactly("event_type", "add_to_cart")).select("event_id", "user_id", "session_id", "product_id", "ts")
    ends = F.col("ts") + F.make_dt_interval(hours=F.lit(limit_hours))
    closed = F.col("fact.closed_at") <= ends
    return join_as_of(carts, closing, ["session_id", "product_id"], following=True, or_equal=True).select(
        *carts.columns, F.when(closed & F.col("fact.bought"), "bought").when(closed, "removed").when(
            ends < as_timestamp(as_of), "expired").otherwise("open").alias("outcome"),
        F.when(closed, F.col("fact.closed_at")).alias("closed_at"))


def also_viewed(classified: DataFrame, limit: int = 10) -> DataFrame:
    """Per product the `limit` others that occur in most of its sessions, and
    the share of its sessions that have them. Each pair is counted once and
    then read from both sides. Both joins grow with the feed on either side, so
    neither is broadcast."""
    seen = feed_events(classified, "session_id", "has_product", "product_id").where("has_product").select(
        "session_id", "product_id").distinct()
    pairs = seen.withColumnRenamed("product_id", "a").join(seen.withColumnRenamed("product_id", "b").hint("merge"), "session_id").where(
        "a < b").groupBy("a", "b").agg(F.count("*").alias("sessions_together"))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "related_id")
    ranked = pairs.select(F.inline(sides), "sessions_together").withColumn(
        "position", F.row_number().over(best)).where(F.col("position") <= limit)
    sessions = seen.groupBy("product_id").agg(F.count("*").alias("sessions"))
    return ranked.join(sessions.hint("merge"), "product_id").select(
        "product_id", "position", "related_id", "sessions_together", (F.col("sessions_together") / F.col("sessions")).alias("share"))


def referrer_revenue(classified: DataFrame) -> DataFrame:
    """Page views, purchases and revenue per referrer. A purchase counts for
    the last referrer that its session had before it; the row without a
    referrer has the views and purchases that none led to."""
    is_view = is_exactly("event_type", "page_view")
    rows = feed_events(classified, "event_type", "ts", "session_id", "has_product", "referrer", "total_amount").where(
        is_view | (is_exactly("event_type", "purchase") & F.col("has_product"))).select(
        "event_id", "ts", "session_id", "total_amount", is_view.alias("view"),
        F.when(is_view, F.nullif("referrer", F.lit(""))).alias("referrer"))
    # At one moment purchases come first, since a view must be earlier to lead to them.
    so_far = Window.partitionBy("session_id").orderBy("ts", "view", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = rows.withColumn("referrer", F.when(F.col("view"), F.col("referrer")).otherwise(
        F.last("referrer", ignorenulls=True).over(so_far)))
    return credited.groupBy("referrer").agg(
        F.count_if("view").alias("page_views"), F.count_if(~F.col("view")).alias("purchases"),
        F.coalesce(F.sum(F.when(~F.col("view"), F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def search_report(classified: DataFrame) -> DataFrame:
    """Per search text, whatever its case and white space: searches, those
    that found nothing and those that a purchase followed in their session."""
    single = F.regexp_replace(F.lower("search_query"), f"[{WHITESPACE_CHARS}]+", " ")
    is_search = is_exactly("event_type", "search")
    rows = feed_events(classified, "event_type", "ts", "session_id", "results_count",
                       F.when(is_search & is_text("search_query"), F.btrim(single)).alias("query")).where(
        is_search | is_exactly("event_type", "purchase"))
    bought = F.max(F.when(~is_search, F.col("ts"))).over(Window.partitionBy("session_id"))
    return rows.withColumn("bought", bought).where(is_search & (F.col("query") != "")).groupBy("query").agg(
        F.count("*").alias("searches"), F.count_if(F.col("results_count") == 0).alias("no_results"),
        F.count_if(F.col("bought") > F.col("ts")).alias("followed_by_purchase"))


# Reference SQL (DuckDB dialect) for the reports above.
_FEED_EVENTS_SQL = CLASSIFIED_FEED_SQL + """
, feed_events AS (SELECT DISTINCT ON (event_id) *, json_extract(value, '$.search_query') AS search,
                         json_extract_string(value, '$.referrer') AS referrer, json_extract(value, '$.results_count') AS found
                  FROM classified WHERE NOT coalesce(rejected, false) ORDER BY event_id, ingest_ts, partition, "offset")
"""

ABANDONED_CARTS_SQL = _FEED_EVENTS_SQL + """
, left_in AS (SELECT * FROM feed_events a WHERE event_type = 'add_to_cart' AND has_product AND NOT EXISTS (
                SELECT 1 FROM feed_events b WHERE b.has_product AND b.event_type IN ('remove_from_cart', 'purchase')
                AND b.session_id = a.session_id AND b.product_id = a.product_id AND b.ts >= a.ts)),
carts AS (SELECT session_id, product_id, arg_max(user_id, (ts, event_id)) AS user_id,
                 sum(coalesce(quantity, 1))::BIGINT AS units, arg_max(product_price, (ts, event_id)) AS price,
                 max(ts) AS last_added
          FROM left_in GROUP BY session_id, product_id)
SELECT session_id, product_id, user_id, units, price, (units * price)::DECIMAL(20,2) AS value, last_added FROM carts
"""

CART_OUTCOMES_SQL = _FEED_EVENTS_SQL + """
, closings AS (SELECT a.event_id, min((b.ts, b.event_type <> 'purchase')) AS closing
               FROM feed_events a JOIN feed_events b ON b.session_id = a.session_id AND b.product_id = a.product_id
               WHERE a.event_type = 'add_to_cart' AND a.has_product AND b.has_product AND b.event_type IN ('remove_from_cart', 'purchase')
                 AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 24 HOURS GROUP BY a.event_id)
SELECT a.event_id, user_id, session_id, product_id, ts,
       CASE WHEN closing IS NULL THEN CASE WHEN ts + INTERVAL 24 HOURS < TIMESTAMP '2026-12-10 12:00:00' THEN 'expired' ELSE 'open' END
            WHEN closing[2] THEN 'removed' ELSE 'bought' END AS outcome, closing[1] AS closed_at
FROM feed_events a LEFT JOIN closings USING (event_id) WHERE event_type = 'add_to_cart' AND has_product
"""

ALSO_VIEWED_SQL = _FEED_EVENTS_SQL + """
, seen AS (SELECT DISTINCT session_id, product_id FROM feed_events WHERE has_product),
pairs AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS sessions_together
          FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, (row_number() OVER best)::INT AS position, related_id, sessions_together,
       sessions_together / (SELECT count(*) FROM seen s WHERE s.product_id = p.product_id) AS share
FROM pairs p WINDOW best AS (PARTITION BY product_id ORDER BY sessions_together DESC, related_id)
QUALIFY row_number() OVER best <= 10
"""

REFERRER_REVENUE_SQL = _FEED_EVENTS_SQL + """
, views AS (SELECT event_id, session_id, ts, nullif(referrer, '') AS referrer FROM feed_events WHERE event_type = 'page_view'),
credited AS (SELECT p.total_amount, (SELECT arg_max(v.referrer, (v.ts, v.event_id)) FROM views v
                WHERE v.session_id = p.session_id AND v.ts < p.ts AND v.referrer IS NOT NULL) AS referrer
             FROM feed_events p WHERE event_type = 'purchase' AND has_product)
SELECT referrer, sum(views)::BIGINT AS page_views, sum(purchases)::BIGINT AS purchases, sum(revenue)::DECIMAL(20,2) AS revenue
FROM (SELECT referrer, 1 AS views, 0 AS purchases, 0 AS revenue FROM views
      UNION ALL SELECT referrer, 0, 1, coalesce(total_amount, 0) FROM credited)
GROUP BY referrer
"""

SEARCH_REPORT_SQL = _FEED_EVENTS_SQL + r"""
, searches AS (SELECT *, trim(regexp_replace(lower(search->>'$'),
                 '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS query
               FROM feed_events WHERE event_type = 'search' AND json_type(search) = 'VARCHAR')
SELECT query, count(*) AS searches, count(*) FILTER (WHERE TRY_CAST(found AS DOUBLE) = 0 AND json_type(found) <> 'VARCHAR') AS no_results,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_events p WHERE p.event_type = 'purchase'
                                      AND p.session_id = s.session_id AND p.ts > s.ts)) AS followed_by_purchase
FROM searches s WHERE query <> '' GROUP BY query
"""
