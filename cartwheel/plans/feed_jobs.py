"""Jobs that merge the raw feed into the stored tables, and reports on it.

The merge jobs write to a `ShopStore` below the cluster's shared checkpoint
folder (or a store folder passed in), so re-running them, or replaying any
part of the feed, changes nothing: every table keeps its first accepted row
per key. Reports on new rows read them back from the store.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import activity, customers, feed, ingest, ledger, prices, sales
from cartwheel.operators.feed import CLASSIFIED_FEED_SQL
from cartwheel.session import fresh_folder, new_work_dir
from cartwheel.sources.store import ShopStore, day_batch_id
from cartwheel.sources.tables import ShopTables, read_or_empty

FEED_AS_OF = "2026-12-10 12:00:00"


def open_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> ShopStore:
    """A store over the history in `tables_dir`; a fresh one unless named."""
    return ShopStore(spark, store_dir or new_work_dir(spark, "store"), tables_dir)


def merge_feed(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
               batch_id: str | None = None) -> tuple[ShopStore, str]:
    """Merge the whole feed as one batch; returns the store and the batch id."""
    store = open_store(spark, tables_dir, store_dir)
    batch_id = batch_id or f"feed-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    store.merge_batch(ShopTables(tables_dir).messages(spark), batch_id)
    return store, batch_id


def ingest_feed_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Batch ingest: decode, validate, quarantine and merge the feed; returns
    the merged events table (history plus new events)."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    return store.events()


def ingest_events(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Events added by merging the feed: first accepted message per new id."""
    store, batch = merge_feed(spark, tables_dir, store_dir)
    return store.batch_rows("events", batch)


def ingest_products(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Catalogue rows added by merging the feed."""
    store, batch = merge_feed(spark, tables_dir, store_dir)
    return store.batch_rows("products", batch)


def ingest_transactions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Transactions added by merging the feed."""
    store, batch = merge_feed(spark, tables_dir, store_dir)
    return store.batch_rows("transactions", batch)


def daily_event_counter(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole daily counter after the merge, written as a table."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    counter = store.counter()
    out = fresh_folder(spark, store.root, "merged-counter")
    counter.write.parquet(out)
    return spark.read.parquet(out).select("metric_name", "metric_date", "metric_value")


def ingest_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per ingest day: received, accepted, success % and running received,
    written as a statistics table."""
    stats = ingest.ingest_stats(feed.classify_feed(ShopTables(tables_dir).messages(spark)))
    out = fresh_folder(spark, out_dir, "ingest-stats")
    stats.write.parquet(out)
    return spark.read.parquet(out)


def price_at_sale(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feed, then compare each sale with the price last shown before it."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    shown = prices.prices_shown(feed.classify_feed(ShopTables(tables_dir).messages(spark)))
    out = fresh_folder(spark, store.root, "prices-shown")
    shown.write.parquet(out)
    return prices.price_at_sale(store.transactions(), spark.read.parquet(out), ShopTables(tables_dir).products(spark))


def recover_rejects(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feed, then repair rejected messages whose product lacks
    details that the catalogue has, and merge those too. Returns the events
    that this adds; their sales and daily counts are added with them, and the
    messages leave the quarantine."""
    store, batch = merge_feed(spark, tables_dir, store_dir)
    store.recover_rejects(f"recovered-{batch}")
    return store.batch_rows("events", f"recovered-{batch}")


def backfill_feed(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the feed one ingest day at a time, oldest first.

    Each day is one store batch named after the day; a finished day is
    committed and skipped on a rerun, so the commit log records progress.
    Returns the final merged events table.
    """
    store = open_store(spark, tables_dir, store_dir)
    messages = ShopTables(tables_dir).messages(spark)
    day = F.to_date("ingest_ts")
    days = [r[0] for r in messages.select(day.alias("d")).distinct().orderBy("d").collect()]
    for d in days:
        store.merge_batch(messages.where(day == F.lit(d)), day_batch_id(d))
    return store.events()


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day of newly stored events: late counts, worst lag, future times."""
    t = ShopTables(tables_dir)
    new = ingest.ingest_events(feed.classify_feed(t.messages(spark)), t.events(spark))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("created_at"))
    per_day = new.select(F.to_date("created_at").alias("arrival_date"), lag_us.alias("lag_us")).groupBy(
        "arrival_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_us") > F.lit(3600 * 10**6)).alias("late_1h"),
        F.count_if(F.col("lag_us") > F.lit(86400 * 10**6)).alias("late_1d"),
        F.count_if(F.col("lag_us") < 0).alias("future"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return per_day.select(
        "arrival_date", "events", "late_1h", "late_1d", "future",
        F.floor(F.col("max_lag_us") / F.lit(10**6)).cast("bigint").alias("max_lag_seconds"))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product in the feed: views, searches, cart adds and removes, purchases.

    Each event id counts once, through its first accepted message, and only
    when that message carries a product.
    """
    classified = feed.classify_feed(ShopTables(tables_dir).messages(spark))
    rows = classified.where(F.col("accepted")).select(
        "event_id", "event_type", "has_product", "product_id", *ingest.ARRIVAL_ORDER)
    firsts = ingest.first_per_key(rows, "event_id", ["event_type", "has_product", "product_id"])
    counted = firsts.where(F.col("has_product"))

    def typed(name: str) -> F.Column:
        return F.count_if(F.coalesce(F.col("event_type") == F.lit(name), F.lit(False)))

    return counted.groupBy("product_id").agg(
        typed("page_view").alias("page_views"),
        typed("search").alias("searches"),
        typed("add_to_cart").alias("add_to_carts"),
        typed("remove_from_cart").alias("removes"),
        typed("purchase").alias("purchases"),
    )


def catalogue_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products whose price in accepted messages differs from the catalogue.

    Messages are first counted per (product, feed price), so a product on a
    tenth of the feed reaches the catalogue join as a few rows, one per
    distinct price it was sent with.
    """
    t = ShopTables(tables_dir)
    classified = feed.classify_feed(t.messages(spark))
    priced = (classified.where(F.col("accepted") & F.col("has_product"))
              .select("partition", "offset", "product_id", "product_price").distinct()
              .groupBy("product_id", F.col("product_price").alias("feed_price"))
              .agg(F.count(F.lit(1)).alias("n")))
    stored = t.products(spark).select("product_id", F.col("price").alias("stored_price"))
    drift = priced.join(stored, "product_id", "inner").where(F.col("feed_price") != F.col("stored_price"))
    return drift.groupBy("product_id").agg(
        F.first("stored_price").alias("stored_price"),
        F.min("feed_price").alias("min_feed_price"),
        F.max("feed_price").alias("max_feed_price"),
        F.sum("n").cast("bigint").alias("messages"),
    )


def merged_sales_by_category(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Category sales over stored and newly merged transactions and catalogue."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    return sales.sales_by_category(store.transactions(), store.products())


def merged_summary_metrics(spark: SparkSession, tables_dir: str, as_of=FEED_AS_OF,
                           store_dir: str | None = None) -> DataFrame:
    """Headline figures over stored and newly merged events and transactions."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    return activity.summary_metrics(store.events(), store.transactions(), as_of)


def write_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Persist the feed's accepted rows into the events, products and
    transactions tables as one committed batch; returns the per-table row
    counts that batch added."""
    store, batch = merge_feed(spark, tables_dir, store_dir)
    parts = [
        store.batch_rows(name, batch).agg(F.count(F.lit(1)).alias("rows_added"))
        .select(F.lit(name).alias("table_name"), F.lit(batch).alias("batch_id"), "rows_added")
        for name in ("events", "products", "transactions")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def seed_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue after loading the starting catalogue, written as a table."""
    t = ShopTables(tables_dir)
    seeded = ingest.seed_products(t.products(spark), t.seed(spark),
                                  F.current_timestamp().cast("timestamp_ntz"))
    out = fresh_folder(spark, out_dir, "catalogue")
    seeded.write.parquet(out)
    return spark.read.parquet(out)


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product seen in accepted feed events: page views, purchase events
    and purchases per hundred views (null without views), best first.

    Built on the same first-accepted-message-per-event counting as
    `product_funnel`, so a redelivered view or purchase counts once.
    """
    funnel = product_funnel(spark, tables_dir)
    rate = F.try_divide(F.col("purchases").cast("double"), F.col("page_views").cast("double")) * F.lit(100.0)
    return funnel.select(
        "product_id", "page_views", "purchases",
        (F.rint(rate * 100.0) / 100.0).alias("conversion_rate"),
    ).orderBy(F.col("conversion_rate").desc_nulls_last(), F.col("product_id").asc())


def regional_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue in the feed per delivery country and state."""
    return ledger.regional_sales(feed.classify_feed(ShopTables(tables_dir).messages(spark)))


def customer_identities(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feed, then group the user ids that belong to one customer."""
    store, _ = merge_feed(spark, tables_dir, store_dir)
    return customers.customer_identities(store.events())


def anonymised_feed(spark: SparkSession, tables_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the feed's events without personal data to a folder of its own.

    Copies made with one `secret` have the same tokens; by default each has its own.
    """
    events = customers.anonymised_events(feed.classify_feed(ShopTables(tables_dir).messages(spark)), secret or secrets.token_hex(32))
    out = fresh_folder(spark, out_dir, "anonymised-feed")
    events.write.parquet(out)
    return spark.read.parquet(out)


def revenue_ledger(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feed, then bring the store's revenue ledger up to date.

    Each run writes the ledger as a new version and then names it in a list, of
    which the last entry counts. The newest booking date of a version is still
    open, since more may be stored on that day; all earlier ones are closed and
    taken over by the next version as they are.
    """
    store, _ = merge_feed(spark, tables_dir, store_dir)
    rows = ledger.bookings(store.transactions(), ShopTables(tables_dir).refunds(spark))
    versions = f"{store.root}/ledger-versions"
    last = read_or_empty(spark, versions, "written_at TIMESTAMP, path STRING").orderBy(F.desc("written_at")).first()
    if last:
        before = spark.read.schema(ledger.LEDGER).parquet(last.path)
        newest = before.agg(F.max("booking_date")).first()[0]
        if newest:
            rows = ledger.continue_ledger(before, rows, newest - dt.timedelta(days=1))
    out = fresh_folder(spark, store.root, "ledger")
    rows.write.parquet(out)
    spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(out).alias("path")).coalesce(1).write.mode("append").parquet(versions)
    return ledger.with_restatements(spark.read.schema(ledger.LEDGER).parquet(out))


# Reference SQL (DuckDB dialect) for the feed reports above, appended to the
# feed rules' classification prefix; used by the tests as an oracle.
def _accepted_sql(tail: str) -> str:
    return (CLASSIFIED_FEED_SQL
            + ", accepted AS (SELECT * FROM classified WHERE NOT coalesce(rejected, false))\n" + tail)


_NEW_EVENTS = """
, firsts AS (SELECT DISTINCT ON (event_id) event_id, event_type, ts, user_id, session_id,
                    ingest_ts AS created_at
             FROM accepted ORDER BY event_id, ingest_ts, partition, "offset"),
new_events AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM shop_events s WHERE s.event_id = f.event_id))
"""

_NEW_TRANSACTIONS = """
, tx_firsts AS (SELECT DISTINCT ON (event_id) 'TXN_' || event_id AS transaction_id, event_id, product_id,
                       CASE WHEN quantity_present THEN quantity ELSE 1 END AS quantity,
                       CASE WHEN amount_present THEN total_amount ELSE 0.00 END::DECIMAL(10,2) AS total_amount,
                       payment_method, ts, ingest_ts AS created_at
                FROM accepted WHERE event_type = 'purchase' AND has_product
                ORDER BY event_id, ingest_ts, partition, "offset"),
new_tx AS (SELECT * FROM tx_firsts f
           WHERE NOT EXISTS (SELECT 1 FROM shop_transactions s WHERE s.transaction_id = f.transaction_id))
"""

_NEW_PRODUCTS = """
, p_firsts AS (SELECT DISTINCT ON (product_id) product_id, product_name, product_category AS category,
                      product_price AS price, ingest_ts AS created_at
               FROM accepted WHERE has_product ORDER BY product_id, ingest_ts, partition, "offset"),
new_products AS (SELECT * FROM p_firsts f
                 WHERE NOT EXISTS (SELECT 1 FROM shop_products s WHERE s.product_id = f.product_id))
"""

LATE_ARRIVALS_SQL = _accepted_sql(_NEW_EVENTS + """
, lags AS (SELECT created_at::DATE AS arrival_date, epoch_us(created_at) - epoch_us(ts) AS lag_us FROM new_events)
SELECT arrival_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE lag_us > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag_us > 86400000000)::BIGINT AS late_1d,
       count(*) FILTER (WHERE lag_us < 0)::BIGINT AS future,
       floor(max(lag_us) / 1e6)::BIGINT AS max_lag_seconds
FROM lags GROUP BY arrival_date
""")

PRODUCT_FUNNEL_SQL = _accepted_sql("""
, firsts AS (SELECT DISTINCT ON (event_id) event_id, event_type, has_product, product_id
             FROM accepted ORDER BY event_id, ingest_ts, partition, "offset")
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
       count(*) FILTER (WHERE event_type = 'search')::BIGINT AS searches,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart')::BIGINT AS removes,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM firsts WHERE has_product GROUP BY product_id
""")

CATALOGUE_PRICE_DRIFT_SQL = _accepted_sql("""
SELECT a.product_id, any_value(p.price) AS stored_price, min(a.product_price) AS min_feed_price,
       max(a.product_price) AS max_feed_price, count(*)::BIGINT AS messages
FROM accepted a JOIN shop_products p ON a.product_id = p.product_id
WHERE a.has_product AND a.product_price <> p.price
GROUP BY a.product_id
""")

MERGED_SALES_BY_CATEGORY_SQL = _accepted_sql(_NEW_TRANSACTIONS + _NEW_PRODUCTS + """
, tx AS (SELECT transaction_id, product_id, quantity, total_amount FROM
           (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
         UNION ALL SELECT transaction_id, product_id, quantity, total_amount FROM new_tx),
cat AS (SELECT product_id, category FROM shop_products UNION ALL SELECT product_id, category FROM new_products)
SELECT cat.category, count(*)::BIGINT AS total_transactions, sum(tx.quantity)::BIGINT AS total_quantity,
       sum(tx.total_amount)::DECIMAL(20,2) AS total_revenue,
       sum(tx.total_amount)::DOUBLE / count(*) AS avg_transaction_value
FROM tx JOIN cat ON tx.product_id = cat.product_id GROUP BY cat.category
""")

MERGED_SUMMARY_METRICS_SQL = _accepted_sql(_NEW_EVENTS + _NEW_TRANSACTIONS + """
, ev AS (SELECT event_id, ts, user_id FROM (SELECT DISTINCT ON (event_id) * FROM shop_events)
         UNION ALL SELECT event_id, ts, user_id FROM new_events),
tx AS (SELECT transaction_id, product_id, total_amount, ts FROM (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
       UNION ALL SELECT transaction_id, product_id, total_amount, ts FROM new_tx),
ea AS (SELECT count(*) AS total_events,
              count(*) FILTER (WHERE ts > TIMESTAMP '2026-12-10 12:00:00' - INTERVAL 24 HOUR) AS events_24h,
              count(DISTINCT user_id) AS unique_users FROM ev),
ta AS (SELECT count(*) AS total_transactions, coalesce(sum(total_amount), 0) AS total_revenue,
              coalesce(sum(total_amount) FILTER (WHERE ts > TIMESTAMP '2026-12-10 12:00:00' - INTERVAL 24 HOUR), 0) AS revenue_24h,
              count(DISTINCT product_id) AS unique_products FROM tx)
SELECT total_events::BIGINT AS total_events, events_24h::BIGINT AS events_24h,
       total_transactions::BIGINT AS total_transactions,
       round_even(total_revenue::DOUBLE * 100, 0) / 100 AS total_revenue,
       round_even(revenue_24h::DOUBLE * 100, 0) / 100 AS revenue_24h,
       unique_users::BIGINT AS unique_users, unique_products::BIGINT AS unique_products,
       CASE WHEN total_events = 0 THEN 0.0
            ELSE round_even(total_transactions::DOUBLE / total_events * 100 * 100, 0) / 100 END AS conversion_rate
FROM ea, ta
""")

BACKFILL_FEED_SQL = _accepted_sql(_NEW_EVENTS + """
SELECT * FROM (SELECT DISTINCT * FROM shop_events) UNION ALL SELECT * FROM new_events
""")

PRODUCT_CONVERSION_SQL = _accepted_sql("""
, firsts AS (SELECT DISTINCT ON (event_id) event_id, event_type, has_product, product_id
             FROM accepted ORDER BY event_id, ingest_ts, partition, "offset"),
per_product AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'page_view')::BIGINT AS page_views,
                        count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
                 FROM firsts WHERE has_product GROUP BY product_id)
SELECT product_id, page_views, purchases,
       CASE WHEN page_views = 0 THEN NULL
            ELSE round_even(purchases::DOUBLE / page_views * 100 * 100, 0) / 100 END AS conversion_rate
FROM per_product
""")

# Completes the products of rejected messages from the catalogue and applies the feed rules again.
RECOVER_REJECTS_SQL = f"""
WITH judged AS ({CLASSIFIED_FEED_SQL} SELECT * FROM classified),
catalogue AS (
  SELECT product_id AS id, product_name AS name, category, price FROM shop_products
  UNION ALL
  (SELECT DISTINCT ON (product_id) product_id, product_name, product_category, product_price
   FROM judged WHERE has_product AND NOT coalesce(rejected, false)
     AND product_id NOT IN (SELECT product_id FROM shop_products)
   ORDER BY product_id, ingest_ts, partition, "offset")),
event_messages AS (
  SELECT j.key, j.partition, j."offset", j.ingest_ts, json_merge_patch(j.value::JSON, json_object('product',
           json_merge_patch(CASE WHEN j.product_name IS NULL THEN json_object('name', c.name) ELSE '{{}}'::JSON END,
                            CASE WHEN j.product_category IS NULL THEN json_object('category', c.category) ELSE '{{}}'::JSON END,
                            CASE WHEN j.price_text IS NULL THEN json_object('price', c.price) ELSE '{{}}'::JSON END)))::VARCHAR AS value
  FROM judged j JOIN catalogue c ON j.product_id = c.id WHERE coalesce(j.rejected, false) AND j.has_product),
repaired AS ({CLASSIFIED_FEED_SQL} SELECT * FROM classified WHERE NOT coalesce(rejected, false))
SELECT DISTINCT ON (event_id) event_id, event_type, ts, user_id, session_id, ingest_ts AS created_at FROM repaired
WHERE event_id NOT IN (SELECT event_id FROM shop_events)
  AND event_id NOT IN (SELECT event_id FROM judged WHERE NOT coalesce(rejected, false))
ORDER BY event_id, ingest_ts, partition, "offset"
"""
