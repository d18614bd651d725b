"""Merging accepted feed messages into the stored tables.

Each stored table keeps the first accepted write per key and never updates
it. In a set-based plan that is: pick the earliest accepted message per key
by (ingest_ts, partition, offset) with a partially aggregated `min_by`, then
`left_anti` join against the keys already stored. Acceptance is decided once
per message, before any table is projected, so an event's rows are all kept
or all rejected; deduplication is then done per table on its own key, so a
changed redelivery of a stored event can still add a product or transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas

ARRIVAL_ORDER = ("ingest_ts", "partition", "offset")


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def first_per_key(rows: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """One row per `key`: the payload of its earliest row in arrival order.

    `min_by` aggregates partially on the map side, so a hot key (one product
    on a tenth of all messages) is reduced to one row per task before the
    shuffle and never lands whole on one reducer.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), arrival_order())
    return rows.groupBy(key).agg(picked.alias("_first")).select(key, "_first.*")


def accepted_events(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("accepted"))


def first_events(classified: DataFrame) -> DataFrame:
    """Per event id, the first accepted message projected onto the events table."""
    accepted = accepted_events(classified).select(
        "event_id", "event_type", "ts", "user_id", "session_id",
        F.col("ingest_ts").alias("created_at"), *ARRIVAL_ORDER)
    firsts = first_per_key(accepted, "event_id",
                           ["event_type", "ts", "user_id", "session_id", "created_at"])
    return firsts.select(*schemas.EVENTS.fieldNames())


def first_products(classified: DataFrame) -> DataFrame:
    """Per product id, the product of the first accepted message carrying it."""
    rows = accepted_events(classified).where(F.col("has_product")).select(
        "product_id", "product_name", F.col("product_category").alias("category"),
        F.col("product_price").alias("price"), F.col("ingest_ts").alias("created_at"),
        *ARRIVAL_ORDER)
    firsts = first_per_key(rows, "product_id", ["product_name", "category", "price", "created_at"])
    return firsts.select(*schemas.PRODUCTS.fieldNames())


def transaction_rows(classified: DataFrame) -> DataFrame:
    """Accepted purchases that carry a product, as transaction rows.

    The amount is taken as sent and never recomputed; an absent quantity is 1
    and an absent amount 0.00, while an explicit null was already rejected.
    """
    purchases = accepted_events(classified).where(
        (F.col("event_type") == F.lit("purchase")) & F.col("has_product"))
    return purchases.select(
        F.concat(F.lit(schemas.TRANSACTION_PREFIX), F.col("event_id")).alias("transaction_id"),
        "event_id",
        "product_id",
        F.when(F.col("quantity_present"), F.col("quantity")).otherwise(F.lit(1)).alias("quantity"),
        F.when(F.col("amount_present"), F.col("total_amount"))
        .otherwise(F.lit(0).cast(schemas.MONEY)).alias("total_amount"),
        "payment_method",
        "ts",
        F.col("ingest_ts").alias("created_at"),
        *ARRIVAL_ORDER,
    )


def first_transactions(classified: DataFrame) -> DataFrame:
    firsts = first_per_key(
        transaction_rows(classified), "transaction_id",
        ["event_id", "product_id", "quantity", "total_amount", "payment_method", "ts", "created_at"])
    return firsts.select(*schemas.TRANSACTIONS.fieldNames())


def not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows whose key is absent from `stored` (only the key column is read).

    The stored keys that the rows could collide with are found first, with a
    semi join, and then removed with an anti join against that small result.
    Spark broadcasts the rows' keys where it knows them to be few, which it
    does if `rows` are cached, so the stored keys are then only scanned.
    """
    found = stored.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(found, key, "left_anti")


def ingest_events(classified: DataFrame, stored_events: DataFrame) -> DataFrame:
    """New events table rows: first accepted message per event id not yet stored."""
    return first_events(classified).join(stored_events.select("event_id"), "event_id", "left_anti")


def ingest_products(classified: DataFrame, stored_products: DataFrame) -> DataFrame:
    """New catalogue rows: first accepted product per product id not yet stored."""
    return first_products(classified).join(stored_products.select("product_id"), "product_id", "left_anti")


def ingest_transactions(classified: DataFrame, stored_transactions: DataFrame) -> DataFrame:
    """New transaction rows: first accepted purchase per TXN_ id not yet stored."""
    return first_transactions(classified).join(stored_transactions.select("transaction_id"), "transaction_id", "left_anti")


def counter_deltas(new_events: DataFrame) -> DataFrame:
    """One total_events delta per processing date (the date rows were stored)."""
    return (
        new_events.groupBy(F.to_date("created_at").alias("metric_date"))
        .agg(F.count(F.lit(1)).alias("delta"))
        .select(
            F.lit(schemas.TOTAL_EVENTS_METRIC).alias("metric_name"),
            "metric_date",
            F.col("delta").cast(schemas.COUNTER).alias("metric_value"),
        )
    )


def merge_counter(stored_metrics: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-date deltas into the stored counter, creating missing dates.

    Stored rows equal in (metric_name, metric_date) are copies and count once.
    """
    base = stored_metrics.select("metric_name", "metric_date", "metric_value").distinct()
    return (
        base.unionByName(deltas.select("metric_name", "metric_date", "metric_value"))
        .groupBy("metric_name", "metric_date")
        .agg(F.sum("metric_value").cast(schemas.COUNTER).alias("metric_value"))
    )


def daily_event_counter(classified: DataFrame, stored_events: DataFrame,
                        stored_metrics: DataFrame) -> DataFrame:
    """The whole counter after adding one per newly stored event on its
    processing date; duplicates and rejects add nothing."""
    return merge_counter(stored_metrics, counter_deltas(ingest_events(classified, stored_events)))


def ingest_stats(classified: DataFrame, batch: Column | None = None) -> DataFrame:
    """Received, accepted, success % and running received total per batch.

    A batch defaults to one calendar day of ingest_ts. Envelopes count once
    per (partition, offset); redeliveries of stored ids count as accepted.
    The running total is a window over the per-batch rows, one per batch.
    """
    batch = batch if batch is not None else F.to_date("ingest_ts")
    per_message = classified.select(
        batch.alias("batch_date"), "partition", "offset", "accepted"
    ).distinct()
    from pyspark.sql import Window

    per_batch = per_message.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("accepted")).alias("accepted"),
    )
    running = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "batch_date",
        "received",
        "accepted",
        (F.rint(F.col("accepted") / F.col("received") * 1000.0) / 10.0).alias("success_pct"),
        F.sum("received").over(running).alias("running_received"),
    )


def check_integrity(events: DataFrame, products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Audit rows: repeated keys, and transactions pointing to unstored rows."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit("duplicate_key").alias("check"), F.lit(table).alias("table_name"),
                    F.col(key).alias("key_value"), "n")
        )

    def dangling(fk: str, parent: DataFrame, check: str) -> DataFrame:
        # Each id is looked up once, however many transactions share it.
        rows = transactions.where(F.col(fk).isNotNull()).select("transaction_id", fk)
        unknown = rows.select(fk).distinct().join(parent.select(fk), fk, "left_anti")
        missing = rows.join(unknown, fk, "left_semi")
        return (
            missing.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(check).alias("check"), F.lit("shop_transactions").alias("table_name"),
                    F.col("transaction_id").alias("key_value"), "n")
        )

    return (
        repeated(events, "shop_events", "event_id")
        .unionByName(repeated(products, "shop_products", "product_id"))
        .unionByName(repeated(transactions, "shop_transactions", "transaction_id"))
        .unionByName(dangling("event_id", events, "missing_event"))
        .unionByName(dangling("product_id", products, "missing_product"))
    )


def seed_products(stored_products: DataFrame, seed: DataFrame, loaded_at: Column) -> DataFrame:
    """The catalogue after seeding: stored rows unchanged plus seed rows whose
    id is not stored yet. Seeding twice equals seeding once."""
    fresh = seed.join(stored_products.select("product_id"), "product_id", "left_anti").select(
        "product_id", "product_name", "category", "price", loaded_at.alias("created_at"))
    return stored_products.select(*schemas.PRODUCTS.fieldNames()).unionByName(fresh)


# Reference SQL (DuckDB dialect) for the merge rules, appended to the feed's
# classification prefix; used by the tests as an oracle.
def _with_accepted(tail: str) -> str:
    from cartwheel.operators.feed import CLASSIFIED_FEED_SQL

    return CLASSIFIED_FEED_SQL + ", accepted AS (SELECT * FROM classified WHERE NOT coalesce(rejected, false))\n" + tail


INGEST_EVENTS_SQL = _with_accepted("""
, firsts AS (SELECT DISTINCT ON (event_id) event_id, event_type, ts, user_id, session_id,
                    ingest_ts AS created_at
             FROM accepted ORDER BY event_id, ingest_ts, partition, "offset")
SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM shop_events s WHERE s.event_id = f.event_id)
""")

INGEST_PRODUCTS_SQL = _with_accepted("""
, firsts AS (SELECT DISTINCT ON (product_id) product_id, product_name, product_category AS category,
                    product_price AS price, ingest_ts AS created_at
             FROM accepted WHERE has_product ORDER BY product_id, ingest_ts, partition, "offset")
SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM shop_products s WHERE s.product_id = f.product_id)
""")

INGEST_TRANSACTIONS_SQL = _with_accepted("""
, firsts AS (SELECT DISTINCT ON (event_id) 'TXN_' || event_id AS transaction_id, event_id, product_id,
                    CASE WHEN quantity_present THEN quantity ELSE 1 END AS quantity,
                    CASE WHEN amount_present THEN total_amount ELSE 0.00 END::DECIMAL(10,2) AS total_amount,
                    payment_method, ts, ingest_ts AS created_at
             FROM accepted WHERE event_type = 'purchase' AND has_product
             ORDER BY event_id, ingest_ts, partition, "offset")
SELECT * FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM shop_transactions s WHERE s.transaction_id = f.transaction_id)
""")

DAILY_EVENT_COUNTER_SQL = _with_accepted("""
, firsts AS (SELECT DISTINCT ON (event_id) event_id, ingest_ts AS created_at
             FROM accepted ORDER BY event_id, ingest_ts, partition, "offset"),
new AS (SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM shop_events s WHERE s.event_id = f.event_id)),
deltas AS (SELECT 'total_events' AS metric_name, created_at::DATE AS metric_date, count(*) AS metric_value
           FROM new GROUP BY 2),
base AS (SELECT DISTINCT metric_name, metric_date, metric_value FROM shop_metrics)
SELECT metric_name, metric_date, sum(metric_value)::DECIMAL(15,2) AS metric_value
FROM (SELECT * FROM base UNION ALL SELECT * FROM deltas) GROUP BY metric_name, metric_date
""")


def _with_classified(tail: str) -> str:
    from cartwheel.operators.feed import CLASSIFIED_FEED_SQL

    return CLASSIFIED_FEED_SQL + tail


INGEST_STATS_SQL = _with_classified("""
, per_day AS (SELECT ingest_ts::DATE AS batch_date, count(*) AS received,
                     count(*) FILTER (WHERE NOT coalesce(rejected, false)) AS accepted
              FROM classified GROUP BY 1)
SELECT batch_date, received::BIGINT AS received, accepted::BIGINT AS accepted,
       round_even(accepted::DOUBLE / received * 1000, 0) / 10 AS success_pct,
       (sum(received) OVER (ORDER BY batch_date ROWS UNBOUNDED PRECEDING))::BIGINT AS running_received
FROM per_day
""")

CHECK_INTEGRITY_SQL = """
SELECT 'duplicate_key' AS "check", 'shop_events' AS table_name, event_id AS key_value, count(*)::BIGINT AS n
FROM shop_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'shop_products', product_id, count(*)::BIGINT FROM shop_products
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'shop_transactions', transaction_id, count(*)::BIGINT FROM shop_transactions
GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'missing_event', 'shop_transactions', transaction_id, count(*)::BIGINT FROM shop_transactions t
WHERE event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.event_id = t.event_id)
GROUP BY transaction_id
UNION ALL
SELECT 'missing_product', 'shop_transactions', transaction_id, count(*)::BIGINT FROM shop_transactions t
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = t.product_id)
GROUP BY transaction_id
"""
