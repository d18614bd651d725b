"""Revenue by the day it became known, and by where it was delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators import activity, ingest
from cartwheel.operators.sales import distinct_sales_rows

REVENUE = "decimal(20,2)"
DATES = ["booking_date", "activity_date"]
BOOKED = ["transactions", "revenue", "refunded"]
LEDGER = "booking_date DATE, activity_date DATE, transactions BIGINT, revenue DECIMAL(20,2), refunded DECIMAL(20,2)"


def bookings(transactions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales and refunds per date on which they were stored and date on which they happened."""
    no_money = F.lit(0).cast("decimal(10,2)")
    dates = [F.to_date("created_at").alias("booking_date"), F.to_date("ts").alias("activity_date")]
    sold = distinct_sales_rows(transactions, "created_at", "ts", "total_amount").select(
        *dates, F.lit(1).alias("transactions"), F.col("total_amount").alias("revenue"), no_money.alias("refunded"))
    returned = refunds.select("refund_id", "created_at", "ts", "amount").distinct().select(
        *dates, F.lit(0).alias("transactions"), no_money.alias("revenue"), F.col("amount").alias("refunded"))
    return _added_up(sold.unionByName(returned))


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DATES).agg(F.sum("transactions").cast("bigint").alias("transactions"),
                                    *(F.sum(name).cast(REVENUE).alias(name) for name in ("revenue", "refunded")))


def continue_ledger(ledger: DataFrame, booked: DataFrame, closed: dt.date) -> DataFrame:
    """`ledger` as it stands up to the booking date `closed`, and from there on what `booked` adds.

    What turns up later with a closed booking date, from a message that was
    merged late, is booked on the first open date. So the ledger always adds
    up to all that is known, and closed dates never change.
    """
    shut = ledger.where(F.col("booking_date") <= F.lit(closed))
    taken_off = shut.select(*DATES, *((-F.col(name)).alias(name) for name in BOOKED))
    open_rows = _added_up(booked.unionByName(taken_off).withColumn(
        "booking_date", F.greatest("booking_date", F.date_add(F.lit(closed), 1))))
    return shut.unionByName(open_rows.where(" or ".join(f"{name} <> 0" for name in BOOKED)))


def with_restatements(ledger: DataFrame) -> DataFrame:
    """Add the net revenue, and what was known of the activity date when the booking date closed."""
    so_far = Window.partitionBy("activity_date").orderBy("booking_date")  # at most one row per booking date
    net = (F.col("revenue") - F.col("refunded")).cast(REVENUE)
    return ledger.withColumn("net", net).withColumn("restated_net", F.sum("net").over(so_far).cast(REVENUE))


def regional_sales(classified: DataFrame) -> DataFrame:
    """Purchases, buyers, units and revenue per delivery country and state.

    Of each event id, the first accepted message counts. A country or state
    that is not a text counts as missing.
    """
    address = F.from_json("value", "shipping_address STRUCT<country: VARIANT, state: VARIANT>")["shipping_address"]
    text = lambda name: F.when(F.schema_of_variant(address[name]) == "STRING", address[name].cast("string")).alias(name)
    bought = activity.is_purchase() & F.col("has_product")
    rows = ingest.accepted_events(classified).select(
        "event_id", "user_id", bought.alias("bought"),
        F.when(F.col("quantity_present"), F.col("quantity")).otherwise(1).alias("quantity"),
        F.when(F.col("amount_present"), F.col("total_amount")).otherwise(0).cast("decimal(10,2)").alias("total_amount"),
        F.when(bought, F.struct(text("country"), text("state"))).alias("place"), *ingest.ARRIVAL_ORDER)
    purchases = ingest.first_per_key(rows, "event_id", ["user_id", "bought", "quantity", "total_amount", "place"]).where("bought")
    per_buyer = purchases.groupBy("place.country", "place.state", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    return per_buyer.groupBy("country", "state").agg(
        F.sum("purchases").alias("purchases"), F.count("user_id").alias("buyers"), F.sum("units").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"))


# Reference SQL (DuckDB dialect).
REVENUE_LEDGER_SQL = ingest.INGEST_TRANSACTIONS_SQL.replace("SELECT * FROM firsts f", ", added AS (SELECT * FROM firsts f", 1) + """),
booked AS (
  SELECT created_at::DATE AS booking_date, ts::DATE AS activity_date, 1 AS n, total_amount AS sold, 0 AS returned
  FROM (SELECT DISTINCT * FROM shop_transactions UNION ALL SELECT * FROM added)
  UNION ALL SELECT created_at::DATE, ts::DATE, 0, 0, amount FROM (SELECT DISTINCT * FROM shop_refunds)),
sums AS (SELECT booking_date, activity_date, sum(n)::BIGINT AS transactions, sum(sold)::DECIMAL(20,2) AS revenue,
                sum(returned)::DECIMAL(20,2) AS refunded, (sum(sold) - sum(returned))::DECIMAL(20,2) AS net
         FROM booked GROUP BY 1, 2)
SELECT *, (SELECT sum(e.net) FROM sums e WHERE e.activity_date = s.activity_date AND e.booking_date <= s.booking_date)::DECIMAL(20,2)
          AS restated_net
FROM sums s
"""

REGIONAL_SALES_SQL = ingest.INGEST_EVENTS_SQL.split(", firsts AS")[0] + """
, firsts AS (SELECT DISTINCT ON (event_id) * FROM accepted ORDER BY event_id, ingest_ts, partition, "offset"),
placed AS (
  SELECT *, CASE WHEN json_type(value, '$.shipping_address.country') = 'VARCHAR'
                 THEN json_extract_string(value, '$.shipping_address.country') END AS country,
            CASE WHEN json_type(value, '$.shipping_address.state') = 'VARCHAR'
                 THEN json_extract_string(value, '$.shipping_address.state') END AS state
  FROM firsts WHERE event_type = 'purchase' AND has_product)
SELECT country, state, count(*)::BIGINT AS purchases, count(DISTINCT user_id)::BIGINT AS buyers,
       sum(CASE WHEN quantity_present THEN quantity ELSE 1 END)::BIGINT AS units,
       sum(CASE WHEN amount_present THEN total_amount ELSE 0 END)::DECIMAL(20,2) AS revenue
FROM placed GROUP BY country, state
"""
