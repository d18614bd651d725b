"""What sales should have cost, by the prices that the feed showed before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import ingest
from cartwheel.operators.asof import join_as_of


def prices_shown(classified: DataFrame) -> DataFrame:
    """product_id, ts and fact (arrival, then price and time) of every accepted message with a product."""
    return classified.where(F.col("accepted") & F.col("has_product")).select(
        "product_id", "ts", F.struct(*ingest.ARRIVAL_ORDER, F.col("product_price").alias("price"), F.col("ts").alias("shown_at")).alias("fact"))


def price_at_sale(transactions: DataFrame, shown: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the price last shown before it, or else the catalogue's, and how far its amount is off.

    `shown` comes from `prices_shown`. A sale whose product has neither price
    keeps nulls there.
    """
    sales = transactions.select("transaction_id", "product_id", "ts", "quantity", "total_amount")
    stored = products.select("product_id", F.col("price").alias("stored_price"))
    priced = join_as_of(sales, shown, ["product_id"]).join(stored, "product_id", "left")
    unit_price = F.when(F.col("fact").isNull(), F.col("stored_price")).otherwise(F.col("fact.price"))
    expected = (unit_price * F.col("quantity")).cast("decimal(21,2)")
    return priced.select("transaction_id", "product_id", "ts", "quantity", "total_amount", unit_price.alias("unit_price"), "fact.shown_at",
                         expected.alias("expected_amount"), (F.col("total_amount") - expected).cast("decimal(22,2)").alias("difference"))


# Reference SQL (DuckDB dialect).
PRICE_AT_SALE_SQL = ingest.INGEST_TRANSACTIONS_SQL.replace("SELECT * FROM firsts f", ", added AS (SELECT * FROM firsts f", 1) + """),
sales AS (SELECT DISTINCT * FROM shop_transactions UNION ALL SELECT * FROM added),
priced AS (
  SELECT s.*, (SELECT arg_max({'price': a.product_price, 'ts': a.ts}, (a.ts, a.ingest_ts, a.partition, a."offset"))
               FROM accepted a WHERE a.has_product AND a.product_id = s.product_id AND a.ts < s.ts) AS shown
  FROM sales s)
SELECT transaction_id, s.product_id, s.ts, quantity, total_amount,
       CASE WHEN shown IS NULL THEN p.price ELSE shown.price END AS unit_price, shown.ts AS shown_at,
       (CASE WHEN shown IS NULL THEN p.price ELSE shown.price END * quantity)::DECIMAL(21,2) AS expected_amount,
       (total_amount - CASE WHEN shown IS NULL THEN p.price ELSE shown.price END * quantity)::DECIMAL(22,2) AS difference
FROM priced s LEFT JOIN shop_products p ON p.product_id = s.product_id
"""
