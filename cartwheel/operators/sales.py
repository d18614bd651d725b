"""Sales analytics: stored transactions against the product catalogue.

"Sales" are distinct transactions inner-joined to the catalogue on
product_id. Because one product can hold a tenth of all transactions, every
report here first aggregates transactions per product_id (map-side partial
aggregation removes the hot key), and only then joins the per-product rows to
the catalogue. The join therefore sees one row per product sold instead of
one per transaction, and the catalogue side is broadcast by the optimizer
only when its measured size is under the broadcast threshold.

Each query's reference SQL (DuckDB dialect, tables as views under their own
names) sits beside it and is used by the test-suite as an oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import (
    exact_ratio,
    percent,
    round_half_even,
)
from cartwheel.functions.frames import attach_totals, trailing_rows

DEFAULT_AS_OF = "2026-11-30 12:00:00"
REVENUE = "decimal(20,2)"


def distinct_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id.

    Rows sharing a transaction_id are identical copies, so dropping
    duplicate rows of the narrowed projection keeps one per id (see
    `activity.distinct_events`).
    """
    return transactions.distinct()


def distinct_sales_rows(transactions: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction_id, keeping only `columns` besides the id."""
    return distinct_transactions(transactions.select("transaction_id", *columns))


def per_product(transactions: DataFrame) -> DataFrame:
    """Sales count, units and exact revenue per product id (null ids dropped)."""
    return (
        distinct_sales_rows(transactions, "product_id", "quantity", "total_amount")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def product_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sold and present in the catalogue: name, category, totals."""
    catalogue = products.select("product_id", "product_name", "category")
    return per_product(transactions).join(catalogue, "product_id", "inner")


def category_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue category with sales: count, units and exact revenue."""
    return product_sales(transactions, products).groupBy("category").agg(
        F.sum("sales").alias("transactions"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


def sales_by_category(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """All-time sales per category with the average transaction value."""
    c = category_sales(transactions, products)
    return c.select(
        "category",
        F.col("transactions").alias("total_transactions"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("revenue").alias("total_revenue"),
        exact_ratio(F.col("revenue"), F.col("transactions")).alias("avg_transaction_value"),
    )


SALES_BY_CATEGORY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT p.category,
       count(*)::BIGINT AS total_transactions,
       sum(t.quantity)::BIGINT AS total_quantity,
       sum(t.total_amount)::DECIMAL(20,2) AS total_revenue,
       sum(t.total_amount)::DOUBLE / count(*) AS avg_transaction_value
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.category
"""


def top_products(transactions: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` products with the highest revenue, ties by id ascending."""
    ranked = product_sales(transactions, products).orderBy(
        F.col("revenue").desc(), F.col("product_id").asc()).limit(limit)
    return ranked.select(
        "product_id", "product_name", "category",
        F.col("sales").alias("total_sales"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("revenue").cast(REVENUE).alias("total_revenue"),
    )


TOP_PRODUCTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT p.product_id, p.product_name, p.category,
       count(*)::BIGINT AS total_sales,
       sum(t.quantity)::BIGINT AS total_quantity,
       sum(t.total_amount)::DECIMAL(20,2) AS total_revenue
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category
ORDER BY total_revenue DESC, p.product_id ASC
LIMIT 10
"""


def product_leaderboard(transactions: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """The dashboard's top products by revenue, shown by name, money as floats."""
    top = top_products(transactions, products, limit)
    return top.select(
        F.col("product_name").alias("name"),
        "category",
        F.col("total_sales").alias("sales"),
        F.col("total_quantity").alias("quantity"),
        round_half_even(F.col("total_revenue").cast("double")).alias("revenue"),
    )


PRODUCT_LEADERBOARD_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
top AS (
  SELECT p.product_id, p.product_name, p.category, count(*) AS sales,
         sum(t.quantity) AS quantity, sum(t.total_amount) AS revenue
  FROM t JOIN shop_products p ON t.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category
  ORDER BY revenue DESC, p.product_id ASC LIMIT 10)
SELECT product_name AS name, category, sales::BIGINT AS sales, quantity::BIGINT AS quantity,
       round_even(revenue::DOUBLE * 100, 0) / 100 AS revenue
FROM top
"""


def category_metrics(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """The dashboard's per-category totals, highest revenue first."""
    c = category_sales(transactions, products)
    return c.select(
        "category",
        "transactions",
        F.col("quantity").cast("bigint").alias("quantity"),
        round_half_even(F.col("revenue").cast("double")).alias("revenue"),
    ).orderBy(F.col("revenue").desc(), F.col("category").asc())


CATEGORY_METRICS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT p.category, count(*)::BIGINT AS transactions, sum(t.quantity)::BIGINT AS quantity,
       round_even(sum(t.total_amount)::DOUBLE * 100, 0) / 100 AS revenue
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.category
ORDER BY revenue DESC, p.category
"""


def category_revenue_share(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's percentage of all sales revenue (unrounded)."""
    c = category_sales(transactions, products).select(
        "category", F.col("revenue").cast("double").alias("revenue"))
    with_total = attach_totals(c, c.agg(F.sum("revenue").alias("_total")))
    return with_total.select("category", "revenue",
                             percent(F.col("revenue"), F.col("_total")).alias("revenue_pct"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
c AS (SELECT p.category, sum(t.total_amount)::DOUBLE AS revenue
      FROM t JOIN shop_products p ON t.product_id = p.product_id GROUP BY p.category)
SELECT category, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER () * 100 END AS revenue_pct
FROM c
"""


def category_performance(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: sales, units, revenue, average sale and distinct events.

    The distinct event count needs (category, event_id) pairs, so this one
    report joins transactions (not per-product totals) to the catalogue.
    """
    sales = distinct_sales_rows(transactions, "product_id", "quantity", "total_amount", "event_id").join(
        products.select("product_id", "category"), "product_id", "inner")
    per_category = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
        F.count_distinct("event_id").alias("unique_transactions"),
    )
    return per_category.select(
        "category", "total_sales", "units_sold", "revenue",
        exact_ratio(F.col("revenue"), F.col("total_sales")).alias("avg_sale"),
        "unique_transactions",
    ).orderBy(F.col("revenue").desc(), F.col("category").asc())


CATEGORY_PERFORMANCE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT p.category, count(*)::BIGINT AS total_sales, sum(t.quantity)::BIGINT AS units_sold,
       sum(t.total_amount)::DECIMAL(20,2) AS revenue,
       sum(t.total_amount)::DOUBLE / count(*) AS avg_sale,
       count(DISTINCT t.event_id)::BIGINT AS unique_transactions
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.category
ORDER BY revenue DESC, p.category
"""


def category_daily_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and purchase date: count, units and exact revenue."""
    per_product_day = (
        distinct_sales_rows(transactions, "product_id", "ts", "quantity", "total_amount")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
             F.sum("total_amount").alias("r"))
    )
    joined = per_product_day.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", "date").agg(
        F.sum("n").alias("transactions"),
        F.sum("q").cast("bigint").alias("quantity"),
        F.sum("r").cast(REVENUE).alias("revenue"),
    )


CATEGORY_DAILY_SALES_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT p.category, t.ts::DATE AS date, count(*)::BIGINT AS transactions,
       sum(t.quantity)::BIGINT AS quantity, sum(t.total_amount)::DECIMAL(20,2) AS revenue
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.category, t.ts::DATE
"""


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Per purchase date (no catalogue join): count, units, revenue, ticket."""
    d = distinct_sales_rows(transactions, "ts", "quantity", "total_amount").groupBy(
        F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
    )
    return d.select("date", "transactions", "units", "revenue",
                    exact_ratio(F.col("revenue"), F.col("transactions")).alias("avg_ticket"))


DAILY_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT ts::DATE AS date, count(*)::BIGINT AS transactions, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(20,2) AS revenue, sum(total_amount)::DOUBLE / count(*) AS avg_ticket
FROM t GROUP BY ts::DATE
"""


def sales_totals(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by date, category and payment method with every subtotal and the grand total.

    all_dates, all_categories and all_methods tell a total from a missing value.
    Sales are added up per product before the catalogue join and per finest
    group before the subtotals, so only those few rows are multiplied.
    """
    totals = [F.sum(name).alias(name) for name in ("transactions", "quantity", "revenue")]
    levels = {"date": "all_dates", "category": "all_categories", "payment_method": "all_methods"}
    daily = distinct_sales_rows(transactions, "product_id", "ts", "payment_method", "quantity", "total_amount").groupBy(
        "product_id", F.to_date("ts").alias("date"), "payment_method").agg(
        F.count("*").alias("transactions"), F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue"))
    finest = daily.join(products.select("product_id", "category"), "product_id").groupBy(*levels).agg(*totals)
    return finest.cube(*levels).agg(*((F.grouping(name) == 1).alias(flag) for name, flag in levels.items()), *totals).select(
        *levels.values(), *levels, "transactions", "quantity", F.col("revenue").cast(REVENUE).alias("revenue"))


SALES_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) *, ts::DATE AS date FROM shop_transactions)
SELECT grouping(date) = 1 AS all_dates, grouping(category) = 1 AS all_categories, grouping(payment_method) = 1 AS all_methods,
       date, category, payment_method, count(*) AS transactions, sum(quantity)::BIGINT AS quantity, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM t JOIN shop_products USING (product_id) GROUP BY CUBE (date, category, payment_method)
"""


def payment_method_mix(transactions: DataFrame) -> DataFrame:
    """Per payment method (null is its own row): count, revenue and share."""
    m = distinct_sales_rows(transactions, "payment_method", "total_amount").groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
    )
    with_total = attach_totals(m, m.agg(F.sum("revenue").alias("_total")))
    return with_total.select("payment_method", "transactions", "revenue",
                             percent(F.col("revenue"), F.col("_total")).alias("revenue_pct"))


PAYMENT_METHOD_MIX_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
m AS (SELECT payment_method, count(*)::BIGINT AS transactions,
             sum(total_amount)::DECIMAL(20,2) AS revenue FROM t GROUP BY payment_method)
SELECT payment_method, transactions, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 END AS revenue_pct
FROM m
"""


def top_users_by_revenue(transactions: DataFrame, events: DataFrame, limit: int = 20) -> DataFrame:
    """The users who spent most, linking transactions to their stored events.

    Transactions are pre-aggregated per event_id before the join, and the
    events side contributes only (event_id, user_id) pairs.
    """
    per_event = (
        distinct_sales_rows(transactions, "event_id", "total_amount").where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    )
    owners = events.select("event_id", "user_id").distinct()
    per_user = per_event.join(owners, "event_id", "inner").groupBy("user_id").agg(
        F.sum("n").alias("transactions"), F.sum("r").cast(REVENUE).alias("revenue"))
    return per_user.orderBy(F.col("revenue").desc(), F.col("user_id").asc()).limit(limit)


TOP_USERS_BY_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
e AS (SELECT DISTINCT ON (event_id) * FROM shop_events)
SELECT e.user_id, count(*)::BIGINT AS transactions, sum(t.total_amount)::DECIMAL(20,2) AS revenue
FROM t JOIN e ON t.event_id = e.event_id
GROUP BY e.user_id
ORDER BY revenue DESC, e.user_id ASC
LIMIT 20
"""


def amount_mismatch_audit(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions whose amount differs from catalogue price times quantity."""
    joined = distinct_sales_rows(transactions, "product_id", "quantity", "total_amount").join(
        products.select("product_id", "price"), "product_id", "inner")
    expected = (F.col("price") * F.col("quantity")).cast("decimal(21,2)")
    return joined.select(
        "transaction_id", "product_id", "quantity", "total_amount",
        expected.alias("expected_amount"),
    ).where(F.col("total_amount") != F.col("expected_amount")).select(
        "*", (F.col("total_amount") - F.col("expected_amount")).cast("decimal(22,2)").alias("difference"))


AMOUNT_MISMATCH_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions)
SELECT t.transaction_id, t.product_id, t.quantity, t.total_amount,
       (p.price * t.quantity)::DECIMAL(21,2) AS expected_amount,
       (t.total_amount - (p.price * t.quantity))::DECIMAL(22,2) AS difference
FROM t JOIN shop_products p ON t.product_id = p.product_id
WHERE t.total_amount <> (p.price * t.quantity)
"""


def revenue_by_hour(transactions: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Per hour of day (0-23) in the trailing window: count, revenue, ticket."""
    recent = trailing_rows(transactions, as_of, window)
    h = distinct_sales_rows(recent, "ts", "total_amount").groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast(REVENUE).alias("revenue"),
    )
    return h.select(F.col("hour").cast("int").alias("hour"), "transactions", "revenue",
                    exact_ratio(F.col("revenue"), F.col("transactions")).alias("avg_ticket"))


REVENUE_BY_HOUR_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT hour(ts)::INT AS hour, count(*)::BIGINT AS transactions,
       sum(total_amount)::DECIMAL(20,2) AS revenue, sum(total_amount)::DOUBLE / count(*) AS avg_ticket
FROM t GROUP BY hour(ts)
"""


def revenue_totals(transactions: DataFrame, as_of=DEFAULT_AS_OF, window: str = "24 hours") -> DataFrame:
    """Window revenue and the unweighted mean of the hourly average tickets.

    A global aggregate over at most 24 hourly rows, so it is always one row.
    """
    hourly = revenue_by_hour(transactions, as_of, window)
    return hourly.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        F.avg("avg_ticket").alias("mean_hourly_ticket"),
    )


REVENUE_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR),
h AS (SELECT hour(ts) AS hour, sum(total_amount) AS revenue,
             sum(total_amount)::DOUBLE / count(*) AS avg_ticket FROM t GROUP BY hour(ts))
SELECT coalesce(sum(revenue), 0)::DECIMAL(20,2) AS total_revenue, avg(avg_ticket) AS mean_hourly_ticket
FROM h
"""


def category_hourly_sales(transactions: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF,
                          window: str = "24 hours") -> DataFrame:
    """Per category and hour of day (0-23) in the trailing window: sales and
    revenue, to time promotions and staffing. Aggregated per (product, hour)
    before the catalogue join."""
    recent = distinct_sales_rows(trailing_rows(transactions, as_of, window),
                                 "product_id", "ts", "total_amount")
    per_product_hour = recent.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("r"))
    joined = per_product_hour.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", "hour").agg(
        F.sum("n").alias("transactions"), F.sum("r").cast(REVENUE).alias("revenue"))


CATEGORY_HOURLY_SALES_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions
           WHERE ts > TIMESTAMP '2026-11-30 12:00:00' - INTERVAL 24 HOUR)
SELECT p.category, hour(t.ts)::INT AS hour, count(*)::BIGINT AS transactions,
       sum(t.total_amount)::DECIMAL(20,2) AS revenue
FROM t JOIN shop_products p ON t.product_id = p.product_id
GROUP BY p.category, hour(t.ts)
"""


def repeat_purchase_rate(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """How many buying users bought more than once over all time, and their
    share of buyers in percent (transactions linked to stored events)."""
    per_event = distinct_sales_rows(transactions, "event_id").where(F.col("event_id").isNotNull()) \
        .groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    owners = events.select("event_id", "user_id").distinct()
    per_user = per_event.join(owners, "event_id", "inner").groupBy("user_id").agg(F.sum("n").alias("n"))
    totals = per_user.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
    )
    return totals.select(
        "buyers", "repeat_buyers",
        round_half_even(percent(F.col("repeat_buyers"), F.col("buyers"))).alias("repeat_rate"))


REPEAT_PURCHASE_RATE_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM shop_transactions),
e AS (SELECT DISTINCT ON (event_id) * FROM shop_events),
u AS (SELECT e.user_id, count(*) AS n FROM t JOIN e ON t.event_id = e.event_id GROUP BY e.user_id)
SELECT count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round_even((count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) * 100 * 100, 0) / 100 END
         AS repeat_rate
FROM u
"""
