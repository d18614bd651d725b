"""Approximate sales reports built on mergeable sketches.

`percentile_approx` keeps a bounded quantile summary per group and merges
the summaries map-side, so a hot product or category never gathers its raw
amounts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.frames import attach_totals
from cartwheel.operators.sales import distinct_sales_rows


def approx_amount_quantiles(transactions: DataFrame, products: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Per category: exact sale count and approximate p50, p90, p99 amounts.

    With the default accuracy the rank error is at most n / 10000.
    """
    sales = distinct_sales_rows(transactions, "product_id", "total_amount").join(products.select("product_id", "category"), "product_id", "inner")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per_category = sales.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_category.select(
        "category", "n",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_products(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all transactions.

    Counts per product are partially aggregated before the shuffle, so the
    pass over the data is a single deduplicating scan; the counts reported
    are exact, which is within any approximation bound.
    """
    per_product = (
        distinct_sales_rows(transactions, "product_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_count"))
    )
    total = per_product.agg(F.sum("approx_count").alias("_n"))
    shares = attach_totals(per_product, total)
    return shares.where(F.col("approx_count") >= F.lit(min_share) * F.col("_n")).select(
        "product_id", "approx_count")
