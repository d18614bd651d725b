"""Revenue after refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import is_exactly
from cartwheel.operators.activity import distinct_events
from cartwheel.operators.sales import distinct_sales_rows


def refund_reversal(transactions: DataFrame, refunds: DataFrame, events: DataFrame) -> DataFrame:
    """Per purchase date: revenue, refunds and what is left of it.

    `reversed` has the refunds of purchases after which something was taken
    out of the cart in the same session, `other_refunds` all others. A refund
    counts on the date of its purchase; refunds of unknown transactions are
    left out. Only refunded transactions meet the events.
    """
    sales = distinct_sales_rows(transactions, "event_id", "ts", "total_amount")
    paid_back = refunds.select("refund_id", "transaction_id", "amount").distinct().groupBy("transaction_id").agg(
        F.sum("amount").alias("refund"))
    refunded = sales.join(paid_back, "transaction_id").select("event_id", F.to_date("ts").alias("date"), "refund")
    bought = distinct_events(events.select("event_id", "session_id", F.col("ts").alias("bought_at")))
    removed = events.where(is_exactly("event_type", "remove_from_cart")).groupBy("session_id").agg(
        F.max("ts").alias("removed_at"))
    taken_out = F.coalesce(F.col("removed_at") > F.col("bought_at"), F.lit(False))
    back = refunded.join(bought, "event_id", "left").join(removed, "session_id", "left").groupBy("date").agg(
        F.sum(F.when(taken_out, F.col("refund"))).alias("reversed"), F.sum(F.when(~taken_out, F.col("refund"))).alias("other_refunds"))
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")
    per_date = sales.groupBy(F.to_date("ts").alias("date")).agg(F.sum("total_amount").alias("revenue"))
    return per_date.join(back, "date", "left").select(
        "date", *[money(c).alias(c) for c in ("revenue", "reversed", "other_refunds")],
        (money("revenue") - money("reversed") - money("other_refunds")).cast("decimal(20,2)").alias("net_revenue"))


REFUND_REVERSAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM shop_transactions), r AS (SELECT DISTINCT * FROM shop_refunds),
e AS (SELECT DISTINCT * FROM shop_events),
back AS (SELECT t.ts::DATE AS date, r.amount, EXISTS (
           SELECT 1 FROM e JOIN e x ON x.session_id = e.session_id
           WHERE e.event_id = t.event_id AND x.event_type = 'remove_from_cart' AND x.ts > e.ts) AS taken_out
         FROM r JOIN t USING (transaction_id)),
per_date AS (SELECT ts::DATE AS date, sum(total_amount) AS revenue FROM t GROUP BY 1),
sums AS (SELECT date, coalesce(sum(amount) FILTER (WHERE taken_out), 0) AS reversed,
                coalesce(sum(amount) FILTER (WHERE NOT taken_out), 0) AS other_refunds FROM back GROUP BY 1)
SELECT date, revenue::DECIMAL(20,2) AS revenue, coalesce(reversed, 0)::DECIMAL(20,2) AS reversed,
       coalesce(other_refunds, 0)::DECIMAL(20,2) AS other_refunds,
       (revenue - coalesce(reversed, 0) - coalesce(other_refunds, 0))::DECIMAL(20,2) AS net_revenue
FROM per_date LEFT JOIN sums USING (date)
"""
