"""Alerts on hours whose activity is far from usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_timestamp
from cartwheel.operators.activity import DEFAULT_AS_OF, distinct_events, hour_of
from cartwheel.operators.sales import distinct_sales_rows


def metric_alerts(events: DataFrame, transactions: DataFrame, as_of=DEFAULT_AS_OF, days: int = 28,
                  limit: float = 3.0) -> DataFrame:
    """Clock hours up to `as_of` whose event count or revenue differs from the
    mean of that hour on the `days` days before by more than `limit` standard
    deviations.

    Hours in which nothing was stored count as 0 and are checked too. The
    metrics are summed per hour first; windows then hold one row per day. Sums
    are taken over whole numbers (revenue in cents), so that a metric that never
    changes has a spread of exactly 0.
    """
    end = as_timestamp(as_of)
    before = lambda rows: rows.where(F.col("ts") < end)
    hourly = lambda rows, amount: rows.groupBy(hour_of().alias("hour")).agg(F.sum(amount).alias("amount"))
    counts = hourly(distinct_events(before(events).select("event_id", "ts")), F.lit(1))
    revenue = hourly(distinct_sales_rows(before(transactions), "ts", "total_amount"), F.col("total_amount") * 100)
    found = counts.select("hour", F.lit("events").alias("metric"), F.col("amount").cast("decimal(18,0)").alias("amount")).union(
        revenue.select("hour", F.lit("revenue"), F.col("amount").cast("decimal(18,0)")))

    first = before(events).agg(F.min("ts").alias("ts")).select(hour_of().alias("first"))
    calendar = first.withColumn("hours", F.timestamp_diff("HOUR", F.col("first"), end)).where("hours > 0").select(
        "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("hours") - 1)).alias("nth")).select(
        "nth", (F.col("first") + F.make_dt_interval(hours=F.col("nth").cast("int"))).alias("hour"),
        F.explode(F.array(F.lit("events"), F.lit("revenue"))).alias("metric"))
    amounts = calendar.join(found, ["hour", "metric"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0).cast("decimal(18,0)")))

    past = Window.partitionBy("metric", F.col("nth") % 24).orderBy("nth").rowsBetween(-days, -1)
    total = F.sum("amount").over(past).cast("decimal(19,0)")
    squares = F.sum(F.col("amount") * F.col("amount")).over(past)
    unit = F.when(F.col("metric") == "revenue", 100.0).otherwise(1.0)
    checked = amounts.select(
        "hour", "metric", "nth", (F.col("amount").cast("double") / unit).alias("value"),
        (total.cast("double") / days / unit).alias("expected"),
        (F.sqrt((squares * days - total * total).cast("double") / (days * (days - 1))) / unit).alias("spread"))
    return checked.where((F.col("nth") >= 24 * days) & (F.abs(F.col("value") - F.col("expected")) > limit * F.col("spread"))).select(
        "hour", "metric", "value", "expected", "spread")


METRIC_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts FROM shop_events WHERE ts < TIMESTAMP '2026-11-30 12:00:00'),
t AS (SELECT DISTINCT transaction_id, ts, total_amount FROM shop_transactions WHERE ts < TIMESTAMP '2026-11-30 12:00:00'),
hours AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(ts)) FROM e), TIMESTAMP '2026-11-30 11:00:00',
                                        INTERVAL 1 HOUR)) AS hour),
amounts AS (
  SELECT hour, 'events' AS metric, count(event_id)::DOUBLE AS value
  FROM hours LEFT JOIN e ON date_trunc('hour', e.ts) = hour GROUP BY hour
  UNION ALL
  SELECT hour, 'revenue', coalesce(sum(total_amount), 0)::DOUBLE
  FROM hours LEFT JOIN t ON date_trunc('hour', t.ts) = hour GROUP BY hour)
SELECT a.hour, a.metric, any_value(a.value) AS value, avg(b.value) AS expected, stddev_samp(b.value) AS spread
FROM amounts a JOIN amounts b ON a.metric = b.metric AND b.hour IN (
  SELECT a.hour - to_days(d::INTEGER) FROM range(1, 29) r(d))
WHERE a.hour >= (SELECT min(hour) FROM hours) + INTERVAL 28 DAY
GROUP BY a.hour, a.metric
HAVING abs(any_value(a.value) - avg(b.value)) > 3 * stddev_samp(b.value) + 1e-9
"""
