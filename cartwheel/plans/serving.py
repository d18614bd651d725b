"""Serving jobs: SQL views, JSON exports, the dashboard refresh, the analysis
report, feed replay, and compaction of the stored events.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import round_half_even
from cartwheel.operators import activity, sales
from cartwheel.session import fresh_folder, new_work_dir
from cartwheel.sources import feed_files
from cartwheel.sources.tables import ShopTables, read_tables

STORED_AS_OF = "2026-11-30 12:00:00"

def register_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the four stored tables and three report views for ad-hoc SQL.

    Names are stable: shop_events, shop_products, shop_transactions,
    shop_metrics, sales_by_category, top_products and daily_metrics. Returns
    the sales_by_category view queried through SQL.
    """
    register_tables(read_tables(spark, tables_dir))
    return spark.sql("SELECT * FROM sales_by_category")


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Register the four tables, stored or merged, and the reports on them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    sales.sales_by_category(tables["shop_transactions"], tables["shop_products"]) \
        .createOrReplaceTempView("sales_by_category")
    sales.top_products(tables["shop_transactions"], tables["shop_products"]) \
        .createOrReplaceTempView("top_products")
    activity.daily_metrics(tables["shop_events"]).createOrReplaceTempView("daily_metrics")


def as_records(panel: str, df: DataFrame) -> DataFrame:
    """Rows of a report as (panel, JSON record) with money as floats and ISO times."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "decimal":
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return df.select(F.lit(panel).alias("panel"),
                     F.to_json(F.struct(*cols), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
                     .alias("record"))


def export_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category metrics as JSON records (revenue as the exact decimal sum),
    written as JSON lines to a folder; returns (category, record)."""
    t = ShopTables(tables_dir)
    c = sales.category_sales(t.transactions(spark), t.products(spark))
    records = c.select(
        "category",
        F.to_json(F.struct("category", "transactions", F.col("quantity").cast("bigint").alias("quantity"),
                           "revenue")).alias("record"))
    out = fresh_folder(spark, out_dir, "export")
    records.select("record").write.text(out)
    return records


def publish_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored events encoded as wire JSON keyed by event id, written to a folder."""
    t = ShopTables(tables_dir)
    messages = feed_files.publish_events(t.events(spark), t.transactions(spark), t.products(spark))
    out = fresh_folder(spark, out_dir, "published")
    feed_files.write_messages(messages, out)
    return spark.read.schema("key STRING, value STRING").json(out)


def compact_event_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite stored events without repeats, partitioned by event date.

    The new copy goes to a fresh version folder; a one-row pointer naming it
    is added only after the data is complete, and readers follow the newest
    pointer, so they never see a half-written version and nothing is
    deleted. Returns the new version.
    """
    root = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "events-compacted")
    version = f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    data = f"{root}/{version}"
    events = ShopTables(tables_dir).events(spark).distinct()
    # Range-partitioning on (date, id) gives balanced tasks that each cover a
    # few adjacent dates: one busy day is split over many tasks instead of
    # one, and each date still gets only a handful of files.
    (events.withColumn("event_date", F.to_date("ts"))
     .repartitionByRange("event_date", "event_id")
     .write.partitionBy("event_date").parquet(data))
    spark.range(1).select(F.lit(data).alias("current")).coalesce(1) \
        .write.parquet(f"{root}/_current/version={version}")
    return read_compacted_events(spark, root)


def read_compacted_events(spark: SparkSession, root: str) -> DataFrame:
    """The current compacted version named by the pointer under `root`."""
    pointers = spark.read.schema("current STRING, version STRING").parquet(f"{root}/_current")
    current = pointers.orderBy(F.col("version").desc()).first()["current"]
    df = spark.read.parquet(current)
    return df.select("event_id", "event_type", "ts", "user_id", "session_id", "created_at", "event_date")


def dashboard_panels(events: DataFrame, products: DataFrame, transactions: DataFrame,
                     as_of) -> DataFrame:
    """All dashboard panels evaluated at one as_of, as (panel, record) rows."""
    panels = [
        as_records("summary", activity.summary_metrics(events, transactions, as_of)),
        as_records("timeline", activity.hourly_timeline(events, as_of)),
        as_records("top_products", sales.product_leaderboard(transactions, products)),
        as_records("categories", sales.category_metrics(transactions, products)),
        as_records("event_types", activity.event_type_distribution(events, as_of)),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_values(events: DataFrame, products: DataFrame, transactions: DataFrame, as_of) -> DataFrame:
    """Every number on the dashboard at one as_of: panel, item, metric, value."""
    top = sales.top_products(transactions, products).select(
        F.col("product_id").alias("item"), F.col("total_sales").alias("sales"), F.col("total_quantity").alias("quantity"),
        round_half_even("total_revenue").alias("revenue"))
    panels = {
        "summary": activity.summary_metrics(events, transactions, as_of).withColumn("item", F.lit("")),
        "timeline": activity.hourly_timeline(events, as_of).withColumn(
            "item", F.date_format("hour", "yyyy-MM-dd HH:mm:ss")).drop("hour"),
        "top_products": top,
        "categories": sales.category_metrics(transactions, products).withColumnRenamed("category", "item"),
        "event_types": activity.event_type_distribution(events, as_of).withColumnRenamed("type", "item"),
    }
    values = [
        rows.select(F.lit(panel).alias("panel"), "item", F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in rows.columns if c != "item"])))
        for panel, rows in panels.items()]
    return reduce(DataFrame.unionByName, values)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """One dashboard refresh: every panel at one as_of, published as JSON."""
    t = ShopTables(tables_dir)
    panels = dashboard_panels(t.events(spark), t.products(spark), t.transactions(spark), as_of)
    out = fresh_folder(spark, out_dir, "dashboard")
    panels.write.partitionBy("panel").json(out)
    return spark.read.schema("record STRING, panel STRING").json(out).select("panel", "record")


def serve_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, every_seconds: float = 5.0,
                    refreshes: int | None = None) -> None:
    """Refresh the dashboard every few seconds at the current time."""
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        dashboard_refresh(spark, tables_dir, as_of, out_dir)
        done += 1
        time.sleep(max(0.0, every_seconds - (time.monotonic() - started)))


def analysis_report(spark: SparkSession, tables_dir: str, as_of=STORED_AS_OF) -> DataFrame:
    """The five analysis reports in order, as (panel, record) rows:
    user behaviour, conversion funnel and rate, revenue by hour and totals,
    category performance, and cohort retention."""
    t = ShopTables(tables_dir)
    return analysis_panels(t.events(spark), t.products(spark), t.transactions(spark), as_of)


def analysis_panels(events: DataFrame, products: DataFrame, transactions: DataFrame, as_of) -> DataFrame:
    """The reports of `analysis_report` over stored or merged tables."""
    parts = [
        as_records("user_behavior", activity.user_behavior(events, as_of)),
        as_records("conversion_funnel", activity.conversion_funnel(events, as_of)),
        as_records("view_to_purchase_rate", activity.view_to_purchase_rate(events, as_of)),
        as_records("revenue_by_hour", sales.revenue_by_hour(transactions, as_of)),
        as_records("revenue_totals", sales.revenue_totals(transactions, as_of)),
        as_records("category_performance", sales.category_performance(transactions, products)),
        as_records("cohort_retention", activity.cohort_retention(events, as_of)),
    ]
    ordered = [p.withColumn("report_order", F.lit(i)) for i, p in enumerate(parts)]
    out = ordered[0]
    for p in ordered[1:]:
        out = out.unionByName(p)
    return out.select("report_order", "panel", "record")
