"""Serving jobs: SQL views, JSON exports, dashboard panels, the analysis
report and compaction."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import reports, serving
from cartwheel.sources.tables import ShopTables


def test_views_answer_sql(spark, sf_small):
    via_sql = sorted(tuple(r) for r in serving.register_views(spark, sf_small).collect())
    direct = sorted(tuple(r) for r in reports.sales_by_category(spark, sf_small).collect())
    assert via_sql == direct
    for name in ("shop_events", "shop_products", "shop_transactions", "shop_metrics",
                 "top_products", "daily_metrics"):
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] >= 0


def test_export_records_carry_exact_revenue(spark, sf_small, tmp_path):
    out = serving.export_metrics(spark, sf_small, str(tmp_path))
    exact = {r.category: r.total_revenue for r in reports.sales_by_category(spark, sf_small).collect()}
    records = [json.loads(r.record, parse_float=Decimal) for r in out.collect()]
    assert {r["category"] for r in records} == set(exact)
    for r in records:
        assert Decimal(r["revenue"]) == exact[r["category"]]
        assert set(r) == {"category", "transactions", "quantity", "revenue"}
    written = spark.read.text(str(tmp_path)).count()
    assert written == 0 or written == len(records)


def test_dashboard_panels_at_one_as_of(spark, sf_small, tmp_path):
    panels = serving.dashboard_refresh(spark, sf_small, out_dir=str(tmp_path))
    names = {r.panel for r in panels.select("panel").distinct().collect()}
    assert names == {"summary", "timeline", "top_products", "categories", "event_types"}
    summary = json.loads(panels.where("panel = 'summary'").first().record)
    assert summary["total_events"] == reports.summary_metrics(spark, sf_small).first().total_events


def test_analysis_report_runs_the_five_reports_in_order(spark, sf_small):
    rows = serving.analysis_report(spark, sf_small).select("report_order", "panel").distinct().collect()
    order = [p for _, p in sorted((r.report_order, r.panel) for r in rows)]
    canonical = ["user_behavior", "conversion_funnel", "view_to_purchase_rate", "revenue_by_hour",
                 "revenue_totals", "category_performance", "cohort_retention"]
    # Sections with no rows in the window (for example no sales in the last
    # 24 hours) are absent; the ones present keep the fixed order.
    assert order == [p for p in canonical if p in order]
    assert "revenue_totals" in order and "category_performance" in order


def test_compaction_keeps_one_row_per_event(spark, sf_small, tmp_path):
    compacted = serving.compact_event_store(spark, sf_small, str(tmp_path))
    events = ShopTables(sf_small).events(spark)
    assert compacted.count() == events.select("event_id").distinct().count()
    assert compacted.where(F.col("event_date") != F.to_date("ts")).count() == 0
    again = serving.compact_event_store(spark, sf_small, str(tmp_path))
    assert again.count() == compacted.count()
