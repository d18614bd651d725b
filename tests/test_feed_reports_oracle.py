"""Feed reports equal their reference SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from cartwheel.operators import customers, feed, ingest, journeys, ledger, prices
from cartwheel.plans import feed_jobs, reports
from cartwheel.streaming import reports as streams
from tests.oracle import compare

CASES = [
    ("late_arrivals", feed_jobs.late_arrivals, feed_jobs.LATE_ARRIVALS_SQL),
    ("product_funnel", feed_jobs.product_funnel, feed_jobs.PRODUCT_FUNNEL_SQL),
    ("catalogue_price_drift", feed_jobs.catalogue_price_drift, feed_jobs.CATALOGUE_PRICE_DRIFT_SQL),
    ("duplicate_deliveries", reports.duplicate_deliveries, feed.DUPLICATE_DELIVERIES_SQL),
    ("ingest_stats", feed_jobs.ingest_stats, ingest.INGEST_STATS_SQL),
    ("check_integrity", reports.check_integrity, ingest.CHECK_INTEGRITY_SQL),
    ("daily_event_counter", feed_jobs.daily_event_counter, ingest.DAILY_EVENT_COUNTER_SQL),
    ("merged_sales_by_category", feed_jobs.merged_sales_by_category, feed_jobs.MERGED_SALES_BY_CATEGORY_SQL),
    ("merged_summary_metrics", feed_jobs.merged_summary_metrics, feed_jobs.MERGED_SUMMARY_METRICS_SQL),
    ("backfill_feed", feed_jobs.backfill_feed, feed_jobs.BACKFILL_FEED_SQL),
    ("product_conversion", feed_jobs.product_conversion, feed_jobs.PRODUCT_CONVERSION_SQL),
    ("price_at_sale", feed_jobs.price_at_sale, prices.PRICE_AT_SALE_SQL),
    ("regional_sales", feed_jobs.regional_sales, ledger.REGIONAL_SALES_SQL),
    ("revenue_ledger", feed_jobs.revenue_ledger, ledger.REVENUE_LEDGER_SQL),
    ("customer_identities", feed_jobs.customer_identities, customers.CUSTOMER_IDENTITIES_SQL),
    ("stream_cart_outcomes", streams.stream_cart_outcomes, journeys.CART_OUTCOMES_SQL),
    ("recover_rejects", feed_jobs.recover_rejects, feed_jobs.RECOVER_REJECTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feed_report_matches_reference_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    compare(job(spark, tables_dir), sql, tables_dir)
