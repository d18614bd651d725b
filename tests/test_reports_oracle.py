"""Every report with reference SQL equals it on the sample and odd tables."""

from __future__ import annotations

import pytest

from cartwheel.operators import activity, alerts, audiences, journeys, refunds, sales
from cartwheel.plans import reports
from tests.oracle import compare

CASES = [
    ("sales_by_category", sales.SALES_BY_CATEGORY_SQL, False),
    ("top_products", sales.TOP_PRODUCTS_SQL, True),
    ("product_leaderboard", sales.PRODUCT_LEADERBOARD_SQL, True),
    ("category_metrics", sales.CATEGORY_METRICS_SQL, True),
    ("category_revenue_share", sales.CATEGORY_REVENUE_SHARE_SQL, False),
    ("category_performance", sales.CATEGORY_PERFORMANCE_SQL, True),
    ("category_daily_sales", sales.CATEGORY_DAILY_SALES_SQL, False),
    ("daily_revenue", sales.DAILY_REVENUE_SQL, False),
    ("payment_method_mix", sales.PAYMENT_METHOD_MIX_SQL, False),
    ("top_users_by_revenue", sales.TOP_USERS_BY_REVENUE_SQL, True),
    ("amount_mismatch_audit", sales.AMOUNT_MISMATCH_AUDIT_SQL, False),
    ("revenue_by_hour", sales.REVENUE_BY_HOUR_SQL, False),
    ("revenue_totals", sales.REVENUE_TOTALS_SQL, False),
    ("summary_metrics", activity.SUMMARY_METRICS_SQL, False),
    ("realtime_metrics", activity.REALTIME_METRICS_SQL, False),
    ("daily_metrics", activity.DAILY_METRICS_SQL, True),
    ("hourly_timeline", activity.HOURLY_TIMELINE_SQL, True),
    ("event_type_distribution", activity.EVENT_TYPE_DISTRIBUTION_SQL, True),
    ("user_behavior", activity.USER_BEHAVIOR_SQL, True),
    ("conversion_funnel", activity.CONVERSION_FUNNEL_SQL, True),
    ("view_to_purchase_rate", activity.VIEW_TO_PURCHASE_RATE_SQL, False),
    ("cohort_retention", activity.COHORT_RETENTION_SQL, True),
    ("session_summary", activity.SESSION_SUMMARY_SQL, False),
    ("user_daily_activity", activity.USER_DAILY_ACTIVITY_SQL, False),
    ("user_lifetime", activity.USER_LIFETIME_SQL, False),
    ("weekly_cohort_retention", activity.WEEKLY_COHORT_RETENTION_SQL, False),
    ("counter_reconciliation", activity.COUNTER_RECONCILIATION_SQL, False),
    ("category_hourly_sales", sales.CATEGORY_HOURLY_SALES_SQL, False),
    ("repeat_purchase_rate", sales.REPEAT_PURCHASE_RATE_SQL, False),
    ("session_conversion", activity.SESSION_CONVERSION_SQL, False),
    ("refund_reversal", refunds.REFUND_REVERSAL_SQL, False),
    ("metric_alerts", alerts.METRIC_ALERTS_SQL, False),
    ("abandoned_carts", journeys.ABANDONED_CARTS_SQL, False),
    ("also_viewed", journeys.ALSO_VIEWED_SQL, False),
    ("referrer_revenue", journeys.REFERRER_REVENUE_SQL, False),
    ("search_report", journeys.SEARCH_REPORT_SQL, False),
    ("ordered_funnel", audiences.ORDERED_FUNNEL_SQL, False),
    ("active_users", audiences.ACTIVE_USERS_SQL, False),
    ("sales_totals", sales.SALES_TOTALS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, name, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, tables_dir)
    compare(df, sql, tables_dir, ordered=ordered)
