"""Approximate reports stay within their stated error against brute force;
the JSON publisher round-trips; plans push filters down and use no Python."""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import activity, feed, sales
from cartwheel.plans import reports
from cartwheel.sources import feed_files
from cartwheel.sources.tables import ShopTables


def rank_ok(value, sorted_values, q):
    """Some 1-based rank r of `value` satisfies |r - q*n| <= 0.01*n + 1."""
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_amount_quantiles_rank_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    t = ShopTables(d)
    got = {r.category: r for r in reports.approx_amount_quantiles(spark, d).collect()}
    tx = t.transactions(spark).distinct().join(t.products(spark).select("product_id", "category"), "product_id")
    amounts = {}
    for r in tx.select("category", "total_amount").collect():
        amounts.setdefault(r.category, []).append(r.total_amount)
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        assert got[cat].n == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert rank_ok(getattr(got[cat], name), values, q), (cat, name)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_session_length_quantile_rank_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = reports.approx_session_length_quantiles(spark, d).first()
    sessions = ShopTables(d).events(spark).distinct().groupBy("session_id").agg(
        F.min("ts").alias("a"), F.max("ts").alias("b"), F.count(F.lit(1)).alias("k")).collect()
    durations = sorted((s.b - s.a).total_seconds() for s in sessions)
    sizes = sorted(s.k for s in sessions)
    assert got.n == len(sessions)
    for name, q in (("dur_p25", .25), ("dur_p50", .5), ("dur_p75", .75), ("dur_p95", .95)):
        assert rank_ok(getattr(got, name), durations, q), name
    for name, q in (("events_p50", .5), ("events_p95", .95)):
        assert rank_ok(getattr(got, name), sizes, q), name


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_daily_activity_estimates_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = {r.date: r for r in activity.daily_metrics(ShopTables(d).events(spark)).collect()}
    got = {r.date: r for r in reports.approx_daily_activity(spark, d).collect()}
    assert set(got) == set(exact)
    for day, r in got.items():
        e = exact[day]
        assert r.events == e.total_events
        assert abs(r.unique_users - e.unique_users) <= 0.05 * e.unique_users
        assert abs(r.sessions - e.total_sessions) <= 0.05 * e.total_sessions


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    tx = ShopTables(d).transactions(spark).distinct().where("product_id IS NOT NULL")
    n = tx.count()
    exact = {r.product_id: r["count"] for r in tx.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_count for r in reports.approx_top_products(spark, d).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.001 * n


def test_sampled_mix_is_seeded_and_within_bounds(spark, sf_mid):
    f = 0.2
    a = sorted(tuple(r) for r in reports.sampled_event_type_mix(spark, sf_mid, fraction=f, seed=7).collect())
    b = sorted(tuple(r) for r in reports.sampled_event_type_mix(spark, sf_mid, fraction=f, seed=7).collect())
    assert a == b
    exact = {r.event_type: r["count"] for r in
             ShopTables(sf_mid).events(spark).distinct().groupBy("event_type").count().collect()}
    got = {r[0]: r[2] for r in a}
    for t, c in exact.items():
        if c * f >= 50:
            assert t in got
        est = got.get(t, 0.0)
        assert abs(est - c) <= 4 * math.sqrt(c * (1 - f) / f) + 1 / f


def test_publish_round_trip(spark, sf_small):
    t = ShopTables(sf_small)
    messages = feed_files.publish_events(t.events(spark), t.transactions(spark), t.products(spark))
    stored = {r.event_id: r for r in t.events(spark).distinct().collect()}
    rows = messages.collect()
    assert len(rows) == len(stored)
    envelopes = spark.createDataFrame(
        [(r.key, r.value, 0, i, None) for i, r in enumerate(rows)], "key string, value string, "
        "partition int, offset bigint, ingest_ts timestamp_ntz")
    decoded = {r.event_id: r for r in feed.decode_events(envelopes).collect()}
    for eid, e in stored.items():
        d = decoded[eid]
        assert (d.event_type, d.ts, d.user_id, d.session_id) == (e.event_type, e.ts, e.user_id, e.session_id)
    tx = {r.event_id: r for r in t.transactions(spark).distinct().collect() if r.event_id in stored}
    for eid, r in tx.items():
        assert isinstance(decoded[eid].total_amount, Decimal)
    sample = json.loads(rows[0].value)
    assert set(sample) >= {"event_id", "event_type", "timestamp", "user_id", "session_id"}


def test_trailing_window_reaches_the_scan(spark, sf_small):
    plan = reports.hourly_timeline(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def test_reports_use_no_python_udfs(spark, sf_small):
    for name in ("sales_by_category", "summary_metrics", "daily_metrics", "cohort_retention",
                 "quarantine_events", "decode_events", "sanitize_columns", "user_lifetime"):
        plan = getattr(reports, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_sales_aggregate_per_product_before_the_join(spark, sf_small):
    t = ShopTables(sf_small)
    plan = sales.sales_by_category(t.transactions(spark), t.products(spark)) \
        ._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [product_id" in plan[join_at:]


def test_reports_over_compacted_events_prune_date_folders(spark, sf_small, tmp_path):
    from cartwheel.plans import serving

    compacted = serving.compact_event_store(spark, sf_small, str(tmp_path))
    timeline = activity.hourly_timeline(compacted, "2026-11-30 12:00:00")
    plan = timeline._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    expected = sorted(tuple(r) for r in reports.hourly_timeline(spark, sf_small).collect())
    assert sorted(tuple(r) for r in timeline.collect()) == expected
