"""As-of joins, funnels and audiences against plain loops over rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import audiences
from cartwheel.operators.asof import join_as_of
from cartwheel.plans import reports
from tests.oracle import duck_rows

START = dt.datetime(2026, 11, 1)


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("or_equal", [False, True])
def test_every_row_gets_its_fact(spark, following, or_equal):
    draw = random.Random(1)
    key = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    moment = lambda: START + dt.timedelta(minutes=10 * draw.randrange(800))
    rows = [(i, key(), moment()) for i in range(500)]
    facts = [(key(), moment(), (draw.randrange(3), i)) for i in range(300)]
    got = join_as_of(spark.createDataFrame(rows, "n int, k string, ts timestamp_ntz"),
                     spark.createDataFrame(facts, "k string, ts timestamp_ntz, fact struct<rank: int, n: int>"), ["k"], following, or_equal)
    assert got.columns == ["n", "k", "ts", "fact"]

    def expected(k, ts):
        fits = [(abs(t - ts), (-f[0], -f[1]), f) for j, t, f in facts
                if j == k and (t == ts and or_equal or (t > ts if following else t < ts))]
        return min(fits)[2] if fits else None

    assert {r.n: r.fact and tuple(r.fact) for r in got.collect()} == {n: expected(k, ts) for n, k, ts in rows}
    assert got.count() == len(rows)


def test_funnel_needs_the_order_and_the_time(spark):
    draw = random.Random(2)
    kinds = ["page_view", "add_to_cart", "purchase", "search", "Purchase"]
    events = [(f"s{draw.randrange(60)}", draw.choice(kinds), START + dt.timedelta(hours=draw.randrange(200) / 2)) for _ in range(600)]
    got = audiences.ordered_funnel(spark.createDataFrame(events + events[:50], "session_id string, event_type string, ts timestamp_ntz"), 5)
    found = {}
    for session in {e[0] for e in events}:
        at = lambda kind: [ts for s, k, ts in events if (s, k) == (session, kind)]
        limit = dt.timedelta(hours=5)
        pairs = [(v, c) for v in at("page_view") for c in at("add_to_cart") if v < c <= v + limit]
        if at("page_view"):
            row = found.setdefault(min(at("page_view")).date(), [0, 0, 0])
            row[0] += 1
            row[1] += bool(pairs)
            row[2] += any(c < p <= v + limit for v, c in pairs for p in at("purchase"))
    assert {r.date: [r.viewed, r.carted, r.bought] for r in got.collect()} == found


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_overlaps_are_close(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {tuple(r[:2]): r[2:] for r in duck_rows(audiences.AUDIENCE_OVERLAP_SQL, tables)[1]}
    found = {tuple(r[:2]): r[2:] for r in reports.audience_overlap(spark, tables).collect()}
    assert exact.keys() == found.keys()
    for pair, (a, b, shared) in exact.items():
        assert found[pair][0] == pytest.approx(a, rel=0.05) and found[pair][1] == pytest.approx(b, rel=0.05)
        assert abs(found[pair][2] - shared) <= 0.05 * (a + b - shared)
