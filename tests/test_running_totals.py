"""Running totals equal the reports over all merged rows, however the batches fall."""

import datetime as dt
import json

import pytest

from cartwheel import schemas
from cartwheel.operators import activity, audiences
from cartwheel.plans import feed_jobs
from cartwheel.sources import running_totals
from cartwheel.sources.running_totals import RunningTotals
from cartwheel.sources.store import ShopStore
from cartwheel.streaming import reports as streams
from tests.feedrows import BASE_TS, empty_tables, envelopes, event, product
from tests.oracle import duck_rows, same_rows

AS_OF = "2026-12-20 23:59:59.999999"


def write_history(spark, folder, events=()) -> str:
    tables = empty_tables(spark) | {"shop_events": spark.createDataFrame(list(events), schemas.EVENTS)}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows_of(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def made_up_events(batch: int) -> list[dict]:
    """Events over two weeks; users and sales return in later batches, and half of the events are sent again."""
    day = lambda i: f"2026-12-{1 + i % 14:02d}T10:00:00"
    return [event(f"e{i}", "purchase" if i % 3 == 0 else "search", user_id=f"u{i * i % 23}", timestamp=day(i),
                  **({"product": product(f"P{i % 5}"), "quantity": 2, "total_amount": i + 0.25} if i % 3 == 0 else {}))
            for i in range(batch * 10, batch * 10 + 20)]


def check(store) -> None:
    totals = RunningTotals(store)
    totals.update()
    for as_of in (AS_OF, "2026-12-07 23:59:59.999999"):
        assert rows_of(totals.summary_metrics(as_of)) == rows_of(activity.summary_metrics(store.events(), store.transactions(), as_of))
        expected = audiences.active_users(store.events(), as_of).select("date", "daily", "weekly", "monthly")
        assert same_rows(rows_of(totals.active_users(as_of)), rows_of(expected)) is None


def test_totals_follow_the_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running_totals, "RUNS_PER_LEVEL", 2)
    old = ("old", "page_view", BASE_TS - dt.timedelta(days=20), "u1", "s", BASE_TS)
    store = ShopStore(spark, str(tmp_path / "store"), write_history(spark, tmp_path / "history", [old, old]))
    check(store)
    for batch in range(3):
        store.merge_batch(envelopes(spark, made_up_events(batch)), f"b{batch}")
        check(store)
    runs = RunningTotals(store).runs()
    assert sum(run.history for run in runs) == 1 and len(runs) <= 3
    assert sorted(write for run in runs for write in run.writes) == store.committed_writes()


def test_an_update_that_was_cut_off_is_done_again(spark, tmp_path, monkeypatch):
    store = ShopStore(spark, str(tmp_path / "store"), write_history(spark, tmp_path / "history"))
    store.merge_batch(envelopes(spark, made_up_events(0)), "b0")
    with monkeypatch.context() as cut:
        cut.setattr(RunningTotals, "_write", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            RunningTotals(store).update()
    assert RunningTotals(store).runs() == []
    check(store)


def test_the_last_snapshot_has_the_merged_summary(spark, sf_small):
    panels = {r.panel: json.loads(r.record) for r in streams.stream_snapshot(spark, sf_small).where("panel = 'summary'").collect()}
    columns, rows = duck_rows(feed_jobs.MERGED_SUMMARY_METRICS_SQL, sf_small)
    assert panels == {"summary": dict(zip(columns, rows[0]))}


def test_totals_of_an_empty_shop(spark, tmp_path):
    store = ShopStore(spark, str(tmp_path / "store"), write_history(spark, tmp_path / "history"))
    check(store)
    assert rows_of(RunningTotals(store).summary_metrics(AS_OF)) == [(0, 0, 0, 0.0, 0.0, 0, 0, 0.0)]
