"""Build small feed envelopes for tests. All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from cartwheel import schemas

BASE_TS = dt.datetime(2026, 12, 1, 12, 0, 0)


def event(event_id: str, event_type: str = "page_view", **extra) -> dict:
    body = {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp": "2026-12-01T11:59:00.123456",
        "user_id": "USER001",
        "session_id": "S1",
    }
    body.update(extra)
    return body


def product(pid: str = "P1", name: str = "Lamp", category: str = "Home", price=10.0) -> dict:
    return {"id": pid, "name": name, "category": category, "price": price}


def envelopes(spark, values: list, start: dt.datetime = BASE_TS, partition: int = 0):
    """One envelope per value (dict -> JSON text, str kept as is), one second apart."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, (dict, list)) else v
        key = v.get("event_id") if isinstance(v, dict) else None
        rows.append((key, text, partition, i, start + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def empty_tables(spark) -> dict:
    return {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLE_SCHEMAS.items()}
