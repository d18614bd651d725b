"""Who the shop's customers are, and copies of their events that do not tell."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.frames import stored
from cartwheel.functions.graphs import components
from cartwheel.operators import ingest

ANONYMOUS = "guest"


def customer_identities(events: DataFrame) -> DataFrame:
    """Each user id with the smallest id of its customer and the number of that customer's ids.

    Ids seen in one session belong to one customer, and so do ids that are
    connected through others. The anonymous user connects nobody and has no row.
    Each id of a session is linked to the session's smallest id only, so a
    session with many ids gives as many links, not all pairs.
    """
    seen = events.where(F.col("user_id") != ANONYMOUS).select("session_id", "user_id").distinct()
    first = seen.groupBy("session_id").agg(F.min("user_id").alias("a"))
    roots = components(seen.join(first, "session_id").select("a", F.col("user_id").alias("b")))
    groups = stored(seen.select("user_id").distinct().join(roots.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("root", "user_id").alias("root")), "customers")
    customers = groups.groupBy("root").agg(F.min("user_id").alias("customer_id"), F.count(F.lit(1)).alias("user_ids"))
    return groups.join(customers, "root").select("user_id", "customer_id", "user_ids")


def keyed_token(text: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of a text as hex digits, under a key of its own for each purpose."""
    key = hmac.digest(secret.encode(), purpose.encode(), hashlib.sha256).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def anonymised_events(classified: DataFrame, secret: str) -> DataFrame:
    """The first accepted message of each event id, with tokens for user and session and without other personal data.

    Whoever knows the secret can compute the token of an id. Spark's plans and
    event logs hold keys derived from it, so keep them as safe as the secret.
    """
    kept = {
        "user_token": keyed_token(F.col("user_id"), secret, "user"),
        "session_token": keyed_token(F.col("session_id"), secret, "session"),
        **{name: F.col(name) for name in ("event_type", "ts", "product_id")},
        "category": F.col("product_category"), "price": F.col("product_price"),
        **{name: F.col(name) for name in ("quantity", "total_amount", "payment_method")},
        "country": F.col("shipping_address.country"), "state": F.col("shipping_address.state"),
    }
    rows = classified.where("accepted").select("event_id", *(c.alias(name) for name, c in kept.items()), *ingest.ARRIVAL_ORDER)
    return ingest.first_per_key(rows, "event_id", list(kept)).drop("event_id")


# Reference SQL (DuckDB dialect): ids reach each other over any number of shared sessions.
CUSTOMER_IDENTITIES_SQL = ingest.INGEST_EVENTS_SQL.replace("WITH env", "WITH RECURSIVE env", 1).replace(
    "SELECT * FROM firsts f", ", added AS (SELECT * FROM firsts f", 1) + """),
seen AS (SELECT DISTINCT session_id, user_id FROM (SELECT session_id, user_id FROM shop_events UNION ALL
                                                   SELECT session_id, user_id FROM added) WHERE user_id <> 'guest'),
linked AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM seen a JOIN seen b USING (session_id)),
reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a)
SELECT a AS user_id, min(b) AS customer_id, count(*)::BIGINT AS user_ids FROM reached GROUP BY a
"""
