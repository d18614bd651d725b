"""Declared schemas, stored-column widths and the wire event's required keys.

Every reader in the package uses these schemas instead of inference, so a
file written with another layout fails loudly rather than loading as nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
COUNTER = T.DecimalType(15, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One delivered feed message: the broker envelope around the JSON text.
ENVELOPE = _struct(
    ("key", STR),
    ("value", STR),
    ("partition", INT),
    ("offset", LONG),
    ("ingest_ts", TS),
)

# Stored tables.
EVENTS = _struct(
    ("event_id", STR),
    ("event_type", STR),
    ("ts", TS),
    ("user_id", STR),
    ("session_id", STR),
    ("created_at", TS),
)
PRODUCTS = _struct(
    ("product_id", STR),
    ("product_name", STR),
    ("category", STR),
    ("price", MONEY),
    ("created_at", TS),
)
TRANSACTIONS = _struct(
    ("transaction_id", STR),
    ("event_id", STR),
    ("product_id", STR),
    ("quantity", INT),
    ("total_amount", MONEY),
    ("payment_method", STR),
    ("ts", TS),
    ("created_at", TS),
)
REFUNDS = _struct(
    ("refund_id", STR),
    ("transaction_id", STR),
    ("amount", MONEY),
    ("ts", TS),
    ("created_at", TS),
)
METRICS = _struct(
    ("metric_name", STR),
    ("metric_value", COUNTER),
    ("metric_date", DATE),
    ("created_at", TS),
)
SEED_CATALOGUE = _struct(
    ("product_id", STR),
    ("product_name", STR),
    ("category", STR),
    ("price", MONEY),
)

SHIPPING_ADDRESS = _struct(
    ("street", STR),
    ("city", STR),
    ("state", STR),
    ("zip_code", STR),
    ("country", STR),
)

# The keys of a wire event.
WIRE_FIELDS = (
    "event_id",
    "event_type",
    "timestamp",
    "user_id",
    "session_id",
    "product",
    "ip_address",
    "user_agent",
    "search_query",
    "results_count",
    "quantity",
    "total_amount",
    "payment_method",
    "shipping_address",
    "page_url",
    "referrer",
)

# The decoded, flattened wire event (one row per distinct envelope).
DECODED = _struct(
    ("partition", INT),
    ("offset", LONG),
    ("ingest_ts", TS),
    ("key", STR),
    ("event_id", STR),
    ("event_type", STR),
    ("ts", TS),
    ("user_id", STR),
    ("session_id", STR),
    ("product_id", STR),
    ("product_name", STR),
    ("product_category", STR),
    ("product_price", MONEY),
    ("quantity", INT),
    ("total_amount", MONEY),
    ("payment_method", STR),
    ("ip_address", STR),
    ("user_agent", STR),
    ("search_query", STR),
    ("results_count", INT),
    ("page_url", STR),
    ("referrer", STR),
    ("shipping_address", SHIPPING_ADDRESS),
)

# A rejected message kept aside, with the rules it broke.
QUARANTINE = _struct(
    ("partition", INT),
    ("offset", LONG),
    ("ingest_ts", TS),
    ("key", STR),
    ("value", STR),
    ("reasons", T.ArrayType(STR)),
)

# Keys every wire event must carry (presence only; their values may be null).
REQUIRED_KEYS = ("event_id", "event_type", "timestamp", "user_id", "session_id")

# Widths of the stored text columns, in characters.
WIDTHS = {
    "event_id": 100,
    "user_id": 100,
    "session_id": 100,
    "event_type": 50,
    "product_id": 100,
    "category": 100,
    "product_name": 255,
    "transaction_id": 100,
    "payment_method": 50,
}

# A transaction id is this prefix plus the event id, and must fit its width.
TRANSACTION_PREFIX = "TXN_"
PURCHASE_EVENT_ID_MAX = WIDTHS["transaction_id"] - len(TRANSACTION_PREFIX)

TOTAL_EVENTS_METRIC = "total_events"

TABLE_SCHEMAS = {
    "event_messages": ENVELOPE,
    "shop_events": EVENTS,
    "shop_products": PRODUCTS,
    "shop_transactions": TRANSACTIONS,
    "shop_refunds": REFUNDS,
    "shop_metrics": METRICS,
    "seed_catalogue": SEED_CATALOGUE,
}
