"""Decoding and checking the raw feed.

A feed message is an envelope (key, value, partition, offset, ingest_ts)
around the UTF-8 JSON text of one shop event. The text is parsed once, with
every wire field as a VARIANT: it tells an absent key from an explicit null and
a number from a text that looks like one. Typed values come from `try_cast`, so
a malformed field that is never stored cannot reject the event, and a malformed
stored field is caught by a rule.

Everything here is a narrow, row-local projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.columns import sanitize_text

# A wire timestamp: ISO date and time, optional fraction, optional zone suffix.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?\z"
ZONE_SUFFIX = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}
# Fields of which only the text matters; the others tell null from absent, or a number from a text.
PLAIN_TEXTS = ("ip_address", "user_agent", "search_query", "payment_method", "page_url", "referrer")
WIRE_EVENT = "ARRAY<STRUCT<" + ", ".join(
    f"`{name}`: {'STRING' if name in PLAIN_TEXTS else 'VARIANT'}" for name in schemas.WIRE_FIELDS) + ", _seal: STRING>>"

NUL = "\x00"


def wire_timestamp(text: Column) -> Column:
    """Wire timestamp text -> TIMESTAMP_NTZ read as local date-time.

    Any zone suffix (Z, +03:00, -0500) is dropped, not applied. Text that is
    not an ISO date-time, or names an impossible date, gives null.
    """
    local = F.regexp_replace(text, ZONE_SUFFIX, "")
    return F.when(text.rlike(ISO_DATETIME), (local).try_cast("timestamp_ntz"))


def _once(*columns: Column) -> Column:
    """Evaluate expressions once per row behind a one-row generator.

    Later filters and projections then refer to the generated attributes
    instead of inlining (and re-evaluating) the parse at every reference.
    """
    return F.inline(F.array(F.struct(*columns)))


def parse_objects(messages: DataFrame) -> DataFrame:
    """Attach `_object`, true only for a strict JSON object, and `_e`, the
    object's wire fields, null where their keys are absent."""
    # As the first of two members of a list, a text that goes on after its own
    # object breaks the list or changes its length or its last member.
    seal = F.xxhash64("value").cast("string")
    listed = F.concat(F.lit("["), F.col("value"), F.lit(',{"_seal":"'), seal, F.lit('"}]'))
    parsed = messages.select("key", "value", "partition", "offset", "ingest_ts",
                             _once(F.from_json(listed, WIRE_EVENT, STRICT_JSON).alias("_list"), seal.alias("_seal")))
    first, last = (F.get("_list", F.lit(i)) for i in (0, 1))
    whole = F.coalesce((F.size("_list") == 2) & (last["_seal"] == F.col("_seal")) & first.isNotNull(), F.lit(False))
    return parsed.select("key", "value", "partition", "offset", "ingest_ts", whole.alias("_object"), F.when(whole, first).alias("_e"))


def parse_feed(messages: DataFrame) -> DataFrame:
    """Attach the parsed wire event to each envelope.

    Adds to `parse_objects` `_w` (every field as text), `_n` (those that are
    numbers, typed), `_p` (the product's fields, null unless it is a JSON
    object), `_price` (its price), `_ts` (the parsed timestamp) and `_product`
    (a product is present, neither null nor {}).
    """
    texts = F.struct(*[F.col(f"_e.{name}").cast("string").alias(name) for name in schemas.WIRE_FIELDS])
    product = F.try_variant_get("_e.product", "$", "STRUCT<id: STRING, name: STRING, category: STRING, price: VARIANT>")
    empty = F.col("_p").isNotNull() & (F.col("_w.product") == "{}")
    numbers = F.struct(_whole_number("quantity"), _money(F.col("_e.total_amount")).alias("total_amount"), _whole_number("results_count"))
    return parse_objects(messages).select(
        "*", _once(texts.alias("_w"), numbers.alias("_n"), product.alias("_p"), wire_timestamp(F.col("_e.timestamp").cast("string")).alias("_ts"))).select(
        "*", _once(_money(F.col("_p.price")).alias("_price"), (F.col("_w.product").isNotNull() & ~empty).alias("_product")))


def is_text(name: str) -> Column:
    """The wire field is a JSON text, not a number or anything else."""
    return F.coalesce(F.schema_of_variant(F.from_json("value", f"{name} VARIANT")[name]) == "STRING", F.lit(False))


def has_key(name: str) -> Column:
    return F.col(f"_e.{name}").isNotNull()


def _product_present() -> Column:
    """`product` is present and is neither null nor the empty object."""
    return F.col("_product")


def _product_is_object() -> Column:
    return F.col("_product") & F.col("_p").isNotNull()


def _number(value: Column, kind: str) -> Column:
    """A JSON number as `kind`; null for text and what is out of range."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast("string").try_cast(kind))


def _whole_number(name: str) -> Column:
    """A wire number as INT; null for text, fractions and what is out of range."""
    value = _number(F.col(f"_e.{name}"), "decimal(38,9)")
    return F.when(value == F.floor(value), value.try_cast("int")).alias(name)


def _money(value: Column) -> Column:
    """A JSON number as DECIMAL(10,2); null for text and what is out of range."""
    return _number(value, "decimal(10,2)")


def typed_columns() -> list[Column]:
    """The decoded wire event, typed, from the columns `parse_feed` adds."""
    w = "_w."
    p = "_p."
    product_object = _product_is_object()

    def product_field(name: str) -> Column:
        return F.when(product_object, F.col(p + name))

    return [
        F.col("partition"),
        F.col("offset"),
        F.col("ingest_ts"),
        F.nullif(F.col("key"), F.lit("")).alias("key"),
        F.col(w + "event_id").alias("event_id"),
        F.col(w + "event_type").alias("event_type"),
        F.col("_ts").alias("ts"),
        F.col(w + "user_id").alias("user_id"),
        F.col(w + "session_id").alias("session_id"),
        product_field("id").alias("product_id"),
        product_field("name").alias("product_name"),
        product_field("category").alias("product_category"),
        F.when(product_object, F.col("_price")).alias("product_price"),
        F.col("_n.quantity").alias("quantity"),
        F.col("_n.total_amount").alias("total_amount"),
        F.col(w + "payment_method").alias("payment_method"),
        F.col(w + "ip_address").alias("ip_address"),
        F.col(w + "user_agent").alias("user_agent"),
        F.col(w + "search_query").alias("search_query"),
        F.col("_n.results_count").alias("results_count"),
        F.col(w + "page_url").alias("page_url"),
        F.col(w + "referrer").alias("referrer"),
        F.try_variant_get("_e.shipping_address", "$", schemas.SHIPPING_ADDRESS.simpleString()).alias("shipping_address"),
    ]


def reject_reasons() -> Column:
    """Every rule a parsed message breaks, as an array of short codes.

    Empty means the event is accepted. The rules are exactly what storing it
    would violate: required keys, the timestamp, stored widths and NULs, an
    incomplete or out-of-range product, and for a purchase with a product the
    transaction's id width and its quantity, amount and payment fields.
    """
    w = "_w."
    checks: list[tuple[Column, str]] = []
    for name in schemas.REQUIRED_KEYS:
        checks.append((~has_key(name), f"missing {name}"))
        checks.append((has_key(name) & F.col(w + name).isNull(), f"null {name}"))
    ts_text = F.col(w + "timestamp")
    checks.append((ts_text.isNotNull() & F.col("_ts").isNull(), "bad timestamp"))
    product = _product_present()
    p = "_p."
    price_text = F.col(p + "price").cast("string")
    product_rules = [
        (~_product_is_object(), "product not an object"),
        (F.col(p + "id").isNull(), "product id missing"),
        (F.col(p + "name").isNull(), "product name missing"),
        (F.col(p + "category").isNull(), "product category missing"),
        (price_text.isNull(), "product price missing"),
        (price_text.isNotNull() & F.col("_price").isNull(),
         "product price out of range"),
    ]
    for cond, reason in product_rules:
        checks.append((product & cond, reason))

    purchase = (F.col(w + "event_type") == F.lit("purchase")) & product
    quantity_text = F.col(w + "quantity")
    amount_text = F.col(w + "total_amount")
    purchase_rules = [
        (has_key("quantity") & quantity_text.isNull(), "null quantity"),
        (quantity_text.isNotNull() & F.col("_n.quantity").isNull(), "quantity out of range"),
        (has_key("total_amount") & amount_text.isNull(), "null total_amount"),
        (amount_text.isNotNull() & F.col("_n.total_amount").isNull(),
         "total_amount out of range"),
    ]
    for cond, reason in purchase_rules:
        checks.append((purchase & cond, reason))

    # The stored texts are checked as a list, which keeps the generated code small enough to be compiled.
    def stored(name: str, text: Column, width: int | Column, only_if: Column | None = None) -> Column:
        text = text if only_if is None else F.when(only_if, text)
        return F.struct(F.lit(name).alias("name"), text.alias("text"), (width if isinstance(width, Column) else F.lit(width)).alias("width"))

    id_width = F.when(purchase, schemas.PURCHASE_EVENT_ID_MAX).otherwise(schemas.WIDTHS["event_id"])
    texts = F.array(
        stored("event_id", F.col(w + "event_id"), id_width),
        *[stored(name, F.col(w + name), schemas.WIDTHS[name]) for name in ("event_type", "user_id", "session_id")],
        *[stored(f"product {name}", F.col(p + name), schemas.WIDTHS[width], product)
          for name, width in (("id", "product_id"), ("name", "product_name"), ("category", "category"))],
        stored("payment_method", F.col(w + "payment_method"), schemas.WIDTHS["payment_method"], purchase))
    named = lambda wrong, reason: F.transform(F.filter(texts, wrong), lambda x: F.concat(x["name"], F.lit(reason)))
    rules = F.concat(F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks])),
                     named(lambda x: F.length(x["text"]) > x["width"], " too long"), named(lambda x: F.contains(x["text"], F.lit(NUL)), " holds NUL"))
    return (
        F.when(F.col("value").isNull(), F.array(F.lit("value is null")))
        .when(~F.col("_object"), F.array(F.lit("not a JSON object")))
        .otherwise(rules)
    )


def classify_feed(messages: DataFrame) -> DataFrame:
    """Decoded wire events with their reject reasons and acceptance flag.

    One row per delivered message (repeated envelopes are not collapsed here;
    callers that count envelopes drop duplicates on (partition, offset)).
    Adds `reasons`, `accepted`, `has_product` (a non-empty product object),
    `quantity_present`, `amount_present`, the raw `value` and `envelope_key`.
    """
    return classify_parsed(parse_feed(messages))


def classify_parsed(parsed: DataFrame) -> DataFrame:
    """`classify_feed` on what `parse_feed` gives."""
    return parsed.select(
        *typed_columns(),
        F.col("value"),
        F.col("key").alias("envelope_key"),
        _once(reject_reasons().alias("reasons")),
        _product_is_object().alias("has_product"),
        has_key("quantity").alias("quantity_present"),
        has_key("total_amount").alias("amount_present"),
    ).withColumn("accepted", F.size("reasons") == 0)


def repair_products(rejected: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected messages that the catalogue makes acceptable, classified anew.

    A name, category or price that a message's product lacks is taken from the
    catalogue's row with its id. Values that are there stay, so a message with
    any other fault gives no row.
    """
    known = products.select(F.col("product_id").alias("_id"), F.struct(
        F.col("product_name").alias("name"), "category", F.col("price").cast("string").alias("price")).alias("_stored"))
    found = parse_feed(rejected).join(known, F.col("_p.id") == F.col("_id"))
    fill = lambda name: F.coalesce(F.col(f"_p.{name}"), F.col(f"_stored.{name}")).alias(name)
    lacks_price = F.col("_p.price").cast("string").isNull()
    price = F.when(lacks_price, F.parse_json("_stored.price")).otherwise(F.col("_p.price"))
    completed = F.struct(F.col("_p.id").alias("id"), fill("name"), fill("category"), price.alias("price"))
    known_price = F.when(lacks_price, F.col("_stored.price").cast("decimal(10,2)")).otherwise(F.col("_price"))
    return classify_parsed(found.withColumns({"_p": completed, "_price": known_price})).where("accepted")


def distinct_envelopes(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); rows equal in those two are copies,
    so dropping duplicate rows is enough (a code-generated hash aggregate)."""
    return messages.distinct()


def decode_events(messages: DataFrame) -> DataFrame:
    """Typed, flattened wire events, one per distinct message that is a JSON
    object; nothing is rejected and other messages give no row. Repeated
    envelopes are collapsed on the typed columns, after parsing."""
    return parse_feed(messages).where(F.col("_object")).select(*typed_columns()).distinct()


def validate_events(messages: DataFrame) -> DataFrame:
    """Flag messages lacking any of the five required keys (presence only).

    `missing` lists absent keys in their fixed order and is null when the
    text is not a JSON object at all. Repeated envelopes are identical, so
    they are collapsed after parsing, on the narrow result, which keeps the
    raw text out of the shuffle.
    """
    parsed = parse_objects(messages)
    missing = F.array_compact(
        F.array(*[F.when(~has_key(k), F.lit(k)) for k in schemas.REQUIRED_KEYS]))
    return parsed.select(
        "partition",
        "offset",
        (F.col("_object") & (F.size(missing) == 0)).alias("valid"),
        F.when(F.col("_object"), missing).alias("missing"),
    ).distinct()


def quarantine_events(messages: DataFrame) -> DataFrame:
    """Every distinct message ingest must reject, with its reasons.

    Only rejected messages (a small share) reach the deduplicating shuffle.
    """
    return quarantined(classify_feed(messages)).distinct()


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("accepted")).select(
        "partition", "offset", "ingest_ts", F.col("envelope_key").alias("key"), "value", "reasons")


def sanitize_columns(messages: DataFrame, max_length: int = 255) -> DataFrame:
    """Clean each message's user_agent for storage (see `sanitize_text`)."""
    parsed = parse_objects(messages).where(F.col("_object"))
    return parsed.select(
        "partition", "offset",
        sanitize_text(F.col("_e.user_agent"), max_length).alias("user_agent_clean")).distinct()


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Event ids (texts, not numbers) carried by two or more distinct envelopes, and how many
    different texts those envelopes hold (compared by SHA-256 of the text)."""
    parsed = parse_objects(messages)
    carried = parsed.where(F.col("_object") & (F.schema_of_variant("_e.event_id") == "STRING")).select(
        "partition", "offset", F.col("_e.event_id").cast("string").alias("event_id"), "ingest_ts",
        F.sha2(F.col("value"), 256).alias("digest")).distinct()
    per_id = carried.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("digest").alias("distinct_values"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    return per_id.where(F.col("deliveries") >= 2)


# Reference SQL (DuckDB dialect) for the feed rules, used by the tests as an
# oracle: one row per distinct envelope with its typed fields and whether it
# is rejected. Queries over accepted messages append to this prefix.
CLASSIFIED_FEED_SQL = r"""
WITH env AS (SELECT DISTINCT ON (partition, "offset") * FROM event_messages),
parsed AS (
  SELECT *, CASE WHEN obj THEN value END AS j FROM (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS obj
    FROM env)),
f AS (
  SELECT partition, "offset", ingest_ts, key, value, obj, json_keys(j) AS keys,
         json_extract_string(j, '$.event_id') AS event_id,
         json_extract_string(j, '$.event_type') AS event_type,
         json_extract_string(j, '$.timestamp') AS ts_text,
         json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.session_id') AS session_id,
         json_extract(j, '$.product') AS product,
         json_extract_string(j, '$.quantity') AS quantity_text,
         json_extract_string(j, '$.total_amount') AS amount_text,
         json_extract_string(j, '$.payment_method') AS payment_method
  FROM parsed),
g AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?')
         THEN TRY_CAST(regexp_replace(ts_text, '(Z|z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) END AS ts,
    coalesce(list_contains(keys, 'product') AND json_type(product) <> 'NULL'
             AND NOT (json_type(product) = 'OBJECT' AND len(json_keys(product)) = 0), false) AS has_product_key,
    json_extract_string(product, '$.id') AS product_id,
    json_extract_string(product, '$.name') AS product_name,
    json_extract_string(product, '$.category') AS product_category,
    json_extract_string(product, '$.price') AS price_text,
    coalesce(list_contains(keys, 'quantity'), false) AS quantity_present,
    coalesce(list_contains(keys, 'total_amount'), false) AS amount_present
  FROM f),
classified AS (
  SELECT *, TRY_CAST(price_text AS DECIMAL(10,2)) AS product_price,
         TRY_CAST(quantity_text AS INTEGER) AS quantity,
         TRY_CAST(amount_text AS DECIMAL(10,2)) AS total_amount,
         has_product_key AND json_type(product) = 'OBJECT' AS has_product,
         NOT obj
         OR NOT coalesce(list_contains(keys, 'event_id') AND list_contains(keys, 'event_type')
                         AND list_contains(keys, 'timestamp') AND list_contains(keys, 'user_id')
                         AND list_contains(keys, 'session_id'), false)
         OR event_id IS NULL OR event_type IS NULL OR ts_text IS NULL OR user_id IS NULL
         OR session_id IS NULL OR ts IS NULL
         OR length(event_id) > 100 OR length(user_id) > 100 OR length(session_id) > 100
         OR length(event_type) > 50
         OR contains(event_id, chr(0)) OR contains(event_type, chr(0))
         OR contains(user_id, chr(0)) OR contains(session_id, chr(0))
         OR (has_product_key AND (
               json_type(product) <> 'OBJECT' OR product_id IS NULL OR product_name IS NULL
               OR product_category IS NULL OR price_text IS NULL
               OR TRY_CAST(price_text AS DECIMAL(10,2)) IS NULL
               OR length(product_id) > 100 OR length(product_category) > 100
               OR length(product_name) > 255
               OR contains(product_id, chr(0)) OR contains(product_name, chr(0))
               OR contains(product_category, chr(0))))
         OR (event_type = 'purchase' AND has_product_key AND (
               length(event_id) > 96
               OR (quantity_present AND TRY_CAST(quantity_text AS INTEGER) IS NULL)
               OR (amount_present AND TRY_CAST(amount_text AS DECIMAL(10,2)) IS NULL)
               OR length(payment_method) > 50 OR contains(payment_method, chr(0))))
         AS rejected
  FROM g)
"""

QUARANTINE_KEYS_SQL = CLASSIFIED_FEED_SQL + """
SELECT partition, "offset" FROM classified WHERE coalesce(rejected, false)
"""

DUPLICATE_DELIVERIES_SQL = r"""
WITH env AS (SELECT DISTINCT ON (partition, "offset") * FROM event_messages),
objs AS (SELECT *, json_extract_string(j, '$.event_id') AS event_id FROM (
           SELECT *, CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                          THEN value END AS j FROM env))
SELECT event_id, count(*)::BIGINT AS deliveries, count(DISTINCT value)::BIGINT AS distinct_values,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM objs WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""
