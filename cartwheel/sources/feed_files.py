"""Feed files: reading a feed as a stream, and encoding events as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas

WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to feed files from the earliest file, declared schema.

    Files are taken oldest first; every row is delivered as stored. `path` is a
    folder, or a pattern such as `feed.parque[t]`, which also finds a single
    file (Spark takes a plain path for a folder).
    """
    reader = spark.readStream.schema(schemas.ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*schemas.ENVELOPE.fieldNames())


def read_kafka_feed(spark: SparkSession, servers: str, topic: str,
                    max_messages_per_batch: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset as feed envelopes.

    `max_messages_per_batch` caps each micro-batch. Needs the Kafka connector
    on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_messages_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"),
    )


def publish_events(events: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Encode stored events as wire JSON messages keyed by event id.

    Purchases carry quantity, amount and payment method from their first
    transaction (by transaction id) and the catalogue product when known.
    Null fields are omitted; timestamps keep microseconds, money its cents.
    """
    distinct = events.distinct()
    first_tx = (
        transactions.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min_by(F.struct("product_id", "quantity", "total_amount", "payment_method"),
                      F.col("transaction_id")).alias("tx"))
        .select("event_id", "tx.*")
    )
    catalogue = products.select(
        "product_id",
        F.struct(F.col("product_id").alias("id"), F.col("product_name").alias("name"),
                 "category", "price").alias("product"))
    purchases = first_tx.join(catalogue, "product_id", "left")
    joined = distinct.join(purchases, "event_id", "left")
    body = F.struct(
        "event_id", "event_type",
        F.date_format("ts", WIRE_TIMESTAMP_FORMAT).alias("timestamp"),
        "user_id", "session_id", "product", "quantity", "total_amount", "payment_method",
    )
    return joined.select(F.col("event_id").alias("key"), F.to_json(body).alias("value"))


def write_messages(messages: DataFrame, folder: str) -> None:
    """Write (key, value) messages as JSON lines to a new folder."""
    messages.write.json(folder)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) messages to Kafka, acknowledged by all replicas."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())
