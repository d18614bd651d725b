"""A replay-safe, batch-committed Parquet store for the merged shop tables.

Layout below `root` (a folder in the cluster's shared storage):

    <table>/write=<batch id>~<attempt>/part-*.parquet   rows one attempt added
    _commits/write=<batch id>~<attempt>/part-*.parquet  one row per committed attempt
    _keys/                                              an index of the stored keys

The stored history (a folder of shop tables) is the read-only base; every
ingest batch writes its rows for each table into folders of its own and then
writes its commit row last. Readers consider committed attempts only, so all
rows of an event (event, product, transaction, counter delta) appear
together or not at all. Nothing is ever overwritten or deleted: a batch that
failed half-way is simply written again as a new attempt, and the partial
attempt stays invisible. A batch id that already committed is skipped, so a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.columns import as_timestamp
from cartwheel.operators import feed, ingest
from cartwheel.sources.key_index import KeyIndex
from cartwheel.sources.tables import ShopTables, read_or_empty

# A derived per-batch table: receives the rows the batch added, per table, and
# its checked messages under "messages".
Derivation = Callable[[dict[str, DataFrame]], DataFrame]

WRITE = "write"
SEPARATOR = "~"

STATS = T.StructType([
    T.StructField("received", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("first_ingest_ts", schemas.TS),
    T.StructField("last_ingest_ts", schemas.TS),
    T.StructField("started_at", schemas.TS),
])
COMMITS = T.StructType([T.StructField("committed_at", schemas.TS)])
COUNTER_DELTAS = T.StructType([
    T.StructField("metric_name", schemas.STR),
    T.StructField("metric_date", schemas.DATE),
    T.StructField("metric_value", schemas.COUNTER),
])
RECOVERED = T.StructType([T.StructField("partition", schemas.INT), T.StructField("offset", schemas.LONG)])
MESSAGE = ["partition", "offset"]

TABLES = {
    "events": schemas.EVENTS,
    "products": schemas.PRODUCTS,
    "transactions": schemas.TRANSACTIONS,
    "counter_deltas": COUNTER_DELTAS,
    "quarantine": schemas.QUARANTINE,
    "recovered": RECOVERED,
    "ingest_stats": STATS,
    "_commits": COMMITS,
}
KEYS = {"events": "event_id", "products": "product_id", "transactions": "transaction_id"}
# So many batches are looked through in full before their keys are indexed.
INDEX_AFTER = 16
HISTORY = {"events": "shop_events", "products": "shop_products", "transactions": "shop_transactions"}

# What the merge needs of a classified message.
KEPT = ["partition", "offset", "ingest_ts", "envelope_key", "value", "reasons", "accepted", "event_id", "event_type", "ts",
        "user_id", "session_id", "has_product", "product_id", "product_name", "product_category", "product_price",
        "quantity", "quantity_present", "total_amount", "amount_present", "payment_method"]


def _not_indexed(writes: list[str], runs: list[Row]) -> list[str]:
    return sorted(set(writes).difference(*(run.writes for run in runs)))


def _with_write(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(WRITE, T.StringType())])


def batch_of(write_key: str) -> str:
    return write_key.split(SEPARATOR, 1)[0]


class ShopStore:
    """Stored shop tables: a read-only history plus committed ingest batches."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = ShopTables(base_dir)
        self.index = KeyIndex(spark, f"{self.root}/_keys")

    # Layout and commits.

    def _path(self, table: str, write_key: str | None = None) -> str:
        path = f"{self.root}/{table}"
        return path if write_key is None else f"{path}/{WRITE}={write_key}"

    def _scan(self, path: str, schema: T.StructType) -> DataFrame:
        """Read a write-partitioned folder."""
        return read_or_empty(self.spark, path, _with_write(schema))

    def committed_writes(self) -> list[str]:
        """The committed attempt of every committed batch, as write keys.

        One short row per batch is read at planning time; should two attempts
        of one batch ever both commit, the smaller key counts.
        """
        keys = [r[WRITE] for r in self._scan(self._path("_commits"), COMMITS).select(WRITE)
                .distinct().collect()]
        chosen: dict[str, str] = {}
        for key in sorted(keys):
            chosen.setdefault(batch_of(key), key)
        return sorted(chosen.values())

    def committed_batches(self) -> list[str]:
        return sorted(batch_of(k) for k in self.committed_writes())

    def is_committed(self, batch_id: str) -> bool:
        return batch_id in self.committed_batches()

    def _write_key(self, batch_id: str, writes: list[str] | None = None) -> str:
        for key in self.committed_writes() if writes is None else writes:
            if batch_of(key) == batch_id:
                return key
        raise KeyError(f"batch {batch_id} is not committed")

    def _committed_rows(self, path: str, schema: T.StructType, writes: list[str] | None) -> DataFrame:
        writes = self.committed_writes() if writes is None else writes
        rows = self._scan(path, schema).where(F.col(WRITE).isin(writes))
        batch = F.split_part(F.col(WRITE), F.lit(SEPARATOR), F.lit(1))
        return rows.withColumn("batch_id", batch).drop(WRITE)

    def added(self, table: str, writes: list[str] | None = None) -> DataFrame:
        """Rows that committed batches added to `table`, with their batch id.

        The committed write keys are a static filter on the partition column,
        so partial attempts are never listed or opened.
        """
        return self._committed_rows(self._path(table), TABLES[table], writes)

    def batch_rows(self, table: str, batch_id: str) -> DataFrame:
        """Rows one committed batch added to a table."""
        return self.spark.read.schema(TABLES[table]).parquet(self._path(table, self._write_key(batch_id)))

    def derived(self, name: str, schema: T.StructType, writes: list[str] | None = None) -> DataFrame:
        """Committed batches' rows of a derived table (empty if none yet)."""
        return self._committed_rows(f"{self.root}/derived/{name}", schema, writes)

    # Merged tables: distinct history plus committed additions.

    def stored_keys(self, table: str, key: str, writes: list[str] | None = None, near: DataFrame | None = None) -> DataFrame:
        """Every stored value of a table's key (history and committed batches).

        With `near`, a few keys in a column of that name, only indexed keys that
        could equal one of them are read, and what is not indexed yet in full.
        Repeats are harmless to the anti join that consumes it, so nothing is
        deduplicated here.
        """
        writes = self.committed_writes() if writes is None else writes
        runs = [] if near is None else self.index.runs(table)
        found = [self.index.near(run, near.select(key)) for run in runs]
        if not any(run.history for run in runs):
            found.append(self.base.read(self.spark, HISTORY[table], verify=False).select(key))
        found.append(self.added(table, _not_indexed(writes, runs)).select(key))
        return reduce(DataFrame.unionByName, found)

    def index_keys(self, least: int = 1) -> None:
        """Index the stored keys of all batches since the last time, if there are at least `least`, and the history once."""
        writes = self.committed_writes()
        for table, key in KEYS.items():
            runs = self.index.runs(table)
            new = _not_indexed(writes, runs)
            if len(new) >= least:
                keys = self.added(table, new).select(key)
                history = not any(run.history for run in runs)
                if history:
                    keys = keys.unionByName(self.base.read(self.spark, HISTORY[table], verify=False).select(key))
                self.index.add(table, keys, new, history)

    def events(self, writes: list[str] | None = None) -> DataFrame:
        base = self.base.events(self.spark).distinct()
        return base.unionByName(self.added("events", writes).drop("batch_id"))

    def products(self, writes: list[str] | None = None) -> DataFrame:
        base = self.base.products(self.spark)
        return base.unionByName(self.added("products", writes).drop("batch_id"))

    def transactions(self, writes: list[str] | None = None) -> DataFrame:
        base = self.base.transactions(self.spark).distinct()
        return base.unionByName(self.added("transactions", writes).drop("batch_id"))

    def counter(self, writes: list[str] | None = None) -> DataFrame:
        deltas = self.added("counter_deltas", writes).drop("batch_id")
        return ingest.merge_counter(self.base.metrics(self.spark), deltas)

    def quarantine(self, writes: list[str] | None = None) -> DataFrame:
        """Rejected messages that were not recovered since, once each."""
        writes = self.committed_writes() if writes is None else writes
        return self.added("quarantine", writes).drop("batch_id").join(self.added("recovered", writes), MESSAGE, "left_anti")

    def ingest_stats(self, writes: list[str] | None = None) -> DataFrame:
        """Per committed batch: received, accepted, success %, running received
        total (rejects included), and how fast the batch was merged.

        The running total is a window over one row per batch, in commit order.
        """
        stats = self.added("ingest_stats", writes)
        commits = self.added("_commits", writes)
        rows = stats.join(commits, "batch_id")
        running = Window.orderBy("committed_at", "batch_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("committed_at")) / F.lit(1e6)
        return rows.select(
            "batch_id", "received", "accepted",
            (F.rint(F.col("accepted") / F.col("received") * 1000.0) / 10.0).alias("success_pct"),
            F.sum("received").over(running).alias("running_received"),
            "first_ingest_ts", "last_ingest_ts", "started_at", "committed_at",
            F.try_divide(F.col("received").cast("double"), seconds).alias("messages_per_second"),
        )

    # Writing one batch.

    def merge_batch(self, messages: DataFrame, batch_id: str,
                    derived: dict[str, Derivation] | None = None) -> bool:
        """Merge one batch of raw feed messages; False if it was already committed.

        Acceptance is decided once per message; each table then keeps the
        first accepted row per key among keys not in any committed batch or
        the history, and the quarantine each rejected message it lacks. The
        attempt's folders are written first and its commit row last. `derived`
        adds per-batch tables computed from the rows this batch added (for
        example running report contributions); they are written before the
        commit too, so they become visible with the batch.
        """
        started = _now()
        return self._merge(lambda writes: feed.classify_feed(messages), batch_id, derived, {
            "quarantine": lambda classified, writes: feed.quarantined(classified).distinct().join(
                self.added("quarantine", writes), MESSAGE, "left_anti"),
            "ingest_stats": lambda classified, writes: _batch_stats(classified, started),
        })

    def recover_rejects(self, batch_id: str, derived: dict[str, Derivation] | None = None) -> bool:
        """Merge the quarantined messages whose product the catalogue completes.

        They leave the quarantine with the batch's commit. The ingest
        statistics have counted them already and stay as they are.
        """
        return self._merge(
            lambda writes: feed.repair_products(self.quarantine(writes), self.products(writes)), batch_id, derived,
            {"recovered": lambda classified, writes: classified.select(*MESSAGE).distinct()})

    def _merge(self, classify: Callable[[list[str]], DataFrame], batch_id: str, derived: dict[str, Derivation] | None,
               others: dict[str, Callable[[DataFrame, list[str]], DataFrame]]) -> bool:
        if SEPARATOR in batch_id:
            raise ValueError(f"batch ids may not contain {SEPARATOR!r}")
        writes = self.committed_writes()
        if batch_id in {batch_of(k) for k in writes}:
            return False
        key = f"{batch_id}{SEPARATOR}{uuid.uuid4().hex[:12]}"
        # Accepted messages go on without their text.
        classified = classify(writes).withColumn("value", F.when(~F.col("accepted"), F.col("value"))).select(*KEPT).persist()
        try:
            # Jobs that start together would each classify the messages on executors of their own.
            classified.count()
            firsts = {"events": ingest.first_events, "products": ingest.first_products, "transactions": ingest.first_transactions}
            # The table writes are independent jobs; submitting them together
            # lets their small stages share the executors. The commit row is
            # written only after every one of them has succeeded.
            _run_together([
                (lambda t=table, f=first_rows: self._write_new_rows(key, t, f(classified), KEYS[t], writes))
                for table, first_rows in firsts.items()
            ])
            # Later outputs read the attempt's written rows back: no recomputation
            # of the anti joins, and a lost executor re-reads files, not lineage.
            added = {t: self.spark.read.schema(TABLES[t]).parquet(self._path(t, key)) for t in firsts}
            later = [lambda: self._write(key, "counter_deltas", ingest.counter_deltas(added["events"]))]
            for table, rows in others.items():
                later.append(lambda t=table, r=rows: self._write(key, t, r(classified, writes)))
            for name, derive in (derived or {}).items():
                later.append(lambda n=name, d=derive: d(added | {"messages": classified}).write.parquet(
                    f"{self.root}/derived/{n}/{WRITE}={key}"))
            _run_together(later)
            self._write_commit(key)
        finally:
            classified.unpersist()
        self.index_keys(INDEX_AFTER)
        return True

    def _write_new_rows(self, write_key: str, table: str, firsts: DataFrame, key: str, writes: list[str]) -> None:
        """Write the first rows whose key is not stored yet.

        The first rows (one per key) are cached before the key check is
        planned, so Spark knows their size when it chooses how to join.
        """
        firsts = firsts.persist()
        try:
            firsts.count()
            self._write(write_key, table, ingest.not_stored(firsts, self.stored_keys(table, key, writes, firsts), key))
        finally:
            firsts.unpersist()

    def _write(self, write_key: str, table: str, rows: DataFrame) -> None:
        rows.select(*TABLES[table].fieldNames()).write.parquet(self._path(table, write_key))

    def _write_commit(self, write_key: str) -> None:
        row = self.spark.range(1).select(as_timestamp(_now()).alias("committed_at"))
        row.coalesce(1).write.parquet(self._path("_commits", write_key))


def _now() -> dt.datetime:
    """The UTC time, whatever the session's zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _run_together(actions: list[Callable[[], None]]) -> None:
    """Run independent Spark actions from concurrent driver threads and
    re-raise the first failure once all have finished."""
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
    for future in futures:
        future.result()


def _batch_stats(classified: DataFrame, started: dt.datetime) -> DataFrame:
    envelopes = classified.select("partition", "offset", "ingest_ts", "accepted").distinct()
    return envelopes.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("accepted").alias("accepted"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        as_timestamp(started).alias("started_at"),
    ).where(F.col("received") > 0)


def day_batch_id(day: dt.date) -> str:
    return f"day-{day.isoformat()}"


def compact_store(store: ShopStore, folder: str, derived: dict[str, T.StructType] | None = None) -> ShopStore:
    """Fold a store into a new history and a fresh store over it.

    A long-running stream leaves one folder per table per micro-batch and one
    commit folder per batch; listing them grows without end. Compaction
    writes, below the new `folder` (which must not exist yet):

    - `history/`: the merged events, products, transactions and counter as
      plain shop tables, the read-only history of the new store;
    - `store/`: one consolidated write holding the quarantine and the named
      derived tables, plus the commit row and the statistics of every batch,
      so a batch that is replayed on the new store is still skipped and the
      running totals keep their order.

    The old store is left untouched; switch readers and writers to the
    returned store once this returns.
    """
    spark = store.spark
    history = f"{folder.rstrip('/')}/history"
    root = f"{folder.rstrip('/')}/store"
    writes = store.committed_writes()
    store.events(writes).write.parquet(f"{history}/shop_events.parquet")
    store.products(writes).write.parquet(f"{history}/shop_products.parquet")
    store.transactions(writes).write.parquet(f"{history}/shop_transactions.parquet")
    store.counter(writes).select(
        "metric_name", "metric_value", "metric_date",
        as_timestamp(_now()).alias("created_at"),
    ).write.parquet(f"{history}/shop_metrics.parquet")

    compacted = ShopStore(spark, root, history)
    key = f"compacted{SEPARATOR}{uuid.uuid4().hex[:12]}"
    for table in ("quarantine", "recovered"):
        compacted._write(key, table, store.added(table, writes))
    for name, schema in (derived or {}).items():
        store.derived(name, schema, writes).drop("batch_id").write.parquet(
            f"{root}/derived/{name}/{WRITE}={key}")
    for table in ("_commits", "ingest_stats"):
        carried = store.added(table, writes).withColumn(WRITE, F.concat("batch_id", F.lit(f"{SEPARATOR}carried")))
        carried.drop("batch_id").repartition(WRITE).write.partitionBy(WRITE).parquet(compacted._path(table))
    compacted._write_commit(key)
    return compacted
