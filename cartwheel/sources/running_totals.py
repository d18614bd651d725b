"""Totals of a store that grow with its batches, so that headline figures need not read all stored rows.

Users are numbered from 1 in the order of their first day, and each date keeps
a bitmap of the numbers seen on it. Bitmaps of several dates or batches
combine to exact distinct counts, which plain counts cannot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_timestamp, in_trailing_window
from cartwheel.functions.frames import ranked
from cartwheel.operators import activity
from cartwheel.operators.sales import distinct_transactions
from cartwheel.sources.store import ShopStore
from cartwheel.sources.tables import read_or_empty

RUNS = "path STRING, level INT, writes ARRAY<STRING>, history BOOLEAN, replaces ARRAY<STRING>"
RUNS_PER_LEVEL = 8
TABLES = {
    "users": "user_id STRING, number BIGINT",
    "days": "date DATE, events BIGINT, purchases BIGINT",
    "seen": "date DATE, bucket BIGINT, users BINARY",
    "sales": "product_id STRING, sales BIGINT, quantity BIGINT, revenue DECIMAL(20,2)",
}
ADD_UP: dict[str, Callable[[DataFrame], DataFrame]] = {
    "users": lambda rows: rows,
    "days": lambda rows: rows.groupBy("date").agg(F.sum("events").alias("events"), F.sum("purchases").alias("purchases")),
    "seen": lambda rows: rows.groupBy("date", "bucket").agg(F.bitmap_or_agg("users").alias("users")),
    "sales": lambda rows: rows.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")),
}


class RunningTotals:
    """Totals of a store's history and batches, in runs below the store's folder.

    `update` adds the batches committed since the last time as a new run. A run
    counts once its row in the list of runs is written, after its tables, so an
    update that was cut off is done again as a whole. As soon as a level has
    RUNS_PER_LEVEL runs, they become one run of the next level; so few runs
    are read however many batches there are. One process at a time may update.

    An update reads the new rows and the table of user numbers, which grows
    with the users and not with their events.
    """

    def __init__(self, store: ShopStore):
        self.spark, self.store = store.spark, store
        self.root = f"{store.root}/_totals"

    def runs(self) -> list[Row]:
        listed = read_or_empty(self.spark, f"{self.root}/runs", RUNS).collect()  # a short row per run
        replaced = {path for run in listed for path in run.replaces}
        return [run for run in listed if run.path not in replaced]

    def read(self, table: str, runs: list[Row] | None = None) -> DataFrame:
        runs = self.runs() if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], TABLES[table])
        return ADD_UP[table](self.spark.read.schema(TABLES[table]).parquet(*[f"{run.path}/{table}" for run in runs]))

    def update(self) -> None:
        """Add what was committed since the last update, and the stored history the first time."""
        runs = self.runs()
        history = not any(run.history for run in runs)
        new = sorted(set(self.store.committed_writes()).difference(*(run.writes for run in runs)))
        if not (new or history):
            return
        events, transactions = (self.store.added(table, new).drop("batch_id") for table in ("events", "transactions"))
        if history:
            events = events.unionByName(self.store.base.events(self.spark).distinct())
            transactions = transactions.unionByName(distinct_transactions(self.store.base.transactions(self.spark)))
        path = self._new_run()
        numbered = self._number(events, runs, f"{path}/users")
        self._write(path, {
            "days": events.groupBy(F.to_date("ts").alias("date")).agg(
                F.count(F.lit(1)).alias("events"), F.count_if(activity.is_purchase()).alias("purchases")),
            "seen": events.select(F.to_date("ts").alias("date"), "user_id").distinct().join(numbered, "user_id").groupBy(
                "date", F.bitmap_bucket_number("number").alias("bucket")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")),
            "sales": transactions.groupBy("product_id").agg(
                F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue")),
        }, (path, 0, new, history, []))
        self._merge_full_levels()

    def _number(self, events: DataFrame, runs: list[Row], path: str) -> DataFrame:
        """Number the users without a number, write them to `path` and return the numbers of all users of `events`."""
        known, first_days = self.read("users", runs), events.groupBy("user_id").agg(F.min("ts").alias("first"))
        fresh = ranked(first_days.join(known, "user_id", "left_anti"), ["first", "user_id"])
        fresh.select("user_id", (F.col("rank") + known.count()).alias("number")).write.parquet(path)
        return known.join(first_days.select("user_id"), "user_id", "left_semi").unionByName(
            self.spark.read.schema(TABLES["users"]).parquet(path))

    def _merge_full_levels(self) -> None:
        for level in count():
            runs = [run for run in self.runs() if run.level == level]
            if len(runs) < RUNS_PER_LEVEL:
                return
            path = self._new_run()
            self._write(path, {table: self.read(table, runs) for table in TABLES},
                        (path, level + 1, sorted({write for run in runs for write in run.writes}),
                         any(run.history for run in runs), [run.path for run in runs]))

    def _new_run(self) -> str:
        return f"{self.root}/run-{uuid.uuid4().hex[:12]}"

    def _write(self, path: str, tables: dict[str, DataFrame], run: tuple) -> None:
        for table, rows in tables.items():
            rows.write.parquet(f"{path}/{table}")
        self.spark.createDataFrame([run], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    # Figures as of the last update.

    def summary_metrics(self, as_of, window: str = "24 hours") -> DataFrame:
        """`activity.summary_metrics` of the merged tables; only rows of the window are read one by one."""
        runs = self.runs()
        writes = sorted({write for run in runs for write in run.writes})
        recent = lambda rows: rows.where(in_trailing_window("ts", as_of, window))
        total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(f"total_{name}")
        one_row_each = [
            self.read("days", runs).agg(total("events")),
            recent(self.store.events(writes)).agg(F.count(F.lit(1)).alias("events_24h")),
            self.read("users", runs).agg(F.count("user_id").alias("unique_users")),
            self.read("sales", runs).agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("total_transactions"), total("revenue"),
                                         F.count("product_id").alias("unique_products")),
            recent(self.store.transactions(writes)).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue_24h")),
        ]
        return activity.headline_figures(*one_row_each)

    def active_users(self, as_of) -> DataFrame:
        """Per date up to that of as_of: distinct users on the date, and in the 7 and the 30 dates up to it.

        Dates without a user in those 30 are left out. Future events on the date of as_of count, as the totals are kept by date.
        """
        last = F.to_date(as_timestamp(as_of))
        seen = self.read("seen").where(F.col("date") <= last)
        windows = {"daily": 1, "weekly": 7, "monthly": 30}
        reached = seen.select("bucket", "users", F.col("date").alias("seen_on"), F.explode(
            F.sequence("date", F.least(last, F.date_add("date", windows["monthly"] - 1)))).alias("date"))
        within = lambda days: F.when(F.date_diff("date", "seen_on") < days, F.col("users"))
        return reached.groupBy("date", "bucket").agg(
            *(F.bitmap_count(F.bitmap_or_agg(within(days))).alias(name) for name, days in windows.items())).groupBy("date").agg(
            *(F.sum(name).alias(name) for name in windows))
