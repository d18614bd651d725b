"""Small DataFrame-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import new_work_dir

_KEY = "_one"


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of `rows`.

    The one-row side is broadcast; its size is one row by construction, so
    this never moves `rows` and never builds a group of unbounded size.
    """
    return rows.withColumn(_KEY, F.lit(0)).join(
        F.broadcast(totals.withColumn(_KEY, F.lit(0))), _KEY, "inner").drop(_KEY)


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one row."""
    return attach_totals(left, right)


def trailing_rows(df: DataFrame, as_of, length: str, ts: str = "ts",
                  date_column: str = "event_date") -> DataFrame:
    """Rows with ts > as_of - length (no upper bound).

    When the rows carry a date partition column (as the compacted event
    store does), the matching bound on that column is added too, so whole
    date folders are pruned before any file is opened; Catalyst cannot
    derive that bound from the timestamp predicate by itself.
    """
    from cartwheel.functions.columns import as_timestamp, in_trailing_window

    cond = in_trailing_window(ts, as_of, length)
    if date_column in df.columns:
        cutoff = as_timestamp(as_of) - F.expr(f"INTERVAL {length}")
        cond = cond & (F.col(date_column) >= F.to_date(cutoff))
    return df.where(cond)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared checkpoint folder and read them back.

    What is used several times is then computed once, and it outlives the
    executors that computed it.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """`rows` with rank, their place from 1 in `order`; no task sees more than its share of them.

    Rows are sorted over all tasks and stored; each then adds its place within
    its task's part to the sizes of the parts before. Rows that `order` cannot
    tell apart are spread too and ranked in any order.
    """
    place, path = F.monotonically_increasing_id(), new_work_dir(rows.sparkSession, "ranking")
    rows.withColumn("_row", place).orderBy(*order, "_row").drop("_row").withColumn("_place", place).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path)
    # monotonically_increasing_id counts from 0 in each part, below the number of the part in the upper bits.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").count().withColumn("_before", F.coalesce(
        F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))  # one row per part
    return placed.join(F.broadcast(sizes.drop("count")), "_part").withColumn(
        "rank", F.col("_place") - F.shiftleft("_part", 33) + F.col("_before") + 1).drop("_part", "_place", "_before")
