"""As-of joins: for each row, the latest fact of its key before it, or the next one after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import micros

HOUR = 3_600_000_000


def join_as_of(rows: DataFrame, facts: DataFrame, keys: list[str], following: bool = False, or_equal: bool = False,
               slot: int = HOUR) -> DataFrame:
    """`rows` with `fact`: that of the latest of `facts` with equal `keys` and an earlier ts, null if there is none.

    With `following` it is the earliest one with a later ts, and with
    `or_equal` the same ts counts too. Both tables have `keys` and ts; `facts`
    have the struct `fact`, and of several at one time the greatest is taken.
    Null keys are equal. Each row comes back once.

    A key is cut into slots of `slot` microseconds that are worked on apart, so
    a product with a third of all sales is many tasks' work. What an earlier
    slot ended with is looked up in a table with one row per key and slot.
    """
    key, at = F.struct(*keys).alias("key"), micros("ts") * (-1 if following else 1)
    fact = facts.schema["fact"].dataType
    # Rows come before the facts of their own moment, or after them if these count.
    asking = rows.select(key, at.alias("at"), F.lit(1 if or_equal else -1).alias("turn"), F.struct(*rows.columns).alias("row"),
                         F.lit(None).cast(fact).alias("fact"))
    telling = facts.select(key, at.alias("at"), F.lit(0).alias("turn"), F.lit(None).cast(asking.schema["row"].dataType).alias("row"), "fact")
    both = asking.union(telling).withColumn("slot", F.floor(F.col("at") / F.lit(slot)))
    so_far = Window.partitionBy("key", "slot").orderBy("at", "turn", "fact").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("found", F.last("fact", ignorenulls=True).over(so_far)).where("row is not null")
    slots = both.groupBy("key", "slot").agg(F.max(F.when(F.col("fact").isNotNull(), F.struct("at", "fact"))).alias("last"))
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("key", "slot", F.last("last.fact", ignorenulls=True).over(before).alias("carried"))
    return within.join(carried, ["key", "slot"]).select("row.*", F.coalesce("found", "carried").alias("fact"))
