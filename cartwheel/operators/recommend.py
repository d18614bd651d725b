"""Product suggestions learnt from what people bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.frames import ranked

ANONYMOUS = ("guest",)


def purchases(transactions: DataFrame, events: DataFrame, anonymous: tuple[str, ...] = ANONYMOUS) -> DataFrame:
    """user_id, basket and product_id, each once, of sales whose event is stored.

    A user's purchases are one basket. Users in `anonymous` stand for many
    people, so each of their sessions is a basket of its own.
    """
    buyers = events.where("user_id is not null").select(
        "event_id", "user_id", F.struct("user_id", F.when(F.col("user_id").isin(*anonymous), F.col("session_id"))).alias("basket"))
    return transactions.where("product_id is not null").select("event_id", "product_id").join(buyers, "event_id").select(
        "user_id", "basket", "product_id").distinct()


def related_products(bought: DataFrame, limit: int) -> DataFrame:
    """Per product the `limit` others that share its baskets most, by the cosine of their baskets."""
    baskets = bought.groupBy("product_id").agg(F.count("*").alias("baskets"))
    item = lambda name: bought.select("basket", F.col("product_id").alias(name))
    pairs = item("a").join(item("b").hint("merge"), "basket").where("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))
    scored = pairs.join(baskets.toDF("a", "a_baskets"), "a").join(baskets.toDF("b", "b_baskets"), "b").select(
        F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
                         F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")))),
        (F.col("together") / F.sqrt(F.col("a_baskets") * F.col("b_baskets"))).alias("score"))
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "related_id")
    return scored.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= limit).drop("nth")


def recommend_products(transactions: DataFrame, events: DataFrame, products: DataFrame, limit: int = 10,
                       related: int = 50) -> DataFrame:
    """Per buyer the `limit` catalogue products to offer, none that they have bought: user_id, position, product_id, score.

    First come products related to their purchases, by the sum of their scores;
    these are above 0. A purchase speaks for its `related` closest neighbours,
    as is usual for this model. Where they do not suffice, the rest of the
    catalogue follows with score 0, most buyers first and unsold products last,
    so a buyer gets fewer only if the catalogue has no more that they lack. A
    buyer looks no further down than past their own purchases, so the work grows
    with the purchases and not with buyers times products.
    """
    bought = purchases(transactions, events)
    owned = bought.select("user_id", "product_id").distinct()
    catalogue = products.select("product_id").distinct()
    close = owned.join(related_products(bought, related), "product_id").groupBy("user_id", F.col("related_id").alias("product_id")).agg(
        F.sum("score").alias("score")).join(catalogue, "product_id", "left_semi")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    by_buyers = ranked(catalogue.join(buyers, "product_id", "left").fillna(0, ["buyers"]), [F.desc("buyers"), "product_id"])
    popular = owned.groupBy("user_id").agg(F.count("*").alias("n")).select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + limit)).alias("rank")).join(by_buyers, "rank").select(
        "user_id", "product_id", F.lit(0.0).alias("score"), "rank")
    wanted = close.withColumn("rank", F.lit(0).cast("long")).unionByName(popular).groupBy("user_id", "product_id").agg(
        F.max("score").alias("score"), F.max("rank").alias("rank")).join(owned, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.when(F.col("score") == 0, F.col("rank")), "product_id")
    return wanted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= limit).select(
        "user_id", "position", "product_id", "score")
