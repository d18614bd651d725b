"""Who comes, who comes back, how far they get, and which groups of users overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import as_timestamp, micros
from cartwheel.operators.activity import sketch_key

HOUR = 3_600_000_000
SKETCH_LG_K = 14


def ordered_funnel(events: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Per date of a session's first page view: sessions that viewed, that then
    filled a cart and that then bought, each at most `limit_hours` after the view.

    A session is cut into slots as long as the limit. Whatever follows a view in
    time lies in the view's slot or the next, so each slot is searched alone and
    a session that never ends is no single task's work.
    """
    limit = limit_hours * HOUR
    kinds = ("page_view", "add_to_cart", "purchase")
    rows = events.where(F.col("event_type").isin(*kinds)).select("session_id", "event_type", "ts").distinct().withColumn("at", micros("ts"))
    view, cart, purchase = (F.col("event_type") == kind for kind in kinds)
    slot = F.floor(F.col("at") / F.lit(limit))
    steps = rows.withColumn("slot", F.explode(F.when(view, F.array(slot)).otherwise(F.array(slot - 1, slot))))
    earlier = Window.partitionBy("session_id", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # The latest view before an event leaves the most time for what follows.
    steps = steps.withColumn("viewed", F.max(F.when(view, F.col("at"))).over(earlier)).withColumn(
        "carted", F.max(F.when(cart, F.col("viewed"))).over(earlier))
    sessions = steps.groupBy("session_id").agg(
        F.to_date(F.min(F.when(view, F.col("ts")))).alias("date"),
        F.max(cart & (F.col("at") - F.col("viewed") <= limit)).alias("carted"),
        F.max(purchase & (F.col("at") - F.col("carted") <= limit)).alias("bought"))
    return sessions.where("date is not null").groupBy("date").agg(
        F.count("*").alias("viewed"), F.count_if("carted").alias("carted"), F.count_if("bought").alias("bought"))


def active_users(events: DataFrame, as_of) -> DataFrame:
    """Per date up to as_of: distinct users on that date, in the 7 and in the 30 dates up to it, and the first as a percentage of the last.

    A user counts from a day of activity until the window has passed or the
    next such day takes over. Adding up these starts and ends gives exact
    counts from one row per user and day.
    """
    day = Window.partitionBy("user_id").orderBy("date")
    days = events.where(F.col("ts") <= as_timestamp(as_of)).select("user_id", F.to_date("ts").alias("date")).distinct().withColumn(
        "next", F.lead("date").over(day))
    windows = {"daily": 1, "weekly": 7, "monthly": 30}
    ends = [F.struct(F.least(F.date_add("date", n), "next").alias("date"), *(F.lit(-1 if name == own else 0).alias(own) for own in windows))
            for name, n in windows.items()]
    changes = days.select(F.inline(F.array(F.struct("date", *(F.lit(1).alias(name) for name in windows)), *ends))).groupBy("date").agg(
        *(F.sum(name).alias(name) for name in windows))
    dates = changes.agg(F.explode(F.sequence(F.min("date"), F.to_date(as_timestamp(as_of)))).alias("date"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per date
    return dates.join(changes, "date", "left").select(
        "date", *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in windows)).where("monthly > 0").withColumn(
        "stickiness", F.col("daily") / F.col("monthly") * 100)


def audience_overlap(events: DataFrame, transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated users of every pair of audiences and of their intersection.

    Audiences are the buyers of a category and the visitors of a week. Each is
    one theta sketch of fixed size, with a standard error of 0.8%, so only as
    many sketches are compared as there are categories and weeks.
    """
    sketch = F.theta_sketch_agg(sketch_key("user_id"), SKETCH_LG_K).alias("users")
    monday = F.date_add(F.to_date("ts"), -F.weekday(F.to_date("ts")))
    weeks = events.groupBy(F.concat(F.lit("week:"), F.date_format(monday, "yyyy-MM-dd")).alias("audience")).agg(sketch)
    bought = transactions.select("event_id", "product_id").distinct().join(products.select("product_id", "category"), "product_id").select(
        "event_id", "category").distinct()
    buyers = events.select("event_id", "user_id").join(bought, "event_id").groupBy(
        F.concat(F.lit("category:"), "category").alias("audience")).agg(sketch)
    audiences = weeks.union(buyers)
    one, other = audiences.toDF("audience_a", "a"), audiences.toDF("audience_b", "b")
    return one.join(other, F.col("audience_a") < F.col("audience_b")).select(
        "audience_a", "audience_b", F.theta_sketch_estimate("a").alias("users_a"), F.theta_sketch_estimate("b").alias("users_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))


# Reference SQL (DuckDB dialect).
ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT session_id, event_type, ts FROM shop_events),
first_views AS (SELECT session_id, min(ts)::DATE AS date FROM e WHERE event_type = 'page_view' GROUP BY 1),
carts AS (SELECT v.session_id, v.ts AS viewed, c.ts AS carted FROM e v JOIN e c USING (session_id)
          WHERE v.event_type = 'page_view' AND c.event_type = 'add_to_cart' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOURS),
sales AS (SELECT session_id FROM carts JOIN e p USING (session_id)
          WHERE p.event_type = 'purchase' AND p.ts > carted AND p.ts <= viewed + INTERVAL 24 HOURS)
SELECT date, count(*) AS viewed, count(*) FILTER (WHERE session_id IN (SELECT session_id FROM carts)) AS carted,
       count(*) FILTER (WHERE session_id IN (SELECT session_id FROM sales)) AS bought
FROM first_views GROUP BY date
"""

ACTIVE_USERS_SQL = """
WITH days AS (SELECT DISTINCT user_id, ts::DATE AS day FROM shop_events WHERE ts <= TIMESTAMP '2026-11-30 12:00:00'),
dates AS (SELECT DISTINCT unnest(generate_series(day, least(day + 29, DATE '2026-11-30'), INTERVAL 1 DAY))::DATE AS date FROM days)
SELECT date, count(DISTINCT user_id) FILTER (WHERE day = date) AS daily, count(DISTINCT user_id) FILTER (WHERE day > date - 7) AS weekly,
       count(DISTINCT user_id) AS monthly, count(DISTINCT user_id) FILTER (WHERE day = date) / count(DISTINCT user_id) * 100 AS stickiness
FROM dates JOIN days ON day <= date AND day > date - 30 GROUP BY date
"""

# Exact counts, which the estimates come close to.
AUDIENCE_OVERLAP_SQL = """
WITH members AS (
  SELECT DISTINCT 'week:' || strftime(date_trunc('week', ts), '%Y-%m-%d') AS audience, user_id FROM shop_events
  UNION SELECT DISTINCT 'category:' || category, user_id FROM shop_events JOIN shop_transactions USING (event_id) JOIN shop_products USING (product_id)),
sizes AS (SELECT audience, count(*) AS users FROM members GROUP BY 1),
both_in AS (SELECT a.audience AS a, b.audience AS b, count(*) AS shared FROM members a JOIN members b USING (user_id) WHERE a.audience < b.audience GROUP BY 1, 2)
SELECT a.audience AS audience_a, b.audience AS audience_b, a.users AS users_a, b.users AS users_b, coalesce(shared, 0) AS shared
FROM sizes a JOIN sizes b ON a.audience < b.audience LEFT JOIN both_in ON both_in.a = a.audience AND both_in.b = b.audience
"""
