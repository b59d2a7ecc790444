"""What users did before they ordered: the last click, and clicks grouped into visits.

Both need a user's events in time order, and one account may hold a tenth of
all clicks. So events are first handled per user and UTC day, and only what has
to pass from one day to the next (a click, or the visits' ends) is put in order
per user: at most a few rows for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: Column | str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone is."""
    return F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int")


def last_click_before_orders(silver_clicks: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Every order with its user's latest click at or before the order's first event.

    Of clicks at the same time the one with the greatest session, event type,
    page and timestamp text counts, NULL being the smallest. An order whose
    user or time is unknown, or that no click precedes, keeps NULLs.

    A day's clicks and orders share a window. The last click of earlier days
    enters it as one more click, so no click is compared with every order.
    """
    click = F.struct("event_time", "session_id", "event_type", "page", "timestamp").alias("click")
    clicks = (silver_clicks.where("user_id IS NOT NULL AND event_time IS NOT NULL")
              .select("user_id", utc_day("event_time").alias("day"), F.col("event_time").alias("at"), click))
    orders = silver_orders.select(
        "user_id", utc_day("first_event_time").alias("day"), F.col("first_event_time").alias("at"),
        F.struct("order_id", "amount").alias("placed"))
    complete = F.col("user_id").isNotNull() & F.col("at").isNotNull()
    dated = orders.where(complete)

    none = F.lit(None)
    days = (clicks.select("user_id", "day", "click").unionByName(dated.select("user_id", "day").withColumn("click", none))
            .groupBy("user_id", "day").agg(F.max("click").alias("click")))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.select("user_id", "day", F.max("click").over(earlier).alias("click")).where("click IS NOT NULL")
               .select("user_id", "day", F.col("click.event_time").alias("at"), "click"))

    events = clicks.unionByName(carried).withColumn("placed", none).unionByName(dated.withColumn("click", none))
    # Clicks at the instant of an order come before it.
    so_far = (Window.partitionBy("user_id", "day").orderBy("at", F.col("placed").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("click", F.max("click").over(so_far)).where("placed IS NOT NULL")
    return found.unionByName(orders.where(~complete).withColumn("click", none)).select(
        "placed.order_id", "user_id", "placed.amount", F.col("at").alias("order_time"),
        F.col("click.event_time").alias("click_time"), "click.session_id", "click.event_type", "click.page")


def _joined(spells: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join each group's spells of clicks that lie at most ``gap_minutes`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("visit_start")
    before = F.unix_micros(F.lag("visit_end").over(in_order))
    begins = before.isNull() | (F.unix_micros("visit_start") - before > gap_minutes * 60_000_000)
    numbered = spells.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("n_clicks").alias("n_clicks"),
        F.bool_or("reached_checkout").alias("reached_checkout"))


def user_visits(silver_clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's clicks into visits that end with a longer pause than ``gap_minutes``.

    Clicks without a user or a time are left out. Visits have no greatest
    length: those of one day are found first, then joined with the next day's
    where the pause over midnight is short enough.
    """
    clicks = silver_clicks.where("user_id IS NOT NULL AND event_time IS NOT NULL").select(
        "user_id", utc_day("event_time").alias("day"), F.col("event_time").alias("visit_start"),
        F.col("event_time").alias("visit_end"), F.lit(1).alias("n_clicks"),
        F.coalesce(F.col("event_type") == "checkout", F.lit(False)).alias("reached_checkout"))
    return _joined(_joined(clicks, ["user_id", "day"], gap_minutes), ["user_id"], gap_minutes).drop("visit")
