"""Reports for running the shop: days, fulfilment, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.journeys import utc_day
from emporia.operators.summary import conversion_rate, money_sum


def day_date(day: Column | str) -> Column:
    """Days since 1970 as a DATE."""
    return F.date_from_unix_date(day)


def utc_week(instant: Column | str) -> Column:
    """The Monday of an instant's week, in UTC."""
    return F.trunc(day_date(utc_day(instant)), "week")


def daily_shop_report(silver_clicks: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Clicks, visitors, orders, buyers, revenue and conversion per UTC day.

    Orders count on the day of their first event. Clicks and orders without a
    time share the row of the NULL day. Both tables are stacked and reduced to
    one row per day and user, which makes distinct users countable, then to
    one per day; a busy day or user shrinks before each shuffle.
    """
    one, zero = F.lit(1), F.lit(0)
    clicks = silver_clicks.select(
        utc_day("event_time").alias("day"), "user_id", one.alias("click"), zero.alias("placed"), zero.alias("cancelled"),
        F.lit(None).cast("double").alias("amount"))
    orders = silver_orders.select(
        utc_day("first_event_time").alias("day"), "user_id", zero.alias("click"), one.alias("placed"),
        F.coalesce((F.col("current_status") == "cancelled").cast("int"), zero).alias("cancelled"), "amount")
    amount = F.col("amount").try_cast("decimal(38,10)")
    users = clicks.unionByName(orders).groupBy("day", "user_id").agg(
        F.sum("click").alias("clicks"), F.sum("placed").alias("orders"), F.sum("cancelled").alias("cancelled"),
        F.sum(amount).alias("exact"), F.sum(F.when(amount.isNull(), F.col("amount"))).alias("rest"))
    known = F.col("user_id").isNotNull()
    revenue = F.coalesce(F.sum("exact").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("rest"), F.lit(0.0))
    days = users.groupBy("day").agg(
        F.sum("clicks").alias("total_clicks"), F.count_if(known & (F.col("clicks") > 0)).alias("visitors"),
        F.sum("orders").alias("total_orders"), F.count_if(known & (F.col("orders") > 0)).alias("buyers"),
        F.sum("cancelled").alias("cancelled_orders"), revenue.alias("total_revenue"))
    return days.withColumn("day", day_date("day")).withColumn(
        "conversion_rate", conversion_rate(F.col("total_orders"), F.col("total_clicks")))


FULFILMENT_STEPS = (("placed", "paid"), ("paid", "shipped"), ("shipped", "delivered"), ("placed", "delivered"))


def fulfilment_times(events: DataFrame) -> DataFrame:
    """How long orders took from one status to another, by the week they began it.

    Each status counts from its earliest event with a known time. A duration is
    negative where the later status came first. Quantiles are picked from the
    durations by a mergeable sketch with a rank error of 1 in 10,000.
    """
    statuses = sorted({status for step in FULFILMENT_STEPS for status in step})
    reached = events.where(F.col("order_id").isNotNull() & F.col("status").isin(statuses)).groupBy("order_id").agg(
        *(F.min(F.when(F.col("status") == status, F.col("event_time"))).alias(status) for status in statuses))
    steps = F.array(*(F.struct(F.lit(a).alias("from_status"), F.lit(b).alias("to_status"), F.col(a).alias("began"),
                               (F.unix_micros(b) - F.unix_micros(a)).alias("micros")) for a, b in FULFILMENT_STEPS))
    taken = reached.select(F.explode(steps).alias("step")).select("step.*").where("micros IS NOT NULL")
    return taken.groupBy("from_status", "to_status", utc_week("began").alias("week")).agg(
        F.count(F.lit(1)).alias("n_orders"), (F.sum("micros") / F.count(F.lit(1)) / 1e6).alias("mean_seconds"),
        F.percentile_approx("micros", [0.5, 0.95], 10_000).alias("q"),
    ).select("from_status", "to_status", "week", "n_orders", "mean_seconds",
             (F.col("q")[0] / 1e6).alias("p50_seconds"), (F.col("q")[1] / 1e6).alias("p95_seconds"))


def bought_together(silver_orders: DataFrame) -> DataFrame:
    """Pairs of products in the same orders, and their lift over chance.

    ``lift`` is the orders with both times all orders with any product, over
    the product of the orders with either. Products compare as exact text; the
    smaller one by UTF-8 bytes is ``sku_a``.
    """
    baskets = silver_orders.select(
        F.array_sort(F.array_distinct(F.filter("items", lambda sku: sku.isNotNull()))).alias("skus")).where(F.size("skus") > 0)
    # Every order also counts once under NULL, which gives the number of all orders.
    counts = baskets.select(F.explode(F.concat("skus", F.array(F.lit(None).cast("string")))).alias("sku")).groupBy("sku").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
             .select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("n_orders")))
    everything = counts.where("sku IS NULL").select("n").scalar()
    return (pairs.join(counts.toDF("sku_a", "n_a"), "sku_a").join(counts.toDF("sku_b", "n_b"), "sku_b")
            .select("sku_a", "sku_b", "n_orders",
                    (F.col("n_orders").cast("double") * everything / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
