"""Gold user summary: clicks, orders, revenue and conversion per user.

Both sides are aggregated per user *before* they are joined (joining first
would multiply rows and change the sums), so the join sees at most one row
per user and side: no join key can be hot, whatever the click skew. The
aggregates hash-partition on ``user_id`` and the full outer join reuses that
partitioning, so the plan has exactly one shuffle per side.

NULL user ids never match across sides, so the summary can hold two NULL
rows: one from clicks without a user and one from orders without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exact decimal accumulator for money: sums do not depend on row order.
MONEY_ACCUMULATOR = "decimal(38,10)"


def money_sum(col: Column | str) -> Column:
    """Sum of a DOUBLE money column, accumulated exactly, returned as DOUBLE.

    A floating-point sum changes in its last bits with the order in which
    partitions arrive; an exact decimal sum gives the same DOUBLE on every
    run and cluster size. Values the decimal cannot hold (beyond 10^28, or
    infinite) are added as DOUBLE instead of being lost. NULLs are skipped;
    all-NULL gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    exact = c.try_cast(MONEY_ACCUMULATOR)
    exact_sum = F.sum(exact).cast("double")
    rest_sum = F.sum(F.when(exact.isNull(), c))
    return F.when(exact_sum.isNull() & rest_sum.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(exact_sum, F.lit(0.0)) + F.coalesce(rest_sum, F.lit(0.0))
    )


def clicks_per_user(silver_clicks: DataFrame) -> DataFrame:
    """Distinct clicks per user over every event type; NULL users form one group."""
    return silver_clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_clicks"))


def orders_per_user(silver_orders: DataFrame) -> DataFrame:
    """Orders of every status and their summed amount per user."""
    return silver_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"), money_sum("amount").alias("total_revenue")
    )


def conversion_rate(orders: Column, clicks: Column) -> Column:
    """Orders per click; 0.0 without clicks. It can exceed 1."""
    return F.when(clicks > 0, orders / clicks).otherwise(F.lit(0.0))


def summarise(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Gold rows from click totals and order totals per user."""
    joined = clicks.join(orders, on="user_id", how="full_outer")
    total_clicks = F.coalesce(F.col("total_clicks"), F.lit(0).cast("bigint"))
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint"))
    return joined.select(
        F.col("user_id"),
        total_clicks.alias("total_clicks"),
        total_orders.alias("total_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        conversion_rate(total_orders, total_clicks).alias("conversion_rate"),
    )


def user_summary(silver_clicks: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """One row per user and side-of-origin for NULL users."""
    return summarise(clicks_per_user(silver_clicks), orders_per_user(silver_orders))


def top_users(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the highest revenue, ranked 1..k.

    Ties go to the smaller user id, NULL first (the two NULL-user rows by
    their counts). ``orderBy().limit()`` plans
    as a per-partition top-k merged on one task, so only k rows per
    partition ever move.
    """
    order = [
        F.col("total_revenue").desc(),
        F.col("user_id").asc_nulls_first(),
        F.col("total_clicks").asc(),
        F.col("total_orders").asc(),
    ]
    top = summary.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *summary.columns)
