"""Table profiling: frequency tables, NULL profiles, row counts, previews.

These are the cross-checks an operator runs after a load: do the bronze
breakdowns add up, what did deduplication and folding remove, and do gold
totals agree with silver. Each profile is one aggregation pass per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.summary import money_sum


def frequencies(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per distinct value (NULL is a group), largest first.

    Ties are ordered by value ascending, NULL first; the sort runs on the
    small aggregated result.
    """
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )


def reconcile_breakdown(table_name: str, df: DataFrame, breakdown: DataFrame, count_name: str) -> DataFrame:
    """Compare a frequency table's total with the table's row count.

    Both sides are stacked and summed in one global aggregation.
    """
    stacked = df.select(F.lit(1).cast("bigint").alias("t"), F.lit(0).cast("bigint").alias("b")).unionByName(
        breakdown.select(F.lit(0).cast("bigint").alias("t"), F.col(count_name).cast("bigint").alias("b"))
    )
    sums = stacked.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("breakdown_rows"),
    )
    return sums.select(
        F.lit(table_name).alias("table_name"),
        "table_rows",
        "breakdown_rows",
        (F.col("table_rows") == F.col("breakdown_rows")).alias("matches"),
    )


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows and NULLs per column, plus a ``*`` row counting all-NULL rows.

    One pass: every count is a ``count_if`` of the same scan.
    """
    cols = df.columns
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        F.count_if(all_null).alias("n_all"),
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n_null")) for i, c in enumerate(cols)
    ] + [F.struct(F.lit("*").alias("column_name"), F.col("n_all").cast("bigint").alias("n_null"))]
    return counts.select(F.col("n_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", F.col("n_rows").cast("bigint"), "e.n_null"
    )


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, unchanged; reading stops once ``n`` rows are found."""
    return df.limit(n)


def gold_reconcile(silver_clicks: DataFrame, silver_orders: DataFrame, gold: DataFrame,
                   tolerance: float = 1e-9) -> DataFrame:
    """Gold totals against silver: clicks, orders and revenue must agree.

    The three inputs are stacked as per-row contributions and summed in one
    global aggregation, so each table is scanned once.
    """
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("double")
    parts = [
        silver_clicks.select(F.lit(1).cast("bigint").alias("s_clicks"), zero.alias("s_orders"),
                             none.alias("s_revenue"), zero.alias("g_clicks"), zero.alias("g_orders"),
                             none.alias("g_revenue")),
        silver_orders.select(zero.alias("s_clicks"), F.lit(1).cast("bigint").alias("s_orders"),
                             F.col("amount").alias("s_revenue"), zero.alias("g_clicks"), zero.alias("g_orders"),
                             none.alias("g_revenue")),
        gold.select(zero.alias("s_clicks"), zero.alias("s_orders"), none.alias("s_revenue"),
                    F.col("total_clicks").cast("bigint").alias("g_clicks"),
                    F.col("total_orders").cast("bigint").alias("g_orders"),
                    F.col("total_revenue").alias("g_revenue")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = stacked.agg(
        F.coalesce(F.sum("s_clicks"), F.lit(0)).cast("double").alias("clicks"),
        F.coalesce(F.sum("s_orders"), F.lit(0)).cast("double").alias("orders"),
        F.coalesce(money_sum("s_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("g_clicks"), F.lit(0)).cast("double").alias("g_clicks"),
        F.coalesce(F.sum("g_orders"), F.lit(0)).cast("double").alias("g_orders"),
        F.coalesce(money_sum("g_revenue"), F.lit(0.0)).alias("g_revenue"),
    )
    rows = []
    for m in ("clicks", "orders", "revenue"):
        s, g = F.col(m), F.col(f"g_{m}")
        close = F.abs(s - g) <= F.lit(tolerance) * F.greatest(F.abs(s), F.abs(g))
        rows.append(F.struct(F.lit(m).alias("measure"), s.alias("silver_value"), g.alias("gold_value"),
                             ((s == g) | close).alias("matches")))
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def delivery_lag(messages: DataFrame, topic: str) -> DataFrame:
    """How late events reach the topic: publish time minus event time.

    One row for the topic with the message count, messages with a known event time, approximate lag quantiles in seconds (a
    mergeable sketch, 1e-4 relative rank error) and the count later than an
    hour. Messages published before their event time count with a negative
    lag.
    """
    from emporia.functions.messages import event_time, with_payload
    from emporia import schemas

    payload = schemas.CLICK_PAYLOAD if topic == "clicks" else schemas.ORDER_PAYLOAD
    lag = F.unix_micros(F.col("publish_time")) - F.unix_micros(event_time("data.timestamp"))
    rows = with_payload(messages, payload).select((lag / F.lit(1_000_000.0)).alias("lag_sec"))
    q = F.percentile_approx("lag_sec", [0.5, 0.9, 0.99], 10000)
    return rows.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("lag_sec").alias("n_timed"),
        q.alias("q"),
        F.max("lag_sec").alias("max_lag_sec"),
        F.count_if(F.col("lag_sec") > 3600).alias("n_late_hour"),
    ).select(
        F.lit(topic).alias("topic"),
        "n_messages",
        "n_timed",
        F.col("q")[0].alias("p50_lag_sec"),
        F.col("q")[1].alias("p90_lag_sec"),
        F.col("q")[2].alias("p99_lag_sec"),
        "max_lag_sec",
        "n_late_hour",
    )
