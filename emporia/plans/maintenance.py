"""Repairs of a lakehouse in use: erase users, and fill gaps an outage left in bronze."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia import schemas
from emporia.plans import layers
from emporia.plans.layers import JobReport
from emporia.sources.tables import Lakehouse, checkpoint_root

BATCH = (schemas.LOAD_ID, schemas.BATCH_ID)


def _drop_rows(lake: Lakehouse, table: str, marked: DataFrame) -> int:
    """Remove the rows of a bronze table that are ``gone``; return how many.

    Only batches that hold such rows are rewritten. What stays of them is
    checkpointed first, since the write replaces files it was read from.
    """
    checkpoint_root(lake.spark)
    touched = marked.groupBy(*BATCH).agg(F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept"))
    touched = touched.where("erased > 0").checkpoint()
    erased = touched.agg(F.sum("erased")).first()[0]
    if not erased:
        return 0
    rest = marked.join(touched.select(*BATCH), list(BATCH), "left_semi").where(~F.col("gone")).drop("gone").checkpoint()
    lake.overwrite_partitions(table, rest, BATCH)
    # A batch without any row left is not among the partitions written above.
    for load, batch in touched.where("kept = 0").select(*BATCH).toLocalIterator():
        lake.empty_partition(table, {schemas.LOAD_ID: load, schemas.BATCH_ID: batch})
    return erased


def _with_order_of(events: DataFrame, theirs: Column) -> DataFrame:
    """Mark the events that are a user's, or belong to an order with such an event."""
    orders = events.where(theirs & F.col("order_id").isNotNull()).select("order_id").distinct()
    # Events without an order id are no common order; they would all meet in one task of the join.
    loose = events.where("order_id IS NULL").withColumn("gone", theirs)
    placed = (events.where("order_id IS NOT NULL").join(orders.withColumn("found", F.lit(True)), "order_id", "left")
              .withColumn("gone", F.col("found").isNotNull()).drop("found"))
    return loose.unionByName(placed)


def erase_users(lake: Lakehouse, user_ids: list[str]) -> list[JobReport]:
    """Erase users from bronze, silver and gold, in exact spelling of their ids.

    Orders go as a whole: updates that carry no user id are found by the order
    id of an event that does. Silver and gold are then rebuilt from what
    remains, if anything was erased. A repeated or interrupted run can simply
    be run again. Topic logs and quarantined raw messages are not touched.
    """
    theirs = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    clicks = lake.read(layers.BRONZE_CLICKS).withColumn("gone", theirs)
    orders = _with_order_of(lake.read(layers.BRONZE_ORDERS), theirs)
    # Orders go first: their updates can only be found while an event with the user id is there.
    erased = {layers.BRONZE_ORDERS: _drop_rows(lake, layers.BRONZE_ORDERS, orders),
              layers.BRONZE_CLICKS: _drop_rows(lake, layers.BRONZE_CLICKS, clicks)}
    reports = [JobReport(table, None, 0, {"erased": n}) for table, n in erased.items()]
    stale = not all(lake.exists(t) for t in (layers.SILVER_CLICKS, layers.SILVER_ORDERS, layers.GOLD_SUMMARY))
    stale = stale or any(not df.where(theirs).isEmpty() for df in layers.published_tables(lake).values())
    if stale or any(erased.values()):
        reports.append(layers.silver_clicks(lake, layers.read_bronze(lake, layers.BRONZE_CLICKS)))
        reports.append(layers.silver_orders(lake, layers.read_bronze(lake, layers.BRONZE_ORDERS)))
        reports.append(layers.gold(lake, layers.read_silver_clicks(lake), layers.read_silver_orders(lake)))
    return reports


EVENT_KEY = ["order_id", "user_id", "status", "amount", "items", "timestamp"]


def missing_order_events(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Each distinct event with an order id that ``bronze`` lacks, once.

    Events are equal if all message fields are, NULL equal to NULL. Both tables
    are grouped by these fields, so copies collapse before the shuffle; of
    bronze only the orders that occur among the events take part.
    """
    new = events.where("order_id IS NOT NULL")
    known = bronze.join(new.select("order_id").distinct(), "order_id", "left_semi")
    both = (known.select(*EVENT_KEY, F.lit(None).cast("timestamp").alias("event_time"), F.lit(True).alias("stored"))
            .unionByName(new.select(*EVENT_KEY, "event_time", F.lit(False).alias("stored"))))
    return (both.groupBy(*EVENT_KEY).agg(F.min("event_time").alias("event_time"), F.bool_or("stored").alias("stored"))
            .where(~F.col("stored")).drop("stored"))


def backfill_orders(lake: Lakehouse, events: DataFrame) -> JobReport:
    """Append the order events that bronze lacks, as a load of its own.

    Running it again adds nothing, also after a run that failed half-way, since
    every run compares with what is stored. ``rows_out`` counts the added rows.
    """
    missing = missing_order_events(layers.read_bronze(lake, layers.BRONZE_ORDERS), events)
    added = lake.append(layers.BRONZE_ORDERS, layers.as_load(missing, f"backfill-{uuid.uuid4().hex[:12]}"), BATCH)
    return JobReport(layers.BRONZE_ORDERS, None, added)
