"""Batch jobs of the lakehouse: replay, silver, gold, upserts and refresh.

Every job reads its inputs as DataFrames, writes its table through a
``Lakehouse`` and reports row counts observed during the write, so no input
is computed twice for a count. Silver and gold are fully recomputed by the
refresh; the upserts fold new data into existing silver tables instead.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas
from emporia.functions.messages import parse_clicks, parse_orders, with_payload
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import quality
from emporia.operators.summary import user_summary
from emporia.plans import models
from emporia.sources.tables import Lakehouse, checkpoint_root, observed_rows
from emporia.sources.topics import Topic

log = logging.getLogger("emporia")

BRONZE_CLICKS = "bronze.clickstream_events"
BRONZE_ORDERS = "bronze.order_events"
SILVER_CLICKS = "silver.clickstream_events"
SILVER_ORDERS = "silver.order_events"
GOLD_SUMMARY = "gold.user_summary"
STG_CLICKS = "staging.stg_clickstream"
STG_ORDERS = "staging.stg_orders"

# Partial order states of upserts, merged with silver orders on reading.
ORDER_UPDATES = "silver.order_updates"


@dataclass
class JobReport:
    table: str
    rows_in: int | None
    rows_out: int
    extra: dict = field(default_factory=dict)


def _count_observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"in_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


# --- bronze ----------------------------------------------------------------

def parsed_topic(topic: Topic, spark, kind: str) -> DataFrame:
    messages = topic.read(spark)
    return parse_clicks(messages) if kind == "clicks" else parse_orders(messages)


def as_load(rows: DataFrame, load_id: str) -> DataFrame:
    """Bronze rows with the bookkeeping columns of one load written as a single batch."""
    return rows.withColumns({schemas.LOAD_ID: F.lit(load_id), schemas.BATCH_ID: F.lit(0).cast("bigint")})


def replay(lake: Lakehouse, topic: Topic, kind: str) -> JobReport:
    """Rebuild a bronze table from the whole retained log.

    Messages without the required field (``user_id`` for clicks,
    ``order_id`` for orders) are dropped. The log is opened before the table
    is touched, so a missing source fails and leaves bronze intact.
    """
    spark = lake.spark
    rows = parsed_topic(topic, spark, kind)
    required = "user_id" if kind == "clicks" else "order_id"
    table = BRONZE_CLICKS if kind == "clicks" else BRONZE_ORDERS
    kept = as_load(rows.filter(F.col(required).isNotNull()), f"replay-{uuid.uuid4().hex[:12]}")
    n = lake.replace(table, kept, partition_by=(schemas.LOAD_ID, schemas.BATCH_ID))
    log.info("replayed %s: %d rows", table, n)
    return JobReport(table, None, n)


def malformed_messages(messages: DataFrame, kind: str) -> DataFrame:
    """Messages a replay drops: their parsed required field is NULL.

    Raw columns are returned unchanged, bytes included, for a dead-letter
    table. Together with ``replay`` this accounts for every message once.
    """
    payload = schemas.CLICK_PAYLOAD if kind == "clicks" else schemas.ORDER_PAYLOAD
    required = "user_id" if kind == "clicks" else "order_id"
    return with_payload(messages, payload).where(F.col(f"data.{required}").isNull()).select("msg_offset", "partition_id", "publish_time", "key", "value")


def quarantine(lake: Lakehouse, topic: Topic, kind: str) -> JobReport:
    """Write the messages a replay would drop to a dead-letter table."""
    table = f"quarantine.{kind}_messages"
    bad = malformed_messages(topic.read(lake.spark), kind)
    n = lake.replace(table, bad)
    return JobReport(table, None, n)


# --- silver ----------------------------------------------------------------

def silver_clicks(lake: Lakehouse, bronze: DataFrame) -> JobReport:
    """Replace silver clicks with the distinct clicks of ``bronze``."""
    observed, obs = _count_observed(bronze)
    n = lake.replace(SILVER_CLICKS, click_ops.distinct_clicks(observed))
    rows_in = observed_rows(obs)
    log.info("silver clicks: %d bronze rows -> %d", rows_in, n)
    return JobReport(SILVER_CLICKS, rows_in, n)


def silver_orders(lake: Lakehouse, bronze: DataFrame) -> JobReport:
    """Replace silver orders with the fold of ``bronze``.

    The table keeps the fold state (``_fold``), so later events can be merged.
    Earlier updates are dropped afterwards; should that fail, merging them
    again changes nothing.
    """
    observed, obs = _count_observed(bronze)
    n = lake.replace(SILVER_ORDERS, order_ops.fold_orders(observed, keep_state=True))
    if lake.exists(ORDER_UPDATES):
        lake.replace(ORDER_UPDATES, lake.spark.createDataFrame([], _update_schema(lake)))
    rows_in = observed_rows(obs)
    log.info("silver orders: %d bronze rows -> %d orders", rows_in, n)
    return JobReport(SILVER_ORDERS, rows_in, n)


def _update_schema(lake: Lakehouse) -> T.StructType:
    return order_states(lake.spark.createDataFrame([], schemas.BRONZE_ORDERS)).schema


def order_states(events: DataFrame) -> DataFrame:
    """Order events folded to one partial state per order."""
    return order_ops.merge_states(order_ops.array_items_state(order_ops.event_states(events)))


def read_bronze(lake: Lakehouse, table: str) -> DataFrame:
    """Bronze rows without the load and batch bookkeeping columns."""
    payload = schemas.BRONZE_CLICKS if table == BRONZE_CLICKS else schemas.BRONZE_ORDERS
    return lake.read(table).select(*schemas.columns(payload))


def read_silver_clicks(lake: Lakehouse) -> DataFrame:
    return lake.read(SILVER_CLICKS).select(*schemas.columns(schemas.SILVER_CLICKS))


def read_silver_orders(lake: Lakehouse) -> DataFrame:
    """Silver orders, merged with the updates since they were last rebuilt."""
    spark, columns = lake.spark, schemas.columns(schemas.SILVER_ORDERS)
    if lake.exists(ORDER_UPDATES):
        updates = lake.read(ORDER_UPDATES, _update_schema(lake))
        if not updates.isEmpty():
            stored = order_ops.fold_orders(spark.createDataFrame([], schemas.BRONZE_ORDERS), keep_state=True).schema
            old = order_ops.stored_states(lake.read(SILVER_ORDERS, stored))
            return order_ops.finalize(order_ops.merge_states(old.unionByName(updates))).select(*columns)
    return lake.read(SILVER_ORDERS).select(*columns)


# --- gold ------------------------------------------------------------------

def gold(lake: Lakehouse, silver_clicks_df: DataFrame, silver_orders_df: DataFrame) -> JobReport:
    """Replace the gold user summary computed from the two silver tables."""
    n = lake.replace(GOLD_SUMMARY, user_summary(silver_clicks_df, silver_orders_df))
    log.info("gold user summary: %d rows", n)
    return JobReport(GOLD_SUMMARY, None, n)


def sql_models(lake: Lakehouse, bronze_clicks: DataFrame, bronze_orders: DataFrame) -> dict[str, JobReport]:
    """Build the staging and gold tables from the SQL models, in order."""
    spark = lake.spark
    reports = {}
    reports[STG_CLICKS] = JobReport(STG_CLICKS, None, lake.replace(STG_CLICKS, models.stg_clickstream(spark, bronze_clicks)))
    reports[STG_ORDERS] = JobReport(STG_ORDERS, None, lake.replace(STG_ORDERS, models.stg_orders(spark, bronze_orders)))
    summary = models.user_summary(spark, lake.read(STG_CLICKS), lake.read(STG_ORDERS))
    reports[GOLD_SUMMARY] = JobReport(GOLD_SUMMARY, None, lake.replace(GOLD_SUMMARY, summary))
    return reports


# --- refresh ---------------------------------------------------------------

def published_tables(lake: Lakehouse) -> dict[str, DataFrame]:
    return {
        SILVER_CLICKS: read_silver_clicks(lake),
        SILVER_ORDERS: read_silver_orders(lake),
        GOLD_SUMMARY: lake.read(GOLD_SUMMARY),
    }


def refresh(lake: Lakehouse, bronze_clicks: DataFrame, bronze_orders: DataFrame,
            raise_on_failure: bool = False) -> DataFrame:
    """The scheduled refresh: silver clicks, silver orders, gold, then checks.

    Tables are fully replaced, also when empty. Checks run on the written
    tables; a failing check does not undo any write. The report is returned
    (computed once); with ``raise_on_failure`` a failure raises afterwards.
    """
    silver_clicks(lake, bronze_clicks)
    silver_orders(lake, bronze_orders)
    gold(lake, read_silver_clicks(lake), read_silver_orders(lake))
    report = quality.quality_report(lake.spark, published_tables(lake))
    lake.replace("quality.report", report)
    stored = lake.read("quality.report")
    if raise_on_failure:
        failing = stored.filter(F.col("failures") > 0).count()
        if failing:
            raise quality.QualityCheckFailed(f"{failing} data-quality checks failed")
    return stored


# --- upserts ---------------------------------------------------------------

def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_clicks(lake: Lakehouse, new_rows: DataFrame) -> JobReport:
    """Insert into silver clicks only the clicks it does not hold yet.

    Silver is first reduced to the clicks that are also among the new rows,
    which are then left out of these. The new rows and that overlap are the
    tables to be broadcast, if Spark measures them to be small. NULL equals NULL.
    Rerunning with the same rows adds nothing.
    """
    lake.create_if_absent(SILVER_CLICKS)
    current = lake.read(SILVER_CLICKS).select(*schemas.CLICK_KEY)
    checkpoint_root(lake.spark)
    fresh = click_ops.distinct_clicks(new_rows).checkpoint()
    present = current.join(fresh, _null_safe_keys(current, fresh, schemas.CLICK_KEY), "left_semi")
    missing = fresh.join(present, _null_safe_keys(fresh, present, schemas.CLICK_KEY), "left_anti")
    n = lake.append(SILVER_CLICKS, missing.select(*schemas.columns(schemas.SILVER_CLICKS)))
    log.info("silver clicks upsert: %d new clicks", n)
    return JobReport(SILVER_CLICKS, None, n)


def upsert_orders(lake: Lakehouse, new_events: DataFrame) -> JobReport:
    """Fold new order events into silver orders.

    Order ids are random, so even a few events would touch files all over the
    table. Only the events' partial states are appended; readers merge them, and
    the next rebuild absorbs them. States merge to the same result however
    often they are applied, so a repeated or interrupted upsert does no harm.
    """
    if not lake.exists(SILVER_ORDERS):
        return silver_orders(lake, new_events)
    n = lake.append(ORDER_UPDATES, order_states(new_events))
    log.info("silver orders upsert: %d orders updated", n)
    return JobReport(SILVER_ORDERS, None, n)
