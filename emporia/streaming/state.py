"""Stateful streams that keep silver and gold current from the topics.

Every stream appends what a micro-batch contributes, under the batch's own
partition, and readers merge the batches. No write replaces rows that are
needed later, so one that is interrupted loses nothing: the restarted stream
writes the same batch again.

* ``dedup_clicks``: a streaming ``dropDuplicates`` on the five click keys
  keeps every click seen in the state store, so a re-send arriving days
  later emits nothing. No watermark: late copies must still be dropped and
  late clicks still kept.
* ``order_state``: each micro-batch's events are folded to one partial state
  per order. Partial states merge in any order and number, so the current
  orders are the merged states of all batches.
* ``user_clicks``: clicks per user are kept by a streaming dedup followed by a
  streaming count (both in the state store). Each batch carries the new totals
  of the users it touched; totals only grow, so the greatest one counts.
* ``running_counts``: a streaming count per value; every micro-batch carries
  the whole, small result and replaces the table.
* ``user_summary``: gold from the live click totals and live orders.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emporia import schemas
from emporia.functions.messages import parse_clicks, parse_orders
from emporia.operators import orders as order_ops
from emporia.operators.summary import orders_per_user, summarise
from emporia.plans import layers
from emporia.sources.tables import Lakehouse, with_bookkeeping
from emporia.sources.topics import Topic
from emporia.streaming.ingest import BOOKKEEPING, BatchWriter, load_id_for, start

STREAM_CLICKS = "silver.clickstream_events_live"
STREAM_ORDERS = "silver.order_events_live"
USER_CLICKS = "gold.user_clicks_live"

USER_CLICKS_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("total_clicks", T.LongType())]
)

_gold_lock = threading.Lock()


def _drain(query: StreamingQuery, processing_time: str | None, wait: bool = True) -> StreamingQuery:
    if processing_time is None and wait:
        query.awaitTermination()
    return query


def _then(writer: BatchWriter, on_batch: Callable[[], None] | None) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch, then call ``on_batch``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        writer(batch, batch_id)
        if on_batch:
            on_batch()

    return sink


def distinct_click_stream(messages: DataFrame) -> DataFrame:
    """Parsed clicks of a message stream, each distinct click once."""
    return parse_clicks(messages).dropDuplicates(schemas.CLICK_KEY)


def dedup_clicks(lake: Lakehouse, topic: Topic, checkpoint: str, processing_time: str | None = None,
                 on_batch=None) -> StreamingQuery:
    """Keep the live silver click table current from the click topic."""
    load_id = load_id_for(lake, checkpoint)
    lake.create_if_absent(
        STREAM_CLICKS,
        with_bookkeeping(schemas.SILVER_CLICKS),
        partition_by=BOOKKEEPING,
    )
    sink = _then(BatchWriter(lake, STREAM_CLICKS, load_id, lambda df: df), on_batch)
    query = start(distinct_click_stream(topic.read_stream(lake.spark, checkpoint)), sink, checkpoint, processing_time)
    return _drain(query, processing_time)


def read_live_clicks(lake: Lakehouse) -> DataFrame:
    return lake.read(STREAM_CLICKS).select(*schemas.columns(schemas.SILVER_CLICKS))


def order_states(messages: DataFrame) -> DataFrame:
    """Order messages folded to one partial state per order."""
    return layers.order_states(parse_orders(messages))


def order_state(lake: Lakehouse, topic: Topic, checkpoint: str, processing_time: str | None = None,
                on_batch=None, wait: bool = True) -> StreamingQuery:
    """Keep the live order states current from the order topic."""
    schema = order_states(lake.spark.createDataFrame([], schemas.TOPIC_MESSAGE)).schema
    lake.create_if_absent(STREAM_ORDERS, with_bookkeeping(schema), partition_by=BOOKKEEPING)
    writer = BatchWriter(lake, STREAM_ORDERS, load_id_for(lake, checkpoint), order_states)
    query = start(topic.read_stream(lake.spark, checkpoint), _then(writer, on_batch), checkpoint, processing_time)
    return _drain(query, processing_time, wait)


def read_live_orders(lake: Lakehouse) -> DataFrame:
    """Silver orders as of the last micro-batch."""
    return order_ops.finalize(order_ops.merge_states(lake.read(STREAM_ORDERS)))


def running_counts(lake: Lakehouse, topic: Topic, kind: str, column: str, count_name: str, table: str,
                   checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Running count of parsed messages per ``column`` value into ``table``."""
    parse = parse_clicks if kind == "clicks" else parse_orders
    counts = parse(topic.read_stream(lake.spark, checkpoint)).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))

    def sink(batch: DataFrame, batch_id: int) -> None:
        lake.replace(table, batch)

    return _drain(start(counts, sink, checkpoint, processing_time, output_mode="complete"), processing_time)


def click_counts_stream(messages: DataFrame) -> DataFrame:
    """Running distinct clicks per user: dedup, then count, both stateful."""
    return distinct_click_stream(messages).groupBy("user_id").agg(F.count(F.lit(1)).alias("total_clicks"))


def user_clicks(lake: Lakehouse, topic: Topic, checkpoint: str, processing_time: str | None = None,
                on_batch=None, wait: bool = True) -> StreamingQuery:
    """Keep the live totals of distinct clicks per user current."""
    lake.create_if_absent(USER_CLICKS, with_bookkeeping(USER_CLICKS_SCHEMA), partition_by=BOOKKEEPING)
    writer = BatchWriter(lake, USER_CLICKS, load_id_for(lake, checkpoint), lambda totals: totals)
    counts = click_counts_stream(topic.read_stream(lake.spark, checkpoint))
    query = start(counts, _then(writer, on_batch), checkpoint, processing_time, output_mode="update")
    return _drain(query, processing_time, wait)


def read_user_clicks(lake: Lakehouse) -> DataFrame:
    """Distinct clicks per user as of the last micro-batch."""
    return lake.read(USER_CLICKS).groupBy("user_id").agg(F.max("total_clicks").alias("total_clicks"))


def refresh_gold(lake: Lakehouse) -> None:
    """Recompute gold from the live click totals and live orders."""
    with _gold_lock:
        if lake.exists(USER_CLICKS) and lake.exists(STREAM_ORDERS):
            lake.replace(layers.GOLD_SUMMARY, summarise(read_user_clicks(lake), orders_per_user(read_live_orders(lake))))


def user_summary(lake: Lakehouse, click_topic: Topic, order_topic: Topic, click_checkpoint: str,
                 order_checkpoint: str, processing_time: str | None = None) -> list[StreamingQuery]:
    """Maintain per-user clicks, live orders and gold from both topics.

    With the default trigger both streams drain what is available, then
    gold is computed once; with ``processing_time`` gold follows every
    micro-batch of either stream.
    """
    hook = (lambda: refresh_gold(lake)) if processing_time else None
    # Both streams run at once; a bounded run waits for both, then builds gold.
    queries = [
        user_clicks(lake, click_topic, click_checkpoint, processing_time, on_batch=hook, wait=False),
        order_state(lake, order_topic, order_checkpoint, processing_time, on_batch=hook, wait=False),
    ]
    if processing_time is None:
        for query in queries:
            query.awaitTermination()
        refresh_gold(lake)
    return queries
