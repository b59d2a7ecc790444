"""Fixed, declared schemas of every relation the pipeline reads or writes.

Nothing is inferred: topic payloads are parsed against these structs and
tables are read back with them, so an empty table still has its columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Raw topic log: one row per delivered message, as a broker (or its offline
# Parquet copy) exposes it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("topic", S),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

# JSON payload of a click message.
CLICK_PAYLOAD = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("session_id", S),
        T.StructField("event_type", S),
        T.StructField("page", S),
        T.StructField("timestamp", S),
    ]
)

# JSON payload of an order message; updates carry only order_id, status and
# timestamp.
ORDER_PAYLOAD = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("user_id", S),
        T.StructField("status", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("items", T.ArrayType(S)),
        T.StructField("timestamp", S),
    ]
)

CLICK_FIELDS = [f.name for f in CLICK_PAYLOAD.fields]
ORDER_FIELDS = [f.name for f in ORDER_PAYLOAD.fields]

# The five text fields that identify one click.
CLICK_KEY = ["user_id", "session_id", "event_type", "page", "timestamp"]

BRONZE_CLICKS = T.StructType(CLICK_PAYLOAD.fields + [T.StructField("event_time", T.TimestampType())])

# Bronze order events as parsed from messages: items stay an array.
BRONZE_ORDERS = T.StructType(ORDER_PAYLOAD.fields + [T.StructField("event_time", T.TimestampType())])

# Bronze order events as stored in the warehouse: items as compact JSON text.
BRONZE_ORDERS_STORED = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("user_id", S),
        T.StructField("status", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("items", S),
        T.StructField("timestamp", S),
        T.StructField("event_time", T.TimestampType()),
    ]
)

SILVER_CLICKS = BRONZE_CLICKS

SILVER_ORDERS = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("user_id", S),
        T.StructField("current_status", S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("items", T.ArrayType(S)),
        T.StructField("first_event_time", T.TimestampType()),
        T.StructField("last_event_time", T.TimestampType()),
    ]
)

USER_SUMMARY = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("conversion_rate", T.DoubleType()),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", S),
        T.StructField("column_name", S),
        T.StructField("check_name", S),
        T.StructField("failures", T.LongType()),
    ]
)

# Bookkeeping columns of bronze tables written by the idempotent ingest.
LOAD_ID = "_load_id"
BATCH_ID = "_batch_id"

# The five order statuses in lifecycle order; their position is the tie-break
# rank for events at the same instant.
ORDER_STATUSES = ["placed", "paid", "shipped", "delivered", "cancelled"]


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
