"""Small hand-written message logs with the awkward cases.

All messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia import schemas

CLICK_LINES = [
    '{"user_id":"u1","session_id":"s1","event_type":"page_view","page":"/home","timestamp":"2026-07-01T10:00:00+00:00"}',
    '{"user_id":"u1","session_id":"s1","event_type":"page_view","page":"/home","timestamp":"2026-07-01T10:00:00+00:00"}',
    '{"user_id":"u1","session_id":"s1","event_type":"page_view","page":"/home","timestamp":"2026-07-01T12:00:00+02:00"}',
    '{"user_id":"u2","session_id":"s2","event_type":"search","page":"/search","timestamp":"bad","extra":1}',
    '{"user_id":"u4","session_id":"s4","event_type":"checkout","page":"/checkout","timestamp":"2026-07-01T10:05:00.123456+00:00"}',
    "not json",
]

ORDER_LINES = [
    '{"order_id":"o1","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',
    '{"order_id":"o1","user_id":"u1","status":"placed","amount":100.0,"items":["a","b"],"timestamp":"2026-07-01T10:00:00+00:00"}',
    '{"order_id":"o1","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',
    '{"order_id":"o1","amount":999.0,"timestamp":"2026-07-01T12:00:00+00:00"}',
    '{"order_id":"o2","user_id":"u2","status":"placed","amount":50.0,"items":["c"],"timestamp":"2026-07-01T10:00:00+00:00"}',
    '{"order_id":"o2","status":"cancelled","timestamp":"2026-07-01T10:00:00+00:00"}',
    '{"order_id":"o3","user_id":"u2","status":"placed","amount":25.5,"items":["a"],"timestamp":"bad"}',
    '{"order_id":"o3","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',
    '{"order_id":"o4","status":"shipped","timestamp":"2026-07-01T13:00:00+00:00"}',
    '{"order_id":"o5","user_id":"u3","status":"refunded","amount":"oops","items":["b"],"timestamp":"2026-07-01T14:00:00+00:00"}',
    "not json",
]

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def at(hour: int, minute: int = 0, micro: int = 0) -> dt.datetime:
    return T0.replace(hour=hour, minute=minute, microsecond=micro)


def utc(value: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp (naive, in the local zone) as an aware UTC value."""
    return value.astimezone(dt.timezone.utc) if value is not None else None


def messages(spark: SparkSession, lines: list[str | bytes | None], topic: str = "t", key: str = "k") -> DataFrame:
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append((i, i % 3, topic, bytearray(key.encode()), bytearray(value) if value is not None else None,
                     T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGE)


def write_log(df: DataFrame, folder: str, files: int) -> str:
    """Write a message log as ``files`` Parquet files in offset order."""
    df.repartitionByRange(files, "msg_offset").sortWithinPartitions("msg_offset").write.mode("overwrite").parquet(folder)
    return folder
