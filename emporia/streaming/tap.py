"""A console tap on a raw topic: each message's key and value as text.

Used to check that a topic is readable. Nothing is parsed, filtered or
trimmed; bytes that are not valid UTF-8 show as U+FFFD. Each micro-batch is
printed untruncated (up to ``print_rows`` rows) and kept under its batch
partition, so the tapped messages can be read back, once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emporia.functions.messages import utf8_text_lenient
from emporia.sources.tables import Lakehouse, with_bookkeeping
from emporia.sources.topics import Topic
from emporia.streaming.ingest import BOOKKEEPING, BatchWriter, load_id_for, start

TAP_TABLE = "tap.raw_messages"
TAP_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def decoded(messages: DataFrame) -> DataFrame:
    return messages.select(utf8_text_lenient("key").alias("key"), utf8_text_lenient("value").alias("value"))


def tap(lake: Lakehouse, topic: Topic, checkpoint: str, print_rows: int = 20,
        processing_time: str | None = None) -> StreamingQuery:
    lake.create_if_absent(TAP_TABLE, with_bookkeeping(TAP_SCHEMA), partition_by=BOOKKEEPING)
    writer = BatchWriter(lake, TAP_TABLE, load_id_for(lake, checkpoint), decoded)

    def sink(batch: DataFrame, batch_id: int) -> None:
        print(f"-- {topic.name or topic.path} micro-batch {batch_id}")
        decoded(batch).show(print_rows, truncate=False)
        writer(batch, batch_id)

    query = start(topic.read_stream(lake.spark, checkpoint), sink, checkpoint, processing_time)
    if processing_time is None:
        query.awaitTermination()
    return query


def read_tap(lake: Lakehouse) -> DataFrame:
    return lake.read(TAP_TABLE).select("key", "value")


def console_tap(lake: Lakehouse, topic: Topic, checkpoint: str, print_rows: int = 20,
                processing_time: str | None = None) -> StreamingQuery:
    """The same tap on Spark's console sink alone, for an interactive look.

    Nothing is kept; each micro-batch is printed untruncated.
    """
    writer = (
        decoded(topic.read_stream(lake.spark, checkpoint)).writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(print_rows))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query
