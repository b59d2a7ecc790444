"""Streaming ingest of a topic into a bronze table, append-only and idempotent.

Each micro-batch is parsed (malformed messages kept as all-NULL rows, as
live ingest keeps them) and written under its ``(_load_id, _batch_id)``
partition with dynamic partition overwrite. A retried micro-batch therefore
replaces its own rows instead of appending them again, which makes the
table exactly-once on top of the checkpoint's at-least-once delivery.

``_load_id`` is fixed per checkpoint and unique across checkpoints: it is
stored in the checkpoint folder on the first start and read back on every
restart, so a new checkpoint never overwrites an earlier load's batches.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from emporia import schemas
from emporia.functions.messages import parse_clicks, parse_orders
from emporia.sources.tables import Lakehouse, read_small_text, with_bookkeeping, write_small_text
from emporia.sources.topics import Topic

log = logging.getLogger("emporia")

BOOKKEEPING = (schemas.LOAD_ID, schemas.BATCH_ID)
INGEST_LOG = "bronze.ingest_log"

INGEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField(schemas.LOAD_ID, T.StringType()),
        T.StructField(schemas.BATCH_ID, T.LongType()),
    ]
)


def load_id_for(lake: Lakehouse, checkpoint: str) -> str:
    """The load id stored with ``checkpoint``, created on first use."""
    marker = checkpoint.rstrip("/") + "/_load_id"
    found = read_small_text(lake.spark, marker)
    if found:
        return found.strip()
    new_id = uuid.uuid4().hex
    write_small_text(lake.spark, marker, new_id)
    return new_id


@dataclass
class BatchWriter:
    """``foreachBatch`` function writing each micro-batch under its batch id.

    ``transform`` turns the raw batch into table rows. Calling it twice with
    the same batch id leaves the table as after one call.
    """

    lake: Lakehouse
    table: str
    load_id: str
    transform: Callable[[DataFrame], DataFrame]
    counts: dict[int, int] = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch).withColumns(
            {schemas.LOAD_ID: F.lit(self.load_id), schemas.BATCH_ID: F.lit(batch_id).cast("bigint")}
        )
        with self.lock:
            n = self.lake.overwrite_partitions(self.table, rows, BOOKKEEPING)
            entry = self.lake.spark.createDataFrame(
                [(self.table, n, self.load_id, int(batch_id))], INGEST_LOG_SCHEMA
            )
            self.lake.overwrite_partitions(INGEST_LOG, entry, BOOKKEEPING)
        self.counts[int(batch_id)] = n
        log.info("%s: load %s batch %d wrote %d rows", self.table, self.load_id, batch_id, n)


def parser_for(kind: str) -> Callable[[DataFrame], DataFrame]:
    return parse_clicks if kind == "clicks" else parse_orders


def bronze_table(kind: str) -> str:
    return "bronze.clickstream_events" if kind == "clicks" else "bronze.order_events"


def bronze_writer(lake: Lakehouse, kind: str, load_id: str) -> BatchWriter:
    table = bronze_table(kind)
    payload = schemas.BRONZE_CLICKS if kind == "clicks" else schemas.BRONZE_ORDERS
    lake.create_if_absent(table, with_bookkeeping(payload), partition_by=BOOKKEEPING)
    lake.create_if_absent(INGEST_LOG, INGEST_LOG_SCHEMA, partition_by=BOOKKEEPING)
    return BatchWriter(lake, table, load_id, parser_for(kind))


def start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          processing_time: str | None = None, name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` into ``sink``; without ``processing_time`` it drains
    what is available now and stops (a bounded, restartable run)."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def ingest(lake: Lakehouse, topic: Topic, kind: str, checkpoint: str,
           processing_time: str | None = None) -> tuple[StreamingQuery, BatchWriter]:
    """Stream ``topic`` into the bronze table of ``kind`` ("clicks"/"orders").

    Returns the running query and its writer, whose ``counts`` map each
    micro-batch id to the rows it wrote. With the default trigger the call
    returns after every available message has been written.
    """
    writer = bronze_writer(lake, kind, load_id_for(lake, checkpoint))
    query = start(topic.read_stream(lake.spark, checkpoint), writer, checkpoint, processing_time)
    if processing_time is None:
        query.awaitTermination()
    return query, writer


def ingest_live(lake: Lakehouse, topic: Topic, kind: str, checkpoint: str,
                processing_time: str | None = None) -> tuple[StreamingQuery, BatchWriter]:
    """``ingest`` from the topic's latest position, as live consumers start by default.

    The first start skips the messages that are already there. Every restart
    goes on with the first unread message.
    """
    return ingest(lake, replace(topic, starting_offsets="latest"), kind, checkpoint, processing_time)


def read_bronze(lake: Lakehouse, kind: str) -> DataFrame:
    """Bronze rows without the bookkeeping columns."""
    payload = schemas.BRONZE_CLICKS if kind == "clicks" else schemas.BRONZE_ORDERS
    return lake.read(bronze_table(kind)).select(*schemas.columns(payload))


def load_history(lake: Lakehouse, kind: str) -> DataFrame:
    """One row per committed load and micro-batch with the rows it left."""
    return (
        lake.read(bronze_table(kind))
        .groupBy(F.col(schemas.LOAD_ID).alias("load_id"), F.col(schemas.BATCH_ID).alias("batch_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def micro_batch_row_counts(lake: Lakehouse) -> DataFrame:
    """Rows each micro-batch wrote, per table, from the ingest log."""
    return lake.read(INGEST_LOG).select(
        "table_name",
        F.col(schemas.LOAD_ID).alias("load_id"),
        F.col(schemas.BATCH_ID).alias("batch_id"),
        "n_rows",
    )
