"""Topic sources: a message log read as a bounded batch or as a stream.

A topic is either a Kafka topic (``kafka_servers`` given; needs the Kafka
connector on the classpath) or an offline log: Parquet files with the
broker's columns (``msg_offset, partition_id, topic, key, value,
publish_time``), such as a topic archived by a sink connector. Both expose
the same columns, so the parsing and ingest code never knows which it got.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas
from emporia.sources.tables import read_small_text, write_small_text

START_FILE = "_start_offsets"


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages come from.

    ``path`` is a Parquet file or folder of the offline log. With
    ``kafka_servers`` set, ``name`` is the Kafka topic and ``path`` unused.
    ``starting_offsets`` is where a stream begins that has no checkpoint yet:
    "earliest", or "latest" to skip the messages that are already there.
    """

    path: str | None = None
    name: str | None = None
    kafka_servers: str | None = None
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None

    def _kafka(self, reader, starting_offsets: str):
        return (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.kafka_servers)
            .option("subscribe", self.name)
            .option("startingOffsets", starting_offsets)
        )

    @staticmethod
    def _from_kafka(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("partition_id"),
            "topic",
            "key",
            "value",
            F.col("timestamp").alias("publish_time"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All retained messages as one bounded batch.

        Opening a missing log fails here, before any table is touched.
        """
        if self.kafka_servers:
            reader = self._kafka(spark.read, "earliest").option("endingOffsets", "latest")
            return self._from_kafka(reader.load())
        return spark.read.schema(schemas.TOPIC_MESSAGE).parquet(self.path)

    def start_offsets(self, spark: SparkSession, checkpoint: str) -> list[tuple[int | None, int]]:
        """The last offset to skip in each partition of an offline log, stored with ``checkpoint``.

        They are the log's last ones when a stream with this checkpoint first
        starts. Later starts use the stored offsets, so messages that arrived
        in between are read.
        """
        marker = f"{checkpoint.rstrip('/')}/{START_FILE}"
        stored = read_small_text(spark, marker)
        if stored is None:
            last = self.read(spark).groupBy("partition_id").agg(
                F.max("msg_offset"), F.count_if(F.col("msg_offset").isNull())).collect()
            if any(unplaced for _, _, unplaced in last):
                raise ValueError(f"{self.path} has messages without offsets, so it has no latest position")
            stored = json.dumps([[partition, offset] for partition, offset, _ in last])
            write_small_text(spark, marker, stored)
        return [tuple(pair) for pair in json.loads(stored)]

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Messages as an unbounded stream; new log files are new messages.

        ``checkpoint`` is the folder of the query that will read the stream.
        """
        if self.kafka_servers:
            return self._from_kafka(self._kafka(spark.readStream, self.starting_offsets).load())
        messages = self._read_log_stream(spark)
        if self.starting_offsets == "latest":
            for partition, offset in self.start_offsets(spark, checkpoint):
                messages = messages.where(~F.col("partition_id").eqNullSafe(F.lit(partition)) | (F.col("msg_offset") > offset))
        return messages

    def _read_log_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.TOPIC_MESSAGE)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # A stream watches folders; a log of one file is picked out of its folder.
        folder, file_name = os.path.split(self.path.rstrip("/"))
        files = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(self.path).inputFiles()
        if len(files) == 1 and unquote(files[0]).endswith(f"{os.path.basename(folder)}/{file_name}"):
            return reader.option("pathGlobFilter", file_name).parquet(folder)
        return reader.parquet(self.path)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Send ``key`` / ``value`` messages to a topic.

    Kafka topics receive them through the Kafka sink; an offline log gets
    them appended as Parquet files, in the column layout ``read`` expects
    (offsets and partitions are assigned by the broker, so they stay NULL).
    """
    if topic.kafka_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.kafka_servers)
            .option("topic", topic.name)
            .save()
        )
        return
    rows = messages.select(
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("partition_id"),
        F.lit(topic.name).cast("string").alias("topic"),
        "key",
        "value",
        F.current_timestamp().alias("publish_time"),
    )
    rows.write.mode("append").parquet(topic.path)


def source_topic(source_dir: str, table: str, **options) -> Topic:
    """The offline log stored as ``<source_dir>/<table>.parquet``."""
    return Topic(path=os.path.join(source_dir, f"{table}.parquet"), **options)
