"""A SparkSession configured for the pipeline's jobs.

Jobs run in any session; this builder only sets what they benefit from:
adaptive execution (coalesced shuffle partitions, skew-join splitting), UTC
session time so instants print the same everywhere, and no web UI.
``scale_settings`` sizes shuffle partitions and scan splits for a given
input volume and cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 256 << 20


def scale_settings(input_bytes: int, total_cores: int, state_store_rocksdb: bool = True) -> dict[str, str]:
    """Settings for reading ``input_bytes`` of bronze on ``total_cores`` cores.

    Shuffle partitions are sized so one partition holds about 256 MiB (at
    least two per core, so skewed tasks overlap with others); adaptive
    execution then merges the small ones. Streaming state goes to RocksDB,
    which keeps large dedup state on local disk instead of the JVM heap.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if state_store_rocksdb:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    return conf


def build_session(master: str | None = None, app_name: str = "emporia", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
