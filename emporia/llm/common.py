"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporia.sources.tables import checkpoint_root

BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Compute ``df`` once, into the cluster's shared checkpoint folder.

    ``parts`` bounds the number of files for a table known to be small, which
    would else leave one for every shuffle partition.
    """
    checkpoint_root(df.sparkSession)
    return (df.coalesce(parts) if parts else df).checkpoint()


def saved_with(df: DataFrame, *totals: Column, parts: int | None = None) -> tuple[DataFrame, dict]:
    """``saved``, with totals over its rows from the same job. The table must not be empty."""
    seen = Observation()
    return saved(df.observe(seen, *totals), parts), seen.get


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder's path beside the checkpoints, seen by all executors."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a table of a few fixed-width columns, after counting it.

    A larger table is joined by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of about ``BATCH_BYTES``, unless the session sets a bound itself.

    Arrow and the pipe to Python each hold a batch outside the heap, in buffers
    that double as they grow. With Spark's own bound of 64 MB, long texts take
    hundreds of MB that way in every executor.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))


def returns_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` over a task's batches, which gives memory that Arrow no longer uses back at its end.

    Python workers outlive their tasks. Each would else hold on to the memory
    of its largest batches, while other stages need it.
    """

    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once, also where lambdas use it often."""
    return F.transform(F.array(value), body)[0]


def literal_array(values: str, kind: str) -> Column:
    """A constant of an array type from its JSON text."""
    return F.from_json(F.lit(values), kind)
