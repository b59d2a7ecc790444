"""Click deduplication: silver clicks are the distinct clicks of bronze.

A click is identified by its five text fields (user, session, event type,
page, timestamp text), compared exactly with NULL equal to NULL. Copies come
from re-sent messages and re-appended ingest batches.

Every operator here is one hash aggregation on the five keys. Its partial
(map-side) step collapses copies before the shuffle, so a hot key such as
the all-NULL row of malformed messages reaches the reducer as one row per
map task, however many copies there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.sequence import CHUNK_ROWS, repeat_rows
from emporia.schemas import CLICK_KEY


def distinct_clicks(bronze: DataFrame) -> DataFrame:
    """One row per distinct click with its event time.

    Copies agree on ``event_time`` (it is derived from the timestamp text),
    so the earliest one is taken only to make the choice deterministic.
    """
    return bronze.groupBy(*CLICK_KEY).agg(F.min("event_time").alias("event_time"))


def click_copies(bronze: DataFrame) -> DataFrame:
    """Every distinct click with its number of bronze rows."""
    return bronze.groupBy(*CLICK_KEY).agg(
        F.min("event_time").alias("event_time"), F.count(F.lit(1)).alias("copies")
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Clicks stored more than once, with their copy count (at least 2)."""
    return click_copies(bronze).filter(F.col("copies") > 1).select(*CLICK_KEY, "copies")


def copy_rank(bronze: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number each bronze click among its identical copies: 1, 2, ... n.

    Copies are identical rows, so numbering them needs no sort: they are
    counted before the shuffle, then written out again.
    """
    return repeat_rows(click_copies(bronze), "copies", "copy_rank", chunk_rows=chunk_rows)
