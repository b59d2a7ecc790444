"""Event order of an order's change log.

Events are ordered by event time, unknown (NULL) times first, then by the
lifecycle rank of their status, so an order cancelled at the instant it was
placed still reads placed-then-cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.schemas import ORDER_STATUSES


def status_rank(status: Column | str = "status") -> Column:
    """placed 0, paid 1, shipped 2, delivered 3, cancelled 4; else or NULL -1."""
    col = F.col(status) if isinstance(status, str) else status
    rank = F.lit(-1)
    for i, name in reversed(list(enumerate(ORDER_STATUSES))):
        rank = F.when(col == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def event_order(event_time: Column | str = "event_time", status: Column | str = "status") -> list[Column]:
    """Sort keys for an order's events: time NULLs first, then status rank."""
    t = F.col(event_time) if isinstance(event_time, str) else event_time
    return [t.asc_nulls_first(), status_rank(status).asc()]
