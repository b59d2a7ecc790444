"""Find spans in texts and report them, one row per document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, first code point, end

SPAN = "struct<kind: string, start: long, stop: long>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def in_order(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by kind as listed."""
    return sorted(set(spans), key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def find_spans(docs: DataFrame, finder: Callable[[], Callable[[str], list[Span]]], id_col: str, text_col: str) -> DataFrame:
    """Apply ``finder()`` to every whole text; a null text is empty.

    ``finder`` is called once in each task and returns the function to apply.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        names = ("kind", "start", "stop")
        for batch in batches:
            found = [[dict(zip(names, span, strict=True)) for span in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW)], ["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id long, spans array<{SPAN}>").withColumnRenamed("id", id_col)


def of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
