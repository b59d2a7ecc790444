"""Harmonic packing of token ids into fixed-length training sequences.

A piece of length n belongs to class k = capacity // n, whose sequences hold
exactly k pieces. Sequences of every class fill independently in each task, so
packing needs no shuffle and no shared state.

Documents may be cut, which removes most of the padding such classes leave:
whole sequences are cut off first; a rest that would waste more than
``capacity / 32`` in its own class gives up a piece that fits the next class
exactly. Pieces left in unfinished sequences when a task ends are laid end to
end and cut at the capacity, and the last of them at powers of two, which need
no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.common import bound_batches, returns_memory
from emporia.llm.tokens import encoder, vocabulary_path

CAPACITY = 2048
END_ID = 1
BATCH_PIECES = 1024
SCHEMA = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int | None, int, bytes, int]  # document, its ids before, ids, its length


def cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths and classes of the pieces that a document is cut into."""
    while length >= capacity:
        yield capacity, 1
        length -= capacity
    while length:
        k = capacity // length
        size = length
        if capacity - k * length > max(k, capacity // 32):
            k += 1
            size = capacity // k
        yield size, k
        length -= size


class HarmonicPacker:
    """One task's unfinished sequences, at most one per class."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.open: dict[int, list[Piece]] = {}

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequence, offset
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> Iterator[tuple]:
        start, total = 0, len(ids) // 4
        for length, k in cuts(total, self.capacity):
            pieces = self.open.setdefault(k, [])
            pieces.append((doc, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == k:
                yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        left = sum(len(ids) // 4 for pieces in self.open.values() for _, _, ids, _ in pieces)
        row: list[Piece] = []
        room = 0
        for _, pieces in sorted(self.open.items()):
            for doc, start, ids, total in pieces:
                while ids:
                    if not room:
                        room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                        left -= room
                    row.append((doc, start, ids[: 4 * room], total))
                    taken = len(row[-1][2]) // 4
                    ids, start, room = ids[4 * taken :], start + taken, room - taken
                    if not room:
                        yield from self._close(row)
                        row = []
        self.open = {}


def _pack(path: str, capacity: int, end_id: int):
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in SCHEMA.split(", ")])

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(path), end_id.to_bytes(4, "little")
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                rows.extend(packer.add(doc.as_py(), words.encode(text.as_py()) + end))
                if len(rows) >= BATCH_PIECES:
                    yield batch_of(rows)
                    rows = []
        rows.extend(packer.finish())
        if rows:
            yield batch_of(rows)
        words.clear()  # the process outlives the task, and other stages need the memory

    return run


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
         capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode every text, end it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece: the document's id, ``start`` (its ids before
    the piece), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (all ids of the document), ``sequence_id`` and ``offset``
    (the piece's place in the sequence, without gaps from 0). A sequence
    shorter than ``capacity`` is to be padded, unless its length is a power of
    two. A null or empty text has only the end id. Repeated rows are packed
    each for itself. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_pack(vocabulary_path(vocabulary), capacity, end_id), SCHEMA).withColumnRenamed("id", id_col)
