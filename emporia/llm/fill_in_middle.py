"""Fill-in-the-middle training texts: a text cut in three and reordered.

A model that learns from ``<P>prefix<S>suffix<M>middle`` can fill gaps. Both
cuts fall on whole units (code points, or whatever a pattern matches, such as
words), at ranks drawn from a hash of the document's id.

The cuts are found in an indexable skip list over the text. Its bottom lane
links pieces of up to ``PIECE`` units; every lane above it links every
``FAN``-th node of the lane below. A link carries the units and the code points
it passes, so descending by accumulated units reaches the piece that holds a
rank, with that piece's place in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE, FAN = 64, 4


class SkipList:
    """A text's pieces under express lanes of ``(units, code points)`` links.

    ``unit`` matches one unit, left to right; without it, every code point is
    one. Text between two units belongs to the later one, text after the last
    unit to that one. Matches must not be empty.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None):
        self.text, self.unit = text, unit
        self.lanes = [self._pieces()]
        while len(self.lanes[-1]) > FAN:
            below = self.lanes[-1]
            self.lanes.append([tuple(map(sum, zip(*below[k : k + FAN], strict=True))) for k in range(0, len(below), FAN)])
        self.n_units = sum(units for units, _ in self.lanes[-1])

    def _pieces(self) -> list[tuple[int, int]]:
        size = len(self.text)
        if self.unit is None:
            sizes = [PIECE] * (size // PIECE) + [size % PIECE] * (size % PIECE > 0)
            return list(zip(sizes, sizes, strict=True))
        pieces, start, found = [], 0, self.unit.finditer(self.text)
        while ends := [match.end() for match in islice(found, PIECE)]:
            pieces.append((len(ends), ends[-1] - start))
            start = ends[-1]
        if pieces:
            pieces[-1] = pieces[-1][0], pieces[-1][1] + size - start
        return pieces

    def offset(self, rank: int) -> int:
        """The code points before the end of the first ``rank`` units."""
        if rank >= self.n_units:
            return len(self.text) if rank else 0
        node = passed = chars = 0
        for lane in reversed(self.lanes):
            node *= FAN
            while passed + lane[node][0] <= rank:
                passed, chars, node = passed + lane[node][0], chars + lane[node][1], node + 1
        left = rank - passed
        if self.unit is None or not left:
            return chars + left
        return next(islice(self.unit.finditer(self.text, chars), left - 1, None)).end()


def rearrange(text: str, draws: tuple[int, int, int, int], unit: re.Pattern | None = None,
              plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple:
    """``(units, form, prefix length, middle length, output)`` for one text and four random numbers.

    The form is "plain" (the text itself), "psm" (prefix, suffix, middle) or
    "spm". Empty texts and texts that contain a mark stay plain, since their
    parts could not be told apart again.
    """
    pieces = SkipList(text, unit)
    n = pieces.n_units
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    first, second = (pieces.offset(rank) for rank in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, unit: str | None = None,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training.

    Returns one row per input row: the id, ``n_units``, ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points; NULL if plain) and
    ``output``. ``unit`` is a regular expression for one unit, such as
    ``\\S+`` for words; by default a unit is a code point. A null text counts as
    empty, and rows with equal ids are cut by the same random numbers, as are
    all rows without an id. Other columns are ignored.
    """
    pattern = re.compile(unit) if unit else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                digest = sha256(f"{seed}:{'' if key.as_py() is None else key}".encode()).digest()
                draws = tuple(int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))
                rows.append(rearrange(text.as_py() or "", draws, pattern, plain_percent, suffix_first_percent))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, types, strict=True))],
                ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        run, "id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    ).withColumnRenamed("id", id_col)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>")  # an empty one, then the parts in their order
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
