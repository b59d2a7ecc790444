"""Token counts that follow edits without encoding the whole text again.

A text is cut after white space into segments, and a binary tree holds the
characters and tokens of every span of segments. No token crosses white space,
so after an edit only the segments it touches are encoded again, with the next
one where the edit leaves a word open at its end, and the sums above them are
updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from emporia.llm.tokens import encoder, vocabulary_path

SEGMENT_CHARS = 256
_SPACE = " \n"
_NEXT_SPACE = re.compile(f"[{_SPACE}]")

Edit = tuple[int, int, str]  # first replaced character, end, new text


def segments(text: str) -> list[str]:
    """Cut after the first white space at or beyond every ``SEGMENT_CHARS``."""
    out, start = [], 0
    while len(text) - start > SEGMENT_CHARS:
        space = _NEXT_SPACE.search(text, start + SEGMENT_CHARS - 1)
        if not space:
            break
        out.append(text[start : space.end()])
        start = space.end()
    return [*out, text[start:]]


class SegmentTree:
    """Characters and tokens of a text's segments, summed up to the root (node 1)."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> SegmentTree:
        parts = segments(text)
        leaves = 1 << (len(parts) - 1).bit_length()
        blank = [0] * (leaves - len(parts))
        tree = cls([0] * leaves + [len(p) for p in parts] + blank, [0] * leaves + [count(p) for p in parts] + blank)
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for values in (self.chars, self.tokens):
            values[node] = values[2 * node] + values[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before it."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= before + self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node, before

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._sum(leaf)

    def edit(self, text: str, change: Edit, count: Callable[[str], int]) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were encoded."""
        start, stop, new = change
        first, left = self._find(start)
        last, before = self._find(max(start, stop - 1))
        right = before + self.chars[last]
        region = text[left:start] + new + text[stop:right]
        while right < len(text) and region and region[-1] not in _SPACE:
            last, before = self._find(right)
            region += text[right : before + self.chars[last]]
            right = before + self.chars[last]
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._set(leaf, 0, 0)
        self._set(first, len(region), count(region))
        return text[:left] + region + text[right:], len(region)


def recount(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits_col: str = "edits",
            vocabulary: str | None = None) -> DataFrame:
    """Count each whole text's tokens, apply its edits and count again.

    ``edits_col`` is an array of ``struct<start: long, stop: long, text:
    string>`` in characters of the original text, without overlaps. Returns
    the id, ``n_tokens``, the edited ``text``, ``edited_tokens``, the
    ``recoded_chars`` encoded for the edits, and the tree of the edited text
    (``chars``, ``tokens``), from which later edits can go on. A null text is
    empty, null edits are none, repeated rows each get a row.
    """
    path = vocabulary_path(vocabulary)
    schema = ("id long, n_tokens long, text string, edited_tokens long, recoded_chars long, "
              "chars array<long>, tokens array<long>")
    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), longs, longs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)

        def count(text: str) -> int:
            return len(words.encode(text)) // 4

        for batch in batches:
            rows = []
            for key, text, edits in zip(*batch.columns, strict=True):
                text = text.as_py() or ""
                tree = SegmentTree.of(text, count)
                whole, recoded = tree.tokens[1], 0
                for edit in sorted(edits.as_py() or [], key=lambda e: e["start"], reverse=True):
                    text, encoded = tree.edit(text, (edit["start"], edit["stop"], edit["text"]), count)
                    recoded += encoded
                rows.append((key.as_py(), whole, text, tree.tokens[1], recoded, tree.chars, tree.tokens))
            columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["id", "n_tokens", "text", "edited_tokens", "recoded_chars", "chars", "tokens"])

    rows = docs.selectExpr(f"CAST(`{id_col}` AS LONG) AS id", f"`{text_col}` AS text", f"`{edits_col}` AS edits")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
