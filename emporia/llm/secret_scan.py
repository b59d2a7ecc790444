"""Secrets in text: keywords, anchored expressions near them, checksums.

One Aho-Corasick pass over the lower-cased text finds the keywords that
secrets start with. Regular expressions are then matched only at those places.
Issued tokens that carry a checksum of themselves are reported only if it
holds, so look-alikes in prose or in documentation are left alone. Long runs
of hexadecimal digits have no keyword and are matched directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from emporia.llm.common import bound_batches, returns_memory
from emporia.llm.spans import Span, find_spans, in_order

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "issued")

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ISSUED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access",
    "ghp_": "issued", "gho_": "issued", "ghu_": "issued", "ghs_": "issued", "ghr_": "issued", "npm_": "issued",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "issued": ISSUED}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        out.add_word(word, (len(word), kind))
    out.make_automaton()
    return out


def checksum_holds(payload: str, check: str) -> bool:
    """Whether ``check`` is the payload's CRC-32 in base 62."""
    value = 0
    for digit in check:
        value = value * 62 + _DIGITS.index(digit)
    return value == crc32(payload.encode())


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum_holds(match[1], match[2])


def secrets_in(text: str) -> list[Span]:
    """All secrets of a text, leftmost and without overlap within a kind."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters change their length
        lower = text.translate(_LOWER)
    hits = [(end + 1 - length, kind) for end, (length, kind) in _automaton().iter(lower)]
    found, free = [], dict.fromkeys(PATTERNS, 0)
    for start, kind in sorted(hits):
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _valid(kind, match):
                found.append((kind, start, match.end()))
    found += [("hex", *match.span()) for match in HEX.finditer(text)]
    return in_order(found, KINDS)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans`` (kind, start, stop).

    Positions count code points; ``stop`` is exclusive. A null or empty text
    has no spans, repeated rows each get a row, other columns are ignored.
    """
    return find_spans(docs, lambda: secrets_in, id_col, text_col)


def mask(text: str | None, kinds: tuple[str, ...] = KINDS) -> str | None:
    """The text with every secret replaced by ``<secret>``; overlaps merge."""
    if text is None:
        return None
    out, at = [], 0
    for kind, start, stop in secrets_in(text):
        if kind in kinds and stop > at:
            if start >= at:
                out += [text[at:start], "<secret>"]
            at = stop
    return "".join([*out, text[at:]])


@F.pandas_udf(StringType())
@returns_memory
def _mask_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(mask)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with secrets masked; all columns and rows are kept."""
    bound_batches(docs.sparkSession)
    return docs.withColumn(text_col, _mask_all(text_col))
