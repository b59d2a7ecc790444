"""Word shingles of a text as sorted sets of 64-bit hashes.

Words are runs of anything but ASCII white space, compared without regard to
the case of A-Z. Byte positions are hashed with numpy in one pass over the
text, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=None)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_block(data: bytes, breaks: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    apart = breaks[codes]
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    starts, ends = edges[::2], edges[1::2]
    bits = len(codes).bit_length()
    sums = _BYTE[codes]
    sums *= _powers(_BASE, bits)[: len(codes)]
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


def word_hashes(text: str, breaks: np.ndarray = _SPACE) -> np.ndarray:
    """One 64-bit hash per word, in order; ``breaks`` marks the bytes between words."""
    data, out, start = text.encode("utf-8", "surrogatepass").lower(), [], 0
    while len(data) - start > BLOCK:  # long texts go block by block, cut at a space
        stop = data.find(b" ", start + BLOCK)
        if stop < 0:
            break
        out.append(_hash_block(b" " + data[start:stop] + b" ", breaks))
        start = stop
    out.append(_hash_block(b" " + data[start:] + b" ", breaks))
    return np.concatenate(out) if len(out) > 1 else out[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, np.uint64(width))
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : len(hashes) - width + 1 + k]
    return distinct(mix(out))


def similar(a: np.ndarray, b: np.ndarray, percent: int = 75) -> bool:
    """Whether two non-empty sets share at least ``percent`` of their union."""
    small, large = sorted((a, b), key=len)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)
