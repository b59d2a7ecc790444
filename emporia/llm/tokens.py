"""Token ids of whole texts, encoded once per distinct word and process.

The tokenizer drops white space and splits words into runs of letters, single
digits and runs of symbols, so a text's ids are those of its words in order.
Splitting at spaces and remembering each word's ids gives the same result as
encoding the text, several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
KEPT_WORDS = 500_000
_LATIN_END = "\u0250"  # composed letters below it have one lower case and one normal form

# Combining marks can change under lower-casing, and special tokens contain "<|".
_MARKS = re.compile("[\u0300-\u036f]")
# Letters that end at an ASCII symbol other than an apostrophe: no run of the tokenizer goes on there.
_LETTERS_THEN_SYMBOL = re.compile("([a-z\u00df-\u00f6\u00f8-\u024f]+)[!-&(-/:-@[-`{-~]")
_STOP = re.compile(rb"[.,](?<=[a-z].)(?=[ \n]|$)")  # begins with its rarest part, which makes the search fast

# The vocabulary spells bytes as characters: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512)))
_SPELLING = "".join(chr(_OTHERS.get(byte, byte)) for byte in range(256))

# Kinds of bytes by which many texts are cut at once. Apostrophes, control characters and all
# bytes beyond ASCII are of kind 0 and stay with their neighbours.
_SPACE, _DIGIT, _LETTER, _SYMBOL = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _SYMBOL
_KINDS[ord("'")] = 0
_KINDS[list(b" \t\n\v\f\r")] = _SPACE
_KINDS[list(b"0123456789")] = _DIGIT
_KINDS[list(b"abcdefghijklmnopqrstuvwxyz")] = _LETTER


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``pool`` that begin at ``starts`` and have these sizes, one after another."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _cut(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """Lower-case text as words without white space, and the position of each.

    Cuts are made at white space, after digits, and where letters, digits and
    symbols meet: the tokenizer always begins a new run there.
    """
    raw = np.frombuffer(data, np.uint8)
    kinds = _KINDS[raw]
    before, after = kinds[:-1], kinds[1:]
    begins = np.ones(len(raw), bool)
    begins[1:] = (before != after) & (before > 0) & (after > 0) | (before == _SPACE) | (before == _DIGIT)
    kept = kinds != _SPACE
    offsets = np.append(np.flatnonzero(begins[kept]), np.count_nonzero(kept))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[kept])]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers), np.flatnonzero(begins & kept)


class WordEncoder(dict):
    """Maps a word's bytes to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only: one run, already in its normal form
            ids = array("I", [token.id for token in self.model.tokenize(word.decode())])
        elif (letters := word.decode().lower()).isalpha() and max(letters) < _LATIN_END:
            run, _ = charmap_decode(letters.encode(), "strict", _SPELLING)
            ids = array("I", [token.id for token in self.model.tokenize(run)])
        elif found := _LETTERS_THEN_SYMBOL.match(letters):
            text = word.decode()
            return self[text[: found.end(1)].encode()] + self[text[found.end(1) :].encode()]
        else:
            ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = out = ids.tobytes()
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, without special tokens; none for a null."""
        if not text:
            return b""
        if "<|" in text or not text.isascii() and _MARKS.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = _STOP.sub(rb" \g<0>", text.encode().lower()).replace(b"\n", b" ").split(b" ")
        return b"".join(map(self.__getitem__, words))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """``encode`` for many texts, which looks up every distinct word of them once."""
        texts = [text or "" for text in texts]
        whole = {k for k, text in enumerate(texts) if "<|" in text or not text.isascii() and _MARKS.search(text)}
        parts = [b"" if k in whole else text.encode().lower() for k, text in enumerate(texts)]
        words, positions = _cut(b"\n".join(parts))
        coded = words.dictionary_encode()
        known = list(map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        word = coded.indices.to_numpy()
        sizes = lengths[word]
        data = gather(np.frombuffer(b"".join(known), np.uint32), (np.cumsum(lengths) - lengths)[word], sizes).tobytes()
        ends = np.cumsum([len(part) + 1 for part in parts])
        stops = 4 * np.append(0, np.cumsum(sizes))[np.searchsorted(positions, ends)]
        return [self.encode(texts[k]) if k in whole else data[start:stop]
                for k, (start, stop) in enumerate(pairwise([0, *stops.tolist()]))]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    return WordEncoder(path)
