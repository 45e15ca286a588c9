"""Text helpers for Arrow batches: bounded slices, and hashes of words and shingles.

A word is a run of letters, digits, marks and underscores of the lower-cased text. In
scripts written without spaces, such as Chinese or Thai, every character is a word.
Hashes are 64-bit and equal on every machine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: First and last code points of scripts written without spaces between words.
_UNSPACED = [
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x19DF),  # Tai Le, New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x1B00, 0x1B7F),  # Balinese
    (0x2E80, 0x312F),  # radicals, kana, Bopomofo
    (0x31A0, 0xA4CF),  # more Bopomofo and kana, Chinese characters, Yi
    (0xA980, 0xA9FF),  # Javanese, more Myanmar
    (0xAA60, 0xAADF),  # more Myanmar, Tai Viet
    (0xF900, 0xFAFF),  # compatibility forms of Chinese characters
    (0xFF66, 0xFF9F),  # halfwidth kana
    (0x16FE0, 0x18DFF),  # Tangut, Khitan
    (0x1AFF0, 0x1B2FF),  # more kana, Nushu
    (0x20000, 0x3FFFF),  # more Chinese characters
]


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length, dtype=np.int64) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, with an empty text in place of NULL."""
    return [text or "" for text in batch.column(column).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point 0 between words, 1 in a word and 2 for a word of its own; and a number that stands for it."""
    kind = np.array([char == "_" or category(char)[0] in "LMN" for char in map(chr, range(sys.maxunicode + 1))], np.uint8)
    for first, last in _UNSPACED:
        kind[first : last + 1] *= 2
    return kind, mix(np.arange(1, len(kind) + 1, dtype=np.uint64) * _FACTOR)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2**64 and of its inverse, for at least ``n`` positions."""
    if len(_powers.get("up", ())) < n:
        n = max(n, 2 * SLICE_CHARS)
        for name, base in (("up", int(_FACTOR)), ("down", pow(int(_FACTOR), -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line feed, and where each text starts."""
    parts = [text.encode("utf-8", "surrogatepass") for text in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) + 1 for part in parts], out=starts[1:])
    return np.frombuffer(b"\n".join([*parts, b""]), np.uint8), starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and for each text the index of its first word.

    The index array has one entry more than there are texts: its last is the number of words.
    """
    texts = [text.lower() for text in texts]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=starts[1:])
    data = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, codes = _tables()
    kind = np.zeros(len(data) + 1, np.uint8)
    kind[1:] = kinds[data]
    # a word ends where the next character is of another kind, or both stand alone
    edge = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    begin = np.flatnonzero(edge & (kind[1:] > 0))
    end = np.flatnonzero(edge & (kind[:-1] > 0))
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, starts)


def shingle_hashes(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of each text's first shingle.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        held = np.zeros(len(words), np.uint64)
        held[: max(len(words) - k, 0)] = words[k:]
        held[at + k >= last] = 0
        total = total * _FACTOR + held
    whole = (at + width <= last) | (at == np.repeat(first[:-1], counts))
    return mix(total[whole]), np.r_[0, np.cumsum(whole)][first]
