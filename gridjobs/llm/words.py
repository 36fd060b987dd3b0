"""Words, word hashes and window hashes of whole texts, computed with numpy on
the UTF-8 bytes of many documents at once.

A word is a run of bytes between separators; by default the separators are
space, tab and the line breaks 0x0A-0x0D, so words are `[^\\x20\\x09-\\x0D]+`.
Hashes are 64 bits wide and depend on nothing but the words, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_tables: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive documents; first[i]:first[i + 1] are those of document i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n or more."""
    if base not in _tables or len(_tables[base]) < n:
        size = max(n, 1 << 16)
        factors = np.full(size + 1, base, dtype=np.uint64)
        factors[0] = 1
        _tables[base] = np.cumprod(factors, dtype=np.uint64)
    return _tables[base]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def _ranges(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, whatever its position."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values))[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_inverse(base), len(values) + 1)[start] + (end - start).astype(np.uint64))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for each pair, whatever their position."""
    return _ranges(_BYTE_VALUES[data], _BYTE_BASE, start, end)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, separators: np.ndarray = BLANKS) -> Words:
    """Words of the documents whose bytes are data[offsets[i]:offsets[i + 1]]."""
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cuts] = inside[cuts]
    ends[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offsets))


def window_hashes(words: Words, size: int, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, position in it, hash) of windows of `size` consecutive words.

    Without `at`, of every window; else of those that begin at these indexes
    into words.hash, all of which must fit into their document."""
    if at is None:
        counts = np.maximum(np.diff(words.first) - size + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        position = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = words.first[doc] + position
    else:
        doc = np.searchsorted(words.first, at, side="right") - 1
        position = at - words.first[doc]
    return doc, position, _ranges(words.hash, _WORD_BASE, at, at + size)


def sequence_hashes(words: Words) -> np.ndarray:
    """Hash of each document's whole word sequence."""
    return _ranges(words.hash, _WORD_BASE, words.first[:-1], words.first[1:])


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows whose texts hold
    about `limit` bytes together; a longer text comes alone. Null counts as empty."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j
