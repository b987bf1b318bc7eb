"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``, the set ``[^\\x20\\x09-\\x0D]+``.
Words of a whole batch are found and hashed with array arithmetic, so no Python object is made
per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of some texts: byte bounds in ``data``, and the row each word belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def row_bounds(self) -> np.ndarray:
        """For each row, where its words begin; one more entry closes the last row."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that each slice holds about ``size`` bytes of text or a single row."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for i, j in zip(edges, edges[1:]):
        yield batch.slice(i, j - i)


BLANKS = bytes([32, *range(9, 14)])


def split_words(texts: pa.Array, separators: bytes = BLANKS) -> Words:
    """Find the words of every text, split at the ASCII ``separators``; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = separates[data]
    fresh = np.zeros(len(data) + 1, bool)  # a text begins
    fresh[bounds] = True
    start = np.flatnonzero(~gap[1:-1] & (gap[:-2] | fresh[:-1]))
    end = np.flatnonzero(~gap[1:-1] & (gap[2:] | fresh[1:])) + 1
    return Words(data, start, end, np.searchsorted(bounds, start, "right") - 1, len(texts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(size: int, base: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, cut from one table per base that grows as needed."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        powers = np.full(1 << max(12, size.bit_length()), base, np.uint64)
        powers[0] = 1
        known = _POWERS[base] = np.cumprod(powers, dtype=np.uint64)
    return known[:size]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the spans ``values[start:end]`` of 64-bit values by their contents alone.

    Each hash is a difference of prefix sums of a polynomial modulo 2**64, shifted back to the
    span's own start, so overlapping spans cost no more than separate ones.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values), _BASE), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(len(values), _BASE_INVERSE)[start])


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(_BYTE_VALUES[words.data], words.start, words.end)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one row, and the first word of each."""
    first = np.arange(max(0, len(words.start) - length + 1))
    first = first[words.row[first] == words.row[first + length - 1]]
    return span_hashes(word_hashes(words), first, first + length), first


def text_pieces(texts: pa.Array, separators: bytes = BLANKS, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, int]]:
    """Texts in arrays of about ``size`` bytes, each with the row it starts at, for work on single words.

    A longer text comes in several pieces of one row, cut at separators, so that it needs no more memory
    than a short one. A single word is never cut.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if start < end and lengths[start] > size:  # only the first row of a slice can be long
            yield from ((pa.array([piece], pa.large_string()), start) for piece in cut_text(texts[start], separators, size))
            start += 1
        if start < end:
            yield texts.slice(start, end - start), start


def cut_text(text: pa.Scalar, separators: bytes = BLANKS, size: int = CHUNK_BYTES) -> Iterator[str]:
    """A text in pieces of about ``size`` bytes that end at separators, for use one after another."""
    data = memoryview(text.as_buffer())
    cut = re.compile(b"[" + re.escape(separators) + b"]")
    start = 0
    while start < len(data):
        found = cut.search(data, start + size)
        end = found.end() if found else len(data)
        yield str(data[start:end], "utf-8")
        start = end
