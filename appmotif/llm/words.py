"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word.

A column's UTF-8 bytes are classified with a 256-entry table, so a word is a run of bytes that
are not delimiters, and every word gets a 64-bit hash.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The hash adds up byte values times powers of this odd number, modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _BASE, dtype=np.uint64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20


def byte_table(delimiters: str) -> np.ndarray:
    """True for each byte that belongs to words, given the ASCII characters between words."""
    table = np.ones(256, dtype=bool)
    table[list(delimiters.encode("ascii"))] = False
    return table


#: Words `[^\x20\x09-\x0D]+`.
SPACED = byte_table(" \t\n\v\f\r")
#: Words `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+` once A-Z are lower-cased: letters, digits and non-ASCII text.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of n texts: those of text i are first[i]:first[i + 1] in start, end and hash."""

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most `size` bytes of text, or a single row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        limit = (ends[at - 1] if at else 0) + size
        to = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its texts; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTES) -> np.ndarray:
    """64-bit hashes of the byte runs start[i]:end[i], which must be ordered and apart."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = values[data[within + np.repeat(start, lengths)]]
    terms *= _POWERS[within & (len(_POWERS) - 1)]
    return mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def split_words(column: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find and hash the words of every text; with `lower`, A-Z count as a-z."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    begins, ends = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values = _BYTES
    if lower:
        values = _BYTES.copy()
        values[65:91] = values[97:123]
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, run_hashes(data, start, end, values))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` consecutive word hashes, across text borders too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= _BASE
        total += words[i : i + n]
    return mixed(total)


def ragged(flat: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row i holds the next counts[i] values of flat."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
