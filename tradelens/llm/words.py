"""Words of whole texts and hashes of word runs, computed on Arrow buffers.

Texts travel to Python as Arrow batches. The functions here work on the UTF-8
bytes of many texts laid end to end, so a word costs a few array operations
instead of a Python object. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: arrays of eight bytes per byte stay in cache.
CHUNK_BYTES = 1 << 20

# Odd multipliers of two independent families of hashes.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def byte_classes(separators: Iterable[int]) -> np.ndarray:
    """For every byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but ASCII white space (space, tab to carriage return).
SPACED = byte_classes([0x20, *range(0x09, 0x0E)])


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``limit`` bytes of text and at least one row.

    Yields each slice with the bytes of its texts end to end and the offsets
    of the texts in them (one more than rows).
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column))
                             .cast(pa.large_string()), "")
        _, marks, data = texts.buffers()
        if not len(texts):
            continue
        marks = np.frombuffer(marks, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(marks, marks[row] + limit, "right")) - 1)
            yield (batch.slice(row, end - row), data[marks[row]:marks[end]],
                   marks[row:end + 1] - marks[row])
            row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = SPACED,
                cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text.

    The last array has one more entry than texts. Words never span two texts,
    nor a byte position listed in ``cuts``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = classes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if cuts is not None:
        cut[cuts] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(size: int, multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(multiplier), table(pow(multiplier, -1, 1 << 64))


def _run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              multiplier: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every run."""
    size = 1 << max(20, int(len(values)).bit_length())
    powers, inverse = _powers(size, multiplier)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                family: int = 0) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + CHUNK_BYTES // 2)))
        base = starts[low]
        out[low:high] = _run_sums(data[base:ends[high - 1]].astype(np.uint64) + np.uint64(1),
                                  starts[low:high] - base, ends[low:high] - base,
                                  MULTIPLIERS[family])
        low = high
    return mixed(out + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int, family: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words.

    Entry i stands for words i to i + length - 1; runs that cross from one
    text into the next are included and are for the caller to leave out.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    starts = np.arange(len(words) - length + 1)
    return mixed(_run_sums(words, starts, starts + length, MULTIPLIERS[family]))


def runs_inside(first_word: np.ndarray, length: int) -> np.ndarray:
    """The runs of ``length`` words that lie within one text, as word numbers."""
    counts = np.maximum(np.diff(first_word) - length + 1, 0)
    return np.repeat(first_word[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
