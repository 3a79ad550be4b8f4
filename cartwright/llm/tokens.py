"""Hashes over the bytes and words of many texts at once, computed straight on Arrow buffers.

Every hash is a polynomial modulo 2^64 over random byte values, finished by a bit mixer; the
tables come from a fixed seed, so all tasks and sessions agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
SLICE_BYTES = 1 << 19
_random = np.random.Generator(np.random.PCG64(20240101))
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
FOLDED_VALUES = BYTE_VALUES.copy()  # A-Z counts as a-z
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about ``most_bytes`` of text (one row at least).

    Yields the rows, their UTF-8 bytes as one array, and the offsets of each row in it; a null
    text has no bytes.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1)
            cut = offsets[first:last + 1]
            yield batch.slice(first, last - first), data[cut[0]:cut[-1]], cut - cut[0]
            first = last
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return up_to(BASE), up_to(pow(BASE, -1, 1 << 64))


def mixed(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of each hash over the whole word; other seeds give independent hashes."""
    out = hashes + np.uint64(seed * 0xD1B54A32D192ED03 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    return out ^ (out >> np.uint64(31))


def powers(size: int) -> np.ndarray:
    """The first ``size`` powers of BASE modulo 2^64."""
    return _powers(1 << 20)[0][:size]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of ``values``."""
    size = 1 << max(20, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(size)[0][:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the values behind ``sums``, whatever its place."""
    size = 1 << max(20, int(len(sums) - 1).bit_length())
    return mixed((sums[ends] - sums[starts]) * _powers(size)[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of non-separator bytes, and each text's first word."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.ones(len(data), dtype=bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (runs of bytes other than ASCII white space), and each text's first word.

    ``fold`` takes A-Z as a-z.
    """
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(prefix_sums((FOLDED_VALUES if fold else BYTE_VALUES)[data]), starts, ends), firsts


def wider_schema(docs: DataFrame, added: str) -> StructType:
    """The schema of ``docs`` followed by the columns that ``added`` declares."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])
