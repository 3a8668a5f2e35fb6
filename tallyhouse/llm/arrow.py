"""Arrow text columns as numpy arrays, so that tasks work on whole batches of bytes.

A text column is one buffer of UTF-8 bytes and an array of offsets.  The
helpers cut that buffer into words and give each word a 64-bit hash without
making a Python object for each word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text that are worked on at once; only a single longer text exceeds it.
SLICE_BYTES = 1 << 20

# Bytes of a batch on its way to or from a Python worker; only a single longer row exceeds it.
BATCH_BYTES = 4 << 20

_LIBC = ctypes.CDLL(None)

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS_DIGITS = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out again
_MASK = (1 << 64) - 1


def use_small_batches(spark: SparkSession) -> None:
    """Let the session pass columns to Python in batches of at most BATCH_BYTES.

    An executor holds each task's batch several times over, in the JVM and in
    its worker.  Spark reads the setting when a query runs, so it stays set.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _give_back_memory() -> None:
    """Return freed memory to the system: Python workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(_LIBC, "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of runs of rows; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    _give_back_memory()


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and how many words each text has.

    A word is a longest run of bytes for which the table `inside` is true;
    no word crosses from one text into the next.
    """
    is_word = np.zeros(len(data) + 1, bool)
    is_word[:-1] = inside[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = is_word[firsts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = is_word[:-1] & ~(is_word[1:] & ~begins[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.diff(np.searchsorted(starts, offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the step and of its inverse."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            factors = np.full(max(n, SLICE_BYTES) + 1, base & _MASK, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from one running sum over all bytes."""
    up, down = _step_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` word hashes, in order; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(_STEP) + words[k:k + n])
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one array of values, cut at offsets counted in values."""
    data = np.ascontiguousarray(data)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * data.itemsize).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def values_of(column: pa.Array, kind) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column and the offsets, in values, of its rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]].copy().view(kind), (offsets - offsets[0]) // np.dtype(kind).itemsize
