"""Executor-side helpers for ragged arrays: variable-length rows stored as flat values and offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time, which bounds its memory usage.
SLICE_BYTES = 8 * 2**20

# Operations that store several numbers per byte use smaller slices to fit in the CPU cache.
SMALL_SLICE_BYTES = 2**17

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each row's ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and row ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the row offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def decode_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null UTF-8 texts into flat code points and row offsets."""
    data, _ = get_binary_buffers(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.int32)
    return code_points, sizes_to_offsets(
        pc.utf8_length(texts.cast(pa.string())).to_numpy()
    )


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply ``func`` to each code point's character, calling it once per distinct character."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.int32)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup.take(code_points)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_values(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string or binary value, deterministic across processes."""
    data, offsets = get_binary_buffers(values)
    indexed_bytes = (ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    return mix_bits(row_sums(mix_bits(mix_bits(indexed_bytes)), offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; an oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``limit`` bytes; an oversized text gets its own."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 32, limit)


def release_memory() -> None:
    """Release unused Arrow memory so long-lived workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at one slice, unless the session already sets a limit.

    Spark's default is eight times the slice size, and it holds several off-heap copies of a batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that the ``text`` column of each holds about ``limit`` bytes."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[row_slice]
    release_memory()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, processing about ``limit`` bytes per call."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_bytes(texts, limit):
                yield func(texts[row_slice])
        release_memory()

    return arrow_udf(apply_in_slices, return_type)(text)
