"""Utilities for running vectorised code on size-limited batches in Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from isotherm.shipping import ship_library

# Vectorised code uses about 20x the text size in memory and is fastest when it fits in CPU cache.
BATCH_BYTES = 2**20


def slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices of at most ``BATCH_BYTES``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = BATCH_BYTES + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def _batch_slices(*columns: pa.Array) -> Iterator[slice]:
    return slice_by_size(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    )


def batch_column(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, limiting batches by the byte size of the first input."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[rows] for array in arrays))
            for rows in _batch_slices(arrays[0])
        ]
        return pa.concat_arrays(results)

    ship_library(SparkSession.active())
    return arrow_udf(apply_in_batches, return_type)(*inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *size_cols: str,
) -> DataFrame:
    """Like ``mapInArrow``, but limit batches by the bytes in ``size_cols`` (default ``text``)."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _batch_slices(*batch.select(size_cols or ["text"]).columns):
                yield batch[rows]

    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from Arrow or NumPy arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, list_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by ``list_ids``, which must be sorted ascending."""
    offsets = np.searchsorted(list_ids, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View the elements of ``data`` between successive ``offsets`` as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
