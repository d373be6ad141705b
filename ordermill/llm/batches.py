"""Vectorized, bounded-memory processing of Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

# Bytes or list elements processed per chunk. Temporary arrays are about twenty times as large.
CHUNK_SIZE = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_bytes(column: pa.Array, dtype: str = "u1") -> "Ragged":
        """View the data buffer of a string or binary column as `dtype` values."""
        _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def from_lists(column: pa.Array) -> "Ragged":
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return Ragged(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @staticmethod
    def from_rows(rows: Iterable[list[int]], dtype: str | np.dtype) -> "Ragged":
        values, offsets = [], [0]
        for row in rows:
            values += row
            offsets.append(len(values))
        return Ragged(np.array(values, dtype), np.array(offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of adjacent `bounds` into one row."""
        return Ragged(self.values, self.offsets[bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by `mask`, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_bytes(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_strings(self) -> pa.StringArray:
        return self.to_bytes().view(pa.string())

    def to_lists(self, dtype: type = np.int32) -> pa.ListArray:
        values = self.values.astype(dtype, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding their last row, is under `limit`."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_SIZE
) -> Batches:
    """Split batches into chunks holding about `limit` bytes of a string or binary column each."""
    for batch in batches:
        for row_slice in bounded_slices(
            Ragged.from_bytes(batch[column]).lengths, limit
        ):
            yield batch[row_slice]


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that caches `factory()` once per Python worker process.

    The closure of `factory` is broadcast, so it must have a fixed size, like a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]

    return get_or_create
