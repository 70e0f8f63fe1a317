"""Helpers for processing Arrow batches on executors in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], ddl: str, slice_size: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null strings to one small value each."""

    def apply(values):
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in iter_slices(values, slice_size)]
        )

    return arrow_udf(apply, ddl)


def map_column(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], list[pa.Array]],
    ddl: str,
    slice_size: int,
) -> DataFrame:
    """Replace the non-null ``input_col`` with the columns in ``ddl``, overwriting any with the same names.

    Unlike a UDF, this yields each slice as soon as it is computed, so it supports large results.
    """
    added_schema = StructType.fromDDL(ddl)
    passthrough_df = df.drop(input_col, *added_schema.names)
    schema = StructType(passthrough_df.schema.fields + added_schema.fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[input_col], slice_size):
                passthrough_cols = batch[row_slice].drop_columns(input_col).columns
                yield pa.record_batch(
                    [*passthrough_cols, *func(batch[input_col][row_slice])],
                    schema.names,
                )

    return df.drop(
        *(name for name in added_schema.names if name != input_col)
    ).mapInArrow(apply, schema)


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` bytes (strings) or elements (lists), without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = lengths_to_offsets(length_func(values).to_numpy())[:-1] // slice_size
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of non-null strings as one flat array, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1
