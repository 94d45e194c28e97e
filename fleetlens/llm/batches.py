"""Apply NumPy functions to Arrow columns in bounded slices, with helpers for accessing Arrow buffers."""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are tens of times larger than their input slice, so this keeps them close to CPU cache size.
SLICE_SIZE = 2**20
_ROW_OVERHEAD = 512

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
    size: int = SLICE_SIZE,
    cheap: bool = False,
) -> Column:
    """Apply ``func`` to a non-null string, binary or list column in slices of about ``size`` bytes.

    Results are streamed per slice, so a worker never holds the output for a full Arrow batch. With ``cheap`` set, the
    UDF stays deterministic: Catalyst may evaluate it twice, once in a filter on its result, but may also chain it with
    the next UDF in the same worker.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch_slice).cast(arrow_type)
            for batch in batches
            for batch_slice in iter_slices(batch, size)
        )

    apply.__name__ = getattr(func, "func", func).__name__
    udf = F.arrow_udf(apply, spark_type)
    return (udf if cheap else udf.asNondeterministic())(column)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole values, each exceeding ``size`` bytes or items by at most its last value."""
    starts = _offsets(values)[:-1] + _ROW_OVERHEAD * np.arange(len(values))
    slice_starts = np.flatnonzero(np.diff(starts // size, prepend=-1))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the per-string offsets."""
    offsets = _offsets(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list items and the per-list offsets."""
    offsets = _offsets(lists)
    return lists.flatten(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the buffer of ``data``, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``items``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words and the per-text offsets."""
    parts, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_nonempty = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_nonempty), sizes_to_offsets(is_nonempty)[offsets]


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)
