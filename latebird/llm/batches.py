"""Arrow helpers for processing columns with NumPy in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_LENGTH = 2**20


def encode_utf8(text_col: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of a string or list array.

    Each slice holds at most ``SLICE_LENGTH`` bytes or list elements in total, plus one more value.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    slice_starts = np.flatnonzero(np.diff(offsets // SLICE_LENGTH, prepend=-1))
    for start, end in pairwise([*slice_starts, len(values)]):
        yield values[start:end]


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one slice at a time."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return map_slices(column)


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, using ``inline`` so that filters do not re-evaluate it."""
    return F.inline(F.array(struct))


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine one or more NumPy arrays into an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
