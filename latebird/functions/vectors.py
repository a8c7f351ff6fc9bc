"""Helpers for inspecting MLlib vectors without converting them to dense format."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_size(vector: Column | str) -> Column:
    """Return the dimension of a sparse or dense vector."""
    vector_struct = F.unwrap_udt(vector)
    return F.coalesce(vector_struct["size"], F.size(vector_struct["values"]))


def sparse_vector_columns(vector: Column | str) -> dict[str, Column]:
    """Return a vector's sparse representation as array columns, in index order.

    ``nan_slots`` holds the indices of NaN entries. ``slots`` and ``slot_values`` hold the indices
    and values of the remaining nonzero entries.
    """
    vector_struct = F.unwrap_udt(vector)
    values = vector_struct["values"]
    indices = F.coalesce(
        vector_struct["indices"], F.sequence(F.lit(0), F.size(values) - 1)
    )
    entries = F.arrays_zip(indices.alias("slot"), values.alias("value"))
    nan_entries = F.filter(entries, lambda entry: F.isnan(entry["value"]))
    nonzero_entries = F.filter(
        entries, lambda entry: (entry["value"] != 0) & ~F.isnan(entry["value"])
    )
    # Fast path: most sparse vectors store no zeros or NaNs, so their entries need no filtering.
    has_no_zero_or_nan = ~F.array_contains(values, 0.0) & ~F.array_contains(
        values, float("nan")
    )
    return {
        "nan_slots": F.when(has_no_zero_or_nan, F.array()).otherwise(
            nan_entries["slot"]
        ),
        "slots": F.when(has_no_zero_or_nan, indices).otherwise(nonzero_entries["slot"]),
        "slot_values": F.when(has_no_zero_or_nan, values).otherwise(
            nonzero_entries["value"]
        ),
    }


def get_class_value(scores: Column | str, label: int) -> Column:
    """Return a class's entry in a probability or raw prediction vector, which is always dense."""
    return F.unwrap_udt(scores)["values"][label]
