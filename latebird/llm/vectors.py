"""Shared helpers for embedding operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    all_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))
