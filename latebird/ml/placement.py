"""Partitioning and caching of training data for iterative model fitting."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from latebird.ml.features import FEATURES_COL
from latebird.operators.sampling import LABEL_COL
from latebird.session import SHUFFLE_PARTITIONS

# Untimed fits run concurrently to use idle capacity, but each holds its own copy of the data.
MAX_CONCURRENT_UNTIMED_FITS = 3


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows in memory or on disk until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(rows: DataFrame, fit_partitions: int | None = None) -> DataFrame:
    """Hash-partition training rows, defaulting to the session's shuffle partition count.

    Random forest sampling and neural network updates happen per partition. Hashing all columns
    makes the model reproducible for the same rows and partition count, regardless of file layout
    or cluster, and avoids skew from a frequent ``flight_id``.
    """
    num_partitions = fit_partitions or int(
        rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    return rows.repartition(num_partitions, *rows.columns)


def require_rows(row_count: int) -> None:
    """Raise ``ValueError`` if the training set is empty."""
    if row_count == 0:
        raise ValueError(
            "no rows to train on: the flights are too few or none of them is delayed"
        )


def sort_partitions_by_features(
    rows: DataFrame, features_col: str = FEATURES_COL
) -> DataFrame:
    """Sort each partition by feature vector and label for tree training.

    Adjacent rows then take the same branches, which is faster. MLlib also matches rows to their
    nodes and residuals by position, so a recomputed partition must have the same row order.
    """
    return rows.sortWithinPartitions(features_col, LABEL_COL)
