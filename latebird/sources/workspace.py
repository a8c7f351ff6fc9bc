"""Checkpoints and scratch tables, written to shared storage to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latebird.sources import files
from latebird.sources.tables import write_table

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    If none is configured, fall back to a temporary directory in local mode only, since executors
    on a cluster cannot read the driver's local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="latebird-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    base_dir = _temp_dir.get() or files.join(get_checkpoint_dir(spark), "latebird")
    return files.join(base_dir, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch tables and checkpoints to a directory deleted on exit.

    Results that must outlive the block should be written to a path allocated before entering it.
    """
    scratch_dir = new_scratch_path(spark, "temporary")
    token = _temp_dir.set(scratch_dir)
    try:
        yield
    finally:
        _temp_dir.reset(token)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. Best for narrow tables read in full."""
    if _temp_dir.get():
        return store(rows, "checkpoint")
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to a new scratch table in shared storage and read them back."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))
