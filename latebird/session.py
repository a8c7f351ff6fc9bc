"""SparkSession setup, configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_session(app_name: str = "latebird") -> SparkSession:
    """Get or create the CLI session. Master, memory and credentials come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def get_cluster_cores(spark: SparkSession) -> int:
    """Return the default parallelism as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's core count and the shuffle partition count."""
    return max(get_cluster_cores(spark), int(spark.conf.get(SHUFFLE_PARTITIONS)))


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Model fits and small writes are chains of short jobs that leave executors idle in between.
    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
