"""Shared fixtures for the Spark session and synthetic flight data."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from latebird.operators.cleaning import clean
from latebird.operators.joins import BROADCAST_BYTES_CONF_KEY, DEFAULT_BROADCAST_BYTES
from latebird.session import configured
from latebird.sources.workspace import store
from tests.made_up import make_learnable_flights, raw_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=[DEFAULT_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def either_join(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test with the default broadcast threshold, then with lookup broadcasting disabled."""
    with configured(spark, BROADCAST_BYTES_CONF_KEY, request.param):
        yield


@pytest.fixture(scope="session")
def learnable(spark: SparkSession) -> DataFrame:
    """Return cleaned flights whose delays are predictable from the hour and carrier."""
    flights_df = clean(
        raw_table(spark, make_learnable_flights(6000)), carry=["flightdate", "arrdelay"]
    )
    return store(flights_df.coalesce(2), "learnable")
