"""Test helpers for creating DataFrames, locating sample data and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = float("nan"), float("inf")

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to ``<name>.parquet`` as job input and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def values(rows: DataFrame, column: object) -> list:
    """Collect a single column or expression into a list."""
    return [row[0] for row in rows.select(column).collect()]


def index_by_key(rows: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    collected = rows.collect()
    index = {
        tuple(row[k] for k in keys) if keys[1:] else row[keys[0]]: row
        for row in collected
    }
    assert len(index) == len(collected)
    return index


@contextmanager
def failing_after(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash by patching a function to run and then raise, from its n-th call onward."""
    original = getattr(owner, function)
    call_counter = count(1)

    def call_then_raise(*args: object) -> object:
        result = original(*args)
        if next(call_counter) >= call:
            raise OSError("stopped for the test")
        return result

    with patch.object(owner, function, call_then_raise):
        yield


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a directory's Parquet tables with DuckDB and return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference query."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def pairwise_auc(labels: Iterable[float], scores: Iterable[float]) -> float | None:
    """Compute ROC AUC as the fraction of (delayed, on-time) pairs that are ranked correctly."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    delayed = scores[labels == 1]
    on_time = scores[labels == 0]
    if not len(delayed) or not len(on_time):
        return None
    u_statistic = sum(
        (score > on_time).sum() + (score == on_time).sum() / 2 for score in delayed
    )
    return float(u_statistic / (len(delayed) * len(on_time)))


def held_out_auc(scored_pdf: pd.DataFrame, score_col: str) -> float:
    """Compute the ROC AUC of a score column over the flights whose ``role`` is ``test``."""
    test_pdf = scored_pdf[scored_pdf.role == "test"]
    return pairwise_auc(test_pdf.label, test_pdf[score_col])


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan, excluding AQE's initial plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
