"""Storage layout for a run's inputs and outputs under one local or object store base path."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from io import StringIO
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.plans.settings import Settings
from latebird.sources import files, tables
from latebird.sources.workspace import new_scratch_path

OUTPUT_SETTING = "spark.latebird.outputDir"

RAW_TABLE = "flights_raw"
CLEAN_TABLE = "flights_clean"
FEATURE_TABLE = "flights_features"
TEST_TABLE = "test_set"
PREDICTION_TABLE = "test_predictions"
IMPORTANCE_TABLE = "feature_importances"


def _create_run_logger() -> logging.Logger:
    """Create a per-run logger that also propagates records to the package's handlers."""
    log = logging.Logger(__name__, logging.INFO)
    log.parent = logging.getLogger(__name__)
    return log


@dataclass(frozen=True)
class Run:
    """Storage paths and I/O for a single pipeline run.

    ``raw/`` is the landing directory, ``processed/`` holds intermediate tables, ``output/`` holds
    summaries, models, auxiliary tables and logs, and ``report/`` holds the report.
    ``landing`` and ``inputs`` point to an external landing directory and input tables; both are
    treated as read-only.
    """

    spark: SparkSession
    base: str
    landing: str | None = None
    inputs: Mapping[str, str] = field(default_factory=dict)
    settings: Settings = field(default_factory=Settings)
    log: logging.Logger = field(
        default_factory=_create_run_logger, repr=False, compare=False
    )

    @classmethod
    def of_session(cls, spark: SparkSession, **kwargs: Any) -> "Run":
        """Create a run in the session's output directory, or a new scratch directory if unset."""
        run = cls(
            spark,
            spark.conf.get(OUTPUT_SETTING, None) or new_scratch_path(spark, "run"),
            **kwargs,
        )
        run.log.info("saving below %s", run.base)
        return run

    @property
    def landing_location(self) -> str:
        """The landing path for incoming CSV files."""
        return self.landing or files.join(self.base, "raw")

    def table_path(self, name: str) -> str:
        """Return the write path of an intermediate table."""
        return tables.table_path(files.join(self.base, "processed"), name)

    def output_path(self, *parts: str) -> str:
        """Return a path under the run's output directory."""
        return files.join(self.base, "output", *parts)

    def model_path(self, name: str) -> str:
        """Return the path where a model is saved."""
        return self.output_path("models", name)

    def report_path(self, name: str) -> str:
        """Return a path under the run's report directory."""
        return files.join(self.base, "report", name)

    def read(self, name: str) -> DataFrame:
        """Read an upstream stage's table, or its override in ``inputs``."""
        return self.spark.read.parquet(self.inputs.get(name) or self.table_path(name))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite an intermediate table and read it back."""
        return tables.write_table(df, self.table_path(name))

    def write_output(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite an auxiliary table and read it back."""
        return tables.write_table(df, tables.table_path(self.output_path(), name))

    def has_output(self, name: str) -> bool:
        """Return whether the auxiliary table exists."""
        return files.exists(self.spark, tables.table_path(self.output_path(), name))

    def read_output(self, name: str) -> DataFrame:
        """Read an auxiliary table written by an upstream stage."""
        return tables.read_table(self.spark, self.output_path(), name)

    def summary(self, name: str) -> dict[str, Any]:
        """Read a JSON summary, returning an empty dict if it is missing or unreadable."""
        return files.read_json(self.spark, self.output_path(f"{name}.json"))

    def write_summary(self, name: str, summary: dict[str, Any]) -> None:
        """Write a JSON summary, overwriting any existing one."""
        files.write_json(self.spark, self.output_path(f"{name}.json"), summary)

    @contextmanager
    def logging_to(self, name: str) -> Iterator[None]:
        """Capture the run's logs with timestamps and write them on exit, even after an error."""
        buffer = StringIO()
        handler = logging.StreamHandler(buffer)
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        self.log.addHandler(handler)
        try:
            yield
        finally:
            self.log.removeHandler(handler)
            files.write_text(
                self.spark, self.output_path("logs", f"{name}.log"), buffer.getvalue()
            )


def read_summaries(spark: SparkSession, base_glob: str) -> DataFrame:
    """Read the JSON summaries of runs whose base paths match ``base_glob``, one row per artifact.

    A run's ``run_id`` is its base path.
    """
    output_glob = files.join(base_glob, "output")
    return spark.read.text(output_glob, wholetext=True, pathGlobFilter="*.json").select(
        F.regexp_replace("_metadata.file_path", "/output/[^/]*$", "").alias("run_id"),
        F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("artifact"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"),
    )
