"""Validation rules that select the flights eligible for model training.

Clean rows, rejected rows and funnel counts all derive from one ordered rule set, so they are
always consistent. Everything except the funnel counts supports both batch and streaming input.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions import sql_text
from latebird.functions.arithmetic import all_of
from latebird.schema import FLIGHT_ID, LEGACY_COLUMN_NAMES, SCHEDULE_COLUMNS, TARGET


@dataclass(frozen=True)
class OpenRangeRule:
    """A named rule requiring a column's value to lie strictly between two bounds."""

    name: str
    column: str
    above: float
    below: float


@dataclass(frozen=True)
class CleaningPolicy:
    """Criteria for a clean row. Checks on absent flag or schedule columns are skipped."""

    flags: Sequence[str] = ("cancelled", "diverted")
    target: str = TARGET
    columns: Mapping[str, str] = field(default_factory=SCHEDULE_COLUMNS.copy)
    # Plausible distance (miles) and scheduled duration (minutes) for a domestic flight.
    ranges: Sequence[OpenRangeRule] = (
        OpenRangeRule("distance", "distance", 0, 5000),
        OpenRangeRule("elapsed_time", "crselapsedtime", 0, 1000),
    )


DEFAULT_POLICY = CleaningPolicy()


class CleaningRules:
    """A cleaning policy resolved against a DataFrame's schema.

    For each schedule column, ``values`` holds the SQL expression for its typed value and
    ``missing`` holds the SQL predicate that detects a missing value.
    """

    def __init__(self, flights: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY):
        self._policy = policy
        self._stored_types = dict(flights.dtypes)
        self.values = {
            name: self._as_type(name, data_type)
            for name, data_type in policy.columns.items()
            if name in self._stored_types
        }
        self.missing = {
            name: sql_text.is_missing(value, policy.columns[name])
            for name, value in self.values.items()
        }

    @property
    def label(self) -> str:
        """SQL expression for the target column as a double."""
        if self._policy.target not in self._stored_types:
            raise ValueError(f"the table has no target column {self._policy.target!r}")
        return self._as_type(self._policy.target, "double")

    def is_incomplete(self) -> Column:
        """Return a predicate that is true if any schedule column has a missing value."""
        return F.expr(" OR ".join(self.missing.values()) or "false")

    def on_schedule(self) -> dict[str, Column]:
        """Return the checks that can run before departure, in order and keyed by name."""
        checks = {"missing_value": ~self.is_incomplete()}
        for rule in self._policy.ranges:
            if value := self.values.get(rule.column):
                checks[rule.name] = F.expr(
                    f"{value} > {rule.above} AND {value} < {rule.below}"
                )
        return checks

    def in_order(self) -> dict[str, Column]:
        """Return all checks, in order and keyed by name. A null result counts as a failure."""
        flags = [name for name in self._policy.flags if name in self._stored_types]
        checks = {
            name: F.expr(f"{self._as_type(name, 'double')} = 0") for name in flags
        }
        return (
            checks
            | {"no_label": F.expr(f"{self.label} IN (0, 1)")}
            | self.on_schedule()
        )

    def _as_type(self, name: str, data_type: str) -> str:
        column = sql_text.identifier(name)
        # Skip the cast when the type already matches, to preserve Parquet predicate pushdown.
        if self._stored_types[name] == data_type:
            return column
        if self._stored_types[name] == "string":
            return sql_text.parse_number(column, data_type)
        return f"try_cast({column} AS {data_type})"


def standardise_column_names(
    flights: DataFrame, legacy_names: Mapping[str, str] = LEGACY_COLUMN_NAMES
) -> DataFrame:
    """Lowercase column names and rename legacy columns unless the current name already exists."""
    names = [name.lower() for name in flights.columns]
    renames = {
        legacy: name for name, legacy in legacy_names.items() if name not in names
    }
    names = [renames.get(name, name) for name in names]
    return flights if names == flights.columns else flights.toDF(*names)


def get_required_columns(
    columns: Iterable[str], policy: CleaningPolicy = DEFAULT_POLICY
) -> list[str]:
    """Return the subset of ``columns`` that ``clean`` reads."""
    required = {
        FLIGHT_ID,
        *policy.flags,
        policy.target,
        *policy.columns,
        *LEGACY_COLUMN_NAMES.values(),
    }
    return [name for name in columns if name.lower() in required]


def clean(
    flights: DataFrame,
    carry: Sequence[str] = (),
    policy: CleaningPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return valid rows with the ID, ``carry`` columns, typed schedule and integer target."""
    flights = standardise_column_names(flights)
    rules = CleaningRules(flights, policy)
    id_cols = [FLIGHT_ID] if FLIGHT_ID in flights.columns else []
    typed_exprs = rules.values | {policy.target: f"try_cast({rules.label} AS int)"}
    return flights.filter(all_of(rules.in_order().values())).selectExpr(
        *map(sql_text.identifier, [*id_cols, *carry]),
        *[
            f"{expr} AS {sql_text.identifier(name)}"
            for name, expr in typed_exprs.items()
        ],
    )


def get_rejected_rows(
    flights: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return rejected rows with their original values, first failed check and missing columns."""
    flights = standardise_column_names(flights)
    rules = CleaningRules(flights, policy)
    failures = [
        F.when(~check.eqNullSafe(True), name)
        for name, check in rules.in_order().items()
    ]
    missing_cols = [
        F.when(F.expr(is_missing), name) for name, is_missing in rules.missing.items()
    ]
    return flights.withColumns(
        {
            "reason": F.coalesce(*failures),
            "missing_columns": F.concat_ws(",", *missing_cols),
        }
    ).filter(F.col("reason").isNotNull())


def compute_cleaning_funnel(
    flights: DataFrame, policy: CleaningPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count the input, output and removed rows for each check in a single pass."""
    flights = standardise_column_names(flights)
    checks = CleaningRules(flights, policy).in_order()
    failures = [
        F.when(~check.eqNullSafe(True), i) for i, check in enumerate(checks.values())
    ]
    checks_passed = F.coalesce(*failures, F.lit(len(checks)))
    remaining_counts = [
        F.count_if(F.col("passed") >= count) for count in range(len(checks) + 1)
    ]
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step"),
            remaining_counts[step_no - 1].alias("rows_before"),
            remaining_counts[step_no].alias("rows_after"),
        )
        for step_no, name in enumerate(checks, start=1)
    ]
    return (
        flights.select(checks_passed.alias("passed"))
        .agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
    )
