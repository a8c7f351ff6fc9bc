"""Features derived only from a flight's schedule.

They are defined in SQL so that a saved model can include them as its first pipeline stage.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DerivedFeature(NamedTuple):
    """A feature's required schedule columns and the SQL expression that computes it."""

    inputs: tuple[str, ...]
    sql: str


# Times are HHMM, with midnight as hour 24; day of week starts on Monday; distances are in miles.
DERIVED_FEATURES = {
    "dep_hour": DerivedFeature(("crsdeptime",), "CAST(crsdeptime DIV 100 AS INT)"),
    "arr_hour": DerivedFeature(("crsarrtime",), "CAST(crsarrtime DIV 100 AS INT)"),
    "day_period": DerivedFeature(
        ("crsdeptime",),
        """CASE WHEN crsdeptime DIV 100 BETWEEN 5 AND 11 THEN 'Morning'
                WHEN crsdeptime DIV 100 BETWEEN 12 AND 16 THEN 'Afternoon'
                WHEN crsdeptime DIV 100 BETWEEN 17 AND 20 THEN 'Evening'
                ELSE 'Night' END""",
    ),
    "is_weekend": DerivedFeature(("dayofweek",), "IF(dayofweek IN (6, 7), 1, 0)"),
    "route": DerivedFeature(("origin", "dest"), "concat_ws('-', origin, dest)"),
    "season": DerivedFeature(
        ("month",),
        """CASE WHEN month IN (12, 1, 2) THEN 'Winter'
                WHEN month BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month BETWEEN 6 AND 8 THEN 'Summer'
                ELSE 'Fall' END""",
    ),
    "is_long_haul": DerivedFeature(("distance",), "IF(distance > 1500, 1, 0)"),
}


def get_derivable_features(columns: Collection[str]) -> list[str]:
    """Return the names of the features that can be derived from the given columns."""
    return [
        name
        for name, feature in DERIVED_FEATURES.items()
        if set(feature.inputs) <= set(columns)
    ]


def with_derived_features(flights_df: DataFrame) -> DataFrame:
    """Add every derived feature whose input columns exist in the batch or streaming DataFrame."""
    names = get_derivable_features(flights_df.columns)
    return flights_df.withColumns(
        {name: F.expr(DERIVED_FEATURES[name].sql) for name in names}
    )
