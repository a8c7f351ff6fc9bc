"""Feature pipeline that converts flight schedules to feature vectors.

Each vector holds the numeric features followed by a block of hashed categorical features.
Feature hashing needs no vocabulary, so unseen airports and carriers can be scored immediately.
Each slot is scaled to unit variance without centring, which preserves sparsity. All stages are
built into MLlib, so a saved model can score raw schedules in any Spark application.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.functions.schedule import DERIVED_FEATURES, get_derivable_features
from latebird.functions.vectors import sparse_vector_columns

FEATURES_COL = "features"
UNSCALED_FEATURES_COL = "unscaled_features"
HASHED_SLOT_NAME = "hashed_categorical"

# Feature columns in slot order, mapped to their published names. A categorical feature's name is
# part of the hash input, so renaming it would move its values to different slots.
NUMERIC_FEATURES = {
    "month": "Month",
    "dayofmonth": "DayofMonth",
    "dayofweek": "DayOfWeek",
    "dep_hour": "DepHour",
    "arr_hour": "ArrHour",
    "crselapsedtime": "CRSElapsedTime",
    "distance": "Distance",
    "is_weekend": "IsWeekend",
    "is_long_haul": "IsLongHaul",
    "distancegroup": "DistanceGroup",
}
CATEGORICAL_FEATURES = {
    "reporting_airline": "Reporting_Airline",
    "origin": "Origin",
    "dest": "Dest",
    "route": "Route",
    "day_period": "DayPeriod",
    "season": "Season",
}
NUM_HASH_BUCKETS = 300

_HASHED_FEATURES_COL = "hashed_features"


@dataclass(frozen=True)
class FeatureSpec:
    """Feature vector layout: input columns, their feature names and the number of hash buckets."""

    numeric: Mapping[str, str] = field(default_factory=NUMERIC_FEATURES.copy)
    categorical: Mapping[str, str] = field(default_factory=CATEGORICAL_FEATURES.copy)
    hash_slots: int = NUM_HASH_BUCKETS

    def limited_to(self, columns: Collection[str]) -> "FeatureSpec":
        """Return a copy with only the features present in or derivable from ``columns``."""
        available = {*columns, *get_derivable_features(columns)}

        def prune(features: Mapping[str, str]) -> dict[str, str]:
            return {
                column: name for column, name in features.items() if column in available
            }

        return replace(
            self, numeric=prune(self.numeric), categorical=prune(self.categorical)
        )

    @property
    def category_names(self) -> list[str]:
        """The categorical feature names used for hashing."""
        return list(self.categorical.values())

    @property
    def slot_names(self) -> list[str]:
        """The feature name of each slot. All hashed slots share the same name."""
        return [*self.numeric.values(), *[HASHED_SLOT_NAME] * self.hash_slots]

    def deriver(self) -> SQLTransformer:
        """Build the stage that derives features and renames categorical columns for hashing."""
        sql = {column: feature.sql for column, feature in DERIVED_FEATURES.items()}
        raw_categorical_cols = [
            column for column in self.categorical if column not in sql
        ]
        select_exprs = [
            (
                f"* EXCEPT ({', '.join(raw_categorical_cols)})"
                if raw_categorical_cols
                else "*"
            ),
            *[f"{sql[column]} AS {column}" for column in self.numeric if column in sql],
            *[
                f"{sql.get(column, column)} AS {name}"
                for column, name in self.categorical.items()
            ],
        ]
        return SQLTransformer(
            statement=f"SELECT {', '.join(select_exprs)} FROM __THIS__"
        )

    def hasher(self, output_col: str = _HASHED_FEATURES_COL) -> FeatureHasher:
        """Build the stage that hashes each ``Name=value`` to a slot and increments it."""
        return FeatureHasher(
            inputCols=self.category_names,
            outputCol=output_col,
            numFeatures=self.hash_slots,
        )

    def encoder(self, output_col: str = UNSCALED_FEATURES_COL) -> PipelineModel:
        """Build the stateless stages. Null numeric values become NaN and their rows are kept."""
        assembler = VectorAssembler(
            inputCols=[*self.numeric, _HASHED_FEATURES_COL],
            outputCol=output_col,
            handleInvalid="keep",
        )
        return PipelineModel([self.deriver(), self.hasher(), assembler])


DEFAULT_SPEC = FeatureSpec()


def fit_scaler(encoded_df: DataFrame) -> StandardScalerModel:
    """Fit a unit-variance scaler in one pass. Constant slots are scaled to 0."""
    scaler = StandardScaler(
        inputCol=UNSCALED_FEATURES_COL,
        outputCol=FEATURES_COL,
        withMean=False,
        withStd=True,
    )
    return scaler.fit(encoded_df)


def fit_features(
    flights_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> PipelineModel:
    """Fit the full pipeline from schedule columns to the scaled ``features`` vector."""
    spec = spec.limited_to(flights_df.columns)
    return PipelineModel(
        [*spec.encoder().stages, fit_scaler(_vectors_or_zero(flights_df, spec))]
    )


def apply_model(
    model: Transformer, flights_df: DataFrame, *output_cols: Column | str
) -> DataFrame:
    """Apply a fitted transformer to a batch or streaming DataFrame, appending ``output_cols``."""
    schedules_df = flights_df.drop(*DERIVED_FEATURES)
    return model.transform(schedules_df).select(*schedules_df.columns, *output_cols)


def with_sparse_vector_columns(features_df: DataFrame) -> DataFrame:
    """Expand ``features`` into ``nan_slots``, the other nonzero ``slots`` and ``slot_values``."""
    return features_df.withColumns(sparse_vector_columns(FEATURES_COL))


def compute_feature_statistics(
    flights_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each unscaled slot's name, nonzero count, mean and sample stddev, in one pass."""
    spec = spec.limited_to(flights_df.columns)
    metrics = Summarizer.metrics("numNonZeros", "mean", "std")
    summary_df = _vectors_or_zero(flights_df, spec).agg(
        F.sum("flights").alias("total_rows"),
        metrics.summary(F.col(UNSCALED_FEATURES_COL)).alias("summary"),
    )

    def get_slot_metric(metric: str) -> Column:
        return F.unwrap_udt(F.col("summary")[metric])["values"][F.col("slot")]

    slot_names = F.concat(
        F.lit(list(spec.numeric.values())),
        F.array_repeat(F.lit(HASHED_SLOT_NAME), spec.hash_slots),
    )
    return summary_df.select(
        "*", F.posexplode(slot_names).alias("slot", "feature_name")
    ).select(
        "slot",
        "feature_name",
        "total_rows",
        get_slot_metric("numNonZeros").cast("bigint").alias("nonzero_rows"),
        get_slot_metric("mean").alias("mean_value"),
        get_slot_metric("std").alias("std_value"),
    )


def unit_variance(
    df: DataFrame, columns: Sequence[str], centre: bool = False
) -> dict[str, Column]:
    """Compute column statistics in one pass and return expressions that scale to unit variance.

    Constant columns become 0. They are detected by comparing min and max, since floating-point
    error in partial aggregation can leave their standard deviation slightly above zero.
    """
    moments = df.selectExpr(
        *[
            f"struct(avg({c}), IF(min({c}) < max({c}), stddev_samp({c}), 0))"
            for c in columns
        ]
    ).first()
    return {
        name: (
            (F.col(name) - (mean if centre else 0.0)) / stddev if stddev else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, moments, strict=True)
    }


def _vectors_or_zero(flights_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return unscaled vectors, or one zero vector for empty input, which MLlib cannot summarise."""
    if flights_df.isEmpty():
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(spec.slot_names)))
        return flights_df.sparkSession.range(1).select(
            zero_vector.alias(UNSCALED_FEATURES_COL), F.expr("0 AS flights")
        )
    return apply_model(spec.encoder(), flights_df, UNSCALED_FEATURES_COL).selectExpr(
        UNSCALED_FEATURES_COL, "1 AS flights"
    )
