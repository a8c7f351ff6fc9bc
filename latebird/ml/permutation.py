"""Permutation importance for groups of schedule features.

Random forest importances are per slot, and a hashed slot mixes carriers, airports and routes.
Permuting columns before the vector is assembled separates their effects and is model-agnostic.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.ml.training import predict_delay
from latebird.operators.roc import counts_and_auc
from latebird.operators.sampling import DEFAULT_SAMPLER, LABEL_COL, Sampler
from latebird.schema import CARRIER, SCHEDULE_COLUMNS
from latebird.sources.workspace import checkpoint, store

FeatureGroups = Mapping[str, Sequence[str]]

# Interdependent columns are permuted together so that schedules stay plausible.
SCHEDULE_FEATURE_GROUPS: FeatureGroups = {
    "time_of_year": ("quarter", "month"),
    "day_of_month": ("dayofmonth",),
    "day_of_week": ("dayofweek",),
    "time_of_day": ("crsdeptime", "crsarrtime"),
    "carrier": (CARRIER,),
    "route": ("origin", "dest", "crselapsedtime", "distance", "distancegroup"),
}

_FLIGHTS_PER_PERMUTATION_GROUP = 1000


def permutation_importance(
    model: PipelineModel,
    holdout_df: DataFrame,
    feature_groups: FeatureGroups = SCHEDULE_FEATURE_GROUPS,
    sampler: Sampler = DEFAULT_SAMPLER,
) -> DataFrame:
    """Compute the ROC AUC after permuting each feature group, and its drop from the baseline."""
    predictions_df = predict_delay(
        model, permute_feature_groups(holdout_df, feature_groups, sampler)
    )
    scores_df = predictions_df.selectExpr(
        "part", LABEL_COL, "copies", "prediction", "probability AS score"
    )
    auc_df = checkpoint(
        counts_and_auc(store(scores_df, "scrambled-scores"), ["part"], weight="copies")
    )
    baseline_auc = auc_df.filter(F.isnull("part")).select("auc_roc").scalar()
    return (
        auc_df.filter(F.isnotnull("part"))
        .select(
            "part",
            baseline_auc.alias("intact_auc"),
            F.col("auc_roc").alias("scrambled_auc"),
        )
        .withColumn("auc_lost", F.col("intact_auc") - F.col("scrambled_auc"))
    )


def permute_feature_groups(
    labelled_df: DataFrame,
    feature_groups: FeatureGroups,
    sampler: Sampler = DEFAULT_SAMPLER,
) -> DataFrame:
    """Return each flight unchanged (``part`` null) and once per permuted feature group.

    Flights are hashed into small buckets, and values are cyclically shifted by one row within
    each bucket. Duplicate rows are collapsed first, with their count stored in ``copies``.
    """
    schedule_cols = [name for name in SCHEDULE_COLUMNS if name in labelled_df.columns]
    dedup_cols = [sampler.key, LABEL_COL, *schedule_cols]
    row_hash = F.xxhash64(F.lit(sampler.seed), *dedup_cols)
    num_buckets = labelled_df.count() // _FLIGHTS_PER_PERMUTATION_GROUP + 1
    window = Window.partitionBy("ring").orderBy("lot")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    donor_schedule = F.coalesce(
        F.lag("own").over(window), F.last("own").over(unbounded_window)
    )

    def build_variant(group_name: str | None, permuted_cols: Sequence[str]) -> Column:
        values = [
            F.col("donor" if c in permuted_cols else "own")[c].alias(c)
            for c in schedule_cols
        ]
        return F.struct(F.lit(group_name).cast("string").alias("part"), *values)

    variants = F.array(
        build_variant(None, ()),
        *map(build_variant, feature_groups, feature_groups.values())
    )
    return (
        labelled_df.groupBy(dedup_cols)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "own": F.struct(*schedule_cols),
                "lot": row_hash,
                "ring": F.pmod(row_hash, F.lit(num_buckets)),
            }
        )
        .withColumn("donor", donor_schedule)
        .select(sampler.key, LABEL_COL, "copies", F.inline(variants))
    )
