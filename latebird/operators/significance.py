"""Statistical significance of AUC differences between models.

Implements the paired test of DeLong, DeLong and Clarke-Pearson (1988). Placement values come from
the distributed ROC curve, avoiding pairwise comparison of flights. Only the first model's
placements are joined to the cases. They are summed by the second model's score while its curve is
computed, which is sufficient for the variance. Until the final step, placements are stored as
integer ``wins``: two per concordant pair (the delayed case scores higher) and one per tied pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebird.operators.joins import Lookup
from latebird.operators.roc import compute_roc_curve
from latebird.schema import FLIGHT_ID
from latebird.sources.workspace import checkpoint, store

_LABELS = (0, 1)
_SIDES = ("a", "b")


def compare_auc(predictions_df: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Compute both AUCs on each model pair's shared cases and test whether they differ.

    A case is a labelled flight, and each model's highest score for it is used. AUC is null if a
    class is absent; ``std_error`` and ``is_significant`` are null if a class has under two cases.
    """
    model_index = F.row_number().over(Window.orderBy("model")).cast("long") - 1
    model_lookup = Lookup.of(
        predictions_df.select("model").distinct().withColumn("number", model_index)
    )
    cases_df = store(_get_shared_cases(predictions_df, model_lookup), "shared-cases")
    class_stats_df = _compute_class_statistics(_compute_class_sums(cases_df))

    def get_class_stat(label: int, name: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col(name)))

    variance = sum(
        get_class_stat(label, "variance") / get_class_stat(label, "cases")
        for label in _LABELS
    )
    comparison_df = class_stats_df.groupBy("pair").agg(
        F.coalesce(get_class_stat(1, "cases"), F.lit(0)).alias("positives"),
        F.coalesce(get_class_stat(0, "cases"), F.lit(0)).alias("negatives"),
        *[get_class_stat(1, f"mean_{side}").alias(f"auc_{side}") for side in _SIDES],
        F.sqrt(variance).alias("std_error"),
    )
    is_significant = F.abs(F.col("auc_a") - F.col("auc_b")) > z_critical * F.col(
        "std_error"
    )
    return _with_model_names(comparison_df, model_lookup).withColumn(
        "is_significant", is_significant
    )


def _get_shared_cases(predictions_df: DataFrame, model_lookup: Lookup) -> DataFrame:
    """Return one row per case and pair of models that scored it, identified by ``pair``."""
    scores = F.collect_list(F.struct("number", "score"))
    pair_id = F.col("number_a") * model_lookup.row_count + F.col("number_b")
    return (
        model_lookup.attach(
            predictions_df.select(FLIGHT_ID, "label", "model", "score"), ["model"]
        )
        .groupBy(FLIGHT_ID, "label", "number")
        .agg(F.max("score").alias("score"))
        # Rows are now unique per case and model, and are cheaper to shuffle than partial lists.
        .repartition(FLIGHT_ID, "label")
        .groupBy(FLIGHT_ID, "label")
        .agg(scores.alias("scores"))
        .select("label", "scores", F.inline("scores").alias("number_a", "score_a"))
        .select(
            "label",
            "number_a",
            "score_a",
            F.inline("scores").alias("number_b", "score_b"),
        )
        .filter("number_a < number_b")
        .select(pair_id.alias("pair"), "label", "score_a", "score_b")
    )


def _with_model_names(pairs_df: DataFrame, model_lookup: Lookup) -> DataFrame:
    """Replace each ``pair`` id with ``model_a`` and ``model_b``."""
    index_exprs = {
        "a": f"pair DIV {model_lookup.row_count}",
        "b": f"pair % {model_lookup.row_count}",
    }
    named_df = pairs_df
    for side, index_expr in index_exprs.items():
        named_df = named_df.withColumn("number", F.expr(index_expr)).join(
            model_lookup.hinted, "number"
        )
        named_df = named_df.withColumnRenamed("model", f"model_{side}")
    return named_df.select("model_a", "model_b", *pairs_df.drop("pair").columns)


def _compute_class_statistics(sums_df: DataFrame) -> DataFrame:
    """Compute case count, mean placements and placement-difference variance per pair and label."""
    num_cases = F.nullifzero("cases")

    def sum_squared_deviations(sum_expr: str, squares_expr: str) -> Column:
        """Subtract the mean's integer part exactly to avoid precision loss on large sums."""
        quotient = F.call_function("div", F.expr(sum_expr), num_cases)
        remainder = F.expr(sum_expr) % num_cases
        return (F.expr(squares_expr) - quotient * (F.expr(sum_expr) + remainder)).cast(
            "double"
        ) - remainder**2 / num_cases

    ssd_a = sum_squared_deviations("wins_a", "squares_a")
    ssd_b = sum_squared_deviations("wins_b", "squares_b")
    ssd_diff = sum_squared_deviations(
        "wins_a - wins_b", "squares_a + squares_b - 2 * products"
    )
    # Both models have the same scale factor unless one of them has null scores.
    scale_a, scale_b = (F.try_divide(F.lit(1), f"most_{side}") for side in _SIDES)
    scaled_ssd = ssd_diff * scale_a * scale_b + (scale_a - scale_b) * (
        ssd_a * scale_a - ssd_b * scale_b
    )
    means = [
        F.try_divide(F.col(f"wins_{s}").cast("double") / num_cases, f"most_{s}")
        for s in _SIDES
    ]
    return sums_df.select(
        "pair",
        "label",
        num_cases.alias("cases"),
        *[mean.alias(f"mean_{side}") for side, mean in zip(_SIDES, means, strict=True)],
        F.try_divide(F.abs(scaled_ssd), num_cases - 1).alias("variance"),
    )


def _compute_class_sums(cases_df: DataFrame) -> DataFrame:
    """Sum each model's placements, their squares and their cross products per pair and label."""
    placements_a_lookup = Lookup.of(
        _aggregate_by_score(cases_df, "score_a", F.when(F.isnotnull("score_b"), 0))
    )
    joined_df = placements_a_lookup.attach(cases_df, ["pair", "score_a"], "left")
    placements_b_df = checkpoint(
        _aggregate_by_score(
            joined_df, "score_b", F.expr("IF(label = 1, wins_1, wins_0)")
        )
    )
    placement, placement_a_sum = (
        F.col(name).cast("decimal(38, 0)") for name in ("wins", "carried")
    )

    def sum_placements(
        points_df: DataFrame, side: str, *extra_aggs: Column
    ) -> DataFrame:
        return (
            _unpivot_by_label(points_df)
            .groupBy("pair", "label")
            .agg(
                F.sum(placement * F.col("cases")).alias(f"wins_{side}"),
                F.sum(placement * F.col("cases") * placement).alias(f"squares_{side}"),
                F.max("most").alias(f"most_{side}"),
                *extra_aggs,
            )
        )

    joint_aggs = [
        F.sum("cases").alias("cases"),
        F.sum(placement * placement_a_sum).alias("products"),
    ]
    return sum_placements(placements_b_df, "b", *joint_aggs).join(
        sum_placements(placements_a_lookup.rows, "a"), ["pair", "label"]
    )


def _aggregate_by_score(
    cases_df: DataFrame, score_col: str, value: Column
) -> DataFrame:
    """Return one row per pair and distinct score, with four columns for each label.

    ``wins`` is the placement of one case with that score, and ``most`` is its upper bound.
    ``cases`` counts the cases with a non-null ``value``, and ``carried`` sums those values.
    """
    agg_exprs = {}
    for label in _LABELS:
        class_value = F.when(F.col("label") == label, value.cast("double"))
        agg_exprs |= {
            f"cases_{label}": F.count(class_value),
            f"carried_{label}": F.sum(class_value),
        }
    curve_df = compute_roc_curve(
        cases_df.withColumnsRenamed({"pair": "model", score_col: "score"}), **agg_exprs
    )
    return curve_df.selectExpr(
        "model AS pair",
        f"threshold AS {score_col}",
        "2 * tp - tied.positives AS wins_0",
        "2 * all_positives AS most_0",
        "2 * (all_negatives - fp) + tied.negatives AS wins_1",
        "2 * all_negatives AS most_1",
        *agg_exprs,
    )


def _unpivot_by_label(points_df: DataFrame) -> DataFrame:
    """Unpivot to one row per point and non-empty class. Unlabelled points are kept with 0 cases."""

    def build_class_struct(label: int) -> Column:
        names = ("wins", "most", "cases", "carried")
        class_cols = [F.col(f"{name}_{label}").alias(name) for name in names]
        return F.struct(F.lit(label).alias("label"), *class_cols)

    unpivoted_df = points_df.select(
        "pair", F.inline(F.array(*map(build_class_struct, _LABELS)))
    )
    return unpivoted_df.filter("cases > 0 OR wins IS NULL")
