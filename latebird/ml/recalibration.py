"""Calibration of model scores to delay probabilities.

A model trained on balanced classes assumes a 50% delay rate. Its ranking of flights is still
valid, so a monotonic mapping from score to observed delay rate corrects the bias (isotonic
regression: Zadrozny and Elkan, 2002). Predictions are aggregated by score bin before the shuffle,
and the mapping is fitted to those counts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.operators.confusion import score_bin
from latebird.operators.joins import Lookup

SCORE_BINS = 200


def fit_calibration(predictions_df: DataFrame) -> DataFrame:
    """Fit a non-decreasing mapping from ``score_bin`` to ``calibrated`` probability per model.

    Empty bins are forward-filled, except for leading ones, which are back-filled.
    """

    def pool_adjacent_violators(bin_counts: pa.Table) -> pa.Table:
        pools: list[tuple[int, int, int]] = []
        for row in bin_counts.sort_by("score_bin").to_pylist():
            start_bin = row["score_bin"]
            num_delayed = row["delayed"]
            num_flights = row["flights"]
            while pools and pools[-1][1] * num_flights >= num_delayed * pools[-1][2]:
                start_bin, prev_delayed, prev_flights = pools.pop()
                num_delayed = num_delayed + prev_delayed
                num_flights = num_flights + prev_flights
            pools.append((start_bin if pools else 0, num_delayed, num_flights))
        rates = [0.0] * SCORE_BINS
        for start_bin, num_delayed, num_flights in pools:
            rates[start_bin:] = [num_delayed / num_flights] * (SCORE_BINS - start_bin)
        model_names = pa.repeat(bin_counts["model"][0], SCORE_BINS)
        bins = pa.array(range(SCORE_BINS), pa.int32())
        return pa.table({"model": model_names, "score_bin": bins, "calibrated": rates})

    return (
        predictions_df.groupBy("model", score_bin(SCORE_BINS))
        .agg(F.sum("label").alias("delayed"), F.count("*").alias("flights"))
        .groupBy("model")
        .applyInArrow(
            pool_adjacent_violators, "model string, score_bin int, calibrated double"
        )
    )


def apply_calibration(
    predictions_df: DataFrame, calibration_df: DataFrame
) -> DataFrame:
    """Add the ``calibrated`` probability, which is null for models without a calibration."""
    binned_df = predictions_df.select("*", score_bin(SCORE_BINS))
    return (
        Lookup.of(calibration_df)
        .attach(binned_df, ["model", "score_bin"], "left")
        .drop("score_bin")
    )


def calibration_gain(calibrated_df: DataFrame) -> DataFrame:
    """Return each model's delay rate and pre-/post-calibration mean probability and Brier score."""

    def brier_score(probability_col: str) -> Column:
        return F.avg(F.pow(F.col(probability_col) - F.col("label"), 2))

    return calibrated_df.groupBy("model").agg(
        F.count("*").alias("test_rows"),
        F.avg("label").alias("delay_rate"),
        F.avg("score").alias("mean_before"),
        F.avg("calibrated").alias("mean_after"),
        brier_score("score").alias("brier_before"),
        brier_score("calibrated").alias("brier_after"),
    )
