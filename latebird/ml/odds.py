"""Delay odds ratios for the numeric features."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from latebird.functions.schedule import with_derived_features
from latebird.ml import classifiers, placement
from latebird.ml.features import FEATURES_COL, NUMERIC_FEATURES, unit_variance
from latebird.operators.sampling import LABEL_COL, ClassCounts, with_label
from latebird.session import run_concurrently
from latebird.sources.tables import from_records

_SCHEMA = "term string, odds_ratio double"


def odds_ratios(
    clean_df: DataFrame, features: Sequence[str] = tuple(NUMERIC_FEATURES)
) -> DataFrame:
    """Compute the odds ratio for a one-standard-deviation increase in each feature.

    Logistic regression is fitted to convergence on all flights without class balancing, so the
    'intercept' row holds the odds for an average flight. The result is empty if a class is absent.
    """
    spark = clean_df.sparkSession
    flights_df = with_derived_features(with_label(clean_df)).select(
        LABEL_COL, *features
    )
    jobs = [
        lambda: ClassCounts.of(flights_df),
        lambda: unit_variance(flights_df, features, centre=True),
    ]
    class_counts, scaled_cols = run_concurrently(spark, jobs)
    if not class_counts.has_both:
        return from_records(spark, [], _SCHEMA)

    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    estimator = classifiers.estimator(
        classifiers.LOGISTIC_REGRESSION, maxIter=500, tol=1e-7
    )
    with placement.cached(placement.spread(flights_df)) as cached_df:
        train_df = assembler.transform(cached_df.withColumns(scaled_cols))
        model = classifiers.fit(estimator, train_df).classifier

    coefficients = dict(zip(features, model.coefficients.toArray(), strict=True))
    terms = coefficients | {"intercept": model.intercept}
    records = [
        {"term": term, "odds_ratio": math.exp(value)} for term, value in terms.items()
    ]
    return from_records(spark, records, _SCHEMA)
