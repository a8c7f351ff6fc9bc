"""Check the paired DeLong AUC test against a reference implementation and verify its join keys."""

import math
import random
import statistics
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from latebird.operators.joins import Lookup
from latebird.operators.significance import compare_auc
from tests.support import assert_same_rows, index_by_key, table

SCHEMA = "flight_id long, label int, model string, score double"


def reference_auc_comparison(rows: list[tuple]) -> list[tuple]:
    scores = {}
    for flight_id, label, model, score in sorted(rows, key=lambda row: row[3] or 0):
        scores.setdefault(model, {})[flight_id, label] = score

    def compute_placement(model, case, shared_cases):
        case_score = scores[model][case]
        sign = 1 if case[1] else -1
        other_class_scores = [
            scores[model][other] for other in shared_cases if other[1] != case[1]
        ]
        concordance = [
            1 + sign * ((case_score > other) - (case_score < other))
            for other in other_class_scores
            if other is not None
        ]
        return Fraction(sum(concordance), 2 * len(concordance))

    comparisons = []
    for a, b in combinations(sorted(scores.keys() - {None}), 2):
        shared_cases = scores[a].keys() & scores[b].keys()
        scored_cases = [
            case
            for case in shared_cases
            if None not in (scores[a][case], scores[b][case])
        ]
        cases_by_class = [
            [case for case in scored_cases if case[1] == label] for label in (1, 0)
        ]
        aucs = [None, None]
        std_error = None
        is_significant = None
        if all(cases_by_class):
            positive_placements = [
                [
                    compute_placement(model, case, shared_cases)
                    for case in cases_by_class[0]
                ]
                for model in (a, b)
            ]
            aucs = [
                float(statistics.mean(placements)) for placements in positive_placements
            ]
        if min(map(len, cases_by_class)) > 1:
            placement_diffs = [
                [
                    compute_placement(a, case, shared_cases)
                    - compute_placement(b, case, shared_cases)
                    for case in cases
                ]
                for cases in cases_by_class
            ]
            std_error = math.sqrt(
                sum(
                    statistics.variance(diffs) / len(diffs) for diffs in placement_diffs
                )
            )
            is_significant = abs(aucs[0] - aucs[1]) > 1.96 * std_error
        if scored_cases:
            comparisons.append(
                (a, b, *map(len, cases_by_class), *aucs, std_error, is_significant)
            )
    return comparisons


@pytest.mark.usefixtures("either_join")
def test_compare_auc_matches_reference_with_ties_missing_rows_duplicates_and_nulls(
    spark,
):
    rng = random.Random(3)
    rows = [
        (flight_id, int(n % 3 == 0), model, round(rng.uniform(0.1, 1), digits))
        for model, digits in (
            ("fine", 6),
            ("coarse", 1),
            ("Élan", 2),
            ("Z", 2),
            (None, 2),
        )
        for n, flight_id in enumerate([None, *range(1, 80)])
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    rows += rows[:20] + [
        (3, 1, "one_class", 0.5),
        (6, 1, "one_class", 0.6),
        (900, 0, "apart", 0.1),
    ]
    rows += [
        (3, 1, "few", 0.5),
        (4, 0, "few", 0.6),
        (5, 0, "few", 0.1),
        (3, 0, "few", 0.2),
    ]
    rows += [(100, 1, "coarse", None), (100, 1, "fine", 0.4), (101, 0, "coarse", 0.3)]
    rows += [(101, 0, "fine", None)]
    assert_same_rows(
        compare_auc(table(spark, SCHEMA, rows)).collect(),
        reference_auc_comparison(rows),
    )


def test_empty_predictions_return_no_model_pairs(spark):
    assert compare_auc(table(spark, SCHEMA, [])).collect() == []


def test_metrics_are_null_when_models_share_only_unlabelled_flights(spark):
    predictions_df = table(spark, SCHEMA, [(1, None, "a", 0.1), (1, None, "b", 0.2)])
    assert_same_rows(
        compare_auc(predictions_df).collect(), [("a", "b", 0, 0, *[None] * 4)]
    )


def test_constant_difference_has_zero_standard_error_and_joins_on_score_once(spark):
    stack_args = "'perfect', id / 3e5, 'halved', id / 6e5, 'constant', 0.5D"
    predictions_df = spark.range(300_000).selectExpr(
        "id AS flight_id",
        "int(id > 140000) AS label",
        f"stack(3, {stack_args}) AS (model, score)",
    )
    with patch.object(
        Lookup, "attach", autospec=True, side_effect=Lookup.attach
    ) as attach_spy:
        comparisons = index_by_key(compare_auc(predictions_df), "model_a", "model_b")
    assert {pair: row[4:] for pair, row in comparisons.items()} == {
        ("constant", "halved"): (0.5, 1.0, 0.0, True),
        ("constant", "perfect"): (0.5, 1.0, 0.0, True),
        ("halved", "perfect"): (1.0, 1.0, 0.0, False),
    }
    join_keys = [key for call in attach_spy.mock_calls for key in call.args[2]]
    assert sum(key.startswith("score") for key in join_keys) == 1
