"""Tests comparing feature vectors with a Python reference implementation."""

from collections import Counter

import numpy as np
import pytest

from latebird.functions.schedule import with_derived_features
from latebird.ml import catalogue, features, hashing
from latebird.ml.features import CATEGORICAL_FEATURES, FEATURES_COL, NUMERIC_FEATURES
from latebird.operators.cleaning import clean
from latebird.queries import features as jobs
from latebird.queries.cleaning import read_clean
from latebird.sources.tables import read_table
from tests.made_up import flight, make_learnable_flights, raw_table
from tests.support import NAN, assert_same_rows, index_by_key, write_input_tables, table


def murmur3(text: str, seed: int = 42) -> int:
    """Return the signed 32-bit MurmurHash3 of a string's UTF-8 bytes."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    data, state = text.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def texts(row) -> list[str]:
    categories = {name: row[column] for column, name in CATEGORICAL_FEATURES.items()}
    return [
        f"{name}={value}" for name, value in categories.items() if value is not None
    ]


def reference_vectors(flights_df) -> np.ndarray:
    rows = with_derived_features(flights_df).orderBy("flight_id").collect()
    numeric = np.array(
        [[row[column] for column in NUMERIC_FEATURES] for row in rows], dtype=float
    )
    buckets = [[murmur3(term) % 300 for term in texts(row)] for row in rows]
    return np.hstack(
        [numeric, [np.bincount(indices, minlength=300) for indices in buckets]]
    )


def reference_scaled_vectors(flights_df, train_df) -> np.ndarray:
    stddevs = reference_vectors(train_df).std(axis=0, ddof=1)
    scale_factors = np.divide(1, stddevs, out=np.zeros(310), where=stddevs > 0)
    return reference_vectors(flights_df) * scale_factors


def assert_slots_match_vector(row, vector) -> None:
    assert row.slots == np.flatnonzero(np.nan_to_num(vector)).tolist()
    np.testing.assert_allclose(row.slot_values, vector[row.slots])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    edge_cases = [
        flight(-1, origin="qéa ", dest="", month=13),
        flight(-2, origin="Q" * 300),
    ]
    history = [
        row | {"dayofmonth": 9}
        for row in [*make_learnable_flights(150), *edge_cases, *edge_cases]
    ]
    incomplete = flight(
        901, origin=None, reporting_airline=None, dayofmonth=None, distance=NAN
    )
    feed_df = raw_table(
        spark, [incomplete, incomplete, flight(902, origin="NEW"), {"flight_id": 903}]
    )
    return write_input_tables(
        tmp_path_factory.mktemp("tables"),
        flights_raw=raw_table(
            spark, [*history, flight(900, cancelled=1.0, distance=4000.0)]
        ),
        departure_feed=feed_df.selectExpr(
            "*", "timestamp_ntz'2025-06-01' AS received_at"
        ),
    )


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return read_clean(spark, data_dir)


def test_reference_murmur3_matches_published_values():
    assert [murmur3(text, seed=0) % 2**32 for text in ("", "hello")] == [0, 0x248BFA47]


def test_feature_table(spark, data_dir, flights):
    rows = jobs.build_feature_table(spark, data_dir).orderBy("flight_id").collect()
    labels = flights.selectExpr("flight_id", "double(arrdel15)", "310").collect()
    assert_same_rows([row[:3] for row in rows], labels)
    for row, expected in zip(
        rows, reference_scaled_vectors(flights, flights), strict=True
    ):
        assert_slots_match_vector(row, expected)


def test_loaded_feature_model_scales_new_rows_with_training_statistics(
    spark, data_dir, flights
):
    feed_df = read_table(spark, data_dir, "departure_feed")
    rows = jobs.apply_fitted_features(spark, data_dir).orderBy("flight_id").collect()
    for row, expected in zip(
        rows, reference_scaled_vectors(feed_df, flights), strict=True
    ):
        assert row.nan_slots == np.flatnonzero(np.isnan(expected)).tolist()
        assert_slots_match_vector(row, expected)


def test_skips_features_with_missing_source_columns(flights):
    subset_df = flights.drop("distancegroup", "crsarrtime", "dest")
    vectors_df = features.apply_model(
        features.fit_features(subset_df), subset_df, FEATURES_COL
    )
    assert vectors_df.first().features.size == 308
    category_names = features.DEFAULT_SPEC.limited_to(subset_df.columns).category_names
    assert category_names == ["Reporting_Airline", "Origin", "DayPeriod", "Season"]


def test_slot_statistics(spark, data_dir, flights):
    unscaled = reference_vectors(flights)
    expected = zip(
        range(310),
        [*NUMERIC_FEATURES.values(), *["hashed_categorical"] * 300],
        [len(unscaled)] * 310,
        np.count_nonzero(unscaled, axis=0).tolist(),
        unscaled.mean(axis=0).tolist(),
        unscaled.std(axis=0, ddof=1).tolist(),
    )
    assert_same_rows(jobs.feature_slot_stats(spark, data_dir).collect(), expected)


def test_slot_and_collision_statistics_are_zero_for_empty_input(spark):
    empty_df = clean(raw_table(spark, []))
    assert [
        row[2:] for row in features.compute_feature_statistics(empty_df).collect()
    ] == [(0, 0, 0, 0)] * 310
    assert hashing.hash_collisions_by_width(empty_df, [300]).collect() == [
        (300, 0, 0, 0, 0, 0)
    ]


def test_unit_variance_preserves_zeros_and_zeroes_out_constant_columns(spark):
    df = table(spark, "x int, y double", [(0, 0.1), (2, 0.1), (4, 0.1)])
    scaled_df = df.withColumns(features.unit_variance(df, ["x", "y"]))
    assert scaled_df.collect() == [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0)]


def test_slot_dictionary(spark, data_dir, flights):
    counts = Counter(
        term for row in with_derived_features(flights).collect() for term in texts(row)
    )
    slots = {term: 10 + murmur3(term) % 300 for term in counts}
    slot_sizes = Counter(slots.values())
    expected = [
        (*term.split("="), slot, counts[term], slot_sizes[slot])
        for term, slot in slots.items()
    ]
    assert_same_rows(jobs.hash_slot_dictionary(spark, data_dir).collect(), expected)


def test_collisions_by_width(spark, data_dir, flights):
    flight_terms = [texts(row) for row in with_derived_features(flights).collect()]

    def compute_expected(width):
        sizes = Counter(
            murmur3(term) % width for term in set().union(*flight_terms)
        ).values()
        colliding_terms = sum(size for size in sizes if size > 1)
        affected_flights = sum(
            len({murmur3(term) % width for term in terms}) < 6 for terms in flight_terms
        )
        return (
            width,
            sum(sizes),
            len(sizes),
            colliding_terms,
            max(sizes),
            affected_flights,
        )

    actual = jobs.hash_width_collisions(spark, data_dir).collect()
    assert_same_rows(actual, map(compute_expected, [300, 1024, 4096, 16384]))
    widths = [16, 2**20]
    assert_same_rows(
        hashing.hash_collisions_by_width(flights, widths).collect(),
        map(compute_expected, widths),
    )


def test_catalogue_has_description_and_statistics_for_every_feature(
    spark, data_dir, flights
):
    rows = with_derived_features(flights).collect()
    entries = index_by_key(jobs.feature_catalogue(spark, data_dir), "feature")
    assert len(entries) == 16
    assert entries["Route"][1:3] == ("categorical", True)
    for column, name in (NUMERIC_FEATURES | CATEGORICAL_FEATURES).items():
        counts = Counter(str(row[column]) for row in rows)
        mode = min(counts, key=lambda value: (-counts[value], value))
        assert entries[name].meaning
        assert entries[name][4:] == (len(counts), mode, counts[mode] / len(rows))


def test_drift_for_identical_overlapping_and_disjoint_distributions(spark):
    baseline_df = raw_table(spark, [flight(), flight(dest="QCC")] * 3)
    current_df = raw_table(spark, [flight(reporting_airline="Z9")])
    drift = index_by_key(
        catalogue.compute_feature_drift(baseline_df, current_df), "feature"
    )
    assert drift["Month"][1:] == (6, 1, 0.0, 0.0, 0.0)
    assert drift["Reporting_Airline"][3:] == pytest.approx((1.0, 1.0, 1.0))
    assert drift["Dest"][3:] == pytest.approx((0.5, 0.311278, 0.0), abs=1e-6)
    assert (
        catalogue.compute_feature_drift(baseline_df, raw_table(spark, [])).collect()
        == []
    )
