"""Test that splits, folds and class balancing are unbiased and independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from latebird.operators.sampling import DEFAULT_SAMPLER, ClassCounts, Sampler
from latebird.operators.stratified import with_stratified_role
from tests.support import table, values


@pytest.fixture
def labelled(spark):
    return spark.range(40_000).selectExpr("id AS flight_id", "int(id % 5 = 0) AS label")


def test_holds_out_20_percent_of_each_class(labelled):
    test_fraction = F.avg(DEFAULT_SAMPLER.is_test().cast("int")).alias("share")
    fractions = values(labelled.groupBy("label").agg(test_fraction), "share")
    assert fractions == pytest.approx([0.2, 0.2], abs=0.015)


def test_split_assignment_depends_only_on_key_and_seed(labelled):
    def collect_roles(df, sampler=DEFAULT_SAMPLER):
        return set(
            df.select("flight_id", sampler.role(sampler.training_counts(df))).collect()
        )

    subset_df = labelled.where("flight_id < 2000")
    assert collect_roles(subset_df.union(subset_df).repartition(7)) == collect_roles(
        subset_df
    )
    assert collect_roles(subset_df, Sampler(seed=1)) != collect_roles(subset_df)


def test_rejects_test_share_given_as_percentage():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Sampler(test_share=20)


def test_folds_are_evenly_sized_and_independent_of_test_split(labelled):
    folds_df = (
        labelled.where(DEFAULT_SAMPLER.is_test())
        .groupBy(DEFAULT_SAMPLER.fold(3))
        .count()
    )
    assert dict(folds_df.collect()) == pytest.approx(
        dict.fromkeys([1, 2, 3], 8000 / 3), rel=0.07
    )


def test_undersampling_keeps_all_delayed_rows_and_balances_classes(labelled):
    counts_df = (
        DEFAULT_SAMPLER.undersample(labelled).groupBy("label", "keep_ratio").count()
    )
    assert sorted(counts_df.collect()) == [
        (0, 0.25, pytest.approx(8000, rel=0.04)),
        (1, 1.0, 8000),
    ]


@pytest.mark.parametrize(
    ("labels", "kept"), [([0, 1, 1], 3), ([1, 1], 2), ([0, 0], 0), ([], 0)]
)
def test_undersampling_handles_class_size_edge_cases(spark, labels, kept):
    df = table(spark, "flight_id bigint, label int", enumerate(labels))
    assert DEFAULT_SAMPLER.undersample(df).count() == kept


def test_split_sizes_sum_to_totals(labelled):
    sizes = DEFAULT_SAMPLER.split_sizes(labelled).first()
    test_counts = ClassCounts.of(labelled.where(DEFAULT_SAMPLER.is_test()))
    assert (sizes.test_rows, sizes.test_delayed) == (
        test_counts.total,
        test_counts.delayed,
    )
    assert (
        sizes.test_rows + sizes.train_on_time + sizes.train_delayed
        == sizes.clean_rows
        == 40_000
    )
    assert sizes.test_delayed + sizes.train_delayed == sizes.clean_delayed == 8000
    assert sizes.keep_ratio == sizes.train_delayed / sizes.train_on_time
    assert sizes.balanced_rows == pytest.approx(2 * sizes.train_delayed, rel=0.02)


@pytest.mark.usefixtures("either_join")
def test_stratified_split_holds_out_lowest_random_draws_per_class(spark, labelled):
    duplicate_ids_df = table(
        spark, "flight_id bigint, label int", [(1, 1), *[(2, 0)] * 500]
    )
    df = labelled.where("flight_id < 1003").union(duplicate_ids_df)
    split_pdf = (
        with_stratified_role(df)
        .withColumn("draw", DEFAULT_SAMPLER.draw("test"))
        .toPandas()
    )
    assert len(split_pdf) == df.count()
    assert split_pdf.groupby("flight_id").role.nunique().max() == 1
    for _, class_pdf in (
        split_pdf.groupby("flight_id").max().sort_values("draw").groupby("label")
    ):
        n_test = round(len(class_pdf) / 5)
        assert class_pdf.role.tolist() == ["test"] * n_test + ["train"] * (
            len(class_pdf) - n_test
        )
