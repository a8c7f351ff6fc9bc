from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from latebird.llm import mixing, queries
from latebird.llm.mixing import MixtureConfig, ShardAllocationTree
from latebird.session import SHUFFLE_PARTITIONS, configured
from latebird.sources.tables import read_table
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, sample_dir

SMALL_RECIPE = MixtureConfig((5, 2, 1), block_words=40, shard_words=1500)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 6 + ["a", "Z", None, "é"]
    rows = [
        (i, generate_text(i, 5 + i % 40), None, sources[i % 10]) for i in range(600)
    ]
    return documents(spark, rows)


def test_targets_are_capped_and_excess_is_redistributed():
    sizes = np.array([10, 100, 0, 890])
    assert MixtureConfig((5, 2, 1)).targets("abcd", sizes) == pytest.approx(
        [30, 277.142857, 0, 692.857143]
    )
    assert MixtureConfig({"a": 1, "b": 1}).targets("abcd", sizes).tolist() == [
        30,
        300,
        0,
        0,
    ]
    assert MixtureConfig((1,), budget=0.03).targets("abcd", sizes).tolist() == [
        10,
        10,
        0,
        10,
    ]


def test_tree_assigns_each_block_once_across_balanced_shards():
    tree = ShardAllocationTree(np.array([1000, 1, 0, 37, 256]), shards=13, seed=3)
    assignments = pa.Table.from_batches(
        tree.blocks([pa.record_batch({"id": range(13)})])
    ).to_pandas()
    expected_blocks = [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]
    assert sorted(zip(assignments.source_no, assignments.block)) == expected_blocks
    assert set(Counter(assignments.shard).values()) == {99, 100}
    assert (
        abs(
            assignments[assignments.source_no == 0][["block", "shard"]]
            .corr()
            .iloc[0, 1]
        )
        < 0.15
    )


@pytest.mark.parametrize("total", [1000, 10**11])
def test_splits_are_hypergeometric(total):
    quotas = np.array([total // 4, total - total // 4])
    counts = [
        ShardAllocationTree(quotas, 5, seed).draws(3)[1][0] for seed in range(1500)
    ]
    variance = total / 5 * (1 / 4) * (3 / 4) * (4 / 5)
    assert abs(np.mean(counts) - total / 20) < 0.15 * variance**0.5
    assert np.var(counts) == pytest.approx(variance, rel=0.12)


def test_source_totals_are_within_half_a_document_of_targets(spark):
    data_dir = sample_dir("sf0.01")
    docs = read_table(spark, data_dir, "documents").toPandas()
    usage = queries.source_mixture(spark, data_dir).toPandas().merge(docs, on="doc_id")
    assert usage["size"].tolist() == [len(text.encode().split()) for text in usage.text]
    assert len(usage) == len(docs) and (usage.taken <= 3 * usage["size"]).all()
    by_source = usage.groupby("source")
    assert (by_source["size"].sum() == by_source.source_size.first()).all()
    assert by_source.target.first().sum() == pytest.approx(usage["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_mix_matches_usage_and_interleaves_sources_regardless_of_partitioning(
    spark, docs
):
    mixed_rows = mixing.mix(docs, SMALL_RECIPE).collect()
    for doc_id, usage in index_by_key(
        mixing.compute_document_usage(docs, SMALL_RECIPE), "doc_id"
    ).items():
        assert (
            sorted(row.shard for row in mixed_rows if row.doc_id == doc_id)
            == usage.shards
        )
    for shard in range(10):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert sorted(row.position for row in shard_rows) == list(
            range(len(shard_rows))
        )
        assert 1200 < sum(len(row.text.split()) for row in shard_rows) < 1800
        assert len({row.source for row in shard_rows}) >= 4
    with configured(spark, SHUFFLE_PARTITIONS, 37):
        assert_same_rows(
            mixing.mix(docs.repartition(3), SMALL_RECIPE).collect(), mixed_rows
        )


def test_handles_null_blank_duplicate_and_long_documents(spark):
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "a"),
        (3, generate_text(0, 50_000), None, "b"),
    ]
    rows += [(None, "same words", None, None)] * 2
    docs_df = with_conflicting_columns(documents(spark, rows))
    config = MixtureConfig({"a": 1, "b": 1, None: 1})
    expected = [(1, 0, 0), (2, 0, 0), (3, 50_000, 50_000), (None, 2, 6), (None, 2, 6)]
    assert_same_rows(
        mixing.compute_document_usage(docs_df, config)
        .select("doc_id", "size", "taken")
        .collect(),
        expected,
    )
    mixed_rows = mixing.mix(docs_df, config).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {3: 1, None: 6}
    assert {(row.key, row.shard, row["a.b"]) for row in mixed_rows} == {
        ("key", 0, "a.b")
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.compute_document_usage(documents(spark, []), SMALL_RECIPE).count() == 0
    )
