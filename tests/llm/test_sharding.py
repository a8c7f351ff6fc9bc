import zlib
from collections import Counter

import pytest

from latebird.llm import queries, sharding
from latebird.session import SHUFFLE_PARTITIONS, configured
from latebird.sources.tables import read_table
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, physical_plan, sample_dir


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_distributes_keys_by_weight_and_remaps_only_to_or_from_changed_shard(spark):
    weights = {0: 1, 1: 2, 2: 0, 7: 5}
    weight_configs = [weights, weights | {9: 2}, weights | {1: 0}]
    assignments = (
        spark.range(40_000)
        .select([sharding.shard_for_key("id", config) for config in weight_configs])
        .collect()
    )
    fractions = {
        shard: n / 40_000 for shard, n in Counter(row[0] for row in assignments).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 1: 2 / 8, 7: 5 / 8}, abs=0.01)
    assert Counter(
        after_add for original, after_add, _ in assignments if original != after_add
    ) == pytest.approx({9: 8000}, 0.05)
    assert {
        original
        for original, _, after_remove in assignments
        if original != after_remove
    } == {1}


def test_rejects_invalid_weights():
    for weights in ({}, {0: 0}, {0: 1, 1: -1}):
        with pytest.raises(ValueError, match="weights"):
            sharding.shard_for_key("id", weights)


def test_edge_case_rows_get_same_contiguous_slots_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [(None, generate_text(i, 3)) for i in range(200)] + [
        (i, "") for i in range(200)
    ]
    rows += [(1, None), (1, None), (2, generate_text(0, 50_000))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights = sharding.uniform_shard_weights(3)
    assigned_df = sharding.assign(docs_df, weights)
    assigned_rows = assigned_df.collect()
    assert_contiguous_slots(assigned_rows)
    assert len(assigned_rows) == len(rows) and {row.order for row in assigned_rows} == {
        "order"
    }
    assert len({row.shard for row in assigned_rows if row.doc_id is None}) == 1
    with configured(spark, SHUFFLE_PARTITIONS, 37):
        assert_same_rows(
            sharding.assign(docs_df.repartition(3), weights).collect(), assigned_rows
        )
    assert_same_rows(
        sharding.write_shards(assigned_df, str(tmp_path / "out")).collect(),
        assigned_rows,
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign(documents(spark, []), sharding.uniform_shard_weights(3)).count()
        == 0
    )


def test_sample_documents_remap_only_to_new_shard_without_python_udfs(spark):
    result_df = queries.document_shards(spark, sample_dir("sf0.01"))
    rows_by_id = index_by_key(result_df, "doc_id")
    assert_contiguous_slots(rows_by_id.values())
    assert {row.shard for row in rows_by_id.values()} == set(range(40))
    assert {
        row.grown_shard for row in rows_by_id.values() if row.grown_shard != row.shard
    } == {40}
    for doc in read_table(spark, sample_dir("sf0.01"), "documents").collect():
        text_bytes, row = doc.text.encode(), rows_by_id[doc.doc_id]
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
    assert "Python" not in physical_plan(
        result_df
    ) and "SinglePartition" not in physical_plan(result_df)
