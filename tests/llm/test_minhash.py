import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latebird.llm import components, minhash, queries, tiles
from latebird.session import configured
from tests.llm.made_up import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    physical_plan,
    sample_dir,
    table,
)


def brute_force_deduplicate(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component_ids[i] != component_ids[j]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in range(len(texts))
    ]


def make_edge_case_texts() -> list[str | None]:
    edit_chain = [generate_text(1, 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    dense_cluster = [
        replace_random_words(generate_text(2, 120), 100 + seed, seed % 9)
        for seed in range(90)
    ]
    borderline = [
        replace_random_words(generate_text(10 + seed, 300), seed, num_edits)
        for seed in range(25)
        for num_edits in (0, 7, 17)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(50 + seed, seed)}"
        for seed in range(45)
    ]
    long_text = generate_text(4, 60_000)
    edge_cases = [
        None,
        None,
        "",
        " \n\t",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a b",
        "a b a b a",
        "b a b",
    ]
    exactly_at_threshold = ["p q r s t", "p q r s t u", "p q r s"]
    return [
        *edit_chain[::-1],
        *dense_cluster,
        *borderline,
        *boilerplate,
        *edge_cases,
        *exactly_at_threshold,
        long_text,
        replace_random_words(long_text, 5, 300),
        long_text[:200_000] + generate_text(6, 30_000),
    ]


@pytest.mark.parametrize(("width", "slice_texts"), [(2, 512), (2, 8), (5, 8)])
def test_clusters_match_brute_force_for_any_slice_size(spark, width, slice_texts):
    texts = make_edge_case_texts()
    result_df = minhash.near_duplicates(
        documents(spark, texts), minhash.MinHashConfig(width), slice_texts
    )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(texts, width))


def test_sample_documents_match_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.text_duplicates(spark, data_dir), queries.TEXT_DUPLICATES_SQL, data_dir
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark, either_join):
    a = generate_text(1, 100)
    b = generate_text(2, 100)
    c = generate_text(3, 100)
    rows = [
        (5, a),
        (5, a),
        (5, b),
        (7, replace_random_words(a, 1, 1)),
        (None, a),
        (None, c),
        (None, c),
        (9, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = minhash.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(5, a), (5, b), (None, c), (9, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_estimate_threshold_increases_with_sketch_size():
    small_threshold, large_threshold = (
        minhash.MinHashConfig(sketch_size=size).least_estimate for size in (64, 1024)
    )
    assert 0.5 < small_threshold < large_threshold < 0.8


def test_prunes_candidates_with_incidental_word_overlap(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word_id}" for word_id in rng.choice(75_000, 200))
        for _ in range(300)
    ]
    texts += [replace_random_words(texts[0], 1, 5), texts[1], None, ""]
    original_apply, candidate_counts = tiles.apply, []

    def apply_spy(tiled_df, *args):
        candidate_counts.append(tiled_df.count())
        return original_apply(tiled_df, *args)

    with patch.object(tiles, "apply", apply_spy):
        result_df = minhash.near_duplicates(
            documents(spark, texts), minhash.MinHashConfig(1)
        )
    assert_same_rows(result_df.collect(), brute_force_deduplicate(texts, 1))
    assert max(candidate_counts) < len(texts) / 3


@pytest.mark.parametrize("size", [16, 64])
def test_rarest_shared_hash_of_each_candidate_pair_is_in_at_least_one_prefix(size):
    config = minhash.MinHashConfig(sketch_size=size)
    rng = np.random.default_rng(size)
    num_candidates = 0
    for _ in range(1500):
        # Each value is in the first set, the second or both. Shared values rank as most frequent.
        exclusive_prob = rng.uniform(0, 0.4)
        membership = rng.choice(
            3, 10 * size, p=[exclusive_prob, exclusive_prob, 1 - 2 * exclusive_prob]
        )
        sketches = [np.flatnonzero(membership != other)[:size] for other in (1, 0)]
        shared_masks = [
            np.isin(sketch, other) for sketch, other in (sketches, sketches[::-1])
        ]
        union_size = min(sketch[-1] for sketch in sketches) + 1
        if shared_masks[0].sum() >= config.least_estimate * union_size:
            positions = pa.array([np.argsort(mask) + 1 for mask in shared_masks])
            assert (
                max(config.leading_counts(positions).to_pylist())
                > (~shared_masks[0]).sum()
            )
            num_candidates += 1
    assert num_candidates > 500


def test_shingle_sets_are_not_shuffled_before_tiling(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [(5, text), (5, text), (None, replace_random_words(text, 1, 1)), (9, None)],
    )
    original_apply, plans = tiles.apply, []

    def apply_spy(tiled_df, *args):
        plans.append(physical_plan(tiled_df))
        return original_apply(tiled_df, *args)

    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch.object(tiles, "apply", apply_spy),
    ):
        result_df = minhash.near_duplicates(docs_df).select("doc_id", "component_id")
    assert_same_rows(result_df.collect(), [(5, 5), (5, 5), (None, 5), (9, 9)])
    plan_after_shingling, _ = plans[-1].split("ArrowEvalPython")
    assert "Exchange" not in plan_after_shingling
    assert "Generate" in plan_after_shingling


def test_connected_components_of_permuted_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(path, path[1:]), *[(500, leaf) for leaf in range(100, 200)], (7, 7)]
    result_df = components.connected_components(
        table(spark, "node long, root long", edges)
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert_same_rows(result_df.collect(), expected)


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    members = [(1, node, node >= 40) for node in range(100)] + [
        (2, 100, False),
        (2, 101, True),
    ]
    tiled_df = tiles.split(
        table(spark, "group long, node long, is_guest boolean", members), F.lit(1), 10
    )
    grouped_df = tiled_df.groupBy("group", "tile").agg(
        F.collect_list(F.struct("node", "side"))
    )
    actual_pairs = []
    for *_, rows in index_by_key(grouped_df, "group", "tile").values():
        nodes, sides = np.array(sorted(rows)).T
        actual_pairs += [
            (nodes[i], nodes[j])
            for i, j in np.argwhere(np.triu(tiles.candidate_pair_mask(sides)))
        ]
        assert len(rows) < 40
    expected_pairs = [pair for pair in combinations(range(100), 2) if pair[0] < 40]
    assert sorted(actual_pairs) == [*expected_pairs, (100, 101)]
