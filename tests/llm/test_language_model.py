import math
import random
from collections import Counter

import numpy as np
import pytest

from latebird.llm import language_model, maxent, queries
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, sample_dir

SMALL_TRAINING_CONFIG = language_model.Training(
    width=8, row_bits=12, common_tokens=100, min_shards=2
)


def patterned(seed: int) -> str:
    """Generate text in which each ``OpenN`` is followed by one random word and then ``shutN``."""
    rng = random.Random(seed)
    pair_ids = rng.choices(range(6), k=40)
    return " ".join(
        f"Open{n} {generate_text(rng.getrandbits(30), 1)} shut{n}" for n in pair_ids
    )


TRAINING_TEXTS = [*map(patterned, range(300)), None, "", "É é x a\x0bb"]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS)),
        SMALL_TRAINING_CONFIG,
    )


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_base_scores_match_brute_force_on_edge_cases(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "É e é X A"),
        (3, generate_text(7, 80_000)),
    ]
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(
                math.log10((counts[token] + 1) / smoothed_total)
                for token in tokens(text)
            ),
        )
        for doc_id, text in rows
    ]
    scored_df = language_model.score(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_same_rows(scored_df.drop("score").collect(), expected)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.common.keys) <= 100 < len(counts)


def test_probabilities_sum_to_one(model):
    sequences = [np.array([3, 40, 5, symbol], np.uint16) for symbol in range(64)]
    assert (
        10 ** model.maxent.log10_probabilities(sequences)[3::4]
    ).sum() == pytest.approx(1, 1e-5)
    counts = model.counts.toPandas()
    symbols, _ = model.common.look_up(counts["key"].to_numpy())
    unknown_mask = np.arange(64) >= 32
    assert (
        np.bincount(symbols, counts["count"] + 1, 64) + unknown_mask == model.masses
    ).all()


def test_skip_gram_features_capture_non_adjacent_context(spark, model):
    valid_text = patterned(1000)
    corrupted_text = (
        valid_text.replace("shut0", "shutX")
        .replace("shut1", "shut0")
        .replace("shutX", "shut1")
    )
    rows_by_id = index_by_key(
        language_model.score(documents(spark, [valid_text, corrupted_text]), model),
        "doc_id",
    )
    assert rows_by_id[0].score > rows_by_id[0].base_score + 30
    assert rows_by_id[0].score > rows_by_id[1].score + 10


def test_training_is_independent_of_partitioning_and_merge_depth(spark, monkeypatch):
    config = language_model.Training(width=8, row_bits=12, rounds=1, min_shards=5)
    docs_df = documents(spark, TRAINING_TEXTS)
    weights = language_model.train(docs_df, config).maxent.weights
    monkeypatch.setattr(maxent, "_MERGED_AT_ONCE", 2)
    retrained_weights = language_model.train(
        docs_df.repartition(3), config
    ).maxent.weights
    assert weights.any() and np.allclose(weights, retrained_weights, atol=0.01)


def test_handles_empty_input(spark, model):
    assert language_model.score(documents(spark, []), model).count() == 0
    untrained_model = language_model.train(documents(spark, []), SMALL_TRAINING_CONFIG)
    row = language_model.score(documents(spark, ["a b"]), untrained_model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    scored = queries.language_model_scores(spark, sample_dir("sf0.01")).toPandas()
    held_out = scored[scored.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9 and (
        scored.score < 0
    ).all()
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_tokens.sum()}
