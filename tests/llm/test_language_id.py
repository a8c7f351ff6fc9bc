import numpy as np
import pyarrow as pa
import pytest

from latebird.llm import language_id, queries
from latebird.sources.tables import read_table
from tests.llm.made_up import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, physical_plan, sample_dir, values


@pytest.fixture(scope="module")
def code(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, None, "ka"), (1, "123", "digits"), (2, generate_text(0, 50), None)]
    return language_id.fit(
        with_conflicting_columns(documents(spark, rows)), rows_per_language=40
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 17, 100])
def test_hamming_distance_is_at_least_a_third_of_codeword_length(count):
    codewords = language_id.codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(count, dtype=bool)
    ]
    assert 3 * distances.min() >= codewords.shape[1]


def test_identifies_language_of_held_out_documents(spark):
    docs_df = read_table(spark, sample_dir("sf0.01"), "documents")
    predictions = (
        queries.document_languages(spark, sample_dir("sf0.01"))
        .join(docs_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 250 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert predictions.score.between(0, 1).all() and predictions.ambiguous.mean() < 0.01


def test_error_correcting_code_tolerates_corrupted_classifiers(code):
    weights = code.weights.copy()
    weights[:, :2] *= -1
    corrupted_model = language_id.LanguageCode(
        code.languages, code.codewords, weights, code.trust
    )
    texts = pa.array([generate_text(999, 40, lang).encode() for lang in SYLLABLES])
    assert corrupted_model.decode(texts).field("language").to_pylist() == list(
        SYLLABLES
    )


def test_flags_undetermined_and_ambiguous_texts(spark, code):
    late_language_switch = (
        f"{generate_text(1, 2000, 'sch')} {generate_text(2, 100_000, 'ру')}"
    )
    mixed_language = f"{generate_text(1, 200, 'sch')} {generate_text(2, 200, 'eau')}"
    texts = [
        None,
        "",
        "12 + ½ 😀",
        "未知的文字系统",
        mixed_language,
        late_language_switch,
        "KAKITA MONO",
        "KAKITA MONO",
    ]
    result_df = language_id.identify_languages(
        with_conflicting_columns(documents(spark, texts)), code
    )
    rows_by_id = index_by_key(result_df, "doc_id")
    assert [(rows_by_id[i].lang_pred, rows_by_id[i].score) for i in range(3)] == [
        ("und", 0)
    ] * 3
    assert [rows_by_id[i].ambiguous for i in range(8)] == [True] * 5 + [False] * 3
    assert [rows_by_id[i].lang_pred for i in (5, 6, 7)] == ["ру", "ka", "ka"]
    assert (
        rows_by_id[6].score == rows_by_id[7].score
        and rows_by_id[6].language == "language"
    )
    assert physical_plan(result_df.where("NOT ambiguous")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([(1, "kaki", "ka")], "ka")]
)
def test_prediction_is_unambiguous_with_fewer_than_two_languages(
    spark, labelled, expected
):
    model = language_id.fit(documents(spark, labelled))
    row = language_id.identify_languages(documents(spark, ["anything"]), model).first()
    assert (row.lang_pred, row.ambiguous) == (expected, False)
    assert language_id.identify_languages(documents(spark, []), model).count() == 0


def test_indistinguishable_languages_are_ambiguous(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "b"), (3, "same", "a")])
    result_df = language_id.identify_languages(docs_df, language_id.fit(docs_df))
    assert set(values(result_df, "lang_pred")) == {"b"} and all(
        values(result_df, "ambiguous")
    )
