"""Toxicity scoring tests. All insults and obfuscated spellings are synthetic test data."""

import pyarrow as pa
import pytest

from latebird.llm import queries, toxicity
from latebird.sources.tables import read_table
from tests.llm.made_up import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, sample_dir, table

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!", ["idiot*"]),
        ("1d10t, m0r0n and 1oser", ["idiot*", "loser*", "moron*"]),
        ("pаthеtiс ｓｔｕｐｉｄ", ["pathetic", "stupid"]),
        ("$tup!d tr@sh", ["stupid", "trash"]),
        ("stu\u200bpid!!!", ["stupid"]),
        ("stupid!go  to\nhell", ["go to hell", "stupid"]),
        ("an oxymoron, closer to a dumbbell", []),
        ("an idiot-proof trash can for soap scum", []),
        ("take out the trash, you trash", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_phrases(text, terms):
    result = toxicity.english_lexicon().judge(pa.array([text.encode()]))
    assert result.field("terms").to_pylist() == [terms]


def test_scores_are_length_normalized_and_cover_full_text(spark):
    long_text = generate_text(0, 60_000)
    texts = [
        None,
        "",
        "idiot",
        "idiot",
        f"{long_text} idiot",
        long_text + " idiot" * 40,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    rows_by_id = index_by_key(
        toxicity.score(docs_df, toxicity.english_lexicon()), "doc_id"
    )
    assert [rows_by_id[i].predicted for i in range(6)] == [0, 0, 1, 1, 0, 1]
    assert (
        0
        == rows_by_id[0].score
        == rows_by_id[1].score
        < rows_by_id[4].score
        < rows_by_id[2].score
        <= 1
    )
    assert rows_by_id[2].key == "key"


def test_learns_toxic_stems_but_not_context_words_from_near_duplicates(spark):
    suffixes = "a e i o u an en on".split()
    toxic_texts = [
        f"{generate_text(i, 60)} grumbz{suffixes[i % 8]} grumbz{suffixes[i % 5]}x"
        for i in range(30)
    ]
    duplicated_text = f"{generate_text(99, 80, 'zz')} grumbza grumbze grumbzo"
    texts = (
        toxic_texts
        + [replace_random_words(duplicated_text, i, 1) for i in range(60)]
        + [generate_text(i, 60) for i in range(100, 400)]
    )
    labels = [(i, int(i < 90)) for i in range(390)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, None]))
    lexicon = toxicity.extend(
        toxicity.Lexicon({}), docs_df, table(spark, LABELS_SCHEMA, labels)
    )
    eval_texts = [
        f"{generate_text(500, 60)} grumbzily",
        generate_text(501, 60),
        generate_text(99, 80, "zz"),
    ]
    scores = (
        lexicon.judge(pa.array([text.encode() for text in eval_texts]))
        .field("score")
        .to_pylist()
    )
    assert scores[0] >= 0.7 > max(scores[1:])


def test_lexicon_is_unchanged_without_both_classes(spark):
    base_lexicon = toxicity.english_lexicon()
    for texts, labels in [([], []), (["a b", "a c"], [(0, 1), (1, 1)])]:
        assert (
            toxicity.extend(
                base_lexicon,
                documents(spark, texts),
                table(spark, LABELS_SCHEMA, labels),
            )
            == base_lexicon
        )
    assert toxicity.score(documents(spark, []), base_lexicon).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_precision_and_recall_on_held_out_documents(spark, scale):
    labels_df = read_table(spark, sample_dir(scale), "labels")
    scored_df = queries.toxicity_scores(spark, sample_dir(scale)).where("held_out")
    predictions = scored_df.join(labels_df, "doc_id").toPandas()
    toxic_docs = predictions[predictions.toxic == 1]
    assert predictions[predictions.predicted == 1].toxic.mean() >= 0.98
    assert toxic_docs[toxic_docs.quality == 1].predicted.mean() >= 0.98
    # Some corrupted samples are labelled toxic even though they no longer contain a toxic term.
    assert toxic_docs.predicted.mean() >= 0.85
