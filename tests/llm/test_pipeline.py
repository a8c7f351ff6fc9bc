import pytest

import corpus_pipeline
from latebird.sources.tables import read_table
from tests.llm.made_up import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, write_input_tables, values


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rows = [
        (i, generate_text(i, 120, lang), lang, f"source {i % 3}")
        for i, lang in enumerate(["ka", "sch", "eau", "zz"] * 15)
    ]
    # This password is a dummy value for the test.
    rows += [
        (60, f"{generate_text(60, 80)} password=hunter2hunter2", "ka", None),
        (None, generate_text(61, 20_000)),
    ]
    rows += [
        (70, None),
        (71, ""),
        (72, "1 2 3"),
        (73, replace_random_words(rows[0][1], 1, 1)),
        (74, rows[1][1]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, rows[2]]))
    data_dir = write_input_tables(tmp_path_factory.mktemp("corpus"), documents=docs_df)
    corpus_pipeline.run(spark, data_dir, output=data_dir)
    table_names = ["documents", *dict(corpus_pipeline.STAGES)]
    return {name: read_table(spark, data_dir, name) for name in table_names}


def test_all_stages_except_last_preserve_schema(stages):
    assert len({df.schema.simpleString() for df in list(stages.values())[:-1]}) == 1
    assert set(values(stages["byte_bpe"], "score")) == {"score"}


def test_filters_drop_only_expected_documents(stages):
    assert set(values(stages["language_id"], "doc_id")) == {*range(61), None, 73, 74}
    assert sorted(values(stages["near_dedup"], "doc_id"), key=str) == sorted(
        [*range(61), None], key=str
    )


def test_only_the_secret_is_redacted(stages):
    before_df, after_df = (
        stages[name].select("text") for name in ("near_dedup", "secret_scan")
    )
    assert values(after_df.exceptAll(before_df), "text") == [
        f"{generate_text(60, 80)} [REDACTED]"
    ]
    assert stages["secret_scan"].filter("n_chars = length(text)").count() == 62


def test_tokenizes_output_of_mixing_stage(stages):
    mixed_ids = values(stages["mixing"], "doc_id")
    assert mixed_ids.count(0) == 3 and mixed_ids.count(2) < 3
    assert sorted(values(stages["byte_bpe"], "doc_id"), key=str) == sorted(
        mixed_ids, key=str
    )
    assert all(values(stages["byte_bpe"], "round_trip"))


def test_resumed_run_matches_full_run(spark, stages, tmp_path, capsys):
    data_dir = write_input_tables(tmp_path, secret_scan=stages["secret_scan"])
    with pytest.raises(FileNotFoundError, match="mixing"):
        corpus_pipeline.run(spark, data_dir, data_dir, start_at="byte_bpe")
    corpus_pipeline.main([data_dir, data_dir, "--start-at", "mixing"])
    assert_same_rows(
        read_table(spark, data_dir, "byte_bpe").collect(), stages["byte_bpe"].collect()
    )
    assert "secret_scan: 62 rows" in capsys.readouterr().out


def test_empty_input_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, documents=documents(spark, []))
    original_conf = spark.conf.getAll
    assert corpus_pipeline.run(spark, data_dir).count() == 0
    assert spark.conf.getAll == original_conf
