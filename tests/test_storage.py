"""Test JSON file I/O, table exports and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from latebird.sources import files, tables, workspace
from tests.support import assert_same_rows, table


def session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_missing_or_truncated_json_reads_as_empty(spark, tmp_path):
    uri = (tmp_path / "summary.json").as_uri()
    assert files.read_json(spark, uri) == {}
    files.write_json(spark, uri, {"é": 1})
    assert files.read_json(spark, uri) == {"é": 1}
    # Simulate a truncated file.
    files.write_text(spark, uri, '{"rows": 1')
    assert files.read_json(spark, uri) == {}


@pytest.mark.parametrize(
    "write", [tables.write_table, tables.export_json, tables.export_csv]
)
def test_write_overwrites_existing_output_and_round_trips(spark, tmp_path, write):
    df = table(
        spark, "model string, area double", [('a "b", c', 0.1 + 0.2), ("é", None)]
    )
    for _ in range(2):
        stored_df = write(df, str(tmp_path / "result"))
    assert_same_rows(stored_df.collect(), df.collect())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_scratch_path_uses_configured_checkpoint_dir(master):
    stub_session = session(master, {"spark.checkpoint.dir": "/shared"})
    assert workspace.new_scratch_path(stub_session, "purpose").startswith("/shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session(master, {}))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(workspace.get_checkpoint_dir(session("local[*]", {}))).parent == tmp_path
    )


def test_temporary_context_deletes_checkpoints_but_keeps_result(spark):
    result_path = workspace.new_scratch_path(spark, "result")
    with workspace.temporary(spark):
        checkpoint_df = workspace.checkpoint(spark.range(3))
        part_files = checkpoint_df.inputFiles()
        result_df = tables.write_table(checkpoint_df, result_path)
    assert part_files and not any(files.exists(spark, path) for path in part_files)
    assert result_df.count() == 3
