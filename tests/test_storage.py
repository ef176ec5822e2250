"""Tests for shared storage folders and atomic record and file writes."""

from types import SimpleNamespace

import pytest

from wristflow.sources import storage


def mock_cluster_session(conf: dict[str, str]):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folders_are_unique_and_under_cluster_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://name/shared/"})
    first, second = (storage.scratch_folder(session, "trial") for _ in range(2))
    assert first.startswith("hdfs://name/shared/wristflow/trial-")
    assert first != second


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(mock_cluster_session({}), "trial")


def test_overwrite_folder_replaces_only_previous_output(spark, tmp_path):
    for count in (5, 3):
        assert (
            storage.overwrite_folder(
                spark.range(count), str(tmp_path / "result")
            ).count()
            == count
        )
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.overwrite_folder(spark.range(1), str(path))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["notes.txt", "result"]


def test_json_record_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "records/1.json")
    assert storage.read_json_record(spark, path) is None
    storage.write_json_record(spark, path, {"label": "散歩"})
    with pytest.raises(FileExistsError):
        storage.write_json_record(spark, path, {"label": "other"})
    assert storage.read_json_record(spark, path) == {"label": "散歩"}
    assert storage.list_names(spark, str(tmp_path / "records")) == ["1.json"]
