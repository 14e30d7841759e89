from types import SimpleNamespace

import pytest
from tradeloom.folders import Folder, ScratchFolder
from tradeloom.workspace import CHECKPOINT_DIR_SETTING, materialize, get_workspace_root


def mock_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_workspace_root_is_under_cluster_checkpoint_dir():
    assert (
        get_workspace_root(
            mock_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared/tradeloom"
    )


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with ScratchFolder(spark, str(tmp_path)) as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
    assert Folder(spark, str(tmp_path)).names() == ["neighbour"]
