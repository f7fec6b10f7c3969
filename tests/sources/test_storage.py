from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from forgelake.session import run_in_parallel
from forgelake.sources.storage import (
    CHECKPOINT_DIR_SETTING,
    exists,
    materialize,
    scratch_scope,
    get_shared_dir,
    write_folder,
)


def mock_cluster_session(conf):
    """Return a mock SparkSession for a cluster. The URLs in these tests are placeholders."""
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_SETTING: "hdfs:///shared"})
    assert get_shared_dir(session) == "hdfs:///shared"


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_unconfigured_local_session_creates_and_reuses_shared_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_dir(session) == get_shared_dir(session) == checkpoint_dirs[1]


def test_materialized_df_is_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    shared_path = urlsplit(get_shared_dir(spark)).path
    assert materialized_df.count() == 5
    assert all(
        urlsplit(file).path.startswith(shared_path)
        for file in materialized_df.inputFiles()
    )


def test_write_folder_rejects_non_empty_directory(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    written_df = write_folder(spark.range(5), output_dir)
    for df in written_df.where("id > 1"), spark.range(2):
        with pytest.raises(FileExistsError):
            write_folder(df, output_dir)
    assert write_folder(written_df, output_dir + " too").count() == 5


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    outside_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        inside_dfs = run_in_parallel(
            spark, lambda size: materialize(spark.range(size), "inside"), [1, 2]
        )
        files = [df.inputFiles()[0] for df in [outside_df, *inside_dfs]]
    assert [exists(spark, file) for file in files] == [True, False, False]
