from pathlib import Path

import pytest

from forgelake.session import session_options
from forgelake.sources.workspace import Workspace
from tests.support.compare import to_multiset


def test_output_is_reused_only_when_same_run_restarts(spark, work_dir):
    def write_and_count(num_rows, run_id):
        return (
            Workspace(spark, work_dir, run_id)
            .write(spark.range(num_rows), "area", "t")
            .count()
        )

    assert write_and_count(1, "monday") == 1
    assert write_and_count(2, "monday") == 1
    assert write_and_count(3, "tuesday") == 3
    assert write_and_count(4, "monday") == 4
    assert write_and_count(5, None) == 5


def test_overwrite_replaces_all_partitions_without_deleting_files(spark, work_dir):
    def write_partition(partition_value):
        df = spark.sql(f"SELECT 1 AS id, '{partition_value}' AS part")
        return Workspace(spark, work_dir).write(df, "area", "t", ["part"])

    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_partition("old")
        files_before = set(Path(work_dir).rglob("*"))
        written_df = write_partition("new")
    assert (
        to_multiset(written_df)
        == to_multiset(Workspace(spark, work_dir).read("area", "t"))
        == {(1, "new"): 1}
    )
    assert files_before < set(Path(work_dir).rglob("*"))


def test_run_id_with_path_traversal_is_rejected(spark, work_dir):
    with pytest.raises(ValueError, match="run id"):
        Workspace(spark, work_dir, "../elsewhere")


def test_publishing_from_another_workspace_preserves_previous_files(spark, tmp_path):
    old_workspace = Workspace(spark, str(tmp_path / "it's old"))
    old_workspace.publish_table(spark.range(1), "moved", "t")
    Workspace(spark, str(tmp_path / "new")).publish_table(spark.range(2), "moved", "t")
    assert spark.sql("SELECT * FROM moved.t").count() == 2
    assert spark.read.parquet(old_workspace.folder("moved", "t")).count() == 1


def test_publish_refuses_to_replace_managed_table(spark, work_dir):
    spark.range(3).write.saveAsTable("default.owned")
    with pytest.raises(ValueError, match="not an external table"):
        Workspace(spark, work_dir).publish_table(spark.range(1), "default", "owned")
    assert spark.table("default.owned").count() == 3


def test_failed_rebuild_leaves_published_table_readable(spark, work_dir):
    workspace = Workspace(spark, work_dir)
    workspace.publish_table(spark.range(3), "rebuilt", "t")
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('executor lost')) AS id"
    )
    with pytest.raises(Exception, match="executor lost"):
        workspace.publish_table(failing_df, "rebuilt", "t")
    assert spark.table("rebuilt.t").count() == 3
    assert spark.read.parquet(workspace.folder("rebuilt", "t")).count() == 3
    assert workspace.publish_table(spark.range(5), "rebuilt", "t").count() == 5
