from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forgelake.sources.tables import create_local_df
from forgelake.warehouse.checksums import compare_columns
from forgelake.warehouse.loading import (
    load_part_files,
    load_raw_tables,
    reconcile_row_counts,
)
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import make_commit, make_issue


def test_reports_corrupt_table_and_loads_remaining_tables(spark, data_dir, work_dir):
    input_dir = data_dir(
        raw_commits=[make_commit("a"), make_commit("a")], raw_issues=[make_issue(1)]
    )
    # Simulate a corrupt Parquet file.
    Path(input_dir, "raw_issues.parquet/part-0.parquet").write_text("not parquet")
    for _ in range(2):
        report_df = load_raw_tables(spark, input_dir, work_dir)
        assert collect_by_key(
            report_df, "table_name", "table_rows", "counts_match"
        ) == {
            "RAW_REPOS": (0, True),
            "RAW_COMMITS": (2, True),
            "RAW_PULL_REQUESTS": (0, True),
            "RAW_ISSUES": (None, False),
            "RAW_CONTRIBUTORS": (0, True),
        }
    assert to_multiset(spark.sql("SELECT SHA FROM raw.RAW_COMMITS")) == {("a",): 2}


def test_reports_row_count_mismatch_without_raising(spark, caplog):
    assert reconcile_row_counts("t", spark.range(3), spark.range(2)) == (
        "T",
        "id",
        3,
        2,
        False,
    )
    assert "its source has 3" in caplog.text


def test_matches_columns_by_name_in_each_file(spark, tmp_path, work_dir):
    parts_dir = tmp_path / "files"
    parts_dir.mkdir()
    pq.write_table(
        pa.table({"TITLE": ["old"], "ISSUE_ID": [1]}), parts_dir / "a.parquet"
    )
    pq.write_table(
        pa.table({"issue_id": [2], "x": [0.5], "Labels": ["ui"]}),
        parts_dir / "b.parquet",
    )
    loaded_df = load_part_files(spark, str(parts_dir), "raw_issues", work_dir)
    assert collect_by_key(loaded_df, "issue_id", "title", "labels") == {
        1: ("old", None),
        2: (None, "ui"),
    }
    assert "x" not in loaded_df.columns


def test_load_part_files_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="raw_commits"):
        load_part_files(spark, str(tmp_path), "commits")


def test_checksums_ignore_row_order_and_detect_changed_and_missing_values(spark):
    schema = "same int, cut string, emptied int, copies int"
    source_rows = [(1, "abc", 5, 7, 0), (None, "d", 6, 7, 0)]
    loaded_rows = [(None, "d", None, 8), (1, "ab", None, 8)]
    comparison_df = compare_columns(
        create_local_df(spark, source_rows, f"{schema}, dropped int"),
        create_local_df(spark, loaded_rows, schema.upper()),
    )
    assert collect_by_key(comparison_df, "column_name", "values_match") == {
        "SAME": True,
        **dict.fromkeys(["CUT", "EMPTIED", "COPIES", "DROPPED"], False),
    }
