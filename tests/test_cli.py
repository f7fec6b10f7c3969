import inspect
from datetime import date

import pytest

from forgelake.cli import FAILURE_CONDITIONS, build_parser, main
from forgelake.jobs import JOBS
from forgelake.sources.workspace import Workspace
from tests.support.compare import to_multiset
from tests.support.rows import parse_ts, make_commit, make_repo


def test_every_job_has_docstring_and_appears_in_help():
    assert all(inspect.getdoc(job) for job in JOBS.values())
    help_text = build_parser().format_help()
    assert all(name in help_text for name in [*JOBS, *FAILURE_CONDITIONS])


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    aging_args = parse(["open_item_aging", "in", "--report-date", "2025-01-02"])
    assert (aging_args.data_dir, aging_args.report_date) == ("in", date(2025, 1, 2))
    rollup_args = parse(
        ["incremental_repo_activity", "in", "--steps", "2025-01-01", "2025-02-01T12:00"]
    )
    assert (rollup_args.work_dir, rollup_args.steps) == (
        None,
        [parse_ts("2025-01-01"), parse_ts("2025-02-01 12:00")],
    )
    assert parse(["approx_similar_repos", "in", "--threshold", "0.5"]).threshold == 0.5
    assert parse(["dq_report", "in", "--conf", "a.b=c=d"]).conf == [("a.b", "c=d")]


def test_result_is_printed_and_written(spark, data_dir, tmp_path, capsys):
    input_dir = data_dir(
        raw_commits=[make_commit(login, author_login=login) for login in ("ada", "bo")]
    )
    output_dir = str(tmp_path / "top")
    assert (
        main(["top_contributors", input_dir, "--limit", "1", "--output", output_dir])
        == 0
    )
    assert "ada" in capsys.readouterr().out
    assert to_multiset(spark.read.parquet(output_dir), "author_login") == {("ada",): 1}


def test_existing_output_directory_is_not_overwritten(spark, empty_dir, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(SystemExit):
        main(["top_contributors", empty_dir, "--output", str(tmp_path)])
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_failed_freshness_check_exits_nonzero_only_in_strict_mode(
    spark, empty_dir, odd_dir
):
    assert main(["source_freshness", empty_dir]) == 0
    assert main(["source_freshness", empty_dir, "--strict"]) == 1
    assert (
        main(["source_freshness", odd_dir, "--strict", "--checked-at", "2025-01-01"])
        == 0
    )


def test_missing_table_is_logged_without_traceback(spark, tmp_path, caplog):
    assert main(["repo_bus_factor", str(tmp_path)]) == 2
    assert "raw_commits.parquet" in caplog.text


def test_strict_refresh_fails_on_data_test_failure(spark, empty_dir, odd_dir):
    assert main(["full_refresh", empty_dir, "--strict"]) == 0
    assert main(["full_refresh", odd_dir, "--strict"]) == 1


def test_model_corrupted_after_build_fails_stored_model_checks(
    spark, data_dir, work_dir
):
    input_dir = data_dir(raw_repos=[make_repo(language="Go")])
    assert main(["build_models", input_dir, "--work-dir", work_dir]) == 0
    assert main(["dq_stored_models", input_dir, work_dir]) == 0
    model_dir = Workspace(spark, work_dir).folder("analytics", "dim_repos")
    spark.read.parquet(model_dir).write.mode("append").parquet(model_dir)
    assert main(["dq_stored_models", input_dir, work_dir]) == 1
    assert main(["dq_report", input_dir, "--strict"]) == 0
