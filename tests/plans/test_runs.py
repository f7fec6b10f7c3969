from pathlib import Path

import pytest

from forgelake.models.publish import agg_repo_activity, publish_model
from forgelake.models.registry import MODEL_DESCRIPTIONS, MODELS
from forgelake.plans import refresh, release
from forgelake.plans.build import build_models, query_models
from forgelake.quality.suite import FailedDataTests
from forgelake.sources.workspace import Workspace
from tests.support.compare import assert_matches_definition, to_multiset, collect_by_key
from tests.support.rows import (
    parse_ts,
    make_commit,
    make_fetched_record,
    make_repo,
    repo_name,
    make_tracked_repos,
)


def test_rebuild_replaces_published_models(spark, data_dir, work_dir):
    build_models(
        spark,
        data_dir(raw_commits=[make_commit("old"), make_commit("older")]),
        work_dir,
    )
    counts_df = build_models(
        spark, data_dir(raw_commits=[make_commit("new")]), work_dir
    )

    assert collect_by_key(counts_df, "model", "row_count")["fct_commits"] == 1
    assert all(
        spark.catalog.tableExists(f"{MODELS[name].layer}.{name}") for name in MODELS
    )
    for table in ("staging.stg_commits", "analytics.fct_commits"):
        assert to_multiset(spark.sql(f"SELECT commit_id FROM {table}")) == {("new",): 1}


def test_restarted_build_reuses_completed_model(spark, data_dir, work_dir):
    workspace = Workspace(spark, work_dir, run_id="monday")
    publish_model(
        "fct_commits", data_dir(raw_commits=[make_commit("first")]), workspace
    )
    rerun_df = publish_model(
        "fct_commits", data_dir(raw_commits=[make_commit("second")]), workspace
    )
    assert to_multiset(rerun_df, "commit_id") == {("first",): 1}


def test_models_can_be_queried_without_build(spark, data_dir):
    input_dir = data_dir(
        raw_repos=[make_repo(language="Go")],
        raw_commits=[make_commit("a"), make_commit("b")],
    )
    sql = "SELECT primary_language, count(*) FROM FCT_COMMITS GROUP BY ALL"
    assert to_multiset(query_models(spark, input_dir, sql)) == {("Go", 2): 1}


def test_load_is_skipped_when_ingest_fails(spark, data_dir, work_dir):
    input_dir = data_dir()
    # Simulate a corrupt Parquet file.
    Path(input_dir, "api_issues.parquet/part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="api_issues"):
        refresh.ingest_and_load(spark, input_dir, work_dir)
    assert not Path(work_dir, "raw").exists()


def test_interrupted_refresh_resumes_without_rewriting_landing_files(
    spark, odd_dir, work_dir, monkeypatch
):
    original_load_rows = refresh.load_rows

    def fail_on_raw_issues(source, name, workspace):
        if name == "raw_issues":
            raise InterruptedError
        return original_load_rows(source, name, workspace)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "load_rows", fail_on_raw_issues)
        refresh.full_refresh(spark, odd_dir, work_dir, run_id="monday")
    landing_files = set(Path(work_dir, "landing").rglob("part-*"))

    rollup_df = refresh.full_refresh(spark, odd_dir, work_dir, run_id="monday")

    assert (
        landing_files
        and set(Path(work_dir, "landing").rglob("part-*")) == landing_files
    )
    assert_matches_definition(rollup_df, odd_dir, "full_refresh")
    counts_df = Workspace(spark, work_dir).read("reports", "record_counts")
    assert_matches_definition(counts_df, odd_dir, "ingest_and_load")
    assert Workspace(spark, work_dir).read("reports", "data_tests").count() == 45


def test_individual_steps_break_pull_request_ties_like_full_refresh(
    spark, data_dir, work_dir
):
    versions = [
        {"id": 1, "number": 1},
        {"id": 1, "number": 1, "merged_at": "2025-07-01T10:30:00Z"},
    ]
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        api_repos=[make_fetched_record(1, {"id": 1, "full_name": repo_name(1)})],
        api_commits=[make_fetched_record(1, {"sha": "a"})],
        api_pull_requests=[make_fetched_record(n, versions[n == 3]) for n in (1, 3, 2)],
    )
    full_refresh_rows = to_multiset(refresh.full_refresh(spark, input_dir))
    refresh.ingest_and_load(spark, input_dir, work_dir)
    build_models(spark, f"{work_dir}/raw", work_dir)
    assert to_multiset(spark.table("analytics.agg_repo_activity"), "merged_prs") == {
        (1,): 1
    }
    assert to_multiset(spark.table("analytics.agg_repo_activity")) == full_refresh_rows
    assert to_multiset(agg_repo_activity(spark, f"{work_dir}/raw")) == full_refresh_rows


def test_failed_data_test_preserves_previous_release(
    spark, data_dir, work_dir, monkeypatch
):
    commits = [
        make_commit("dated", committed_at=parse_ts("2025-01-01")),
        make_commit("undated"),
    ]
    input_dir = data_dir(raw_repos=[make_repo(language="Go")] * 2, raw_commits=commits)
    release.release_tested_models(spark, input_dir, work_dir)

    monkeypatch.setattr(release, "ENTRY_RULES", ())
    with pytest.raises(FailedDataTests, match="2 of 45"):
        release.release_tested_models(spark, input_dir, work_dir)

    assert to_multiset(spark.table("analytics.fct_commits"), "commit_id") == {
        ("dated",): 1
    }
    assert (
        spark.catalog.getTable("analytics.dim_users").description
        == MODEL_DESCRIPTIONS["dim_users"]
    )
    (success_marker,) = Path(work_dir, "releases").glob("*/_SUCCESS")
    quarantine_df = Workspace(spark, str(success_marker.parent)).read(
        "quarantine", "raw_commits"
    )
    assert to_multiset(quarantine_df, "sha", "outcome") == {("undated", "not_null"): 1}


def test_release_shares_scans_and_counts_each_table_in_one_shuffle(
    spark, odd_dir, work_dir, passes_over, partition_filters, plan_of
):
    counts_df = release.release_tested_models(spark, odd_dir, work_dir)

    assert [
        "NOT passed" in filters for filters in partition_filters("/quarantine/")
    ] == [True] * 5
    # One scan each for the fact table, the user dimension, the rollup counts and the data tests.
    assert passes_over("staging/stg_commits") == 4
    assert plan_of(counts_df).count("hashpartitioning") == len(release.UNIQUE_COLUMNS)
    assert f"{odd_dir}/raw_contributors" not in "".join(counts_df.inputFiles())


def test_release_materializes_null_duplicate_and_orphaned_commits_only_once(
    spark, data_dir, work_dir, no_broadcast, scratch_copies
):
    sha_repo_pairs = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 3), ("d", None)]
    commits = [
        make_commit(sha, repo_id, committed_at=parse_ts("2025-01-01"))
        for sha, repo_id in sha_repo_pairs
    ]
    commits += [make_commit(None), make_commit(None)]
    input_dir = data_dir(
        raw_repos=[make_repo(language="Go"), make_repo(2)], raw_commits=commits
    )
    counts_df = release.release_tested_models(spark, input_dir, work_dir)

    assert to_multiset(
        counts_df.where("table_name = 'raw_commits'").drop("table_name")
    ) == {
        (1, "released", 1): 1,
        (1, "superseded", 3): 1,
        (1, "not_null", 1): 1,
        (2, "relationships", 1): 1,
        (3, "relationships", 1): 1,
        (None, "relationships", 1): 1,
    }
    distinct_shas = {row["sha"] for row in commits}
    assert [row_count for columns, row_count in scratch_copies if "sha" in columns] == [
        len(distinct_shas)
    ]
