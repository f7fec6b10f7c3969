import pytest

from forgelake.incremental.warehouse import Warehouse, incremental_refresh
from forgelake.models.registry import MODELS, plan_model
from forgelake.sources.schemas import RAW_TABLES
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace
from tests.support.compare import assert_matches_definition, to_multiset, collect_by_key
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    make_commit,
    make_fetched_record,
    make_issue,
    pull_request,
    make_repo,
    repo_name,
    make_tracked_repos,
)


def test_models_match_full_rebuild_after_interruption_and_rerun(
    spark, data_dir, work_dir, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    input_dir = data_dir(**{**tables, "api_repos": tables["api_repos"][:6]})
    original_replace = KeyedTable.replace

    def fail_on_issues_table(table, rows, version=None, removing=None):
        if version == 1 and table.keys == ["issue_id"]:
            raise InterruptedError
        return original_replace(table, rows, version, removing)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", fail_on_issues_table)
        incremental_refresh(spark, input_dir, work_dir)
    for _ in range(2):
        rollup_df = incremental_refresh(spark, input_dir, work_dir)
    assert_matches_definition(rollup_df, input_dir, "incremental_refresh")

    warehouse = Warehouse(Workspace(spark, work_dir))
    assert warehouse.tables["raw_issues"].versions() == [0, 1, 2]
    raw_tables = {
        name: warehouse.read(name).drop("record_id").toArrow() for name in RAW_TABLES
    }
    merged_dir = data_dir(
        **{name: arrow_table.to_pylist() for name, arrow_table in raw_tables.items()}
    )
    for name in MODELS:
        assert_matches_definition(spark.table(name), merged_dir, name)


def test_refresh_materializes_only_affected_commits(
    spark, data_dir, work_dir, no_broadcast, scratch_copies
):
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_repos=[make_repo(1, language="C"), make_repo(2, language="Go")],
        raw_commits=[
            make_commit(str(n), 1 if n < 2 else 2, author_login="ann")
            for n in range(200)
        ],
        raw_issues=[make_issue(5, 1), make_issue(5, 2)],
        api_repos=[
            make_fetched_record(
                1, {"id": 1, "full_name": repo_name(1), "language": "Rust"}
            )
        ],
        api_commits=[
            make_fetched_record(2, {"sha": "new", "author": {"login": "ann"}})
        ],
    )
    incremental_refresh(spark, input_dir, work_dir)

    message_columns = {"message", "commit_message"}
    assert (
        max(
            row_count
            for columns, row_count in scratch_copies
            if message_columns & set(columns)
        )
        <= 3
    )
    commits_df, issues_df = (
        spark.table(f"fct_{name}") for name in ("commits", "issues")
    )
    assert to_multiset(commits_df.select("primary_language")) == {
        ("Rust",): 3,
        ("Go",): 198,
    }
    assert to_multiset(issues_df.select("primary_language")) == {
        ("Rust",): 1,
        ("Go",): 1,
    }
    assert to_multiset(
        spark.table("dim_users").select("user_login", "total_commits")
    ) == {("ann", 201): 1}


def test_refresh_shares_scans_of_commit_snapshot(
    spark, odd_dir, work_dir, no_broadcast, passes_over, plan_of
):
    incremental_refresh(spark, odd_dir, work_dir)

    # Three scans each to build the models, update them and measure join key skew. One scan each
    # to look up the batch, merge it and test the result.
    assert passes_over("raw_commits/snapshots") <= 12
    assert "hashpartitioning" not in plan_of(spark.table("stg_commits"))


def test_refresh_with_null_and_duplicate_keys_recomputes_only_affected_rows(
    spark, data_dir, work_dir
):
    first_run_tables = {
        "tracked_repos": make_tracked_repos(repo_name(1), repo_name(2)),
        "raw_repos": [
            make_repo(1, language="C"),
            make_repo(2),
            *[make_repo(3, language="Go")] * 2,
        ],
        "raw_commits": [
            *[make_commit("a", 2, author_login="ann")] * 2,
            *[
                make_commit(None, 2),
                make_commit("b", 3, author_login="bob"),
                make_commit("c", None),
            ],
        ],
        "raw_pull_requests": [
            pull_request(7, 3, author_login="bob"),
            pull_request(None, 3),
        ],
        "api_repos": [
            make_fetched_record(n, {"id": n, "full_name": repo_name(n)}, n)
            for n in (1, 2)
        ],
        "api_commits": [
            make_fetched_record(1, {"sha": "d", "author": {"login": "dan"}})
        ],
    }
    second_run_tables = {
        **first_run_tables,
        "api_commits": [
            *first_run_tables["api_commits"],
            make_fetched_record(2, {"sha": "a"}, 2),
        ],
        "api_pull_requests": [make_fetched_record(1, {"id": 7, "number": 7}, 2)],
    }
    for tables in (first_run_tables, second_run_tables):
        incremental_refresh(spark, data_dir(**tables), work_dir)

    changes_df = spark.read.parquet(
        f"{work_dir}/current/warehouse/agg_repo_activity/changes/version=2"
    )
    assert to_multiset(changes_df, "repo_id").keys() == {(2,), (3,)}
    assert collect_by_key(spark.table("dim_users"), "user_login", "total_commits") == {
        "bob": 1,
        "dan": 1,
    }
    commits_by_repo = collect_by_key(
        spark.table("agg_repo_activity"), "repo_id", "total_commits"
    )
    assert commits_by_repo == {1: 1, 2: 2, 3: 2, None: 1}
    warehouse = Warehouse(Workspace(spark, work_dir))
    raw_tables = {
        name: warehouse.read(name).drop("record_id").toArrow() for name in RAW_TABLES
    }
    merged_dir = data_dir(
        **{name: arrow_table.to_pylist() for name, arrow_table in raw_tables.items()}
    )
    for name in MODELS:
        assert to_multiset(spark.table(name)) == to_multiset(
            plan_model(spark, merged_dir, name)
        ), name
