"""Tests of the models against a small dataset with hand-computed expected results."""

import pytest

from forgelake.models.labels import dim_labels
from forgelake.models.registry import plan_model
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import (
    parse_ts,
    make_commit,
    contributor,
    make_issue,
    pull_request,
    make_repo,
    write_tables,
)

OPENED = parse_ts("2025-01-05 10:59")
MERGED = parse_ts("2025-01-05 12:01")


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Return a function that builds a model by name from the test dataset.

    Repo 1 has two names, 2 has two snapshots, 3 has no commits and 4 is missing from `raw_repos`.
    """
    input_dir = write_tables(
        tmp_path_factory.mktemp("models"),
        raw_repos=[
            make_repo(1, language="Go", stargazers_count=10),
            make_repo(
                2, language="Go", stargazers_count=5, ingested_at=parse_ts("2025-01-01")
            ),
            make_repo(2, language="Rust"),
            make_repo(3),
        ],
        raw_commits=[
            make_commit(
                "a",
                author_login="ada",
                author_name="Old",
                committed_at=parse_ts("2025-01-01 23:00"),
            ),
            make_commit(
                "b",
                author_login="ada",
                author_name="New",
                committed_at=parse_ts("2025-01-02 01:00"),
            ),
            make_commit("c", repo_full_name="old/name"),
            make_commit(
                "d",
                2,
                author_login="bo",
                author_name="Dated",
                committed_at=parse_ts("2025-02-01"),
            ),
            make_commit("e", 4, author_login="bo", author_name="Undated"),
        ],
        raw_pull_requests=[
            pull_request(
                1, ingested_at=parse_ts("2025-01-01"), updated_at=parse_ts("2025-12-31")
            ),
            pull_request(1, author_login="ada", created_at=OPENED, merged_at=MERGED),
            pull_request(2, author_login="ada", additions=1, deletions=1),
            pull_request(3, author_login="cy", additions=3, deletions=0),
            pull_request(4, 2),
            pull_request(5, 3),
        ],
        raw_issues=[
            make_issue(
                1,
                author_login="ada",
                created_at=OPENED,
                ingested_at=parse_ts("2025-01-06"),
            ),
            make_issue(
                1,
                author_login="ada",
                created_at=OPENED,
                closed_at=parse_ts("2025-01-06 10:00"),
            ),
        ],
        raw_contributors=[
            *map(contributor, ["ada", "ada", "Ada", None]),
            contributor("ci[bot]", contributor_type="Bot"),
            contributor("bo", 2, contributor_type="user"),
        ],
    )
    return lambda name: plan_model(spark, input_dir, name)


def test_staging_deduplicates_pull_requests_but_not_issues(model):
    assert (
        collect_by_key(model("stg_pull_requests"), "pr_id", "pr_created_at")[1]
        == OPENED
    )
    assert to_multiset(model("stg_issues"), "issue_id") == {(1,): 2}


def test_dim_repos_counts_distinct_logins_of_type_user(model):
    counts = to_multiset(model("dim_repos"), "repo_id", "total_contributors")
    assert counts == {(1, 2): 1, (2, 0): 2, (3, 0): 1}


def test_dim_users_takes_name_from_latest_commit_with_nulls_first(model):
    users = collect_by_key(
        model("dim_users"), "user_login", "user_name", "repos_contributed_to"
    )
    assert users == {"ada": ("New", 1), "bo": ("Undated", 2)}


def test_fact_rows_fan_out_per_repo_snapshot(model):
    commits = to_multiset(
        model("fct_commits").where("repo_id > 1"), "commit_id", "primary_language"
    )
    assert commits == {("d", "Go"): 1, ("d", "Rust"): 1, ("e", None): 1}


def test_pull_request_metrics(model):
    columns = ["is_merged", "hours_to_merge", "pr_size", "pr_week"]
    metrics = collect_by_key(
        model("fct_pull_requests").where("pr_id <= 2"), "pr_id", *columns
    )
    assert metrics == {
        1: (True, 2, "large", parse_ts("2024-12-30")),
        2: (False, None, "small", None),
    }


def test_repo_activity_has_one_row_per_repo_name_with_commits(model):
    columns = [
        *["total_commits", "active_days", "total_prs", "avg_hours_to_merge"],
        *[
            "avg_lines_changed_per_pr",
            "pr_merge_rate",
            "avg_hours_to_close",
            "issue_closure_rate",
        ],
    ]
    assert collect_by_key(model("agg_repo_activity"), "repo_full_name", *columns) == {
        "acme/repo1": (2, 1, 3, 2.0, 3.0, "33.3%", 24.0, "50.0%"),
        "old/name": (1, None, 3, 2.0, 3.0, "33.3%", 24.0, "50.0%"),
        "acme/repo2": (2, 0, 2, 0.0, 0.0, "0.0%", 0.0, "0%"),
        "acme/repo4": (1, None, 0, 0.0, 0.0, "0%", 0.0, "0%"),
    }


def test_language_trends_counts_repo_under_each_historical_language(model):
    columns = [
        "total_repos",
        "avg_stars_per_repo",
        "total_commits",
        "unique_contributors",
    ]
    assert collect_by_key(
        model("agg_language_trends"), "primary_language", *columns, "total_prs"
    ) == {
        "Go": (2, 7.5, 4, 2, 4),
        "Rust": (1, None, 1, 1, 1),
    }


def test_contributor_stats_includes_only_authors_with_commits_in_repo(model):
    columns = [
        "author_login",
        "total_commits",
        "total_prs",
        "merged_prs",
        "total_issues_opened",
    ]
    assert collect_by_key(model("agg_contributor_stats"), "repo_id", *columns) == {
        1: ("ada", 2, 2, 1, 2),
        2: ("bo", 2, 0, 0, 0),
        4: ("bo", 1, 0, 0, 0),
    }


def test_builds_label_dimension_and_bridge_table(spark, data_dir):
    issues = [
        make_issue(1, labels="stale", ingested_at=parse_ts("2025-01-01")),
        make_issue(1, labels="Bug, bug,ui"),
        make_issue(2, 2, labels="BUG"),
        make_issue(3),
    ]
    labels_df = dim_labels(spark, data_dir(raw_issues=issues))
    assert collect_by_key(labels_df, "label", "total_issues", "total_repos") == {
        "bug": (2, 2),
        "ui": (1, 1),
    }
    bridge_rows = to_multiset(
        spark.table("analytics.bridge_issue_labels"), "issue_id", "label"
    )
    assert bridge_rows == {(1, "bug"): 1, (1, "ui"): 1, (2, "bug"): 1}
