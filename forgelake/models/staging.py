"""Staging models: rename raw table columns without changing any values."""

from pyspark.sql import DataFrame

from forgelake.operators.ranking import latest_per_key

# Select expressions that each staging model applies to its raw table.
STAGED_COLUMNS = {
    "stg_repos": (
        "repo_id",
        "full_name AS repo_full_name",
        "owner_login",
        "name AS repo_name",
        "description",
        "language AS primary_language",
        "stargazers_count AS stars",
        "forks_count AS forks",
        "watchers_count AS watchers",
        "open_issues_count AS open_issues",
        "topics",
        "created_at AS repo_created_at",
        "updated_at AS repo_updated_at",
        "ingested_at",
    ),
    "stg_commits": (
        "sha AS commit_id",
        "repo_id",
        "repo_full_name",
        "author_login",
        "author_name",
        "author_email",
        "message AS commit_message",
        "committed_at",
        "ingested_at",
    ),
    "stg_pull_requests": (
        "pr_id",
        "pr_number",
        "repo_id",
        "repo_full_name",
        "title AS pr_title",
        "state AS pr_state",
        "author_login",
        "created_at AS pr_created_at",
        "updated_at AS pr_updated_at",
        "closed_at AS pr_closed_at",
        "merged_at AS pr_merged_at",
        "comments AS comment_count",
        "review_comments AS review_comment_count",
        "commits AS commit_count",
        "additions AS lines_added",
        "deletions AS lines_deleted",
        "changed_files AS files_changed",
        "ingested_at",
    ),
    "stg_issues": (
        "issue_id",
        "issue_number",
        "repo_id",
        "repo_full_name",
        "title AS issue_title",
        "state AS issue_state",
        "author_login",
        "created_at AS issue_created_at",
        "updated_at AS issue_updated_at",
        "closed_at AS issue_closed_at",
        "comments AS comment_count",
        "labels",
        "ingested_at",
    ),
    "stg_contributors": (
        "repo_id",
        "repo_full_name",
        "contributor_login",
        "contributor_name",
        "contributions AS contribution_count",
        "contributor_type",
        "ingested_at",
    ),
}


def rename(model: str, raw: DataFrame) -> DataFrame:
    """Select and rename a raw table's columns for a staging model, without deduplicating."""
    return raw.selectExpr(*STAGED_COLUMNS[model])


def build_rename_sql(model: str, table: str) -> str:
    """Return the SQL equivalent of `rename`, for defining a view over a catalog table."""
    return f"SELECT {', '.join(STAGED_COLUMNS[model])} FROM {table}"


def stage_pull_requests(raw: DataFrame) -> DataFrame:
    """Deduplicate pull requests, keeping the most recently ingested row for each.

    A pull request on a page boundary is fetched twice, and a later load may ingest any of them
    again. If the `record_id` column is present, it breaks ties on ingestion time.
    """
    raw_columns = {column.lower() for column in raw.columns}
    order_by = [
        column for column in ("ingested_at", "record_id") if column in raw_columns
    ]
    return rename("stg_pull_requests", latest_per_key(raw, ["pr_id"], order_by))
