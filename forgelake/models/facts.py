"""Commit, pull request and issue fact tables.

Facts look up their language in the staged repositories, which have the same rows as the repository
dimension without the cost of counting contributors. Staging keeps every repository snapshot, so
the join fans out: a staged row appears once per snapshot of its `repo_id`, or once with a null
language if there is no match. The data tests report these duplicates; the models keep them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from forgelake.functions.dates import hours_between, month_start, week_start
from forgelake.functions.measures import (
    classify_discussion_level,
    lines_changed,
    pr_size,
)
from forgelake.operators.joins import lookup_join, aggregate_lookup_join


def join_repo_language(df: DataFrame, repos: DataFrame) -> DataFrame:
    """Left join `primary_language`, repeating each row once per snapshot of its repository."""
    return lookup_join(
        df, repos.select("repo_id", "primary_language"), ["repo_id"], "left"
    )


def with_multiplicity(aggregates: DataFrame, repos: DataFrame) -> DataFrame:
    """Add `copies`, the number of fact rows produced by each staged row of the `repo_id`.

    Multiplying staged row counts by this fan-out factor gives fact row counts, so rollups can
    pre-aggregate the staged rows before joining the repositories.
    """
    duplicate_counts = (
        repos.groupBy("repo_id").agg(count("*").alias("copies")).where("copies > 1")
    )
    joined = aggregate_lookup_join(aggregates, duplicate_counts, ["repo_id"], "left")
    return joined.withColumn("copies", coalesce("copies", lit(1)))


def count_language_snapshots(repos: DataFrame) -> DataFrame:
    """Count snapshots per repository and language. Pre-aggregated input is returned unchanged."""
    if "copies" in repos.columns:
        return repos
    return (
        repos.where(isnotnull("primary_language"))
        .groupBy("repo_id", "primary_language")
        .agg(count("*").alias("copies"))
    )


def with_language_multiplicity(aggregates: DataFrame, repos: DataFrame) -> DataFrame:
    """Like `with_multiplicity`, but with one row per `primary_language` of the repository."""
    return aggregate_lookup_join(
        aggregates, count_language_snapshots(repos), ["repo_id"]
    )


def commit_fact(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Enrich commits with week, month and language."""
    return join_repo_language(commits, repos).select(
        "commit_id",
        "repo_id",
        "repo_full_name",
        "author_login",
        "author_name",
        "commit_message",
        "committed_at",
        week_start("committed_at").alias("commit_week"),
        month_start("committed_at").alias("commit_month"),
        "primary_language",
        "ingested_at",
    )


def pull_request_fact(pull_requests: DataFrame, repos: DataFrame) -> DataFrame:
    """Enrich pull requests with language, merge metrics, size, and creation week and month."""
    joined = join_repo_language(
        pull_requests.drop("pr_updated_at", "ingested_at"), repos
    )
    return with_pull_request_measures(joined)


def issue_fact(issues: DataFrame, repos: DataFrame) -> DataFrame:
    """Enrich issues with language, close metrics, discussion level, and creation week and month."""
    return with_issue_measures(
        join_repo_language(issues.drop("issue_updated_at", "ingested_at"), repos)
    )


def with_pull_request_measures(pull_requests: DataFrame) -> DataFrame:
    """Add the pull request fact columns that are derived from the staged row alone."""
    return pull_requests.withColumns(
        {
            "is_merged": isnotnull("pr_merged_at"),
            "hours_to_merge": hours_between("pr_created_at", "pr_merged_at"),
            "pr_size": pr_size(lines_changed("lines_added", "lines_deleted")),
            "pr_week": week_start("pr_created_at"),
            "pr_month": month_start("pr_created_at"),
        }
    )


def with_issue_measures(issues: DataFrame) -> DataFrame:
    """Add the issue fact columns that are derived from the staged row alone."""
    return issues.withColumns(
        {
            "is_closed": isnotnull("issue_closed_at"),
            "hours_to_close": hours_between("issue_created_at", "issue_closed_at"),
            "discussion_level": classify_discussion_level(col("comment_count")),
            "issue_week": week_start("issue_created_at"),
            "issue_month": month_start("issue_created_at"),
        }
    )
