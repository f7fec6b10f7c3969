"""Rollups by repository, language and author.

The rollups count fact rows but are computed from staging rows, which are pre-aggregated so that
only the much smaller result is joined to the repositories (see `with_multiplicity`).

Rollups built together can share the pre-aggregation. All three accept `author_tallies` output in
place of commits, and the repository and language rollups accept `pull_request_tallies` output in
place of pull requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull, try_divide

from forgelake.functions.dates import days_between, hours_between
from forgelake.functions.measures import (
    lines_changed,
    coalesce_zero,
    format_percent,
    total,
)
from forgelake.models.facts import (
    count_language_snapshots,
    with_multiplicity,
    with_language_multiplicity,
)
from forgelake.operators.joins import materialize_for_size_estimate

REPO_KEY_COLUMNS = ("repo_id", "repo_full_name")


def author_tallies(
    commits: DataFrame, repo: Sequence[str] = REPO_KEY_COLUMNS
) -> DataFrame:
    """Aggregate commit count and time range per repository and author, unless pre-aggregated."""
    if "commits" in commits.columns:
        return commits
    return commits.groupBy(*repo, "author_login").agg(
        count("*").alias("commits"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )


def aggregate_commits(commits: DataFrame) -> DataFrame:
    """Aggregate commit count, author count and time range per repository id and name."""
    by_author = author_tallies(commits)
    return by_author.groupBy(*REPO_KEY_COLUMNS).agg(
        total("commits").alias("commits"),
        count("author_login").alias("unique_commit_authors"),
        F.min("first_commit_at").alias("first_commit_at"),
        F.max("last_commit_at").alias("last_commit_at"),
    )


def pull_request_tallies(pull_requests: DataFrame) -> DataFrame:
    """Aggregate pull request counts and sums per repository, unless pre-aggregated.

    Unlike averages, these measures are additive, so they can be merged and retracted.
    """
    if "prs" in pull_requests.columns:
        return pull_requests
    hours = hours_between("pr_created_at", "pr_merged_at")
    lines = lines_changed("lines_added", "lines_deleted")
    return pull_requests.groupBy("repo_id").agg(
        count("*").alias("prs"),
        count("pr_merged_at").alias("merged"),
        count(hours).alias("timed_merges"),
        total(hours).alias("merge_hours"),
        count(lines).alias("sized_prs"),
        total(lines).alias("lines"),
    )


def aggregate_issues(issues: DataFrame) -> DataFrame:
    """Aggregate additive issue counts and sums per repository."""
    hours = hours_between("issue_created_at", "issue_closed_at")
    return issues.groupBy("repo_id").agg(
        count("*").alias("issues"),
        count("issue_closed_at").alias("closed"),
        count(hours).alias("timed_closes"),
        total(hours).alias("close_hours"),
    )


def build_repo_activity_rollup(aggregates: DataFrame, repos: DataFrame) -> DataFrame:
    """Build the repository rollup from the joined commit, pull request and issue aggregates."""
    return with_multiplicity(aggregates, repos).select(
        "repo_id",
        "repo_full_name",
        _fact_rows("commits").alias("total_commits"),
        "unique_commit_authors",
        "first_commit_at",
        "last_commit_at",
        days_between("first_commit_at", "last_commit_at").alias("active_days"),
        _fact_rows("prs").alias("total_prs"),
        _fact_rows("merged").alias("merged_prs"),
        (_fact_rows("prs") - _fact_rows("merged")).alias("unmerged_prs"),
        F.round(_safe_mean("merge_hours", "timed_merges"), 1).alias(
            "avg_hours_to_merge"
        ),
        F.round(_safe_mean("lines", "sized_prs")).alias("avg_lines_changed_per_pr"),
        format_percent("merged", "prs").alias("pr_merge_rate"),
        _fact_rows("issues").alias("total_issues"),
        _fact_rows("closed").alias("closed_issues"),
        (_fact_rows("issues") - _fact_rows("closed")).alias("open_issues"),
        F.round(_safe_mean("close_hours", "timed_closes"), 1).alias(
            "avg_hours_to_close"
        ),
        format_percent("closed", "issues").alias("issue_closure_rate"),
    )


def repo_activity(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return activity metrics for each repository id and name that has commits.

    Pull request and issue metrics are joined on id only, so a renamed repository reports them
    under each of its names. Counts and averages default to 0 when there is no data.
    """
    aggregates = (
        aggregate_commits(commits)
        .join(pull_request_tallies(pull_requests), "repo_id", "left")
        .join(aggregate_issues(issues), "repo_id", "left")
    )
    return build_repo_activity_rollup(aggregates, repos)


def language_trends(
    commits: DataFrame, pull_requests: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return repository, star, fork, commit, author and merge time metrics per language."""
    repo_stats = (
        repos.where(isnotnull("primary_language"))
        .groupBy("primary_language")
        .agg(
            count("*").alias("total_repos"),
            F.sum("stars").alias("total_stars"),
            F.sum("forks").alias("total_forks"),
            avg("stars").alias("avg_stars_per_repo"),
        )
    )
    languages = materialize_for_size_estimate(count_language_snapshots(repos))
    by_author = author_tallies(commits, ["repo_id"]).select(
        "repo_id", "author_login", "commits"
    )
    commit_stats = (
        with_language_multiplicity(by_author, languages)
        .groupBy("primary_language")
        .agg(
            F.sum(_fact_rows("commits")).alias("commits"),
            count_distinct("author_login").alias("authors"),
        )
    )
    pr_stats = (
        with_language_multiplicity(pull_request_tallies(pull_requests), languages)
        .groupBy("primary_language")
        .agg(
            F.sum(_fact_rows("prs")).alias("prs"),
            F.sum(_fact_rows("timed_merges")).alias("timed_merges"),
            F.sum(_fact_rows("merge_hours")).alias("merge_hours"),
        )
    )
    return (
        repo_stats.join(commit_stats, "primary_language", "left")
        .join(pr_stats, "primary_language", "left")
        .select(
            *repo_stats.columns,
            coalesce_zero("commits").alias("total_commits"),
            coalesce_zero("authors").alias("unique_contributors"),
            coalesce_zero("prs").alias("total_prs"),
            _safe_mean("merge_hours", "timed_merges").alias("avg_hours_to_merge"),
        )
    )


def contributor_stats(
    commits: DataFrame, pull_requests: DataFrame, issues: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return one row per author and repository (id and name) that they committed to.

    Pull requests and issues are joined on login and repository id, regardless of the repository
    name they were ingested under.
    """
    join_keys = ["author_login", "repo_id"]
    has_author = isnotnull("author_login")
    commit_stats = author_tallies(commits.where(has_author))
    pr_stats = (
        pull_requests.where(has_author)
        .groupBy(*join_keys)
        .agg(count("*").alias("prs"), count("pr_merged_at").alias("merged"))
    )
    issue_stats = (
        issues.where(has_author).groupBy(*join_keys).agg(count("*").alias("issues"))
    )
    aggregates = commit_stats.join(pr_stats, join_keys, "left").join(
        issue_stats, join_keys, "left"
    )
    return with_multiplicity(aggregates, repos).select(
        *join_keys,
        "repo_full_name",
        _fact_rows("commits").alias("total_commits"),
        "first_commit_at",
        col("last_commit_at").alias("latest_commit_at"),
        days_between("first_commit_at", "last_commit_at").alias("active_days"),
        _fact_rows("prs").alias("total_prs"),
        _fact_rows("merged").alias("merged_prs"),
        _fact_rows("issues").alias("total_issues_opened"),
    )


def _fact_rows(measure_col: str) -> Column:
    return coalesce_zero(measure_col) * col("copies")


def _safe_mean(sum_col: str, count_col: str) -> Column:
    return coalesce_zero(try_divide(sum_col, count_col))
