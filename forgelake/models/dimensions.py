"""Repository and user dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, struct

from forgelake.functions.measures import coalesce_zero
from forgelake.operators.joins import lookup_join


def repo_dimension(repos: DataFrame, contributors: DataFrame) -> DataFrame:
    """Return every staged repository row with its count of distinct `User` contributors."""
    contributor_counts = (
        contributors.where(col("contributor_type") == "User")
        .groupBy("repo_id")
        .agg(count_distinct("contributor_login").alias("people"))
    )
    return lookup_join(repos, contributor_counts, ["repo_id"], "left").select(
        "repo_id",
        "repo_full_name",
        "owner_login",
        "repo_name",
        "description",
        "primary_language",
        "stars",
        "forks",
        "watchers",
        "open_issues",
        "topics",
        coalesce_zero("people").alias("total_contributors"),
        "repo_created_at",
        "repo_updated_at",
    )


def user_dimension(commits: DataFrame) -> DataFrame:
    """Return one row per commit author login with latest name and email, totals and active period.

    Name and email come from the latest commit, with a null timestamp ranked as the latest. They
    are selected in the same aggregation as the counts, so skewed keys such as bots are reduced
    map-side instead of being sorted in a single partition.
    """
    by_recency = struct(
        isnull("committed_at").alias("undated"),
        "committed_at",
        "commit_id",
        "author_name",
        "author_email",
    )
    latest_commit = F.max(by_recency)
    return (
        commits.where(isnotnull("author_login"))
        .groupBy(col("author_login").alias("user_login"))
        .agg(
            latest_commit["author_name"].alias("user_name"),
            latest_commit["author_email"].alias("user_email"),
            count("*").alias("total_commits"),
            count_distinct("repo_id").alias("repos_contributed_to"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("latest_commit_at"),
        )
    )
