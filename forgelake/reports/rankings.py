"""Activity rankings of repositories, authors and languages, based on fact table row counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    row_number,
    struct,
    try_divide,
)

from forgelake.functions.measures import total
from forgelake.models.aggregates import aggregate_commits
from forgelake.models.facts import with_multiplicity, with_language_multiplicity
from forgelake.models.registry import plan_model
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.operators.ranking import with_global_row_number


def rank_repos_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each repository (id and name) uniquely by commits, breaking ties by id, then name."""
    repos = plan_model(spark, data_dir, "stg_repos")
    commit_stats = aggregate_commits(plan_model(spark, data_dir, "stg_commits"))
    activity = with_multiplicity(commit_stats, repos).select(
        "repo_id",
        "repo_full_name",
        (col("commits") * col("copies")).alias("total_commits"),
        "unique_commit_authors",
        "last_commit_at",
    )
    order_by = [desc("total_commits"), asc("repo_id"), asc("repo_full_name")]
    return with_global_row_number(activity, order_by, "activity_rank")


def top_contributors(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top authors by commit count, including bots, with each author's top repository."""
    repos = plan_model(spark, data_dir, "stg_repos")
    author_repo_counts = (
        plan_model(spark, data_dir, "stg_commits")
        .where(isnotnull("author_login"))
        .groupBy("author_login", "repo_id")
        .count()
    )
    commit_count = col("count") * col("copies")
    order_by = [desc("total_commits"), asc("author_login")]
    top_authors = (
        with_multiplicity(author_repo_counts, repos)
        .groupBy("author_login")
        .agg(
            F.sum(commit_count).alias("total_commits"),
            count("*").alias("repos_contributed_to"),
            F.min(struct(-commit_count, "repo_id"))["repo_id"].alias("top_repo_id"),
        )
        .orderBy(*order_by)
        .limit(limit)
    )
    rank = row_number().over(Window.orderBy(*order_by))
    return top_authors.withColumn("contributor_rank", rank.cast("bigint"))


def rank_languages_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by the sum of commits, pull requests and issues. Ties share a rank.

    Languages whose repositories have no activity are included with zero counts.
    """
    repos = plan_model(spark, data_dir, "stg_repos")
    models_by_kind = {
        "commits": "stg_commits",
        "prs": "stg_pull_requests",
        "issues": "stg_issues",
    }
    records_by_kind = {
        kind: plan_model(spark, data_dir, model).select("repo_id", "author_login")
        for kind, model in models_by_kind.items()
    }
    author_counts = (
        union_with_source_tag(records_by_kind, "kind")
        .groupBy("repo_id", "author_login")
        .agg(*[count_if(col("kind") == kind).alias(kind) for kind in models_by_kind])
    )
    all_languages = repos.select("primary_language").dropna()
    language_stats = (
        union_all([with_language_multiplicity(author_counts, repos), all_languages])
        .groupBy("primary_language")
        .agg(
            *[
                total(col(kind) * col("copies")).alias(f"total_{kind}")
                for kind in models_by_kind
            ],
            count_distinct("author_login").alias("participants"),
        )
    )
    # Unpartitioned windows are safe here: the API reports only a few hundred distinct languages.
    total_activity = col("total_commits") + col("total_prs") + col("total_issues")
    return language_stats.withColumns(
        {
            "activity_share": try_divide(
                total_activity, F.sum(total_activity).over(Window.partitionBy())
            ),
            "activity_rank": F.rank()
            .over(Window.orderBy(total_activity.desc()))
            .cast("bigint"),
        }
    )
