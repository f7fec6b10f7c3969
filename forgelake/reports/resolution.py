"""Pull request merge times and issue close times.

Durations count the clock-hour boundaries crossed, as in the fact tables. Negative durations are
included; null durations are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, isnotnull, try_divide, when

from forgelake.functions.dates import hours_between, month_start
from forgelake.functions.measures import (
    cube_grain,
    classify_discussion_level,
    lines_changed,
    pr_size,
)
from forgelake.functions.text import is_human_login
from forgelake.models.aggregates import aggregate_issues
from forgelake.models.current import read_current, read_current_languages
from forgelake.models.facts import with_multiplicity
from forgelake.models.registry import plan_model
from forgelake.operators.histograms import (
    with_cumulative_weight,
    nearest_rank_percentile,
)
from forgelake.operators.joins import lookup_join, aggregate_lookup_join
from forgelake.operators.ranking import top_per_group
from forgelake.sources.tables import read_table

MIN_REGULAR_AUTHOR_COMMITS = 10


def merge_time_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pull request fact counts and mean, median and p90 merge time per repository."""
    pull_requests = plan_model(spark, data_dir, "stg_pull_requests")
    repos = plan_model(spark, data_dir, "stg_repos")
    return _aggregate_resolution_times(
        pull_requests, "pr_created_at", "pr_merged_at", repos
    ).withColumnsRenamed(
        {
            "items": "total_prs",
            "resolved": "merged_prs",
            "mean_hours": "avg_hours_to_merge",
        }
    )


def close_time_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute issue fact counts and mean and median close time per repository.

    `ratio_to_overall` is the repository's mean divided by the mean over all issues, so values
    above 1 are slower than average.
    """
    issues = plan_model(spark, data_dir, "stg_issues")
    repos = plan_model(spark, data_dir, "stg_repos")
    overall_mean = with_multiplicity(aggregate_issues(issues), repos).agg(
        try_divide(
            F.sum(col("close_hours") * col("copies")),
            F.sum(col("timed_closes") * col("copies")),
        )
    )
    return _aggregate_resolution_times(
        issues, "issue_created_at", "issue_closed_at", repos
    ).select(
        "repo_id",
        col("items").alias("total_issues"),
        col("resolved").alias("closed_issues"),
        col("mean_hours").alias("avg_hours_to_close"),
        "median_hours",
        try_divide("mean_hours", overall_mean.scalar()).alias("ratio_to_overall"),
    )


def merge_time_by_pr_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merge rate and time by language and PR size, with subtotals and a grand total.

    `grain` identifies each row's grouping set, which distinguishes a null language from a subtotal.
    """
    merge_hours = hours_between("created_at", "merged_at")
    repo_stats = (
        read_current(spark, data_dir, "raw_pull_requests")
        .groupBy(
            "repo_id", pr_size(lines_changed("additions", "deletions")).alias("pr_size")
        )
        .agg(
            count("*").alias("prs"),
            count("merged_at").alias("merged"),
            count(merge_hours).alias("timed"),
            F.sum(merge_hours).alias("hours"),
        )
    )
    cube_df = (
        aggregate_lookup_join(
            repo_stats, read_current_languages(spark, data_dir), ["repo_id"], "left"
        )
        .cube("primary_language", "pr_size")
        .agg(
            cube_grain("language", "size").alias("grain"),
            F.sum("prs").alias("total_prs"),
            F.sum("merged").alias("merged_prs"),
            (F.sum("merged") / F.sum("prs")).alias("merge_rate"),
            try_divide(F.sum("hours"), F.sum("timed")).alias("avg_hours_to_merge"),
        )
    )
    return cube_df.select("grain", *cube_df.drop("grain").columns)


def close_time_by_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute issue closure rate and mean close time by creation month and discussion level."""
    return (
        read_current(spark, data_dir, "raw_issues")
        .where(isnotnull("created_at"))
        .groupBy(
            month_start("created_at").alias("issue_month"),
            classify_discussion_level(col("comments")).alias("discussion_level"),
        )
        .agg(
            count("*").alias("total_issues"),
            count("closed_at").alias("closed_issues"),
            (count("closed_at") / count("*")).alias("closure_rate"),
            avg(hours_between("created_at", "closed_at")).alias("avg_hours_to_close"),
        )
    )


def newcomer_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pull request counts and mean merge time by repository and author experience.

    Experience is based on the author's earlier commits to the repository: none for `newcomer`,
    one to nine for `occasional` and at least ten for `regular`. This depends only on the first
    and tenth commit timestamps, so pull requests are joined to those instead of to every commit.
    """
    join_keys = ["repo_id", "author_login"]
    commits = (
        read_table(spark, data_dir, "raw_commits")
        .where(is_human_login("author_login") & isnotnull("committed_at"))
        .groupBy(*join_keys, "sha")
        .agg(F.min("committed_at").alias("at"))
    )
    is_tenth_commit = col("number") == MIN_REGULAR_AUTHOR_COMMITS
    milestones = (
        top_per_group(
            commits, join_keys, [asc("at")], MIN_REGULAR_AUTHOR_COMMITS, "number"
        )
        .groupBy(*join_keys)
        .agg(
            F.min("at").alias("first_at"),
            F.min(when(is_tenth_commit, col("at"))).alias("tenth_at"),
        )
    )
    pull_requests = read_current(spark, data_dir, "raw_pull_requests").where(
        is_human_login("author_login") & isnotnull("created_at")
    )
    experience = (
        when(col("tenth_at") < col("created_at"), "regular")
        .when(col("first_at") < col("created_at"), "occasional")
        .otherwise("newcomer")
    )
    raw_pull_requests = read_table(spark, data_dir, "raw_pull_requests")
    return (
        lookup_join(
            pull_requests, milestones, join_keys, "left", weighed_on=raw_pull_requests
        )
        .groupBy("repo_id", experience.alias("experience"))
        .agg(
            count("*").alias("total_prs"),
            count("merged_at").alias("merged_prs"),
            avg(hours_between("created_at", "merged_at")).alias("avg_hours_to_merge"),
        )
    )


def _aggregate_resolution_times(
    items: DataFrame, opened_col: str, resolved_col: str, repos: DataFrame
) -> DataFrame:
    """Compute fact row counts and mean and exact percentile resolution hours per repository.

    The fact tables duplicate all of a repository's rows by the same factor, so only the total and
    resolved counts need scaling.
    """
    histogram = items.groupBy(
        "repo_id", hours_between(opened_col, resolved_col).alias("hours")
    ).agg(count("*").alias("items"), count(resolved_col).alias("resolved"))
    weight = when(isnotnull("hours"), col("items"))
    resolution_stats = (
        with_cumulative_weight(histogram, ["repo_id"], asc("hours"), weight)
        .groupBy("repo_id")
        .agg(
            F.sum("items").alias("items"),
            F.sum("resolved").alias("resolved"),
            (F.sum(col("hours") * weight) / F.sum(weight)).alias("mean_hours"),
            nearest_rank_percentile("hours", 50).alias("median_hours"),
            nearest_rank_percentile("hours", 90).alias("p90_hours"),
        )
    )
    scaled_counts = {
        col_name: col(col_name) * col("copies") for col_name in ("items", "resolved")
    }
    return (
        with_multiplicity(resolution_stats, repos)
        .withColumns(scaled_counts)
        .drop("copies")
    )
