"""Dashboard metrics by week, month and topic. Records ingested more than once are deduplicated.

Window functions run over aggregated rows, so partition size is bounded by the number of periods
or languages rather than the number of commits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from forgelake.functions.dates import epoch_day, month_index, month_start, week_start
from forgelake.functions.measures import total
from forgelake.functions.text import split_list
from forgelake.models.current import read_current, read_current_languages
from forgelake.operators.frames import union_all
from forgelake.operators.joins import aggregate_lookup_join
from forgelake.sources.tables import read_table


def weekly_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits, and opened and resolved pull requests and issues, per repository and week.

    Weeks with no events are omitted. `commits_4_weeks` is a rolling sum over the current week and
    the previous three.
    """
    commits = read_current(spark, data_dir, "raw_commits").select(
        "repo_id",
        lit("commit").alias("event"),
        col("committed_at").alias("at"),
        "author_login",
    )
    pull_requests = read_current(spark, data_dir, "raw_pull_requests")
    issues = read_current(spark, data_dir, "raw_issues")
    events = union_all(
        [
            commits,
            _unpivot_events(
                pull_requests, prs_opened="created_at", prs_merged="merged_at"
            ),
            _unpivot_events(
                issues, issues_opened="created_at", issues_closed="closed_at"
            ),
        ]
    )
    item_events = ("prs_opened", "prs_merged", "issues_opened", "issues_closed")
    weekly_stats = (
        events.where(isnotnull("at"))
        .groupBy("repo_id", week_start("at").alias("week_start"))
        .agg(
            count_if(col("event") == "commit").alias("commits"),
            count_distinct("author_login").alias("commit_authors"),
            *[count_if(col("event") == event).alias(event) for event in item_events],
        )
    )
    repo_window = Window.partitionBy("repo_id").orderBy(epoch_day("week_start"))
    four_week_window = repo_window.rangeBetween(-21, Window.currentRow)
    return weekly_stats.select(
        "repo_id",
        "week_start",
        "commits",
        "commit_authors",
        F.sum("commits").over(four_week_window).alias("commits_4_weeks"),
        *item_events,
    )


def monthly_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commits, repositories, authors, commit share and growth per language and month.

    Growth is month over month, and null if the previous calendar month had no commits.
    """
    author_counts = (
        read_current(spark, data_dir, "raw_commits")
        .where(isnotnull("committed_at"))
        .groupBy(
            "repo_id", month_start("committed_at").alias("commit_month"), "author_login"
        )
        .count()
    )
    monthly_stats = (
        aggregate_lookup_join(
            author_counts, read_current_languages(spark, data_dir).dropna(), ["repo_id"]
        )
        .groupBy("primary_language", "commit_month")
        .agg(
            F.sum("count").alias("commits"),
            count_distinct("repo_id").alias("active_repos"),
            count_distinct("author_login").alias("authors"),
        )
    )
    language_window = Window.partitionBy("primary_language").orderBy(
        month_index("commit_month")
    )
    previous_commits = F.sum("commits").over(language_window.rangeBetween(-1, -1))
    monthly_total = F.sum("commits").over(Window.partitionBy("commit_month"))
    return monthly_stats.withColumns(
        {
            "commit_share": col("commits") / monthly_total,
            "growth": (col("commits") - previous_commits) / previous_commits,
        }
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories, stars, commits and authors by each repository's current topics."""
    topics = read_current(spark, data_dir, "raw_repos").select(
        "repo_id", "stargazers_count", explode(split_list("topics")).alias("topic")
    )
    commits = read_table(spark, data_dir, "raw_commits")
    commit_counts = commits.groupBy("repo_id").agg(
        count_distinct("sha").alias("commits")
    )
    topic_totals = (
        topics.join(commit_counts, "repo_id", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("total_repos"),
            total("stargazers_count").alias("total_stars"),
            total("commits").alias("total_commits"),
        )
    )
    repo_authors = commits.select("repo_id", "author_login").dropna().distinct()
    authors_per_topic = (
        aggregate_lookup_join(
            repo_authors, topics.select("repo_id", "topic"), ["repo_id"]
        )
        .groupBy("topic")
        .agg(count_distinct("author_login").alias("unique_authors"))
    )
    return topic_totals.join(authors_per_topic, "topic", "left").fillna(
        0, ["unique_authors"]
    )


def _unpivot_events(items: DataFrame, **timestamp_cols: str) -> DataFrame:
    """Unpivot the given timestamp columns into one row per item and event, in a single pass."""
    event_structs = [
        struct(lit(event).alias("event"), col(timestamp_col).alias("at"))
        for event, timestamp_col in timestamp_cols.items()
    ]
    return items.select("repo_id", inline(array(*event_structs)))
