"""Top-N records per repository, by recency or contribution count.

These reports truncate the full history to what a fetch with a page limit would have returned, so
that repositories of very different size and age are comparable.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
)

from forgelake.functions.dates import HISTORY_START, utc_timestamp_literal
from forgelake.models.current import read_current, read_current_items
from forgelake.operators.ranking import top_per_group
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table


def recent_commits_per_repo(
    spark: SparkSession,
    data_dir: str,
    limit: int = 500,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Return each repository's latest commits at or after `since`. Ties go to the lowest sha."""
    return _select_recent_commits(_read_commit_history(spark, data_dir), limit, since)


def commit_window_coverage(
    spark: SparkSession,
    data_dir: str,
    limit: int = 500,
    since: datetime = HISTORY_START,
) -> DataFrame:
    """Measure how much of each repository's history `recent_commits_per_repo` covers.

    Where `commit_share` is low, metrics from a page-limited fetch reflect only recent activity
    and undercount both commits and authors.
    """
    history = materialize(_read_commit_history(spark, data_dir), "history")
    count_exprs = [
        count("*").alias("commits"),
        count_distinct("author_login").alias("authors"),
    ]
    window_stats = (
        _select_recent_commits(history, limit, since)
        .groupBy("repo_id")
        .agg(*count_exprs, F.min("committed_at"))
        .toDF("repo_id", "window_commits", "window_authors", "window_start")
    )
    return (
        history.groupBy("repo_id")
        .agg(*count_exprs)
        .join(window_stats, "repo_id", "left")
        .fillna(0, ["window_commits", "window_authors"])
        .withColumn("commit_share", col("window_commits") / col("commits"))
    )


def recent_items_per_repo(
    spark: SparkSession, data_dir: str, limit: int = 500
) -> DataFrame:
    """Return each repository's last updated pull requests and issues, ranked separately."""
    items = read_current_items(spark, data_dir).select(
        "item_kind", "item_id", "repo_id", "item_number", "state", "updated_at"
    )
    order_by = [desc_nulls_last("updated_at"), desc("item_id")]
    return top_per_group(
        items, ["repo_id", "item_kind"], order_by, limit, "recency_rank"
    )


def leading_contributors_per_repo(
    spark: SparkSession, data_dir: str, limit: int = 200
) -> DataFrame:
    """Return each repository's top contributors of any type, by maximum recorded contributions."""
    contributors = (
        read_table(spark, data_dir, "raw_contributors")
        .groupBy("repo_id", "contributor_login", "contributor_name")
        .agg(F.max("contributions").alias("contributions"))
    )
    order_by = [
        desc_nulls_last("contributions"),
        asc_nulls_last("contributor_login"),
        asc_nulls_last("contributor_name"),
    ]
    return top_per_group(
        contributors, ["repo_id"], order_by, limit, "contributor_rank"
    ).select(
        "repo_id",
        "contributor_rank",
        "contributor_login",
        "contributor_name",
        "contributions",
    )


def _read_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = read_current(spark, data_dir, "raw_commits")
    return commits.select("repo_id", "sha", "author_login", "committed_at")


def _select_recent_commits(
    history: DataFrame, limit: int, since: datetime
) -> DataFrame:
    recent_commits = history.where(col("committed_at") >= utc_timestamp_literal(since))
    order_by = [desc("committed_at"), asc("sha")]
    return top_per_group(recent_commits, ["repo_id"], order_by, limit, "recency_rank")
