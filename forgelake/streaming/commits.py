"""Streaming weekly commit counts and work sessions, tolerant of late and duplicate commits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit, when

from forgelake.functions.dates import epoch_hour, week_start
from forgelake.functions.text import is_human_login
from forgelake.models.current import read_current_languages
from forgelake.operators.joins import materialize_for_size_estimate
from forgelake.sources.storage import materialize
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace
from forgelake.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream,
    run_stream,
    stream_table,
)

WEEKLY_COUNTS_SCHEMA = "primary_language string, commit_week timestamp_ntz, commits bigint, late_commits bigint"
SESSIONS_SCHEMA = "author_login string, session_start timestamp_ntz, session_end timestamp_ntz, commits bigint"
LATENESS_THRESHOLD = timedelta(hours=168)
SESSION_GAP = timedelta(hours=1)


def stream_weekly_commits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return counts of distinct and late commits per language and week.

    A commit is late if all its snapshots were ingested more than a week after the commit time. The
    first snapshot counts it as late, and the first on-time snapshot retracts that. Each micro-batch
    therefore reduces to deltas that are added to the stored weekly totals.
    """
    workspace = Workspace(spark, work_dir)
    keys = ["primary_language", "commit_week"]
    table = KeyedTable(
        spark, workspace.path("streams", "weekly_commits"), WEEKLY_COUNTS_SCHEMA, keys
    )
    languages = materialize_for_size_estimate(read_current_languages(spark, data_dir))

    def upsert_weekly_counts(batch_df: DataFrame, batch_id: int) -> None:
        repo_deltas = batch_df.groupBy("repo_id", "commit_week").agg(
            count_if(col("lateness") > 0).alias("commits"),
            F.sum("lateness").alias("late_commits"),
        )
        # Each repository has at most one row per week here, so the join key is not skewed.
        deltas = materialize(repo_deltas, "corrections").join(
            languages, "repo_id", "left"
        )
        totals = (
            deltas.drop("repo_id")
            .unionByName(table.read(before=batch_id, matching=deltas))
            .groupBy(*keys)
            .agg(
                F.sum("commits").alias("commits"),
                F.sum("late_commits").alias("late_commits"),
            )
        )
        table.replace(totals, batch_id)

    is_on_time = col("ingested_at") - col("committed_at") <= lit(LATENESS_THRESHOLD)
    lateness = explode(when(is_on_time, lit([1, -1])).otherwise(lit([1]))).alias(
        "lateness"
    )
    events = (
        stream_table(spark, data_dir, "raw_commits", files_per_batch)
        .where(isnotnull("committed_at"))
        .select(
            "repo_id", "sha", week_start("committed_at").alias("commit_week"), lateness
        )
    )
    run_stream(
        deduplicate_stream(events),
        upsert_weekly_counts,
        workspace,
        "weekly_commits",
        poll_seconds,
    )
    return table.read()


def stream_commit_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return each human author's work sessions across all repositories.

    A session ends after more than an hour without a commit. Commits are deduplicated across forks.
    New commits are merged with their authors' stored sessions, so a late commit may extend a
    session or merge two sessions.
    """
    workspace = Workspace(spark, work_dir)
    table_dir = workspace.path("streams", "commit_sessions")
    table = KeyedTable(spark, table_dir, SESSIONS_SCHEMA, ["author_login"])

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = materialize(aggregate_hourly_intervals(batch_df), "spans")
        existing_sessions = table.read(before=batch_id, matching=new_intervals)
        table.replace(
            merge_session_intervals(new_intervals.unionByName(existing_sessions)),
            batch_id,
        )

    commits = (
        stream_table(spark, data_dir, "raw_commits", files_per_batch)
        .where(is_human_login("author_login") & isnotnull("committed_at"))
        .select("author_login", "sha", "committed_at")
    )
    run_stream(
        deduplicate_stream(commits),
        upsert_sessions,
        workspace,
        "sessions",
        poll_seconds,
    )
    return table.read()


def aggregate_hourly_intervals(commits: DataFrame) -> DataFrame:
    """Pre-aggregate commits into one interval per author and clock hour.

    An author's commits within one hour always belong to the same session. This leaves at most one
    row per hour to sort, even for the most active author.
    """
    return (
        commits.groupBy("author_login", epoch_hour("committed_at").alias("hour"))
        .agg(
            F.min("committed_at").alias("session_start"),
            F.max("committed_at").alias("session_end"),
            count("*").alias("commits"),
        )
        .drop("hour")
    )


def merge_session_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each author's intervals that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("author_login").orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", col("session_start") - max_prior_end > lit(SESSION_GAP)
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("author_login", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("commits").alias("commits"),
        )
        .drop("session")
    )
