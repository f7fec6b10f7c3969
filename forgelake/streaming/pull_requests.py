"""Streaming jobs that track pull request state and match merges to commits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, max_by, sequence, struct

from forgelake.functions.dates import epoch_hour, hours_between
from forgelake.functions.measures import lines_changed, pr_size
from forgelake.functions.text import extract_merge_tags
from forgelake.sources.versioned import AppendTable, KeyedTable
from forgelake.sources.workspace import Workspace
from forgelake.streaming.runner import (
    FILES_PER_BATCH,
    run_stream,
    stream_table,
    table_sink,
    thin_copies,
)

STATE_SCHEMA = (
    "pr_id bigint, repo_id bigint, author_login string, pr_state string, is_merged boolean, "
    "hours_to_merge bigint, pr_size string, first_ingested_at timestamp_ntz, "
    "ingested_at timestamp_ntz"
)
MATCH_SCHEMA = "repo_id bigint, pr_id bigint, merged_at timestamp_ntz, sha string, committed_at timestamp_ntz"
MATCH_TOLERANCE = timedelta(minutes=10)


def stream_pull_request_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return a table of each pull request's latest state and merge metrics.

    The latest snapshot is held in the state store, so a stale, out-of-order snapshot cannot
    overwrite it, and each micro-batch is upserted without reading the table.
    """
    workspace = Workspace(spark, work_dir)
    table = KeyedTable(
        spark, workspace.path("streams", "pull_request_state"), STATE_SCHEMA, ["pr_id"]
    )
    state_struct = struct(
        "repo_id",
        "author_login",
        col("state").alias("pr_state"),
        isnotnull("merged_at").alias("is_merged"),
        hours_between("created_at", "merged_at").alias("hours_to_merge"),
        pr_size(lines_changed("additions", "deletions")).alias("pr_size"),
        "ingested_at",
    )
    states = (
        stream_table(spark, data_dir, "raw_pull_requests", files_per_batch)
        .groupBy("pr_id")
        .agg(
            max_by(state_struct, "ingested_at").alias("latest"),
            F.min("ingested_at").alias("first_ingested_at"),
        )
        .select("pr_id", "latest.*", "first_ingested_at")
    )
    run_stream(
        states,
        table_sink(table),
        workspace,
        "pull_requests",
        poll_seconds,
        mode="update",
    )
    return table.read()


def stream_merge_commit_match(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match merged pull requests to their commits, in any arrival order, and return all matches.

    A commit matches if it is in the same repository, has the tag `(#<number>)` in its message and
    was committed within ten minutes of the merge. The stream-stream join key also includes the
    clock hour, so a frequently referenced number is only compared with merges close to it in time.
    """
    workspace = Workspace(spark, work_dir)
    table = AppendTable(spark, workspace.path("streams", "merge_commits"), MATCH_SCHEMA)
    merged_at = col("merged_at")
    tolerance = lit(MATCH_TOLERANCE)
    candidate_hours = sequence(
        epoch_hour(merged_at - tolerance), epoch_hour(merged_at + tolerance)
    )
    merges = (
        stream_table(spark, data_dir, "raw_pull_requests", files_per_batch)
        .where(isnotnull("merged_at"))
        .select(
            "repo_id",
            "pr_id",
            "merged_at",
            col("pr_number").cast("string").alias("tag"),
        )
        .transform(thin_copies)
        .withColumn("hour", explode(candidate_hours))
    )
    commits = (
        stream_table(spark, data_dir, "raw_commits", files_per_batch)
        .where(isnotnull("committed_at"))
        .select(
            "repo_id",
            "sha",
            "committed_at",
            explode(extract_merge_tags("message")).alias("tag"),
        )
        .transform(thin_copies)
        .withColumn("hour", epoch_hour("committed_at"))
    )
    matches = (
        merges.join(commits, ["repo_id", "tag", "hour"])
        .where(F.abs(col("committed_at") - merged_at) <= tolerance)
        .select(*table.schema.names)
        .distinct()
    )
    run_stream(matches, table_sink(table), workspace, "merge_commits", poll_seconds)
    return table.read()
