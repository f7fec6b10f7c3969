"""Derive a feed of state transitions from a stream of issue snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from forgelake.operators.changes import detect_changes
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace
from forgelake.streaming.runner import FILES_PER_BATCH, run_stream, stream_table

SNAPSHOT_SCHEMA = "issue_id bigint, ingested_at timestamp_ntz, repo_id bigint, closed_at timestamp_ntz"
TRANSITION_SCHEMA = (
    "issue_id bigint, ingested_at timestamp_ntz, repo_id bigint, transition string, "
    "closed_at timestamp_ntz, transition_number bigint"
)


def detect_issue_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each issue's initial state and subsequent state transitions.

    The first snapshot is `seen_open` or `seen_closed`; later changes are `closed` or `reopened`.
    """
    flagged_df = snapshots.withColumn("is_closed", isnotnull("closed_at"))
    is_first = col("change_number") == 1
    is_closed = col("is_closed")
    transition = (
        when(is_first & is_closed, "seen_closed")
        .when(is_first, "seen_open")
        .when(is_closed, "closed")
        .otherwise("reopened")
    )
    return detect_changes(
        flagged_df, ["issue_id"], "ingested_at", ["is_closed"]
    ).select(
        "issue_id",
        "ingested_at",
        "repo_id",
        transition.alias("transition"),
        "closed_at",
        col("change_number").alias("transition_number"),
    )


def stream_issue_transitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain and return the feed of issue transitions.

    An out-of-order snapshot can fall between any two stored ones and change their transitions. All
    snapshots are therefore retained, projected to four narrow columns, and each micro-batch
    recomputes the transitions of the affected issues.
    """
    workspace = Workspace(spark, work_dir)
    keys = ["issue_id"]
    snapshot_table = KeyedTable(
        spark, workspace.path("state", "issue_sightings"), SNAPSHOT_SCHEMA, keys
    )
    transition_table = KeyedTable(
        spark, workspace.path("streams", "issue_transitions"), TRANSITION_SCHEMA, keys
    )

    def upsert_transitions(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = snapshot_table.read(before=batch_id, matching=batch_df)
        history_df = snapshot_table.replace(
            batch_df.unionByName(existing_df).distinct(), batch_id
        )
        transition_table.replace(detect_issue_transitions(history_df), batch_id)

    issues = stream_table(spark, data_dir, "raw_issues", files_per_batch)
    snapshots = issues.select("issue_id", "ingested_at", "repo_id", "closed_at")
    run_stream(snapshots, upsert_transitions, workspace, "transitions", poll_seconds)
    return transition_table.read()
