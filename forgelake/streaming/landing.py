"""Streaming ingestion of fetched commits as their files arrive."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.ingest.entities import COMMITS
from forgelake.ingest.screening import (
    get_accepted_records,
    repo_id_lookup,
    validate_and_flatten,
)
from forgelake.sources.schemas import FETCHED_RECORDS, RAW_COMMITS
from forgelake.sources.storage import materialize
from forgelake.sources.tables import create_local_df
from forgelake.sources.versioned import AppendTable
from forgelake.sources.workspace import Workspace
from forgelake.streaming.runner import FILES_PER_BATCH, run_stream, stream_table


def stream_ingest_commits(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest each incoming commit record exactly once, and return all records accepted so far.

    Records are validated as in batch ingestion, using the repository name-to-ID lookup loaded at
    startup. Each micro-batch appends one version containing both accepted and rejected records.
    """
    workspace = Workspace(spark, work_dir)
    repo_lookup = materialize(repo_id_lookup(spark, data_dir), "names")
    schema = validate_and_flatten(
        COMMITS, create_local_df(spark, [], FETCHED_RECORDS), repo_lookup
    ).schema
    landing_table = AppendTable(spark, workspace.path("streams", "commits"), schema)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing_table.append(
            validate_and_flatten(COMMITS, batch_df, repo_lookup),
            batch_id,
            partition_by=["outcome"],
        )

    fetched_records = stream_table(spark, data_dir, COMMITS.api_table, files_per_batch)
    run_stream(fetched_records, ingest_batch, workspace, "commits", poll_seconds)
    return get_accepted_records(COMMITS, landing_table.read()).select(
        "record_id", *RAW_COMMITS.names
    )
