"""The five ingestion jobs that convert API JSON to typed Parquet.

Each job overwrites `landing/<entity>.parquet` in its workspace. Valid rows go to the
`outcome=landed` partition; the rest go to `outcome=rejected` with their reason and payload. Both
partitions are produced by a single write, so each record is parsed once and always ends up in one
of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from forgelake.ingest.entities import (
    COMMITS,
    CONTRIBUTORS,
    ISSUES,
    PULL_REQUESTS,
    REPOS,
    Entity,
)
from forgelake.ingest.screening import (
    get_accepted_records,
    build_repo_lookup,
    repo_id_lookup,
    validate_and_flatten,
)
from forgelake.sources.tables import read_table
from forgelake.sources.workspace import Workspace

LANDING_NAMESPACE = "landing"


def land_records(
    entity: Entity, api_df: DataFrame, repo_lookup_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Validate an entity's records, write them to its landing directory, and read them all back."""
    return workspace.write(
        validate_and_flatten(entity, api_df, repo_lookup_df),
        LANDING_NAMESPACE,
        entity.name,
        ["outcome"],
    )


def write_repo_lookup(repo_lookup_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the run's repository name-to-id lookup table to `landing/names.parquet`.

    The `id=missing` partition lists the tracked names whose records are all skipped.
    """
    status = when(isnull("repo_id"), "missing").otherwise("found")
    return workspace.write(
        repo_lookup_df.withColumn("id", status), LANDING_NAMESPACE, "names", ["id"]
    ).drop("id")


def land_entity(entity: Entity, data_dir: str, workspace: Workspace) -> DataFrame:
    """Ingest one entity from `data_dir`, resolving repository ids from its `raw_repos` table.

    Returns the accepted rows, including `record_id`.
    """
    spark = workspace.spark
    if entity is REPOS:
        repo_lookup_df = build_repo_lookup(read_table(spark, data_dir, "tracked_repos"))
    else:
        repo_lookup_df = write_repo_lookup(repo_id_lookup(spark, data_dir), workspace)
    api_df = read_table(spark, data_dir, entity.api_table)
    return get_accepted_records(
        entity, land_records(entity, api_df, repo_lookup_df, workspace)
    )


def ingest_repos(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the tracked repositories under the names returned by the API."""
    return land_entity(REPOS, data_dir, Workspace(spark, work_dir)).drop("record_id")


def ingest_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest fetched commits with their repository id, author and author timestamp."""
    return land_entity(COMMITS, data_dir, Workspace(spark, work_dir)).drop("record_id")


def ingest_pull_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest fetched pull requests, defaulting count fields omitted by the API to 0."""
    return land_entity(PULL_REQUESTS, data_dir, Workspace(spark, work_dir)).drop(
        "record_id"
    )


def ingest_issues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest fetched issues, excluding the pull requests that the issues endpoint also returns."""
    return land_entity(ISSUES, data_dir, Workspace(spark, work_dir)).drop("record_id")


def ingest_contributors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest fetched contributor lists, including anonymous contributors."""
    return land_entity(CONTRIBUTORS, data_dir, Workspace(spark, work_dir)).drop(
        "record_id"
    )
