"""Type 2 slowly changing dimension (SCD2) tracking repository names, languages and topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from forgelake.ingest.entities import REPOS
from forgelake.ingest.landing import land_entity
from forgelake.operators.changes import detect_changes
from forgelake.operators.ranking import latest_per_key
from forgelake.sources.storage import materialize, scratch_scope
from forgelake.sources.tables import read_table
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace

TRACKED_COLUMNS = ("full_name", "language", "topics")
OBSERVATIONS_SCHEMA = (
    "repo_id bigint, ingested_at timestamp_ntz, record_id bigint, "
    "full_name string, language string, topics string"
)
HISTORY_SCHEMA = (
    "repo_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
    "full_name string, language string, topics string"
)


def build_repo_versions(observations_df: DataFrame) -> DataFrame:
    """Return one row per validity interval in which a repository's tracked columns are unchanged.

    Observations with the same `ingested_at` are deduplicated, keeping the highest `record_id`.
    """
    deduped_df = latest_per_key(
        observations_df, ["repo_id", "ingested_at"], ["record_id"]
    )
    return detect_changes(
        deduped_df, ["repo_id"], "ingested_at", TRACKED_COLUMNS
    ).select(
        "repo_id",
        col("ingested_at").alias("valid_from"),
        col("next_change_at").alias("valid_to"),
        isnull("next_change_at").alias("is_current"),
        *TRACKED_COLUMNS,
    )


def repo_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a fetched batch into the stored repository history so that renames stay traceable.

    The first run initializes the history from `raw_repos`. Only repositories in the batch are
    recomputed. Observations are stored alongside the history because a late-arriving record can
    split an existing version, and the version alone does not show when its values would resume.
    """
    workspace = Workspace(spark, work_dir)
    observations_table = KeyedTable(
        spark,
        workspace.path("state", "repo_sightings"),
        OBSERVATIONS_SCHEMA,
        ["repo_id"],
    )
    history_table = KeyedTable(
        spark, workspace.path("current", "repo_history"), HISTORY_SCHEMA, ["repo_id"]
    )

    def merge_observations(batch_df: DataFrame) -> None:
        """Write the same version of both tables, reusing the observations version if it exists."""
        version = max(history_table.versions(), default=-1) + 1
        combined_df = batch_df.unionByName(
            observations_table.read(before=version, matching=batch_df)
        )
        history_table.replace(
            build_repo_versions(observations_table.replace(combined_df, version)),
            version,
        )

    # Initialize the history, or complete a run that was interrupted between the two table writes.
    if (
        not history_table.versions()
        or history_table.versions()[-1] < observations_table.versions()[-1]
    ):
        merge_observations(
            read_table(spark, data_dir, "raw_repos").to(observations_table.schema)
        )

    with scratch_scope(spark):
        fetched_df = land_entity(REPOS, data_dir, workspace).to(
            observations_table.schema
        )
        new_observations_df = materialize(
            fetched_df.subtract(observations_table.read(matching=fetched_df)),
            "sightings",
        )
        if not new_observations_df.isEmpty():
            merge_observations(new_observations_df)
    return history_table.read()
