"""Recover records skipped during ingestion because their repository name had no matching id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from forgelake.ingest.entities import ACTIVITY_ENTITIES, REPOS, Entity
from forgelake.ingest.screening import (
    get_accepted_records,
    names_without_id,
    validate_and_flatten,
)
from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import latest_per_key
from forgelake.session import run_in_parallel
from forgelake.sources.tables import read_table
from forgelake.sources.workspace import Workspace

RECOVERED = "recovered"


def recover_skipped_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover records of renamed and newly tracked repositories, which standard ingestion skips.

    These names match no stored repository, so their ids are resolved from the API responses. Rows
    are written to `recovered/<raw table>.parquet`, ready to append to the raw tables. Returns the
    recovered row count per entity and name.
    """
    workspace = Workspace(spark, work_dir)

    def validate_matching_records(
        entity: Entity, repo_lookup_df: DataFrame
    ) -> DataFrame:
        names_df = repo_lookup_df.select(col("full_name").alias("requested_name"))
        api_df = read_table(spark, data_dir, entity.api_table)
        return validate_and_flatten(
            entity,
            lookup_join(api_df, names_df, names_df.columns, "left_semi"),
            repo_lookup_df,
        )

    responses_df = validate_matching_records(
        REPOS, names_without_id(spark, data_dir)
    ).where(isnull("reason"))
    resolved_df = latest_per_key(
        responses_df, ["requested_name"], ["ingested_at", "record_id"]
    ).selectExpr("requested_name AS full_name", "repo_id", "full_name AS returned_name")
    repo_lookup_df = workspace.write(resolved_df, RECOVERED, "names")

    def recover_entity(entity: Entity) -> tuple[str, DataFrame]:
        recovered_df = get_accepted_records(
            entity, validate_matching_records(entity, repo_lookup_df)
        ).drop("record_id")
        return entity.name, workspace.write(recovered_df, RECOVERED, entity.raw_table)

    return (
        union_with_source_tag(
            dict(run_in_parallel(spark, recover_entity, ACTIVITY_ENTITIES)), "entity"
        )
        .groupBy("entity", col("repo_full_name").alias("full_name"))
        .agg(count("*").alias("recovered_rows"))
        .join(repo_lookup_df, "full_name")
        .select("entity", *repo_lookup_df.columns, "recovered_rows")
    )
