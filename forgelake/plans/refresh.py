"""End-to-end pipelines that ingest fetched JSON, load the raw tables, and build and test models.

A failed stage aborts the run, so models are never built on a partial load. Every stage overwrites
its outputs, so an interrupted run can safely be restarted; reusing the same `run_id` skips outputs
that were already completed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from forgelake.ingest.entities import ACTIVITY_ENTITIES, ENTITIES, REPOS, Entity
from forgelake.ingest.landing import land_records, write_repo_lookup
from forgelake.ingest.screening import (
    get_accepted_records,
    build_repo_lookup,
    get_rejected_records,
)
from forgelake.operators.frames import count_rows
from forgelake.plans.build import publish_all_models
from forgelake.quality.rules import build_test_report
from forgelake.quality.suite import RULES, log_results
from forgelake.session import run_in_parallel
from forgelake.sources.tables import create_local_df, read_table
from forgelake.sources.workspace import Workspace
from forgelake.warehouse.loading import load_rows

logger = logging.getLogger(__name__)

REPORTS = "reports"
INGEST_REPORT_SCHEMA = (
    "table_name string, fetched_records bigint, landed_rows bigint, skipped_records bigint, "
    "table_rows bigint, counts_match boolean"
)


def ingest_all(data_dir: str, workspace: Workspace) -> dict[str, DataFrame]:
    """Ingest all five entities and return their validated records, keyed by entity name.

    Repositories are ingested first because the other entities look up their repository ids in the
    records landed by this run.
    """
    spark = workspace.spark
    tracked_repos = read_table(spark, data_dir, "tracked_repos")

    def land_entity(entity: Entity, lookup_df: DataFrame) -> DataFrame:
        return land_records(
            entity, read_table(spark, data_dir, entity.api_table), lookup_df, workspace
        )

    repos = land_entity(REPOS, build_repo_lookup(tracked_repos))
    repo_lookup = write_repo_lookup(
        build_repo_lookup(tracked_repos, get_accepted_records(REPOS, repos)), workspace
    )
    activity_dfs = run_in_parallel(
        spark, lambda entity: land_entity(entity, repo_lookup), ACTIVITY_ENTITIES
    )
    return {
        entity.name: df
        for entity, df in zip(ENTITIES, [repos, *activity_dfs], strict=True)
    }


def land_and_load(data_dir: str, workspace: Workspace) -> DataFrame:
    """Land the fetched data, overwrite the five raw tables, and return their record counts.

    Each count is measured independently rather than derived from the others.
    """
    spark = workspace.spark
    validated_dfs = ingest_all(data_dir, workspace)

    def load_entity(entity: Entity) -> tuple:
        records = validated_dfs[entity.name]
        load_result = load_rows(
            get_accepted_records(entity, records), entity.raw_table, workspace
        )
        fetched_df = read_table(spark, data_dir, entity.api_table)
        counts = count_rows(
            {"fetched": fetched_df, "skipped": get_rejected_records(records)}
        )
        logger.info(
            "%s: loaded %d of %d",
            entity.name,
            load_result.table_rows,
            counts["fetched"],
        )
        return (
            load_result.table_name,
            counts["fetched"],
            load_result.source_rows,
            counts["skipped"],
            load_result.table_rows,
            load_result.counts_match,
        )

    return create_local_df(
        spark, run_in_parallel(spark, load_entity, ENTITIES), INGEST_REPORT_SCHEMA
    )


def ingest_and_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Land all fetched data, load it into the `raw` namespace, and reconcile the record counts."""
    return land_and_load(data_dir, Workspace(spark, work_dir, run_id))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the fetched data, publish and test the models, and return the repository rollup.

    Record counts and test results are written to `reports/` in the workspace. Test failures are
    logged and do not remove any rows. If `strict` is set, they also raise `FailedDataTests`.
    """
    workspace = Workspace(spark, work_dir, run_id)
    workspace.write(
        land_and_load(data_dir, workspace).coalesce(1), REPORTS, "record_counts"
    )
    models = publish_all_models(workspace)
    log_results(
        workspace.write(build_test_report(models, RULES), REPORTS, "data_tests"), strict
    )
    return models["agg_repo_activity"]
