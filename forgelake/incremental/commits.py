"""Incrementally append new commits to the commit fact table."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.ingest.entities import COMMITS
from forgelake.ingest.landing import land_entity
from forgelake.models.facts import commit_fact
from forgelake.models.registry import plan_model
from forgelake.models.staging import rename
from forgelake.operators.ranking import latest_per_key
from forgelake.sources.storage import scratch_scope
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace

COMMIT_KEY = ["repo_id", "commit_id"]
COMMIT_FACT_SCHEMA = (
    "commit_id string, repo_id bigint, repo_full_name string, author_login string, "
    "author_name string, commit_message string, committed_at timestamp_ntz, "
    "commit_week timestamp_ntz, commit_month timestamp_ntz, primary_language string, "
    "ingested_at timestamp_ntz"
)


def get_new_commits(batch_df: DataFrame, fact_table: KeyedTable) -> DataFrame:
    """Return the latest row, with staging column names, of each commit not yet in the fact table.

    Commits are matched by key rather than by date because they can arrive years late. Only keys
    in the buckets that the batch touches are read from the fact table.
    """
    staged_df = rename(
        "stg_commits",
        latest_per_key(batch_df, ["repo_id", "sha"], ["ingested_at", "record_id"]),
    )
    existing_keys_df = fact_table.read(matching=rename("stg_commits", batch_df)).select(
        *COMMIT_KEY
    )
    return staged_df.join(existing_keys_df.distinct(), COMMIT_KEY, "left_anti")


def incremental_fct_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new commits from a fetched batch to the commit fact table and return the full table.

    The first run builds the table from the raw tables. Existing rows are never modified, and
    reapplying the same batch is a no-op.
    """
    workspace = Workspace(spark, work_dir)
    fact_table = KeyedTable(
        spark, workspace.path("current", "fct_commits"), COMMIT_FACT_SCHEMA, COMMIT_KEY
    )
    if not fact_table.versions():
        fact_table.replace(plan_model(spark, data_dir, "fct_commits"))
    with scratch_scope(spark):
        new_commits_df = get_new_commits(
            land_entity(COMMITS, data_dir, workspace), fact_table
        )
        fact_table.update(
            commit_fact(new_commits_df, plan_model(spark, data_dir, "stg_repos"))
        )
    return fact_table.read()
