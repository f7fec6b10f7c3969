"""Jobs that publish a single model to the catalog.

Each job builds only the model it is named after from a directory of raw tables, publishes it as
`staging.<name>` or `analytics.<name>`, and returns the published table or view. The
transformations are documented in `staging`, `dimensions`, `facts` and `aggregates`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgelake.models.registry import MODEL_DESCRIPTIONS, MODELS, plan_model
from forgelake.models.staging import build_rename_sql
from forgelake.sources.schemas import get_snapshot_schema
from forgelake.sources.tables import locate_table
from forgelake.sources.workspace import RAW, Workspace


def bind_source(name: str, data_dir: str, workspace: Workspace) -> DataFrame:
    """Register a raw table from the data directory as `raw.<name>`, with its declared schema."""
    schema = get_snapshot_schema(name)
    return workspace.bind_table(
        locate_table(workspace.spark, data_dir, name), schema, RAW, name
    )


def publish_from(
    name: str, inputs: Sequence[DataFrame], workspace: Workspace
) -> DataFrame:
    """Publish a model as a table built from `inputs`, or as a view over its raw table."""
    model = MODELS[name]
    if model.is_view:
        query = build_rename_sql(name, f"{RAW}.{model.inputs[0]}")
        return workspace.publish_view(
            query, model.layer, name, MODEL_DESCRIPTIONS[name]
        )
    # On large tables even building the query triggers Spark jobs, so reuse finished output on restart.
    if workspace.is_finished(model.layer, name):
        df = workspace.read(model.layer, name)
    else:
        df = model.build(*inputs)
    return workspace.publish_table(df, model.layer, name, MODEL_DESCRIPTIONS[name])


def publish_model(name: str, data_dir: str, workspace: Workspace) -> DataFrame:
    """Build and publish one model. Upstream models are computed inline and not persisted."""
    model = MODELS[name]
    if model.is_view:
        inputs = [bind_source(source, data_dir, workspace) for source in model.inputs]
    else:
        inputs = [
            plan_model(workspace.spark, data_dir, source) for source in model.inputs
        ]
    return publish_from(name, inputs, workspace)


def stg_repos(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all repository snapshots with standardized column names."""
    return publish_model("stg_repos", data_dir, Workspace(spark, work_dir))


def stg_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all commit snapshots with standardized column names."""
    return publish_model("stg_commits", data_dir, Workspace(spark, work_dir))


def stg_pull_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the latest snapshot of each pull request with standardized column names."""
    return publish_model("stg_pull_requests", data_dir, Workspace(spark, work_dir))


def stg_issues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all issue snapshots with standardized column names."""
    return publish_model("stg_issues", data_dir, Workspace(spark, work_dir))


def stg_contributors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the contributor lists with standardized column names."""
    return publish_model("stg_contributors", data_dir, Workspace(spark, work_dir))


def dim_repos(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the repositories, each with its number of human contributors."""
    return publish_model("dim_repos", data_dir, Workspace(spark, work_dir))


def dim_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the commit authors with their latest name and email, totals and active period."""
    return publish_model("dim_users", data_dir, Workspace(spark, work_dir))


def fct_commits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the commits with their week, month and language."""
    return publish_model("fct_commits", data_dir, Workspace(spark, work_dir))


def fct_pull_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the pull requests with their merge time, size class, week, month and language."""
    return publish_model("fct_pull_requests", data_dir, Workspace(spark, work_dir))


def fct_issues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the issues with their time to close, discussion level, week, month and language."""
    return publish_model("fct_issues", data_dir, Workspace(spark, work_dir))


def agg_repo_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish commit, pull request and issue counts, rates and mean durations per repository."""
    return publish_model("agg_repo_activity", data_dir, Workspace(spark, work_dir))


def agg_language_trends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish star, fork, commit and author counts and mean merge time per language."""
    return publish_model("agg_language_trends", data_dir, Workspace(spark, work_dir))


def agg_contributor_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish commit, pull request and issue counts per author and repository."""
    return publish_model("agg_contributor_stats", data_dir, Workspace(spark, work_dir))
