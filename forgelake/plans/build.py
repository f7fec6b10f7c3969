"""Build all thirteen models, either published to the catalog or as temp views for a SQL query."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelake.models.publish import bind_source, publish_from
from forgelake.models.registry import MODELS, plan_models, materialize_shared_aggregates
from forgelake.operators.frames import count_rows
from forgelake.session import CASE_INSENSITIVE_OPTIONS, run_in_parallel, session_options
from forgelake.sources.schemas import RAW_TABLES
from forgelake.sources.tables import create_local_df
from forgelake.sources.workspace import ANALYTICS, RAW, STAGING, Workspace


def publish_all_models(workspace: Workspace) -> dict[str, DataFrame]:
    """Publish every model from the tables in the `raw` namespace, and return them by name."""
    spark = workspace.spark
    raw_tables = {name: spark.table(f"{RAW}.{name}") for name in RAW_TABLES}
    with session_options(spark, CASE_INSENSITIVE_OPTIONS):
        return _build_layers(
            spark, raw_tables, partial(publish_from, workspace=workspace)
        )


def store_all_models(
    raw_tables: Mapping[str, DataFrame], workspace: Workspace
) -> dict[str, DataFrame]:
    """Build every model from `raw_tables` and write it to files, without updating the catalog."""

    def write_model(name: str, inputs: Sequence[DataFrame]) -> DataFrame:
        return workspace.write(MODELS[name].build(*inputs), MODELS[name].layer, name)

    return _build_layers(workspace.spark, raw_tables, write_model, share_tallies=True)


def build_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish all thirteen models from a directory of raw tables, and return their row counts."""
    workspace = Workspace(spark, work_dir, run_id)
    run_in_parallel(
        spark, lambda name: bind_source(name, data_dir, workspace), RAW_TABLES
    )
    row_counts = count_rows(publish_all_models(workspace))
    return create_local_df(
        spark,
        [
            (name, MODELS[name].layer, row_count)
            for name, row_count in row_counts.items()
        ],
        "model string, layer string, row_count bigint",
    )


def query_models(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL that reads models and raw tables by name, without publishing any of them."""
    referenced_tables = [name for name in (*RAW_TABLES, *MODELS) if name in sql.lower()]
    for name, df in plan_models(spark, data_dir, referenced_tables).items():
        df.drop("record_id").createOrReplaceTempView(name)
    return spark.sql(sql)


def _build_layers(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    build_fn: Callable[[str, Sequence[DataFrame]], DataFrame],
    share_tallies: bool = False,
) -> dict[str, DataFrame]:
    """Build the layers in order, and the models within each layer in parallel.

    Each layer depends only on the previous one. If `share_tallies` is set, the rollups reuse shared
    materialized aggregates; otherwise each one aggregates the staged rows itself.
    """
    aggregates = tables = dict(raw_tables)

    def build_model(name: str) -> DataFrame:
        return build_fn(name, MODELS[name].inputs_from(tables, aggregates))

    for layer in (STAGING, ANALYTICS):
        if share_tallies and layer == ANALYTICS:
            aggregates = materialize_shared_aggregates(spark, tables)
        model_names = [name for name, model in MODELS.items() if model.layer == layer]
        tables.update(
            zip(
                model_names,
                run_in_parallel(spark, build_model, model_names),
                strict=True,
            )
        )
    return {name: tables[name] for name in MODELS}
