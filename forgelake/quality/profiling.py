"""Column profiling for the raw tables and a data dictionary for the models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, when

from forgelake.functions.text import quote_identifier
from forgelake.models.registry import MODEL_DESCRIPTIONS, MODELS, plan_models
from forgelake.operators.frames import union_all
from forgelake.quality.suite import RULES
from forgelake.session import run_in_parallel
from forgelake.sources.storage import materialize
from forgelake.sources.tables import create_local_df, read_raw_tables

COUNT_COLUMNS = ["row_count", "null_count", "distinct_count"]


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length for every column.

    Each row is unpivoted into one row per column, with a separate value column for each data type.
    This needs one scan per table and one large shuffle, regardless of the number of columns.
    """
    columns = [
        (table, name, ordinal, data_type)
        for table, df in tables.items()
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    data_types = dict.fromkeys(["string", *(data_type for *_, data_type in columns)])
    value_columns = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    typed_nulls = {
        column: f"CAST(NULL AS {data_type})"
        for data_type, column in value_columns.items()
    }

    structs_by_table: dict[str, list[str]] = {table: [] for table in tables}
    for column_id, (table, name, _, data_type) in enumerate(columns):
        values = {
            "column_id": column_id,
            **typed_nulls,
            value_columns[data_type]: quote_identifier(name),
        }
        fields = ", ".join(f"{value} AS {field}" for field, value in values.items())
        structs_by_table[table].append(f"struct({fields})")
    unpivoted_df = union_all(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )

    is_not_null = expr(" OR ".join(f"{column} IS NOT NULL" for column in typed_nulls))
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("column_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~is_not_null, col("count"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(length(value_columns["string"])).cast("bigint").alias("max_length"),
        )
    )
    metadata_df = create_local_df(
        stats_df.sparkSession,
        [(column_id, *column[:3]) for column_id, column in enumerate(columns)],
        "column_id int, table_name string, column_name string, ordinal int",
    )
    return (
        metadata_df.join(stats_df, "column_id", "left")
        .drop("column_id")
        .fillna(0, COUNT_COLUMNS)
    )


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five raw tables as an initial check of the loaded data."""
    return profile_tables(read_raw_tables(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document each model's description and lineage, and each column's type, tests and profile.

    The dictionary is generated from the models and rules, so it always stays in sync with them.
    """
    models = plan_models(spark, data_dir, MODELS)

    def build_entry(model: str, column: str, data_type: str) -> tuple[str, ...]:
        tests = sorted(
            rule.name for rule in RULES if (rule.model, rule.column) == (model, column)
        )
        layer = MODELS[model].layer
        inputs = ",".join(MODELS[model].inputs)
        return (
            model,
            column,
            data_type,
            layer,
            inputs,
            ",".join(tests),
            MODEL_DESCRIPTIONS[model],
        )

    def profile_model(model: str) -> DataFrame:
        """Profile one model separately, as a combined query would be replanned after each stage."""
        return materialize(
            profile_tables({model: models[model]}).coalesce(1), "profile"
        )

    entries_df = create_local_df(
        spark,
        [
            build_entry(model, *column)
            for model, df in models.items()
            for column in df.dtypes
        ],
        "model string, column_name string, data_type string, layer string, built_from string, "
        "tests string, model_description string",
    )
    profiles_df = union_all(run_in_parallel(spark, profile_model, models))
    stats_df = profiles_df.withColumnRenamed("table_name", "model")
    return entries_df.join(stats_df, ["model", "column_name"])
