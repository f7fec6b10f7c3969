"""Validate a loaded table against its source using per-column checksums.

Matching row counts do not catch a column that loaded as null because of a name mismatch, or values
that were truncated or shifted during the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, struct

from forgelake.functions.text import quote_identifier, sql_text
from forgelake.operators.frames import union_with_source_tag
from forgelake.session import run_in_parallel
from forgelake.sources.tables import read_raw_tables
from forgelake.sources.workspace import Workspace
from forgelake.warehouse.loading import load_dataframe


def compute_column_checksums(df: DataFrame) -> DataFrame:
    """Return the upper-case name, non-null count and sum of value hashes for each column.

    The sum is independent of row order and partitioning, so each task emits a single partially
    aggregated row.
    """
    checksum_exprs = [
        f"struct({sql_text(name.upper())} AS column_name, count({quote_identifier(name)}) AS filled, "
        f"sum(CAST(xxhash64({quote_identifier(name)}) AS decimal(28, 0))) AS checksum)"
        for name in df.columns
    ]
    return df.selectExpr(f"array({', '.join(checksum_exprs)}) AS columns").select(
        inline("columns")
    )


def compare_columns(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per source column, flagging whether the target's count and checksum match."""
    expected_df = compute_column_checksums(source_df).toDF(
        "column_name", "source_values", "expected"
    )
    actual_df = compute_column_checksums(target_df).toDF(
        "column_name", "table_values", "found"
    )
    values_match = struct("source_values", "expected") == struct(
        "table_values", "found"
    )
    return expected_df.join(actual_df, "column_name", "left").select(
        "column_name",
        "source_values",
        "table_values",
        values_match.alias("values_match"),
    )


def load_and_verify_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the five landed tables into the `raw` namespace and verify each column by checksum."""
    workspace = Workspace(spark, work_dir)
    source_dfs = read_raw_tables(spark, data_dir)

    def load_and_compare(name: str) -> tuple[str, DataFrame]:
        target_df = load_dataframe(source_dfs[name], name, workspace)
        return name.upper(), compare_columns(source_dfs[name], target_df)

    return union_with_source_tag(
        dict(run_in_parallel(spark, load_and_compare, source_dfs)), "table_name"
    )
