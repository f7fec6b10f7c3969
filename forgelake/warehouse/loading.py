"""Load landed Parquet files into the `raw` namespace and reconcile row counts."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelake.operators.frames import count_rows
from forgelake.session import CASE_INSENSITIVE_OPTIONS, run_in_parallel, session_options
from forgelake.sources.schemas import RAW_TABLES, build_struct
from forgelake.sources.tables import create_local_df, locate_table
from forgelake.sources.workspace import RAW, Workspace

logger = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = (
    "table_name string, column_names string, source_rows bigint, table_rows bigint, "
    "counts_match boolean"
)


class LoadResult(NamedTuple):
    """The result of loading one table. A failed load sets only `table_name`."""

    table_name: str
    column_names: str | None = None
    source_rows: int | None = None
    table_rows: int | None = None
    counts_match: bool = False


def load_files(
    paths: Sequence[str], schema: StructType, name: str, workspace: Workspace
) -> DataFrame:
    """Create or replace `raw.<name>` from Parquet files whose schemas may differ.

    Each file's columns are matched to `schema` by name, case-insensitively, in a single scan.
    Columns missing from a file are read as null, and columns not in `schema` are ignored.
    """
    with session_options(workspace.spark, CASE_INSENSITIVE_OPTIONS):
        df = workspace.spark.read.schema(schema).parquet(*paths)
        return workspace.publish_table(df, RAW, name)


def load_part_files(
    spark: SparkSession, files_dir: str, table: str, work_dir: str | None = None
) -> DataFrame:
    """Load a directory of Parquet files into one raw table, matching columns by name."""
    if table not in RAW_TABLES:
        raise ValueError(f"{table!r} is not one of {', '.join(RAW_TABLES)}")
    return load_files([files_dir], RAW_TABLES[table], table, Workspace(spark, work_dir))


def load_dataframe(source: DataFrame, name: str, workspace: Workspace) -> DataFrame:
    """Create or replace `raw.<name>` from `source`, keeping types and upper-casing column names."""
    renamed_df = source.toDF(*[column.upper() for column in source.columns])
    return workspace.publish_table(renamed_df, RAW, name)


def load_rows(source: DataFrame, name: str, workspace: Workspace) -> LoadResult:
    """Load `source` into `raw.<name>` and reconcile row counts. A mismatch is logged, not raised."""
    return reconcile_row_counts(name, source, load_dataframe(source, name, workspace))


def reconcile_row_counts(name: str, source: DataFrame, table: DataFrame) -> LoadResult:
    """Count the source and the loaded table independently and compare the results."""
    source_count, table_count = count_rows({"source": source, "table": table}).values()
    if source_count != table_count:
        logger.warning(
            "%s holds %d rows, but its source has %d", name, table_count, source_count
        )
    column_names = ",".join(table.columns)
    return LoadResult(
        name.upper(),
        column_names,
        source_count,
        table_count,
        source_count == table_count,
    )


def load_raw_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the five landed tables into the `raw` namespace and reconcile their row counts.

    A table that fails to load is logged and reported with null counts; the others still load.
    """
    workspace = Workspace(spark, work_dir)

    def load_table(name: str) -> LoadResult:
        path = locate_table(spark, data_dir, name)
        try:
            source_df = spark.read.parquet(path)
            schema = build_struct(
                **{field.name.upper(): field.dataType for field in source_df.schema}
            )
            return reconcile_row_counts(
                name, source_df, load_files([path], schema, name, workspace)
            )
        except (PySparkException, Py4JJavaError, ValueError):
            logger.exception("could not load %s", name)
            return LoadResult(name.upper())

    # Set the options here too, so a load that finishes early does not reset them for the others.
    with session_options(spark, CASE_INSENSITIVE_OPTIONS):
        return create_local_df(
            spark, run_in_parallel(spark, load_table, RAW_TABLES), LOAD_REPORT_SCHEMA
        )
