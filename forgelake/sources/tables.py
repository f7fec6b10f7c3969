"""Input table readers. Table `name` is the Parquet file or directory `data_dir/name.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.sources.schemas import INPUT_TABLES, RAW_TABLES, get_snapshot_schema
from forgelake.sources.storage import (
    absolute_path,
    join_path,
    is_file,
    get_latest_build_path,
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's current data. For a published table, that is its latest build."""
    return get_latest_build_path(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any undeclared partition columns."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(locate_table(spark, data_dir, name))
        .to(schema)
    )


def read_snapshots(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table including `record_id`, used to select each record's latest snapshot."""
    schema = get_snapshot_schema(name)
    return (
        spark.read.schema(schema)
        .parquet(locate_table(spark, data_dir, name))
        .to(schema)
    )


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, int]:
    """Return the size of each file in an input table, keyed by its path relative to `data_dir`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = (
        reader.load(locate_table(spark, data_dir, name))
        .select("path", "length")
        .collect()
    )
    root = join_path(absolute_path(spark, data_dir), "")
    return {path.removeprefix(root): size for path, size in files}


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, files: Iterable[str]
) -> DataFrame:
    """Like `read_snapshots`, but read only a subset of the files from `list_table_files`."""
    schema = get_snapshot_schema(name)
    location = locate_table(spark, data_dir, name)
    paths = [join_path(data_dir, file) for file in files]
    if not paths:
        return create_local_df(spark, [], schema)
    reader = spark.read.option(
        "basePath", data_dir if is_file(spark, location) else location
    )
    return reader.schema(schema).parquet(*paths).to(schema)


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five raw tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of metadata rows.

    Passing the rows as Arrow embeds them in the query plan, so reads need no Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
