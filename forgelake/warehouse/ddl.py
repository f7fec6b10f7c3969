"""Generate the DDL for loading the raw tables into a SQL warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgelake.session import run_in_parallel
from forgelake.sources.schemas import RAW_TABLES
from forgelake.sources.storage import write_text
from forgelake.sources.tables import create_local_df, locate_table
from forgelake.sources.workspace import Workspace

# Maps Spark types to warehouse column types. Unmapped types fall back to VARCHAR.
WAREHOUSE_TYPES = {
    "bigint": "NUMBER(18,0)",
    "int": "NUMBER(10,0)",
    "double": "FLOAT",
    "float": "FLOAT",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP_NTZ",
    "timestamp_ntz": "TIMESTAMP_NTZ",
    "string": "VARCHAR",
}


def get_column_definitions(schema: StructType) -> list[tuple[str, str]]:
    """Return the upper-case name and warehouse type of each column."""
    default_type = WAREHOUSE_TYPES["string"]
    return [
        (
            field.name.upper(),
            WAREHOUSE_TYPES.get(field.dataType.simpleString(), default_type),
        )
        for field in schema
    ]


def build_create_table_sql(table_name: str, schema: StructType) -> str:
    """Build a CREATE OR REPLACE TABLE statement for the given schema."""
    columns_sql = ",\n".join(
        f"  {_quote_identifier(name)} {warehouse_type}"
        for name, warehouse_type in get_column_definitions(schema)
    )
    return f"CREATE OR REPLACE TABLE {_quote_identifier(table_name.upper())} (\n{columns_sql}\n);\n"


def publish_ddl(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write `ddl/<table>.sql` for each raw table and return the column definitions.

    Schemas are inferred from the Parquet footers, so they match the files without scanning any rows.
    """
    workspace = Workspace(spark, work_dir)

    def write_table_ddl(table_name: str) -> list[tuple[str, int, str, str]]:
        schema = spark.read.parquet(locate_table(spark, data_dir, table_name)).schema
        write_text(
            spark,
            workspace.path("ddl", f"{table_name}.sql"),
            build_create_table_sql(table_name, schema),
        )
        numbered_columns = enumerate(get_column_definitions(schema), start=1)
        return [
            (table_name.upper(), ordinal, *column)
            for ordinal, column in numbered_columns
        ]

    return create_local_df(
        spark,
        [
            column
            for columns in run_in_parallel(spark, write_table_ddl, RAW_TABLES)
            for column in columns
        ],
        "table_name string, ordinal int, column_name string, warehouse_type string",
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
