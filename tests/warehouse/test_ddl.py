from pathlib import Path

from pyspark.sql.types import StructType

from forgelake.sources.schemas import RAW_TABLES
from forgelake.warehouse.ddl import build_create_table_sql, publish_ddl


def test_maps_spark_types_with_varchar_fallback(spark):
    schema = StructType.fromDDL(
        'a long, b int, c float, d boolean, e timestamp, `f"` array<int>'
    )
    assert build_create_table_sql("t", schema).splitlines() == [
        'CREATE OR REPLACE TABLE "T" (',
        '  "A" NUMBER(18,0),',
        '  "B" NUMBER(10,0),',
        '  "C" FLOAT,',
        '  "D" BOOLEAN,',
        '  "E" TIMESTAMP_NTZ,',
        '  "F""" VARCHAR',
        ");",
    ]


def test_writes_one_ddl_file_per_table(spark, empty_dir, work_dir):
    publish_ddl(spark, empty_dir, work_dir)
    for table, schema in RAW_TABLES.items():
        assert Path(
            work_dir, "ddl", f"{table}.sql"
        ).read_text() == build_create_table_sql(table, schema)
