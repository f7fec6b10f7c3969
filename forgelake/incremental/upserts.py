"""Upsert fetched batches into the current-state tables of pull requests and issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from forgelake.ingest.entities import ISSUES, PULL_REQUESTS, Entity
from forgelake.ingest.landing import land_entity
from forgelake.models.current import read_current
from forgelake.operators.ranking import latest_per_key
from forgelake.sources.schemas import RAW_TABLES, RECORD_KEYS, TEXT
from forgelake.sources.storage import materialize, scratch_scope
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace

UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def upsert_batch(table: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert landed rows that have a new key or were ingested no earlier than the existing row.

    The batch is deduplicated to the latest row per key, with ties broken by highest `record_id`.
    `origin` is relative to the table's first version, so reapplying the same batch is a no-op.
    """
    with scratch_scope(table.spark):
        existing_df = materialize(table.read(matching=batch_df), "stored")
        existing_metadata_df = existing_df.selectExpr(
            *table.keys, "ingested_at AS stored_at", "origin AS was"
        )
        origin = when(col("was").isin(UNCHANGED, UPDATED), UPDATED).otherwise(INSERTED)
        table.update(
            latest_per_key(batch_df, table.keys, ["ingested_at", "record_id"])
            .join(existing_metadata_df, table.keys, "left")
            .where(isnull("stored_at") | (col("ingested_at") >= col("stored_at")))
            .withColumn("origin", origin)
            .select(*existing_df.columns)
            .subtract(existing_df)
        )


def land_and_upsert(entity: Entity, data_dir: str, workspace: Workspace) -> DataFrame:
    """Land a batch and upsert it into `current/<entity>`, initialized from the raw table."""
    spark = workspace.spark
    schema = StructType(list(RAW_TABLES[entity.raw_table])).add("origin", TEXT)
    table_path = workspace.path("current", entity.name)
    table = KeyedTable(spark, table_path, schema, RECORD_KEYS[entity.raw_table])
    if not table.versions():
        initial_df = read_current(spark, data_dir, entity.raw_table)
        table.replace(initial_df.withColumn("origin", lit(UNCHANGED)))
    upsert_batch(table, land_entity(entity, data_dir, workspace))
    return table.read()


def upsert_pull_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert fetched pull requests into the current-state table (one row per pull request)."""
    return land_and_upsert(PULL_REQUESTS, data_dir, Workspace(spark, work_dir))


def upsert_issues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert fetched issues into the current-state table (one row per issue)."""
    return land_and_upsert(ISSUES, data_dir, Workspace(spark, work_dir))
