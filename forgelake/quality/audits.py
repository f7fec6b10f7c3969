"""Raw table audits: composition, freshness, duplicates and completeness."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
    xxhash64,
)

from forgelake.functions.dates import hours_between, utc_timestamp_literal
from forgelake.functions.measures import coalesce_zero, total
from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.joins import lookup_join, materialize_for_size_estimate
from forgelake.sources.schemas import RECORD_KEYS
from forgelake.sources.tables import read_raw_tables, read_table

AUDIT_TIMESTAMP = datetime(2025, 6, 30, 12)


def contributor_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributor rows and contributions by type, to surface bots and unexpected types."""
    return (
        read_table(spark, data_dir, "raw_contributors")
        .groupBy("contributor_type")
        .agg(
            count("*").alias("row_count"),
            total("contributions").alias("total_contributions"),
        )
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    checked_at: datetime = AUDIT_TIMESTAMP,
    warn_after_hours: int = 24,
    error_after_hours: int = 72,
) -> DataFrame:
    """Classify each raw table as `pass`, `warn` or `error` by the time since its last ingestion.

    `checked_at` is passed in rather than read from the system clock, so reruns are deterministic.
    An empty table is reported as `error`.
    """
    last_ingested = {
        name: df.agg(F.max("ingested_at").alias("last_ingested_at"))
        for name, df in read_raw_tables(spark, data_dir).items()
    }
    age_hours = hours_between("last_ingested_at", utc_timestamp_literal(checked_at))
    status = (
        when(age_hours.isNull() | (age_hours > error_after_hours), "error")
        .when(age_hours > warn_after_hours, "warn")
        .otherwise("pass")
    )
    return union_with_source_tag(last_ingested, "table_name").withColumns(
        {"age_hours": age_hours, "status": status}
    )


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct snapshots (`sightings`) and versions of each duplicated record.

    More rows than snapshots suggests a duplicate load. More snapshots than versions suggests
    overlapping pages or redundant fetches. More than one version means the content changed.
    """
    digests = {
        table: _compute_row_digests(read_table(spark, data_dir, table), table)
        for table in RECORD_KEYS
    }
    key_columns = ["table_name", "record_key"]
    df = union_with_source_tag(digests, "table_name").withColumn(
        "key_hash", xxhash64(*key_columns)
    )
    # Most records are unique. Counting by a compact hash filters them out before wider shuffles.
    duplicate_hashes = materialize_for_size_estimate(
        df.groupBy("key_hash").count().where("count > 1").drop("count")
    )
    return (
        lookup_join(df, duplicate_hashes, ["key_hash"], "left_semi")
        .groupBy(*key_columns, "ingested_at", "digest")
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("sightings"),
            count_distinct("digest").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(col("row_count") > 1)
    )


def reconcile_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API-reported contributions with landed commits, per repository and login.

    `partial` means the commit history is incomplete, `excess` means the contributor list is stale,
    and `unlisted` means that list has no count for the login.
    """
    listed_counts = (
        read_table(spark, data_dir, "raw_contributors")
        .where(isnotnull("contributor_login"))
        .groupBy("repo_id", col("contributor_login").alias("login"))
        .agg(F.max("contributions").cast("bigint").alias("listed_contributions"))
    )
    landed_counts = (
        read_table(spark, data_dir, "raw_commits")
        .where(isnotnull("author_login"))
        .groupBy("repo_id", col("author_login").alias("login"))
        .agg(count_distinct("sha").alias("landed_commits"))
    )
    shortfall = col("listed_contributions") - coalesce_zero("landed_commits")
    status = (
        when(shortfall == 0, "complete")
        .when(shortfall > 0, "partial")
        .when(shortfall < 0, "excess")
        .otherwise("unlisted")
    )
    return listed_counts.join(landed_counts, ["repo_id", "login"], "full").withColumns(
        {"landed_commits": coalesce_zero("landed_commits"), "status": status}
    )


def _compute_row_digests(df: DataFrame, table: str) -> DataFrame:
    """Return each row's record key, ingestion time and 64-bit content hash.

    Digests are only compared between snapshots of the same record, so the collision probability
    does not grow with table size. Null flags are also hashed because `xxhash64` skips nulls.
    """
    key_columns = RECORD_KEYS[table]
    content_columns = [
        name for name in df.columns if name not in (*key_columns, "ingested_at")
    ]
    digest = xxhash64(*content_columns, *[isnull(name) for name in content_columns])
    record_key = concat_ws(":", *key_columns).alias("record_key")
    return df.select(record_key, "ingested_at", digest.alias("digest"))
