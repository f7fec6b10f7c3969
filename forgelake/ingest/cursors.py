"""Compute incremental fetch cursors so the next fetch requests only changed records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from forgelake.functions.dates import HISTORY_START, utc_timestamp_literal
from forgelake.ingest.screening import repo_id_lookup
from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.joins import lookup_join
from forgelake.sources.tables import read_table

# Timestamp column the API can filter each entity by. Contributor lists are always fetched in full.
CURSOR_COLUMNS = {
    "commits": "committed_at",
    "pull_requests": "updated_at",
    "issues": "updated_at",
}


def fetch_cursors(
    spark: SparkSession,
    data_dir: str,
    overlap_days: int = 14,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Return the `since` timestamp for the next fetch of each tracked name and entity.

    The cursor is the high-water mark of ingested changes minus an overlap for late-arriving records,
    and is never before `history_start`. Changes dated after their ingestion time indicate clock skew
    and are ignored; otherwise the fetch would skip everything up to that date.
    """
    change_dfs = {
        entity: read_table(spark, data_dir, f"raw_{entity}")
        .where(col(cursor_col) <= col("ingested_at"))
        .select("repo_id", col(cursor_col).alias("changed_at"))
        for entity, cursor_col in CURSOR_COLUMNS.items()
    }
    watermarks_df = (
        union_with_source_tag(change_dfs, "entity")
        .groupBy("repo_id", "entity")
        .agg(F.max("changed_at").alias("newest_change_at"))
    )
    entities = explode(lit(list(CURSOR_COLUMNS)))
    repo_entities_df = repo_id_lookup(spark, data_dir).withColumn("entity", entities)
    resume_at = col("newest_change_at") - lit(timedelta(days=overlap_days))
    return lookup_join(
        repo_entities_df, watermarks_df, ["repo_id", "entity"], "left"
    ).withColumn("since", greatest(resume_at, utc_timestamp_literal(history_start)))
