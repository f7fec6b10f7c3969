"""Backfill the stored commits, pull requests and issues from the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from forgelake.ingest.archive import (
    EVENT_ENTITIES,
    extract_event_observations,
    validate_events,
)
from forgelake.ingest.entities import COMMITS
from forgelake.ingest.screening import UNTRACKED
from forgelake.models.current import read_current
from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.joins import lookup_join, split_by_key_filter
from forgelake.operators.ranking import latest_per_key
from forgelake.session import run_in_parallel, session_options
from forgelake.sources.schemas import RAW_TABLES, RECORD_KEYS, TEXT
from forgelake.sources.storage import (
    materialize,
    scratch_scope,
    get_partition_split_options,
)
from forgelake.sources.tables import read_table
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace

ADDED, REPLACED, KEPT, UNARCHIVED = ORIGINS = (
    "added",
    "replaced",
    "kept",
    "unarchived",
)


def backfill_from_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the archive into the `current/backfilled_<entity>` tables and return counts by origin.

    Each table is initialized with the latest raw row per record. From the archive, only each
    record's latest event under a tracked repository name is used. Malformed lines and records from
    untracked repositories are written to `quarantine/`. The merge is idempotent.
    """
    workspace = Workspace(spark, work_dir)
    tracked_df = read_table(spark, data_dir, "tracked_repos").toDF("repo_full_name")

    def backfill_entity(event_type: str) -> tuple[str, KeyedTable]:
        entity = EVENT_ENTITIES[event_type]
        schema = StructType(list(RAW_TABLES[entity.raw_table])).add("origin", TEXT)
        table_path = workspace.path("current", f"backfilled_{entity.name}")
        keys = RECORD_KEYS[entity.raw_table]
        table = KeyedTable(spark, table_path, schema, keys, bucketed=False, unique=True)
        if not table.versions():
            initial_df = read_current(spark, data_dir, entity.raw_table)
            table.replace(initial_df.withColumn("origin", lit(UNARCHIVED)))

        observations_df = extract_event_observations(events_df, event_type)
        rejected_df = lookup_join(
            observations_df, untracked_df, tracked_df.columns, "left_semi"
        )
        workspace.write(
            rejected_df.withColumn("reason", lit(UNTRACKED)), "quarantine", entity.name
        )
        merge_history(
            table,
            lookup_join(observations_df, untracked_df, tracked_df.columns, "left_anti"),
        )
        return entity.name, table

    with scratch_scope(spark):
        events_df = validate_events(
            read_table(spark, data_dir, "archive_lines"), workspace
        )
        # Join only the distinct names, so a large tracked list does not force a shuffle of records.
        archive_repos_df = (
            events_df.where("placed")
            .selectExpr("repo.name AS repo_full_name")
            .distinct()
        )
        untracked_df = materialize(
            archive_repos_df.join(tracked_df, tracked_df.columns, "left_anti"),
            "untracked",
        )
        # Each task sorts the events it reads, so the input split size determines its memory usage.
        with session_options(
            spark, get_partition_split_options(spark, len(EVENT_ENTITIES))
        ):
            tables = run_in_parallel(spark, backfill_entity, EVENT_ENTITIES)
    counts_by_entity = {
        name: _count_by_origin(table.read(), name == COMMITS.name)
        for name, table in tables
    }
    return union_with_source_tag(counts_by_entity, "entity")


def merge_history(table: KeyedTable, observations_df: DataFrame) -> None:
    """Upsert archived records: insert new keys and replace rows that have a newer archived version.

    Commits are immutable, so they are insert-only. `origin` is relative to the table's first version.
    """
    columns = table.schema.names[:-1]
    order_columns = dict.fromkeys(["ingested_at", "event_id", *columns])
    archived_df = latest_per_key(observations_df, table.keys, list(order_columns))
    archived_df = archived_df.select(*table.keys, struct(*columns).alias("new"))
    # The join below is exact, so an approximate filter suffices and stored rows shuffle only once.
    existing_df, _ = split_by_key_filter(
        table.read(), observations_df.to(table.schema), table.keys
    )
    existing_df = existing_df.select(
        *table.keys, struct(*columns).alias("old"), "origin"
    )

    is_newer = lit(False)
    if "updated_at" in columns:
        is_newer = expr(
            "coalesce(new.updated_at > old.updated_at, new.updated_at IS NOT NULL)"
        )
    previous_origin = coalesce("origin", lit(ADDED))
    origin = when(previous_origin == ADDED, ADDED).when(
        is_newer | (previous_origin == REPLACED), REPLACED
    )
    use_archived = isnull("old") | is_newer
    merged_row = when(use_archived, col("new")).otherwise(col("old"))
    table.update(
        archived_df.join(existing_df, table.keys, "left")
        .where(use_archived | (previous_origin == UNARCHIVED))
        .select(merged_row.alias("row"), origin.otherwise(KEPT).alias("origin"))
        .select("row.*", "origin")
    )


def _count_by_origin(df: DataFrame, is_commit_table: bool) -> DataFrame:
    return df.groupBy("repo_id").agg(
        *(count_if(col("origin") == origin).alias(origin) for origin in ORIGINS),
        count("*").alias("total_records"),
        count(lit(None) if is_commit_table else "closed_at").alias("closed_records"),
        F.min("committed_at" if is_commit_table else "created_at").alias("earliest_at"),
    )
