"""Backfill the raw tables from an event archive.

An API fetch returns only the latest few pages of each list. An event archive holds the full history
as JSON Lines files, optionally compressed, in any directory layout. Each line is one event:

    {"id": "41", "type": "PushEvent", "created_at": "2025-01-31T10:30:00Z",
     "repo": {"id": 7, "name": "owner/name"}, "payload": {"commits": [...]}}

A `PushEvent` contains a `commits` list, a `PullRequestEvent` a `pull_request` and an
`IssuesEvent` an `issue`, each with the same schema as an API record. Every record becomes a
snapshot row in its raw table, timestamped with the event time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
    isnull,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType

from forgelake.functions.dates import parse_iso_timestamp
from forgelake.functions.payloads import parse_json_object
from forgelake.ingest.entities import (
    BAD_JSON,
    COMMITS,
    ISSUES,
    MISSING_KEY,
    PULL_REQUESTS,
    Entity,
)
from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.ranking import latest_per_key
from forgelake.session import run_in_parallel, session_options
from forgelake.sources.schemas import BIGINT, RECORD_KEYS, TEXT, build_struct
from forgelake.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    CONCURRENT_WRITER_OPTIONS,
    materialize_partitioned,
)
from forgelake.sources.workspace import RAW, Workspace

EVENT_SCHEMA = build_struct(
    id=TEXT,
    type=TEXT,
    created_at=TEXT,
    repo=build_struct(id=BIGINT, name=TEXT),
    payload=build_struct(
        commits=ArrayType(COMMITS.record_schema),
        pull_request=PULL_REQUESTS.record_schema,
        issue=ISSUES.record_schema,
    ),
)

EVENT_ENTITIES = {
    "PushEvent": COMMITS,
    "PullRequestEvent": PULL_REQUESTS,
    "IssuesEvent": ISSUES,
}


def ingest_archive(
    spark: SparkSession, archive_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest all event files under `archive_dir` and report history coverage per repository."""
    lines_df = spark.read.text(archive_dir, recursiveFileLookup=True).toDF("line")
    tables = land_events(lines_df.where(trim("line") != ""), Workspace(spark, work_dir))
    return summarize_history_coverage(tables)


def land_events(lines_df: DataFrame, workspace: Workspace) -> dict[str, DataFrame]:
    """Overwrite the commit, pull request and issue tables in the `raw` namespace from event lines.

    Archives overlap, and several events can update a record in the same second. Snapshots are
    deduplicated by record key and timestamp, keeping the highest event id, so the latest snapshot
    is unambiguous.

    Other event types are ignored. A line that is malformed or contains an invalid record is copied
    to `quarantine/events.parquet` with the reason; its valid records are still ingested. Returns
    the three tables.
    """
    events_df = validate_events(lines_df, workspace)

    def land_event_type(event_type: str) -> tuple[str, DataFrame]:
        table_name = EVENT_ENTITIES[event_type].raw_table
        snapshots_df = extract_event_observations(events_df, event_type)
        dedup_keys = [*RECORD_KEYS[table_name], "ingested_at"]
        deduped_df = latest_per_key(
            snapshots_df, dedup_keys, snapshots_df.drop(*dedup_keys).columns
        ).drop("event_id")
        return table_name, workspace.publish_table(deduped_df, RAW, table_name)

    return dict(run_in_parallel(workspace.spark, land_event_type, EVENT_ENTITIES))


def validate_events(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse and materialize the events, and quarantine lines that fail any validation check.

    Events are partitioned by type and rejection status so each step reads only what it needs.
    """
    parsed_df = _parse_events(lines_df).withColumn("rejected", isnotnull("reason"))
    with session_options(workspace.spark, CONCURRENT_WRITER_OPTIONS):
        events_df = materialize_partitioned(
            parsed_df, "events", ["type", "rejected"], HIGH_COMPRESSION_CODEC
        )
    workspace.write(
        events_df.where("rejected").select("reason", "line"), "quarantine", "events"
    )
    return events_df.drop("rejected")


def extract_event_observations(events_df: DataFrame, event_type: str) -> DataFrame:
    """Return `event_id` and the raw columns of each valid record in validated events of one type."""
    entity = EVENT_ENTITIES[event_type]
    columns = entity.raw_columns(
        col("record"),
        repo_id=col("repo.id"),
        repo_full_name=col("repo.name"),
        ingested_at=col("happened_at"),
    )
    return (
        events_df.where((col("type") == event_type) & col("placed"))
        .withColumn("record", explode(extract_event_records(entity)))
        .where(entity.problem(col("record")).isNull())
        .select("event_id", *columns)
    )


def summarize_history_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Return snapshot count, distinct record count and time range per raw table and repository."""
    coverage_dfs = {
        name: df.groupBy("repo_id").agg(
            count("*").alias("sightings"),
            count_distinct(*RECORD_KEYS[name]).alias("records"),
            F.min("ingested_at").alias("first_event_at"),
            F.max("ingested_at").alias("last_event_at"),
        )
        for name, df in tables.items()
    }
    return union_with_source_tag(coverage_dfs, "table_name")


def extract_event_records(entity: Entity) -> Column:
    """Return an array column of the entity's records in an event payload."""
    if entity is COMMITS:
        return col("payload.commits")
    return array("payload.pull_request" if entity is PULL_REQUESTS else "payload.issue")


def _parse_events(lines_df: DataFrame) -> DataFrame:
    """Parse events, dropping unsupported types. `placed` flags those with a repo and timestamp."""
    parsed_df = lines_df.select(
        "line", parse_json_object("line", EVENT_SCHEMA).alias("event")
    )
    events_df = parsed_df.select(
        "line",
        isnull("event").alias("damaged"),
        col("event.id").try_cast("bigint").alias("event_id"),
        "event.type",
        "event.repo",
        "event.payload",
        parse_iso_timestamp(col("event.created_at")).alias("happened_at"),
    ).where(isnull("type") | col("type").isin(*EVENT_ENTITIES))

    has_repo_and_timestamp = (
        isnotnull("repo.id") & isnotnull("repo.name") & isnotnull("happened_at")
    )
    reason = when(col("damaged"), BAD_JSON).when(
        isnull("type") | ~has_repo_and_timestamp, MISSING_KEY
    )
    for event_type, entity in EVENT_ENTITIES.items():
        records = extract_event_records(entity)
        first_error = array_min(transform(records, entity.problem))
        record_error = when(forall(records, isnotnull), first_error).otherwise(
            MISSING_KEY
        )
        reason = reason.when(col("type") == event_type, record_error)
    return events_df.withColumns(
        {
            "placed": has_repo_and_timestamp,
            "reason": reason,
            "line": when(reason.isNotNull(), col("line")),
        }
    )
