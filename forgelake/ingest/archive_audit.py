"""Line-level data quality audit of archived event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    forall,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from forgelake.functions.dates import parse_iso_timestamp
from forgelake.functions.payloads import parse_json_object
from forgelake.ingest.archive import EVENT_ENTITIES, extract_event_records
from forgelake.ingest.entities import BAD_JSON, MISSING_KEY
from forgelake.operators.frames import union_all
from forgelake.sources.schemas import BIGINT, TEXT, build_struct
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table

REPEATED = "repeated"
OTHER_TYPE = "other_type"
INCOMPLETE = "incomplete"
INTACT = "intact"

_ITEM_KEYS_SCHEMA = build_struct(id=BIGINT, number=BIGINT)
EVENT_AUDIT_SCHEMA = build_struct(
    id=BIGINT,
    type=TEXT,
    created_at=TEXT,
    repo=build_struct(id=BIGINT, name=TEXT),
    payload=build_struct(
        commits=ArrayType(build_struct(sha=TEXT)),
        pull_request=_ITEM_KEYS_SCHEMA,
        issue=_ITEM_KEYS_SCHEMA,
    ),
)


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive file's lines by category to identify corrupt and redelivered files.

    Each line gets the first matching category: `bad_json`; `missing_key` if it has no id, type,
    repository or timestamp; `repeated` if it duplicates an earlier event in any file;
    `other_type` if its type maps to no raw table; `incomplete` if its record or that record's key
    is missing; otherwise `intact`.
    """
    lines_df = materialize(
        _classify_lines(read_table(spark, data_dir, "archive_lines")), "lines"
    )
    is_event = ~col("verdict").isin(BAD_JSON, MISSING_KEY)
    first_line = min_by(struct("file_name", col("verdict").alias("first")), "line_id")
    first_occurrences_df = (
        lines_df.where(is_event)
        .groupBy("id")
        .agg(first_line.alias("line"))
        .select("line.*")
    )
    return (
        union_all([lines_df.select("file_name", "verdict"), first_occurrences_df])
        .groupBy("file_name")
        .agg(
            count("verdict").alias("total_lines"),
            *(
                count_if(col("verdict") == name).alias(name)
                for name in (BAD_JSON, MISSING_KEY)
            ),
            (count_if(is_event) - count("first")).alias(REPEATED),
            *(
                count_if(col("first") == name).alias(name)
                for name in (OTHER_TYPE, INCOMPLETE, INTACT)
            ),
        )
    )


def _classify_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line's event `id` and category (`verdict`), without checking for duplicates."""
    is_missing_key = expr(
        "id IS NULL OR type IS NULL OR repo.id IS NULL OR repo.name IS NULL"
    )
    category = when(col("damaged"), BAD_JSON)
    category = category.when(
        is_missing_key | parse_iso_timestamp(col("created_at")).isNull(), MISSING_KEY
    )
    for event_type, entity in EVENT_ENTITIES.items():
        required_values = concat(
            *(extract_event_records(entity)[key] for key in entity.required)
        )
        completeness = when(forall(required_values, isnotnull), INTACT).otherwise(
            INCOMPLETE
        )
        category = category.when(col("type") == event_type, completeness)
    return (
        lines_df.select(
            "*", parse_json_object("line", EVENT_AUDIT_SCHEMA).alias("event")
        )
        .select("line_id", "file_name", isnull("event").alias("damaged"), "event.*")
        .select(
            "line_id",
            "file_name",
            "id",
            category.otherwise(OTHER_TYPE).alias("verdict"),
        )
    )
