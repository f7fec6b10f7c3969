"""Validate fetched records and classify each as landed or rejected, with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forgelake.functions.payloads import parse_json_object
from forgelake.ingest.entities import REPOS, Entity
from forgelake.operators.frames import union_all
from forgelake.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_for_size_estimate,
)
from forgelake.sources.schemas import RAW_TABLES
from forgelake.sources.tables import read_table

UNTRACKED = "untracked"
UNKNOWN_REPO = "unknown_repo"

LANDED = "landed"
REJECTED = "rejected"

NAME_JOIN_KEY = ["requested_name"]


def build_repo_lookup(
    tracked_repos: DataFrame, repos: DataFrame | None = None
) -> DataFrame:
    """Map each distinct tracked `full_name` to its `repo_id`, or null if no repository matches.

    A name used by several repositories resolves to the most recently ingested one, with ties broken
    by highest id. Names must match exactly. Omit `repos` if no repository has been ingested yet.
    """
    names = tracked_repos.select("full_name")
    if repos is None:
        return names.distinct().withColumn("repo_id", lit(None).cast("bigint"))
    candidates = repos.select(
        "full_name", struct("ingested_at", "repo_id").alias("bearer")
    )
    return (
        union_all([names, candidates])
        .groupBy("full_name")
        .agg(
            bool_or(isnull("bearer")).alias("tracked"), F.max("bearer").alias("bearer")
        )
        .where("tracked")
        .select("full_name", "bearer.repo_id")
    )


def repo_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repository id assigned to records fetched under each tracked name."""
    return build_repo_lookup(
        read_table(spark, data_dir, "tracked_repos"),
        read_table(spark, data_dir, "raw_repos"),
    )


def names_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `repo_id_lookup` rows with a null id. Records for these names are skipped."""
    return materialize_for_size_estimate(
        repo_id_lookup(spark, data_dir).where(isnull("repo_id"))
    )


def classify_records(
    entity: Entity, fetched: DataFrame, repo_lookup: DataFrame
) -> DataFrame:
    """Add the parsed `record` and the validation `outcome` to each fetched record.

    The `reason` for a rejected record is its `name_problem` if set, else its `payload_problem`.
    """
    parsed = _with_name_error(entity, fetched, repo_lookup).select(
        "*", parse_json_object("payload", entity.record_schema).alias("record")
    )
    payload_error = entity.problem(col("record"))
    reason = coalesce("name_problem", payload_error)
    outcome = when(reason.isNull(), LANDED).otherwise(REJECTED)
    return parsed.withColumns(
        {"payload_problem": payload_error, "reason": reason, "outcome": outcome}
    )


def validate_and_flatten(
    entity: Entity, fetched: DataFrame, repo_lookup: DataFrame
) -> DataFrame:
    """Validate each fetched record and flatten it to the raw table's columns.

    Only rejected records keep their `payload`. Repository ids are joined last, so that a lookup
    table too large to broadcast causes a shuffle of flattened rows rather than raw JSON.
    """
    raw_columns = entity.raw_columns(
        col("record"),
        repo_id=lit(None),
        repo_full_name=col("requested_name"),
        ingested_at=col("fetched_at"),
    )
    payload = when(isnotnull("reason"), col("payload")).alias("payload")
    flat = classify_records(entity, fetched, repo_lookup).select(
        "record_id",
        "requested_name",
        "reason",
        "payload_problem",
        payload,
        *raw_columns,
        "outcome"
    )
    if entity is REPOS:
        return flat
    ids = repo_lookup.selectExpr("full_name AS requested_name", "repo_id")
    with_ids = lookup_join(
        flat.drop("repo_id"), ids, NAME_JOIN_KEY, "left", weighed_on=fetched
    )
    return with_ids.select(*flat.columns)


def get_accepted_records(entity: Entity, validated: DataFrame) -> DataFrame:
    """Return accepted rows with the raw table's columns followed by the source `record_id`."""
    columns = [*RAW_TABLES[entity.raw_table].names, "record_id"]
    return validated.where(col("outcome") == LANDED).select(*columns)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected records with their rejection reason and original payload."""
    columns = ["record_id", "requested_name", "reason", "payload"]
    return validated.where(col("outcome") == REJECTED).select(*columns)


def _with_name_error(
    entity: Entity, fetched: DataFrame, repo_lookup: DataFrame
) -> DataFrame:
    """Add `name_problem`, the validation error for the requested name, or null if it is valid.

    A lookup table too large to broadcast is joined to the distinct names only. The invalid names
    are usually few enough to broadcast, which avoids shuffling the payloads.
    """
    lookup = repo_lookup.selectExpr(
        "full_name AS requested_name", "repo_id IS NOT NULL AS has_id"
    )
    error = when(isnull("has_id"), UNTRACKED)
    if entity is not REPOS:
        error = error.when(~col("has_id"), UNKNOWN_REPO)

    def validate_names(df: DataFrame, names: DataFrame) -> DataFrame:
        return (
            df.join(names, NAME_JOIN_KEY, "left")
            .withColumn("name_problem", error)
            .drop("has_id")
        )

    if fits_broadcast(lookup):
        return validate_names(fetched, broadcast(lookup))
    invalid_names = validate_names(
        fetched.select(*NAME_JOIN_KEY).distinct(), lookup
    ).dropna(subset="name_problem")
    return lookup_join(
        fetched, materialize_for_size_estimate(invalid_names), NAME_JOIN_KEY, "left"
    )
