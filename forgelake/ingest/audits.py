"""Ingestion audits for rejected records, unresolved names and failed repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    when,
)

from forgelake.functions.measures import coalesce_zero
from forgelake.functions.payloads import parse_json_object
from forgelake.functions.text import split_full_name
from forgelake.ingest.entities import (
    ACTIVITY_ENTITIES,
    BAD_JSON,
    ENTITIES,
    MISSING_KEY,
    Entity,
)
from forgelake.ingest.landing import write_repo_lookup
from forgelake.ingest.screening import (
    get_accepted_records,
    classify_records,
    names_without_id,
    get_rejected_records,
    repo_id_lookup,
    validate_and_flatten,
)
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.operators.joins import lookup_join, materialize_for_size_estimate
from forgelake.session import run_in_parallel
from forgelake.sources.schemas import TEXT, build_struct
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table
from forgelake.sources.workspace import Workspace

RECORDS_PER_PAGE = 100


def ingest_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the records rejected by all five ingestion jobs to a single quarantine directory.

    Payloads are kept so records can be replayed once the cause is fixed. Rejection reasons, in
    order of precedence: `untracked`, `unknown_repo`, `bad_json`, `pull_request`, `missing_key`.
    """
    repo_lookup_df = materialize_for_size_estimate(repo_id_lookup(spark, data_dir))

    def get_entity_rejects(entity: Entity) -> DataFrame:
        return get_rejected_records(
            classify_records(
                entity, read_table(spark, data_dir, entity.api_table), repo_lookup_df
            )
        )

    rejected_df = union_with_source_tag(
        {entity.name: get_entity_rejects(entity) for entity in ENTITIES}, "entity"
    )
    return Workspace(spark, work_dir).write(rejected_df, "quarantine", "rejects")


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unresolved tracked name has no repository id, so the list can be corrected.

    The reason is `malformed`, `not_found` (by the API), `renamed` (to `returned_name`), or
    `not_loaded` (valid but not yet ingested).
    """
    unresolved_df = names_without_id(spark, data_dir).select("full_name")
    api_df = read_table(spark, data_dir, "api_repos")
    requested_df = api_df.withColumnRenamed("requested_name", "full_name")
    responses_df = (
        lookup_join(requested_df, unresolved_df, ["full_name"], "left_semi")
        .select(
            "*",
            parse_json_object("payload", build_struct(full_name=TEXT)).alias("answer"),
        )
        .where(isnotnull("answer.full_name"))
        .groupBy("full_name")
        .agg(max_by("answer.full_name", "record_id").alias("returned_name"))
    )
    owner, name = split_full_name(col("full_name"))
    reason = (
        when(owner.isNull(), "malformed")
        .when(isnull("returned_name"), "not_found")
        .when(col("returned_name") != col("full_name"), "renamed")
        .otherwise("not_loaded")
    )
    return unresolved_df.join(responses_df, "full_name", "left").select(
        "full_name",
        owner.alias("owner_part"),
        name.alias("name_part"),
        "returned_name",
        reason.alias("reason"),
    )


def land_valid_repos(
    entity: Entity, api_df: DataFrame, repo_lookup_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write rows for repositories with no invalid records and return the outcome per name."""
    validated_df = materialize(
        validate_and_flatten(entity, api_df, repo_lookup_df).drop("payload"),
        entity.name,
    )
    payload_error = col("payload_problem")
    counts_df = validated_df.groupBy(col("requested_name").alias("full_name")).agg(
        count("*").alias("records"),
        count_if(payload_error.isin(BAD_JSON, MISSING_KEY)).alias("bad_records"),
        count_if(payload_error.isNull()).alias("good_records"),
    )
    failed_repos_df = materialize_for_size_estimate(
        counts_df.where("bad_records > 0").selectExpr("full_name AS repo_full_name")
    )
    valid_df = lookup_join(
        get_accepted_records(entity, validated_df),
        failed_repos_df,
        ["repo_full_name"],
        "left_anti",
    )
    workspace.write(valid_df, "whole_repos", entity.raw_table)

    outcome = (
        when(isnull("repo_id"), "skipped")
        .when(col("bad_records") > 0, "failed")
        .otherwise("loaded")
    )
    return repo_lookup_df.join(counts_df, "full_name", "left").select(
        "full_name",
        lit(entity.name).alias("entity"),
        coalesce_zero("records").alias("records"),
        coalesce_zero("bad_records").alias("bad_records"),
        outcome.alias("outcome"),
        coalesce_zero(when(outcome == "loaded", col("good_records"))).alias(
            "rows_kept"
        ),
    )


def ingest_outcome_by_repo(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest each repository's records all-or-nothing and report the outcome per name and entity.

    This is a strict alternative to the standard ingestion jobs, for users who prefer skipping a
    repository to a partial load. One invalid record marks its repository `failed` for that entity
    without affecting others. Names without an id are `skipped`; the rest are `loaded`.
    """
    workspace = Workspace(spark, work_dir)
    repo_lookup_df = write_repo_lookup(repo_id_lookup(spark, data_dir), workspace)

    def land_entity(entity: Entity) -> DataFrame:
        api_df = read_table(spark, data_dir, entity.api_table)
        return land_valid_repos(entity, api_df, repo_lookup_df, workspace)

    return union_all(run_in_parallel(spark, land_entity, ACTIVITY_ENTITIES))


def fetch_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pagination to determine which repositories' lists were fetched completely.

    The API returns numbered pages, and only the last may be partial. A list has `gaps` if an
    earlier page is missing or partial, and is `open_ended` if its last page is full, since the
    fetcher may have stopped at its page limit. Otherwise it is `complete`.

    Records are deduplicated within each page by SHA, id or login, falling back to a hash of the
    full payload.
    """
    api_dfs = {
        entity.name: read_table(spark, data_dir, entity.api_table)
        for entity in ACTIVITY_ENTITIES
    }
    key_fields = parse_json_object(
        "payload", build_struct(sha=TEXT, id=TEXT, login=TEXT)
    )
    dedup_key = coalesce(
        "keys.sha", "keys.id", "keys.login", md5(concat_ws("", "payload"))
    )
    page_counts_df = (
        union_with_source_tag(api_dfs, "entity")
        .select("*", key_fields.alias("keys"))
        .groupBy("entity", "requested_name", "page")
        .agg(count_distinct(dedup_key).alias("records"))
    )
    is_numbered = col("page") > 0
    is_partial = col("records") < RECORDS_PER_PAGE
    pagination_stats_df = page_counts_df.groupBy("entity", "requested_name").agg(
        F.sum("records").alias("records"),
        F.max("page").alias("last_page"),
        (greatest(F.max("page"), lit(0)) - count_if(is_numbered)).alias(
            "missing_pages"
        ),
        (count_if(is_partial) - max_by(is_partial, "page").cast("int")).alias(
            "short_pages"
        ),
        max_by("records", "page").alias("last_page_records"),
    )
    status = (
        when(col("missing_pages") + col("short_pages") > 0, "gaps")
        .when(col("last_page_records") >= RECORDS_PER_PAGE, "open_ended")
        .otherwise("complete")
    )
    return pagination_stats_df.withColumn("status", status)
