"""Data issues that distort model metrics but pass the data tests or are masked by their totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from forgelake.functions.dates import hours_between, utc_timestamp_literal
from forgelake.models.current import (
    COMMIT,
    ISSUE,
    PULL_REQUEST,
    read_current,
    read_current_items,
)
from forgelake.models.facts import with_multiplicity
from forgelake.models.registry import plan_model
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.sources.schemas import RECORD_KEYS
from forgelake.sources.tables import read_table

# Commit timestamps before this date indicate an unset system clock.
MIN_COMMIT_TIMESTAMP = datetime(1980, 1, 1)

# The source staging model and record key column for each fact table.
FACT_SOURCE_KEYS = {
    "fct_commits": ("stg_commits", "commit_id"),
    "fct_pull_requests": ("stg_pull_requests", "pr_id"),
    "fct_issues": ("stg_issues", "issue_id"),
}


def timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with invalid timestamps by repository, record kind and anomaly.

    A single commit dated 1970 inflates a repository's `active_days` by over 50 years, and an item
    resolved before it was opened lowers the mean resolution time. Only the latest snapshot of each
    record is checked. A record can have multiple anomalies.
    """
    committed_at = col("committed_at")
    state = col("state")
    commit_anomalies = _find_anomalies(
        read_current(spark, data_dir, "raw_commits"),
        lit(COMMIT),
        undated=committed_at.isNull(),
        clock_unset=committed_at < utc_timestamp_literal(MIN_COMMIT_TIMESTAMP),
        dated_after_landing=committed_at > col("ingested_at"),
    )
    item_anomalies = _find_anomalies(
        read_current_items(spark, data_dir),
        col("item_kind"),
        undated=isnull("created_at"),
        dated_after_landing=col("created_at") > col("ingested_at"),
        resolved_before_opened=least("closed_at", "merged_at") < col("created_at"),
        merged_but_not_closed=isnotnull("merged_at") & isnull("closed_at"),
        open_with_closing_time=(state == "open") & isnotnull("closed_at"),
        closed_without_closing_time=(state == "closed") & isnull("closed_at"),
    )
    return (
        union_all([commit_anomalies, item_anomalies])
        .groupBy(*item_anomalies.columns)
        .agg(count("*").alias("records"))
    )


def stale_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pull requests and issues whose last ingested snapshot lacks the newest `updated_at`.

    This is caused by a stale API cache. The models order by ingestion time, so they show
    `shown_state` even though `freshest_state` is available. Refetching these items fixes it.
    """

    def get_latest_versions(table: str) -> DataFrame:
        (key,) = RECORD_KEYS[table]
        by_item = read_table(spark, data_dir, table).groupBy(col(key).alias("item_id"))
        return by_item.agg(
            F.max(struct("ingested_at", "updated_at", "state", "repo_id")).alias(
                "shown"
            ),
            F.max(struct("updated_at", "ingested_at", "state")).alias("freshest"),
        )

    versions_by_kind = {
        PULL_REQUEST: get_latest_versions("raw_pull_requests"),
        ISSUE: get_latest_versions("raw_issues"),
    }
    return (
        union_with_source_tag(versions_by_kind, "item_kind")
        .where("shown.updated_at < freshest.updated_at")
        .select(
            "item_kind",
            "item_id",
            "shown.repo_id",
            col("shown.state").alias("shown_state"),
            col("freshest.state").alias("freshest_state"),
            hours_between("shown.updated_at", "freshest.updated_at").alias(
                "hours_behind"
            ),
        )
    )


def fact_inflation_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rollup overcounting where a repository has more fact rows than distinct records.

    Excess rows are split by cause: `from_repeated_records` counts duplicate ingestions, and
    `from_repeated_repo` counts join fan-out from a repository with multiple snapshots.
    """
    staging_counts = {
        fact: plan_model(spark, data_dir, staging_model)
        .groupBy("repo_id")
        .agg(count("*").alias("staged_rows"), count_distinct(key).alias("records"))
        for fact, (staging_model, key) in FACT_SOURCE_KEYS.items()
    }
    fact_rows = col("staged_rows") * col("copies")
    return (
        with_multiplicity(
            union_with_source_tag(staging_counts, "model"),
            plan_model(spark, data_dir, "stg_repos"),
        )
        .where(fact_rows > col("records"))
        .select(
            "model",
            "repo_id",
            "records",
            fact_rows.alias("fact_rows"),
            (col("staged_rows") - col("records")).alias("from_repeated_records"),
            (fact_rows - col("staged_rows")).alias("from_repeated_repo"),
            try_divide(fact_rows, "records").alias("inflation"),
        )
    )


def _find_anomalies(
    df: DataFrame, record_kind: Column, **conditions: Column
) -> DataFrame:
    """Return one row per record and matching condition, with the condition name as `anomaly`."""
    anomalies = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.select(
        "repo_id", record_kind.alias("record_kind"), explode(anomalies).alias("anomaly")
    )
