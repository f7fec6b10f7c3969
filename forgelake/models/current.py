"""Raw tables deduplicated to the latest snapshot of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.operators.frames import union_with_source_tag
from forgelake.operators.ranking import latest_per_key
from forgelake.sources.schemas import RECORD_KEYS
from forgelake.sources.tables import read_snapshots

COMMIT = "commit"
PULL_REQUEST = "pull_request"
ISSUE = "issue"


def deduplicate_snapshots(df: DataFrame, table: str) -> DataFrame:
    """Keep the most recently ingested row per record, breaking ties by highest `record_id`."""
    return latest_per_key(df, RECORD_KEYS[table], ["ingested_at", "record_id"]).drop(
        "record_id"
    )


def read_current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and deduplicate a raw table. Only the columns that a query uses are shuffled."""
    return deduplicate_snapshots(read_snapshots(spark, data_dir, table), table)


def read_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of current pull requests and issues, tagged with `item_kind`.

    Ids and numbers are renamed to `item_id` and `item_number`. Columns missing from one source are
    filled with null.
    """
    pull_requests = read_current(
        spark, data_dir, "raw_pull_requests"
    ).withColumnsRenamed({"pr_id": "item_id", "pr_number": "item_number"})
    issues = read_current(spark, data_dir, "raw_issues").withColumnsRenamed(
        {"issue_id": "item_id", "issue_number": "item_number"}
    )
    return union_with_source_tag(
        {PULL_REQUEST: pull_requests, ISSUE: issues}, "item_kind"
    )


def read_current_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `activity_kind`, repository and author for current commits, pull requests and issues."""
    tables = {
        COMMIT: "raw_commits",
        PULL_REQUEST: "raw_pull_requests",
        ISSUE: "raw_issues",
    }
    dfs_by_kind = {
        kind: read_current(spark, data_dir, table).select("repo_id", "author_login")
        for kind, table in tables.items()
    }
    return union_with_source_tag(dfs_by_kind, "activity_kind")


def read_current_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per `repo_id` with the `primary_language` from its latest snapshot."""
    repos = read_current(spark, data_dir, "raw_repos")
    return repos.select("repo_id", col("language").alias("primary_language"))
