"""Links between commits and the pull requests and issues that they mention."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from forgelake.functions.text import extract_mentioned_numbers
from forgelake.models.current import (
    ISSUE,
    PULL_REQUEST,
    deduplicate_snapshots,
    read_current_items,
)
from forgelake.operators.joins import lookup_join
from forgelake.sources.tables import read_snapshots


def commit_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per commit and mentioned number (e.g. `#12`), with the matching item ids.

    Numbers with no match in the repository are kept with null ids. If several items share a
    number, the minimum id of each kind is returned. Numbers are extracted before deduplication to
    avoid shuffling commit messages.
    """
    commits = read_snapshots(spark, data_dir, "raw_commits").select(
        "repo_id",
        "sha",
        "ingested_at",
        "record_id",
        extract_mentioned_numbers("message").alias("numbers"),
    )
    mentions = deduplicate_snapshots(commits, "raw_commits").select(
        "repo_id", "sha", explode("numbers").alias("item_number")
    )

    def min_item_id(kind: str) -> Column:
        return F.min(when(col("item_kind") == kind, col("item_id")))

    join_keys = ["repo_id", "item_number"]
    items = (
        read_current_items(spark, data_dir)
        .groupBy(*join_keys)
        .agg(
            min_item_id(PULL_REQUEST).alias("pr_id"),
            min_item_id(ISSUE).alias("issue_id"),
        )
    )
    raw_mentions = commits.select("repo_id", explode("numbers").alias("item_number"))
    return lookup_join(mentions, items, join_keys, "left", weighed_on=raw_mentions)
