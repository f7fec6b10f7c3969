"""Label dimension and the issue-to-label bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
)

from forgelake.functions.dates import hours_between
from forgelake.functions.text import split_list
from forgelake.models.current import read_current
from forgelake.sources.workspace import ANALYTICS, Workspace


def dim_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explode each issue's delimited label string so issues can be filtered and counted by label.

    Publishes `bridge_issue_labels`, with one row per current issue and label, and `dim_labels`,
    which is returned. Labels that differ only in case or surrounding spaces are merged.
    """
    workspace = Workspace(spark, work_dir)
    issue_labels = read_current(spark, data_dir, "raw_issues").select(
        "issue_id",
        explode(split_list("labels")).alias("label"),
        "repo_id",
        isnotnull("closed_at").alias("is_closed"),
        hours_between("created_at", "closed_at").alias("hours_to_close"),
    )
    bridge = workspace.publish_table(issue_labels, ANALYTICS, "bridge_issue_labels")
    labels = bridge.groupBy("label").agg(
        count("*").alias("total_issues"),
        count_distinct("repo_id").alias("total_repos"),
        count_if("is_closed").alias("closed_issues"),
        avg("hours_to_close").alias("avg_hours_to_close"),
    )
    return workspace.publish_table(labels, ANALYTICS, "dim_labels")
