"""Backlog size and aging reports for each repository."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from forgelake.functions.dates import add_weeks, days_between, week_start
from forgelake.models.current import read_current, read_current_items

REPORT_DATE = date(2025, 6, 30)
IDLE_THRESHOLD_DAYS = 90


def issue_backlog_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's open issues at the end of each week, from first to last event.

    A close time earlier than the creation time is clamped to it, so the backlog is never negative.
    Weeks without events are gap-filled by carrying the previous backlog forward.
    """
    clamped_closed_at = when(
        isnotnull("closed_at"), greatest("created_at", "closed_at")
    )
    weekly_counts = (
        read_current(spark, data_dir, "raw_issues")
        .where(isnotnull("created_at"))
        .select(
            "repo_id",
            posexplode(array("created_at", clamped_closed_at)).alias("closing", "at"),
        )
        .where(isnotnull("at"))
        .groupBy("repo_id", week_start("at").alias("week"))
        .agg(
            F.sum(1 - col("closing")).alias("opened"), F.sum("closing").alias("closed")
        )
    )
    repo_window = Window.partitionBy("repo_id").orderBy("week")
    weeks_to_next = (days_between("week", lead("week").over(repo_window)) / 7).cast(
        "int"
    )
    gap_filled_df = weekly_counts.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(repo_window),
            "length": coalesce(weeks_to_next, lit(1)),
        }
    ).withColumn("step", explode(sequence(lit(0), col("length") - 1)))
    is_gap_week = col("step") > 0
    return gap_filled_df.select(
        "repo_id",
        add_weeks("week", col("step")).alias("week_start"),
        when(is_gap_week, 0).otherwise(col("opened")).alias("opened"),
        when(is_gap_week, 0).otherwise(col("closed")).alias("closed"),
        "backlog",
    )


def open_item_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Bucket each repository's open pull requests and issues by age, with idle and oldest items.

    An item is open if it has a creation time but no close or merge time; the `state` column is not
    trusted. An item is idle if it has not been updated for 90 days or more.
    """
    as_of_date = lit(report_date)
    age_days = days_between("created_at", as_of_date)
    idle_days = days_between(coalesce("updated_at", "created_at"), as_of_date)
    return (
        read_current_items(spark, data_dir)
        .where(isnotnull("created_at") & isnull("closed_at") & isnull("merged_at"))
        .groupBy("repo_id", "item_kind")
        .agg(
            count("*").alias("open_items"),
            count_if(age_days < 30).alias("under_30_days"),
            count_if(age_days.between(30, 179)).alias("from_30_to_179_days"),
            count_if(age_days >= 180).alias("from_180_days"),
            count_if(idle_days >= IDLE_THRESHOLD_DAYS).alias("idle_items"),
            F.min(struct("created_at", "item_id"))["item_id"].alias("oldest_item_id"),
            F.max(age_days).alias("oldest_age_days"),
        )
    )
