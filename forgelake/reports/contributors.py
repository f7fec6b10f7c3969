"""Contributor reports: cohort retention, bus factor and bot activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from forgelake.functions.dates import month_index, month_start
from forgelake.functions.measures import total
from forgelake.functions.text import is_human_login
from forgelake.models.current import read_current, read_current_activity
from forgelake.operators.histograms import with_cumulative_weight
from forgelake.operators.joins import aggregate_lookup_join
from forgelake.sources.tables import read_table


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of human authors, in cohorts by the month of their first commit."""
    active_months = (
        read_table(spark, data_dir, "raw_commits")
        .where(is_human_login("author_login") & isnotnull("committed_at"))
        .select("author_login", month_start("committed_at").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("author_login"))
        )
    )
    months_since = month_index("month") - month_index("cohort_month")
    # Every author is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_authors") / col("cohort_size"))
    )


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of authors covering over half of each repository's human commits.

    Authors with equal commit counts are grouped into one tier. A repository with n commits has at
    most about sqrt(2n) tiers, and only the tiers are sorted.
    """
    tiers = (
        read_current(spark, data_dir, "raw_commits")
        .where(is_human_login("author_login"))
        .groupBy("repo_id", "author_login")
        .agg(count("*").alias("commits_each"))
        .groupBy("repo_id", "commits_each")
        .agg(count("*").alias("people"), F.min("author_login").alias("first_login"))
    )
    tier_commits = col("commits_each") * col("people")
    majority_threshold = floor(col("total_weight") / 2) + 1
    commits_needed = majority_threshold - (col("weight_so_far") - tier_commits)
    authors_needed = least(ceil(commits_needed / col("commits_each")), col("people"))
    return (
        with_cumulative_weight(tiers, ["repo_id"], desc("commits_each"), tier_commits)
        .groupBy("repo_id")
        .agg(
            F.sum(tier_commits).alias("total_commits"),
            F.sum("people").alias("authors"),
            F.sum(when(commits_needed > 0, authors_needed)).alias("bus_factor"),
            max_by("first_login", "commits_each").alias("top_author"),
            (F.max("commits_each") / F.sum(tier_commits)).alias("top_author_share"),
        )
    )


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's commits, pull requests and issues by human, bot and unknown authors.

    A login is classified as a bot by its name, or if any repository's contributor list gives it
    the type `Bot`.
    """
    listed_bots = (
        read_table(spark, data_dir, "raw_contributors")
        .where(col("contributor_type") == "Bot")
        .select(
            col("contributor_login").alias("author_login"), lit(True).alias("listed")
        )
        .distinct()
    )
    author_counts = (
        read_current_activity(spark, data_dir)
        .groupBy("repo_id", "activity_kind", "author_login")
        .count()
    )
    is_human = is_human_login("author_login") & isnull("listed")
    bot_activity_count = total(when(~is_human, col("count")))
    return (
        aggregate_lookup_join(author_counts, listed_bots, ["author_login"], "left")
        .groupBy("repo_id", "activity_kind")
        .agg(
            total(when(is_human, col("count"))).alias("by_people"),
            bot_activity_count.alias("by_bots"),
            total(when(isnull("author_login"), col("count"))).alias("by_unknown"),
            (bot_activity_count / F.sum("count")).alias("bot_share"),
        )
    )
