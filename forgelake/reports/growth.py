"""Star and fork growth per repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from forgelake.functions.dates import days_between
from forgelake.ingest.entities import REPOS
from forgelake.ingest.screening import (
    get_accepted_records,
    build_repo_lookup,
    validate_and_flatten,
)
from forgelake.models.current import read_current
from forgelake.operators.ranking import latest_per_key
from forgelake.sources.tables import read_table


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stars and forks gained between each repository's last ingestion and a later fetch.

    The API returns only cumulative totals, so growth is the difference between two snapshots.
    They are joined on `repo_id`, which is stable across renames. The daily rate is null if both
    snapshots are from the same day.
    """
    repo_lookup = build_repo_lookup(read_table(spark, data_dir, "tracked_repos"))
    fetched = get_accepted_records(
        REPOS,
        validate_and_flatten(
            REPOS, read_table(spark, data_dir, "api_repos"), repo_lookup
        ),
    )
    latest = latest_per_key(fetched, ["repo_id"], ["ingested_at", "record_id"]).alias(
        "now"
    )
    previous = read_current(spark, data_dir, "raw_repos").alias("before")

    days_apart = days_between("before.ingested_at", "now.ingested_at")
    stars_gained = col("now.stargazers_count") - col("before.stargazers_count")
    return (
        latest.join(previous, "repo_id")
        .where(col("now.ingested_at") > col("before.ingested_at"))
        .select(
            "repo_id",
            "now.full_name",
            col("now.stargazers_count").alias("stars"),
            days_apart.alias("days_apart"),
            stars_gained.alias("stars_gained"),
            (col("now.forks_count") - col("before.forks_count")).alias("forks_gained"),
            try_divide(stars_gained, days_apart).alias("stars_per_day"),
        )
    )
