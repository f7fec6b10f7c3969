"""Forecast weekly commit counts per repository."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expm1,
    floor,
    log1p,
    posexplode,
    when,
)

from forgelake.functions.dates import (
    add_weeks,
    days_between,
    utc_timestamp_literal,
    week_start,
)
from forgelake.functions.measures import total
from forgelake.models.current import read_current
from forgelake.sources.storage import materialize

FORECAST_START = datetime(2025, 6, 2)
ACTIVITY_WINDOW_WEEKS = 12
# Candidate weekly decay factors for exponential smoothing. Ties go to the earliest entry.
DECAY_CANDIDATES = (0.8, 0.5, 0.65, 0.9, 0.95)


def forecast_weekly_commits(
    spark: SparkSession,
    data_dir: str,
    first_week: datetime = FORECAST_START,
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly commits from `first_week` for repositories active in the prior 12 weeks.

    The forecast is the exponentially smoothed level of ln(1 + weekly commits). The decay factor is
    selected by backtesting: each candidate forecasts the last known weeks from earlier ones, and
    the one with the lowest error across all repositories is used. `actual_commits` is included for
    evaluation only and does not affect the forecast.
    """
    origin = week_start(utc_timestamp_literal(first_week))
    week = col("week")
    log_commits = log1p("count")
    weekly_counts = (
        read_current(spark, data_dir, "raw_commits")
        .select(
            "repo_id", floor(days_between(origin, "committed_at") / 7).alias("week")
        )
        .where(week < weeks)
        .groupBy("repo_id", "week")
        .count()
    )

    def is_active(cutoff_week: int) -> Column:
        return bool_or(
            week.between(cutoff_week - ACTIVITY_WINDOW_WEEKS, cutoff_week - 1)
        )

    def smoothed_levels(cutoff_week: int) -> Column:
        """Return the smoothed level per decay. Weeks without commits add 0 and need no row."""
        age = when(week < cutoff_week, cutoff_week - 1 - week)
        return array(
            *[
                total(log_commits * F.pow(decay, age)) * (1 - decay)
                for decay in DECAY_CANDIDATES
            ]
        )

    actuals = [total(when(week == horizon, col("count"))) for horizon in range(weeks)]
    repo_stats = materialize(
        weekly_counts.groupBy("repo_id").agg(
            is_active(0).alias("is_active"),
            smoothed_levels(0).alias("levels"),
            array(*actuals).alias("actual"),
            is_active(-weeks).alias("was_active"),
            smoothed_levels(-weeks).alias("trial_levels"),
            (total(when(week.between(-weeks, -1), log_commits)) / weeks).alias(
                "trial_outcome"
            ),
        ),
        "levels",
    )
    return (
        repo_stats.where("is_active")
        .select(
            "repo_id", "levels", posexplode("actual").alias("ahead", "actual_commits")
        )
        .select(
            "repo_id",
            add_weeks(origin, col("ahead")).alias("week_start"),
            "actual_commits",
            expm1(col("levels")[_select_best_decay(repo_stats)]).alias(
                "predicted_commits"
            ),
        )
    )


def _select_best_decay(repo_stats: DataFrame) -> int:
    """Return the index in `DECAY_CANDIDATES` with the lowest squared error in the backtest."""
    indices = range(len(DECAY_CANDIDATES))
    residuals = [col("trial_levels")[i] - col("trial_outcome") for i in indices]
    squared_errors = (
        repo_stats.where("was_active").agg(*[total(r * r) for r in residuals]).first()
    )
    return min(indices, key=lambda i: squared_errors[i])
