"""Survival analysis of pull request merge times, accounting for open pull requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    product,
)

from forgelake.functions.dates import days_between
from forgelake.models.current import read_current, read_current_languages
from forgelake.operators.joins import aggregate_lookup_join

OUTCOMES = ("merged", "declined", "still_open")


def merge_curve_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of pull requests merged, by language and age in days.

    Mean merge time covers only merged pull requests, so it is biased low when many remain open.
    This uses the Aalen-Johansen estimator instead: open pull requests are right-censored, staying
    in the risk set (`waiting`) up to their last observed age, and being declined is a competing
    risk. The result has one row per language and age with a merge, decline or censoring event.
    """
    age_days = days_between(
        "created_at", coalesce("merged_at", "closed_at", "ingested_at")
    )
    repo_outcomes = (
        read_current(spark, data_dir, "raw_pull_requests")
        .where(age_days >= 0)
        .groupBy("repo_id", age_days.alias("age_days"))
        .agg(
            count("merged_at").alias("merged"),
            count_if(isnull("merged_at") & isnotnull("closed_at")).alias("declined"),
            count_if(isnull("merged_at") & isnull("closed_at")).alias("still_open"),
        )
    )
    outcomes_by_age = (
        aggregate_lookup_join(
            repo_outcomes, read_current_languages(spark, data_dir), ["repo_id"], "left"
        )
        .groupBy("primary_language", "age_days")
        .agg(*[F.sum(outcome).alias(outcome) for outcome in OUTCOMES])
    )

    language_window = Window.partitionBy("primary_language")
    age_window = language_window.orderBy("age_days")
    resolved = col("merged") + col("declined")
    at_risk = F.sum(resolved + col("still_open")).over(
        language_window.orderBy(desc("age_days"))
    )
    prior_survival = product(1 - resolved / col("waiting")).over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_incidence = coalesce(prior_survival, lit(1)) * col("merged") / col("waiting")
    return (
        outcomes_by_age.withColumn("waiting", at_risk)
        .withColumn("merged_share", merge_incidence)
        .withColumn("merged_share", F.sum("merged_share").over(age_window))
    )
