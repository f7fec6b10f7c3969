"""Predict pull request and issue outcomes from features available at creation time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    stddev_pop,
    when,
)

from forgelake.functions.dates import hours_between, utc_timestamp_literal
from forgelake.functions.measures import lines_changed, coalesce_zero
from forgelake.functions.text import split_list
from forgelake.learning.features import (
    TRAIN_CUTOFF,
    fit_and_predict,
    log_count,
    compute_term_effects,
    with_group_effects,
    extract_distinct_words,
)
from forgelake.models.current import read_current
from forgelake.sources.storage import materialize

GROUP_COLUMNS = ("repo_id", "author_login")
# Each iteration is a full pass over the data, so stop once the loss changes by less than this.
TOLERANCE = 1e-3


def predict_pr_merge(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the merge probability of pull requests that are open or newer than the cutoff.

    Trains a logistic regression on merged or closed pull requests created before `train_before`.
    Features are the size, the title words, and target encodings of the repository and author.
    `was_merged` holds the actual outcome, when known, for evaluation.
    """
    was_merged = when(isnotnull("merged_at"), True).when(isnotnull("closed_at"), False)
    lines = lines_changed("additions", "deletions")
    size_features = {
        "log_lines": log_count(lines),
        "log_commits": log_count("commits"),
        "log_files": log_count("changed_files"),
        "size_unknown": (coalesce_zero(lines) == 0).cast("double"),
    }
    is_before_cutoff = col("created_at") < utc_timestamp_literal(train_before)
    df = materialize(
        read_current(spark, data_dir, "raw_pull_requests")
        .where(isnotnull("created_at"))
        .select(
            "pr_id",
            *GROUP_COLUMNS,
            *[feature.alias(name) for name, feature in size_features.items()],
            extract_distinct_words("title").alias("words"),
            was_merged.alias("was_merged"),
            when(is_before_cutoff, was_merged.cast("double")).alias("label"),
        ),
        "pull-requests",
    )
    n_examples, mean, stddev = _compute_label_stats(df)
    if stddev:
        df = _with_effects(df, "pr_id", ["words"], mean, stddev)
        estimator = LogisticRegression(tol=TOLERANCE, **_get_lasso_params(n_examples))
        df = fit_and_predict(estimator, df, list(size_features))
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(0.5 if mean is None else mean)
    return df.where(isnull("label")).select(
        "pr_id", "repo_id", "was_merged", probability.alias("merge_probability")
    )


def predict_issue_close_time(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Predict the hours to close for issues that are open or newer than the cutoff.

    Trains a linear regression on ln(1 + hours) using closed issues created before `train_before`.
    Features are the issue labels, the title words, and target encodings of the repository and
    author. `hours_to_close` holds the actual duration when known.
    """
    has_valid_close_time = col("closed_at") >= col("created_at")
    hours = when(has_valid_close_time, hours_between("created_at", "closed_at"))
    is_before_cutoff = col("created_at") < utc_timestamp_literal(train_before)
    df = materialize(
        read_current(spark, data_dir, "raw_issues")
        .where(isnotnull("created_at"))
        .select(
            "issue_id",
            *GROUP_COLUMNS,
            extract_distinct_words("title").alias("words"),
            split_list("labels").alias("tags"),
            hours.alias("hours_to_close"),
            when(is_before_cutoff, log1p(hours)).alias("label"),
        ),
        "issues",
    )
    n_examples, mean, stddev = _compute_label_stats(df)
    if stddev:
        df = _with_effects(df, "issue_id", ["words", "tags"], mean, stddev)
        estimator = LinearRegression(solver="normal", **_get_lasso_params(n_examples))
        df = fit_and_predict(estimator, df)
        log_hours = greatest("prediction", lit(0.0))
    else:
        log_hours = lit(mean or 0.0)
    return df.where(isnull("label")).select(
        "issue_id",
        "repo_id",
        "hours_to_close",
        expm1(log_hours).alias("predicted_hours"),
    )


def _compute_label_stats(df: DataFrame) -> tuple[int, float | None, float | None]:
    """Return the label count, mean and standard deviation (None if the labels do not vary)."""
    stddev = when(F.min("label") < F.max("label"), stddev_pop("label"))
    return tuple(df.agg(count("label"), avg("label"), stddev).first())


def _with_effects(
    df: DataFrame, id_col: str, term_cols: Sequence[str], mean: float, stddev: float
) -> DataFrame:
    features = with_group_effects(df.drop(*term_cols), GROUP_COLUMNS, mean)
    for terms_col in term_cols:
        features = features.join(
            compute_term_effects(df, id_col, terms_col, mean, stddev), id_col
        )
    return features


def _get_lasso_params(n_examples: int) -> dict[str, float]:
    """Return an L1 penalty scaled to sampling noise, which zeroes out uninformative features."""
    return {"regParam": n_examples**-0.5, "elasticNetParam": 1.0}
