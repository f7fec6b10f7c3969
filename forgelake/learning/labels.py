"""Suggest issue labels by classifying issue titles."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    size,
    struct,
    when,
)

from forgelake.functions.dates import utc_timestamp_literal
from forgelake.functions.measures import total
from forgelake.functions.text import split_list
from forgelake.learning.features import TRAIN_CUTOFF, extract_distinct_words
from forgelake.models.current import read_current
from forgelake.operators.joins import lookup_join
from forgelake.sources.storage import materialize

ISSUE_CLASSES = ["bug", "enhancement", "question", "documentation"]


def suggest_issue_labels(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Suggest one of four labels for each issue outside the training set.

    Trains a Naive Bayes classifier on the title words of issues created before `train_before` that
    have exactly one of the four labels. `known_label` holds that label when available.
    """
    class_labels = array_intersect(split_list("labels"), lit(ISSUE_CLASSES))
    is_before_cutoff = col("created_at") < utc_timestamp_literal(train_before)
    issues = materialize(
        read_current(spark, data_dir, "raw_issues")
        .withColumn("known_label", when(size(class_labels) == 1, get(class_labels, 0)))
        .select(
            "issue_id",
            "known_label",
            extract_distinct_words("title").alias("terms"),
            when(is_before_cutoff, col("known_label")).alias("taught_label"),
        ),
        "issues",
    )
    training_set = issues.where(isnotnull("taught_label"))
    scoring_set = issues.where(isnull("taught_label"))
    return _predict_labels(scoring_set, training_set)


def _predict_labels(issues: DataFrame, training_set: DataFrame) -> DataFrame:
    """Predict each issue's most likely class, or the majority class if all its words are unseen.

    The model is a table of word counts per class, which is joined to the title words.
    """
    count_exprs = [
        count_if(col("taught_label") == label).alias(label) for label in ISSUE_CLASSES
    ]
    training_terms = training_set.select("taught_label", explode("terms").alias("term"))
    word_counts = materialize(
        training_terms.groupBy("term").agg(*count_exprs), "word-counts"
    )
    n_examples = training_set.agg(*count_exprs).first()
    n_words = word_counts.agg(
        count("*"), *(total(label).alias(label) for label in ISSUE_CLASSES)
    ).first()

    def class_sort_key(label: str) -> Column:
        log_likelihood = log((col(label) + 1) / max(n_words[label] + n_words[0], 1))
        # Decimal sums are order-independent, so identical titles get identical suggestions.
        score = total(log_likelihood.cast("decimal(12, 9)")) + math.log1p(
            n_examples[label]
        )
        return struct(lit(n_examples[label] == 0), -score, lit(label).alias("kind"))

    title_terms = issues.select(
        "issue_id", "known_label", explode_outer("terms").alias("term")
    )
    return (
        lookup_join(title_terms, word_counts, ["term"], "left")
        .groupBy("issue_id", "known_label")
        .agg(
            least(*map(class_sort_key, ISSUE_CLASSES))["kind"].alias("suggested_label")
        )
    )
