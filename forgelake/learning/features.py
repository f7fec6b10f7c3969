"""Feature engineering shared by the prediction jobs.

The `label` column is null outside the training set, which prevents the outcomes of rows being
scored from leaking into features.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    signum,
    sqrt,
    upper,
)

from forgelake.functions.measures import coalesce_zero, total
from forgelake.operators.joins import lookup_join, materialize_for_size_estimate
from forgelake.sources.storage import materialize

TRAIN_CUTOFF = datetime(2025, 3, 1)
# Target encoding smoothing: each group is treated as having this many extra rows at the mean label.
PRIOR_WEIGHT = 5


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct case-folded words. Null text yields an empty array."""
    normalized = lower(upper(coalesce(text, lit(""))))
    return array_distinct(regexp_extract_all(normalized, lit(r"([\p{L}\p{N}]+)")))


def log_count(count: Column | str) -> Column:
    """Return ln(1 + count), treating null and negative counts as 0."""
    return log1p(greatest(count, lit(0)))


def with_group_effects(
    df: DataFrame, keys: Sequence[str], mean_label: float
) -> DataFrame:
    """Target-encode each key as `<key>_effect`, the group's smoothed deviation from the mean label.

    Each row's own label is excluded (leave-one-out) so the model does not overfit to the feature.
    Unseen and null keys encode to 0. This yields a single feature per key, whereas one-hot encoding
    would need a weight per repository or author, making the model size grow with the data.
    """
    deviation = col("label") - mean_label
    labelled = df.where(isnotnull("label"))
    loo_sum, loo_count = _leave_one_out(deviation)
    effect = coalesce_zero(loo_sum / (loo_count + PRIOR_WEIGHT))
    joined = df
    for key in keys:
        group_stats = labelled.groupBy(key).agg(F.sum(deviation), F.count("*"))
        group_stats = materialize_for_size_estimate(
            group_stats.toDF(key, "_sum", "_count")
        )
        joined = lookup_join(joined, group_stats, [key], "left", weighed_on=df)
        joined = joined.withColumn(f"{key}_effect", effect).drop("_sum", "_count")
    return joined


def compute_term_effects(
    df: DataFrame, id_col: str, terms_col: str, mean_label: float, label_stddev: float
) -> DataFrame:
    """Sum each row's term encodings into `<terms_col>_effect` and `<terms_col>_clear_effect`.

    A term's effect is the target encoding of the rows that contain it. Its clear effect is
    soft-thresholded at two standard errors, based on `label_stddev`. Term statistics stay in a
    DataFrame, so there is no minimum term frequency or vocabulary size limit.
    """
    deviation = col("label") - mean_label
    exploded = df.select(id_col, "label", explode_outer(terms_col).alias("term"))
    term_stats = exploded.dropna().groupBy("term").agg(F.sum(deviation), F.count("*"))
    loo_sum, loo_count = _leave_one_out(deviation)
    thresholded = greatest(F.abs(loo_sum) - 2 * label_stddev * sqrt(loo_count), lit(0))
    sums = {"effect": loo_sum, "clear_effect": signum(loo_sum) * thresholded}
    effects = [
        total(sums[n] / (loo_count + PRIOR_WEIGHT)).alias(f"{terms_col}_{n}")
        for n in sums
    ]
    joined = lookup_join(
        exploded,
        materialize_for_size_estimate(term_stats.toDF("term", "_sum", "_count")),
        ["term"],
        "left",
    )
    return joined.groupBy(id_col).agg(*effects)


def fit_and_predict(
    estimator: Estimator, df: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit on labelled rows using `numeric_cols` and all `*_effect` columns, then score all rows."""
    df = materialize(df, "features")
    effect_cols = [name for name in df.columns if name.endswith("_effect")]
    stages = [
        VectorAssembler(inputCols=[*numeric_cols, *effect_cols], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(df.where(isnotnull("label"))).transform(df)


def _leave_one_out(deviation: Column) -> tuple[Column, Column]:
    """Return the group's `_sum` and `_count` of deviations, excluding the current row."""
    return col("_sum") - coalesce_zero(deviation), col(
        "_count"
    ) - deviation.isNotNull().cast("int")
