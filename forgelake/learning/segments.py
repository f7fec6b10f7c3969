"""Segment contributors by their activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, count_if, lit, log1p

from forgelake.functions.text import is_human_login
from forgelake.models.current import COMMIT, ISSUE, PULL_REQUEST, read_current_activity
from forgelake.sources.storage import materialize


def segment_contributors(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster contributors with k-means on their commit, pull request, issue and repository counts.

    Counts are scaled to ln(1 + count) so that a few very active contributors do not dominate.
    """
    activity_kind = col("activity_kind")
    count_exprs = {
        "total_commits": count_if(activity_kind == COMMIT),
        "total_prs": count_if(activity_kind == PULL_REQUEST),
        "total_issues": count_if(activity_kind == ISSUE),
        "total_repos": count_distinct("repo_id"),
    }
    contributors = materialize(
        read_current_activity(spark, data_dir)
        .where(is_human_login("author_login"))
        .groupBy("author_login")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()]),
        "people",
    )
    # Spark's k-means fails with fewer than two distinct points.
    if contributors.select(*count_exprs).distinct().limit(2).count() < 2:
        return contributors.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*[log1p(name) for name in count_exprs]))
    features = contributors.withColumn("features", feature_vector)
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
