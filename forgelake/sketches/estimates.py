"""Distinct counts, percentiles and heavy hitters from Spark's mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from forgelake.functions.dates import hours_between, month_start
from forgelake.functions.measures import cube_grain
from forgelake.models.current import ISSUE, read_current_items, read_current_languages
from forgelake.operators.joins import lookup_join
from forgelake.session import session_options
from forgelake.sources.tables import read_table
from forgelake.sources.workspace import Workspace

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# Tasks fall back to sort-based aggregation above this many groups (64 MB of sketches).
SKETCH_AGGREGATION_OPTIONS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# This many counters bound the frequent-items sketch's error to 0.022 percent of its input rows.
MAX_TRACKED_LOGINS = 12_000
# Given that error, this threshold includes every login above 0.1 percent and none below 0.05.
HEAVY_HITTER_MIN_SHARE = 0.00075
SKETCHES_PER_MERGE = 256


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct commit authors per language and month, with subtotals and a grand total.

    One HyperLogLog sketch per language and month is stored in `sketches/authors.parquet`. Any
    rollup can be computed as a union of those sketches, without rescanning the commits.
    """
    commits = (
        read_table(spark, data_dir, "raw_commits")
        .dropna(subset=["author_login", "committed_at"])
        .select(
            "repo_id",
            month_start("committed_at").alias("commit_month"),
            xxhash64("author_login").alias("author"),
        )
    )
    monthly_sketches = (
        lookup_join(
            commits, read_current_languages(spark, data_dir).dropna(), ["repo_id"]
        )
        .groupBy("primary_language", "commit_month")
        .agg(
            count("*").alias("commit_rows"),
            hll_sketch_agg("author", HLL_PRECISION).alias("authors"),
        )
    )
    with session_options(spark, SKETCH_AGGREGATION_OPTIONS):
        stored_sketches = Workspace(spark, work_dir).write(
            monthly_sketches, "sketches", "authors"
        )
    return (
        stored_sketches.cube("primary_language", "commit_month")
        .agg(
            cube_grain("language", "month").alias("grain"),
            F.sum("commit_rows").alias("commit_rows"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
        .select(
            "grain", "primary_language", "commit_month", "commit_rows", "approx_authors"
        )
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of hours to merge and close, per language."""
    is_issue = col("item_kind") == ISSUE
    resolved_at = when(is_issue, col("closed_at")).otherwise(col("merged_at"))
    items = (
        read_current_items(spark, data_dir)
        .select(
            "item_kind",
            "repo_id",
            hours_between("created_at", resolved_at).alias("hours"),
        )
        .where(isnotnull("hours"))
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "hours", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        lookup_join(items, read_current_languages(spark, data_dir), ["repo_id"], "left")
        .groupBy("item_kind", "primary_language")
        .agg(
            count("*").alias("resolved_items"),
            *[estimates[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)],
        )
    )


def approx_top_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logins that account for at least 0.1 percent of all commit rows, in one pass.

    Each task aggregates its rows into a fixed-size sketch, which avoids shuffling the login rows.
    Sketches are merged in two stages, because a large cluster produces too many for one task.
    The result may include false positives between 0.05 and 0.1 percent.
    """
    logins = read_table(spark, data_dir, "raw_commits").select("author_login").dropna()
    partial_sketches = (
        logins.withColumn(
            "merge_group", floor(spark_partition_id() / SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(author_login, {MAX_TRACKED_LOGINS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_LOGINS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_LOGINS})"))
    return merged_sketch.select(
        estimates.alias("author_login", "approx_commits"), "total_rows"
    ).where(col("approx_commits") >= col("total_rows") * HEAVY_HITTER_MIN_SHARE)
