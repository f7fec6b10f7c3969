"""Counts, rates, and size and discussion classifications shared by models and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    grouping_id,
    lit,
    try_divide,
    when,
)

# Pull request size categories and the changed-line thresholds for medium and large.
PR_SIZES = ("small", "medium", "large")
MEDIUM_PR_MIN_LINES = 50
LARGE_PR_MIN_LINES = 250

# Issue discussion levels and the comment threshold for heavy discussion.
DISCUSSION_LEVELS = ("no discussion", "light discussion", "heavy discussion")
HEAVY_DISCUSSION_MIN_COMMENTS = 5


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def lines_changed(added_col: str, deleted_col: str) -> Column:
    """Return added plus deleted lines as a bigint, since the sum can overflow a 32-bit int."""
    return col(added_col).cast("bigint") + col(deleted_col)


def pr_size(line_count: Column) -> Column:
    """Classify a pull request by its number of changed lines. Null is classified as large."""
    small, medium, large = PR_SIZES
    return (
        when(line_count < MEDIUM_PR_MIN_LINES, small)
        .when(line_count < LARGE_PR_MIN_LINES, medium)
        .otherwise(large)
    )


def classify_discussion_level(comment_count: Column) -> Column:
    """Classify an issue's discussion level by comment count. Null is classified as heavy."""
    no_discussion, light, heavy = DISCUSSION_LEVELS
    return (
        when(comment_count == 0, no_discussion)
        .when(comment_count < HEAVY_DISCUSSION_MIN_COMMENTS, light)
        .otherwise(heavy)
    )


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio like `66.7%`. Return `0%` if the denominator is 0 or an input is null."""
    percent = F.round(try_divide(numerator, denominator) * 100, 1)
    return concat(coalesce(percent.cast("string"), lit("0")), lit("%"))


def cube_grain(first_dim: str, second_dim: str) -> Column:
    """Label each grouping set of a two-column cube: `<first>_<second>`, either name, or `all`."""
    return lit([f"{first_dim}_{second_dim}", first_dim, second_dim, "all"])[
        grouping_id().cast("int")
    ]
