"""Exact order statistics from value histograms.

Each group is first aggregated to one row per distinct value. Only that histogram is sorted, so the
cost per group depends on its value cardinality rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_weight(
    histogram: DataFrame, keys: Sequence[str], order_by: Column, weight: Column
) -> DataFrame:
    """Add each group's running total (`weight_so_far`) in the given order, and `total_weight`."""
    ordered_window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "weight_so_far": F.sum(weight).over(running_window),
            "total_weight": F.sum(weight).over(full_window),
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the value at rank ceil(n * percent / 100) of n values.

    Apply it to the output of `with_cumulative_weight`, ordered by ascending value.
    """
    reaches_percentile = col("weight_so_far") * 100 >= col("total_weight") * percent
    return F.min(when(reaches_percentile, col(value_col)))
