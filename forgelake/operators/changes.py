"""Change detection on per-key value histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from forgelake.functions.dates import epoch_hour


def detect_changes(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose `tracked_cols` differ from the previous row.

    Adds `change_number`, starting at 1, and `next_change_at`, which is null for a key's last
    change. Comparisons are null-safe. Each key must have at most one row per timestamp.

    No task sorts a key's full history. Rows are compared within hourly buckets, and only one
    summary row per bucket is sorted per key, to give each bucket the previous one's final value.
    """
    bucket_keys = [*keys, "_hour"]
    hour_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    candidates = (
        df.withColumns({"_hour": epoch_hour(time_col), "_value": struct(*tracked_cols)})
        .withColumn("_before", lag("_value").over(hour_window))
        .where(~col("_value").eqNullSafe(col("_before")))
        .withColumns(
            {
                "_place": row_number().over(hour_window),
                "_next": lead(time_col).over(hour_window),
            }
        )
    )

    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("_hour")
    later_hours_window = key_window.orderBy(desc("_hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # 1 if the bucket's first candidate equals the previous bucket's final value (not a change).
    is_carried_over = (
        col("_opening").eqNullSafe(lag("_closing").over(ordered_window)).cast("int")
    )
    change_count = col("_candidates") - col("_carried")
    first_change_at = when(col("_carried") == 0, col("_first")).otherwise(
        col("_second")
    )
    hourly_summary = (
        candidates.groupBy(*bucket_keys)
        .agg(
            count("*").alias("_candidates"),
            min_by("_value", time_col).alias("_opening"),
            max_by("_value", time_col).alias("_closing"),
            F.min(time_col).alias("_first"),
            F.min("_next").alias("_second"),
        )
        .withColumn("_carried", is_carried_over)
        .select(
            *bucket_keys,
            "_carried",
            (F.sum(change_count).over(ordered_window) - col("_candidates")).alias(
                "_offset"
            ),
            F.min(first_change_at).over(later_hours_window).alias("_after_hour"),
        )
    )
    return (
        candidates.join(hourly_summary, bucket_keys)
        .where(col("_place") > col("_carried"))
        .select(
            *df.columns,
            (col("_offset") + col("_place")).alias("change_number"),
            coalesce("_next", "_after_hour").alias("next_change_at"),
        )
    )
