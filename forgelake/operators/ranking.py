"""Top-N selection and row numbering without shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from forgelake.operators.joins import lookup_join
from forgelake.sources.storage import materialize
from forgelake.sources.tables import create_local_df

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in a new `rank_col` column.

    Each input partition sends at most `limit` rows per group to the final ranking. Spark applies
    this optimization up to `GROUP_LIMIT_SETTING`; above that, a per-partition pass does the same.
    """

    def take_top_rows(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

    if limit > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = take_top_rows(with_partition_id, [*keys, "_part"]).drop("_part", rank_col)
    return take_top_rows(df, keys).withColumn(rank_col, col(rank_col).cast("bigint"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by` descending, with nulls last."""
    return top_per_group(df, keys, [desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a `rank_col` column that numbers all rows consecutively from 1, sorted by `order_by`.

    Rows are range-partitioned and numbered within each partition. Only each partition's first and
    last id are collected to the driver, to compute its offset from the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to fix the partitions before computing offsets.
    numbered = materialize(sorted_df.withColumns(id_columns), "numbered")
    id_ranges = sorted(
        numbered.groupBy("_part").agg(F.min("_serial"), F.max("_serial")).collect()
    )
    start_ranks = accumulate(
        (max_id - min_id + 1 for _, min_id, max_id in id_ranges), initial=1
    )
    offsets = create_local_df(
        df.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(id_ranges, start_ranks)
        ],
        "_part int, _shift bigint",
    )
    return lookup_join(numbered, offsets, ["_part"]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(rank_col)
    )
