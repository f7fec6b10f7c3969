"""Volume monitoring for the daily loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    dayofweek,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from forgelake.functions.measures import coalesce_zero
from forgelake.operators.frames import union_with_source_tag
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_raw_tables

BASELINE_WEEKS = 4


def daily_load_volumes(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 1.5,
    last_day: date | None = None,
) -> DataFrame:
    """Classify each raw table's daily row count, from its first load through `last_day`.

    `last_day` defaults to the latest load date across all tables, so stalled tables are detected.

    A load that skips failed repositories still succeeds, so it can only be detected by its volume.
    The baseline is the mean for the same weekday over the previous four weeks. A day is `unrated`
    if those weeks had no rows, `missing` if it has no rows itself, `low` or `high` if it deviates
    from the baseline by more than a factor of `tolerance`, and `usual` otherwise.
    """
    load_dates = {
        name: df.select(to_date("ingested_at").alias("load_date"))
        for name, df in read_raw_tables(spark, data_dir).items()
    }
    daily_counts = (
        union_with_source_tag(load_dates, "table_name")
        .groupBy("table_name", "load_date")
        .count()
    )
    daily_counts = materialize(daily_counts, "loads")
    last_day = lit(last_day or daily_counts.agg(F.max("load_date")).first()[0]).cast(
        "date"
    )

    next_load_date = lead("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    gap_filled_df = (
        daily_counts.where(col("load_date") <= last_day)
        .withColumn("until", coalesce(date_sub(next_load_date, 1), last_day))
        .withColumn("day", explode(sequence("load_date", "until")))
        .select(
            "table_name",
            col("day").alias("load_date"),
            coalesce_zero(when(col("day") == col("load_date"), col("count"))).alias(
                "row_count"
            ),
        )
    )
    weekday_window = Window.partitionBy("table_name", dayofweek("load_date")).orderBy(
        "load_date"
    )
    trailing_avg = avg("row_count").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(coalesce_zero(baseline) == 0, "unrated")
        .when(row_count == 0, "missing")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("usual")
    )
    return gap_filled_df.withColumn("usual_rows", trailing_avg).withColumn(
        "status", status
    )
