import math
import random

from pyspark.sql.functions import array, asc, col

from forgelake.operators.histograms import (
    with_cumulative_weight,
    nearest_rank_percentile,
)
from forgelake.sources.tables import create_local_df
from tests.support.compare import collect_by_key


def test_histogram_percentiles_match_nearest_rank_of_sorted_values(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.choices(range(-5, 20), k=size))
        for size in (1, 2, 9, 10, 11, 200)
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    histogram_df = (
        create_local_df(spark, rows, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    percentiles_df = (
        with_cumulative_weight(histogram_df, ["key"], asc("value"), col("count"))
        .groupBy("key")
        .agg(
            array(
                nearest_rank_percentile("value", 50),
                nearest_rank_percentile("value", 90),
            ).alias("percentiles")
        )
    )
    assert collect_by_key(percentiles_df, "key", "percentiles") == {
        size: [group[math.ceil(size * percent / 100) - 1] for percent in (50, 90)]
        for size, group in groups.items()
    }
