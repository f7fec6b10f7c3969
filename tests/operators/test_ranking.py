import pytest
from pyspark.sql.functions import desc

from forgelake.operators.ranking import (
    GROUP_LIMIT_SETTING,
    latest_per_key,
    with_global_row_number,
    top_per_group,
)
from forgelake.session import session_options
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset, collect_by_key


@pytest.mark.parametrize("built_in_up_to", ["1000", "1"])
def test_top_per_group_returns_top_n_rows(spark, built_in_up_to):
    df = spark.range(102, numPartitions=5).selectExpr("id DIV 100 AS key", "id")
    with session_options(spark, {GROUP_LIMIT_SETTING: built_in_up_to}):
        top_rows = to_multiset(top_per_group(df, ["key"], [desc("id")], 3, "rank"))
    assert sorted(top_rows.elements()) == [
        (0, 97, 3),
        (0, 98, 2),
        (0, 99, 1),
        (1, 100, 2),
        (1, 101, 1),
    ]


def test_latest_per_key_breaks_ties_by_subsequent_order_columns(spark):
    records = [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (1, None, 9, "d")] * 2
    schema = "key int, time int, id int, value string"
    df = create_local_df(spark, [*records, (None, 1, 1, "e")], schema)
    latest_df = latest_per_key(df, ["key"], ["time", "id"])
    assert collect_by_key(latest_df, "key", "value") == {1: "b", None: "e"}


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(
            spark.range(1000, numPartitions=3), [desc("id")], "rank"
        )
    assert len(numbered_df.inputFiles()) > 1
    assert collect_by_key(numbered_df, "id", "rank") == {
        row_id: 1000 - row_id for row_id in range(1000)
    }
