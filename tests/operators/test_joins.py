import pytest
from pyspark.sql.functions import spark_partition_id

from forgelake.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    key_filter,
    lookup_join,
    materialize_for_size_estimate,
    sparse_lookup_join,
)
from forgelake.session import session_options
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset

HOT_KEY = 0


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows are exact duplicates and a sixth have a null key."""
    key_expr = (
        f"CASE WHEN id % 2 = 0 THEN {HOT_KEY} WHEN id % 3 > 0 THEN id % 500 END AS key"
    )
    return spark.range(6000, numPartitions=16).selectExpr("'x' AS note", key_expr)


@pytest.fixture
def lookup(spark):
    entries = [
        (HOT_KEY, "first"),
        (HOT_KEY, "second"),
        (1, "one"),
        (None, "null"),
        (-1, "unused"),
    ]
    return create_local_df(spark, entries, "key long, value string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, rows, lookup, how):
    joined_df = lookup_join(rows, lookup, ["key"], how, rows_per_slice=200)
    assert joined_df.columns[:2] == rows.columns
    assert to_multiset(joined_df) == to_multiset(
        rows.join(lookup, "key", how), *joined_df.columns
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(no_broadcast, rows, lookup, how):
    joined_df = sparse_lookup_join(rows, lookup, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(
        rows.join(lookup, "key", how), *joined_df.columns
    )


def test_sparse_join_materializes_only_candidate_rows(
    spark, no_broadcast, scratch_copies
):
    shuffled_df = (
        spark.range(1000).selectExpr("id AS key", "string(id) AS note").repartition(3)
    )
    joined_df = sparse_lookup_join(
        shuffled_df, spark.range(2).toDF("key"), ["key"], "left_semi"
    )
    assert to_multiset(joined_df) == {(0, "0"): 1, (1, "1"): 1}
    assert [
        row_count for columns, row_count in scratch_copies if "note" in columns
    ] == [2]


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(
    spark, no_broadcast, rows, lookup
):
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_options(spark, options):
        joined_df = lookup_join(rows, lookup, ["key"], "left_semi", rows_per_slice=100)
        partition_counts = to_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_find_hot_keys_returns_only_skewed_keys(rows):
    hot_keys_df = find_hot_keys(rows, ["key"], rows_per_slice=100)
    assert to_multiset(hot_keys_df) == {(HOT_KEY, 30): 1, (None, 10): 1}
    assert find_hot_keys(rows, ["key"]) is None


def test_fits_broadcast_accepts_only_small_tables(spark, lookup):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))


def test_filtered_large_table_fits_broadcast_after_materialization(spark):
    filtered_df = spark.range(10**7).where("id % 1000000 = 0")
    assert not fits_broadcast(filtered_df)
    assert fits_broadcast(materialize_for_size_estimate(filtered_df))


def test_lookup_is_materialized_only_once(spark, no_broadcast, scratch_copies):
    materialize_for_size_estimate(materialize_for_size_estimate(spark.range(5)))
    assert scratch_copies == [(["id"], 5)]


def test_lookup_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_eager_sparse_join_with_shared_bitmap_matches_plain_join(
    no_broadcast, scratch_copies, rows, lookup, how
):
    bitmap = key_filter(lookup, ["key"])
    joined_df = sparse_lookup_join(
        rows, lookup, ["key"], how, bitmap=bitmap, eager=True
    )
    assert to_multiset(joined_df) == to_multiset(
        rows.join(lookup, "key", how), *joined_df.columns
    )
    assert [columns for columns, _ in scratch_copies].count(bitmap.columns) == 1
