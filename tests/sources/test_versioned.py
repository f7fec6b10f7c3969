import hashlib
from pathlib import Path

import pytest

from forgelake.sources import versioned
from forgelake.sources.tables import create_local_df
from forgelake.sources.versioned import AppendTable, KeyedTable
from tests.support.compare import to_multiset, collect_by_key

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_append_is_idempotent_per_version(spark, work_dir, rows):
    table = AppendTable(spark, work_dir, SCHEMA)
    assert table.read().count() == 0
    table.append(rows((1, "a")))
    table.append(rows((2, "b")), version=1)
    assert collect_by_key(table.append(rows((3, "c")), version=1), "key", "value") == {
        2: "b"
    }
    assert collect_by_key(table.read(), "key", "value") == {1: "a", 2: "b"}
    assert collect_by_key(table.read(before=1), "key", "value") == {1: "a"}


def test_uncommitted_files_are_neither_read_nor_deleted(spark, work_dir, rows):
    table = AppendTable(spark, work_dir, SCHEMA)
    table.append(rows((1, "a")))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows((2, "stopped")).write.options(**no_marker_options).parquet(table.path(1))
    files_before = set(Path(work_dir).rglob("*"))

    table.append(rows((2, "b")))

    assert to_multiset(table.read_versions(table.versions())) == {
        (1, "a", 0): 1,
        (2, "b", 1): 1,
    }
    assert files_before < set(Path(work_dir).rglob("*"))


def test_replace_overwrites_all_rows_with_matching_keys(spark, work_dir, rows):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    table.replace(rows((1, "e"), (3, "f"), (None, "g")))
    assert collect_by_key(table.read(), "key", "value") == {
        1: "e",
        2: "c",
        3: "f",
        None: "g",
    }
    previous_df = table.read(before=1, matching=rows((1, ""), (1, ""), (None, "")))
    assert collect_by_key(previous_df, "value", "key") == {"a": 1, "b": 1, "d": None}


def test_change_sets_are_compacted_into_snapshot(spark, work_dir, rows, monkeypatch):
    monkeypatch.setattr(versioned, "SOME_CHANGE_SETS", 2)
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    for version in range(3):
        table.replace(rows((-1, f"v{version}"), (version, "new")))
    assert collect_by_key(table.read(), "key", "value") == {
        -1: "v2",
        0: "new",
        1: "new",
        2: "new",
    }
    assert all("snapshots/version=2" in file for file in table.read().inputFiles())


def test_large_table_defers_compaction_until_many_small_change_sets(
    spark, work_dir, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "SOME_CHANGE_SETS", 1)
    monkeypatch.setattr(versioned, "MANY_CHANGE_SETS", 3)
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(
        spark.range(10_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for key in range(4):
        table.replace(rows((key, "new")))
    assert AppendTable(spark, f"{work_dir}/snapshots", SCHEMA).versions() == [0, 3]
    assert to_multiset(table.read().selectExpr("value = 'new'")) == {
        (True,): 4,
        (False,): 9_996,
    }


def test_failed_write_leaves_table_unchanged(spark, work_dir, rows):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(rows((1, "a")))
    failing_expr = "if(id < 7, 'b', raise_error('executor lost')) AS value"
    with pytest.raises(Exception, match="executor lost"):
        table.replace(spark.range(8).selectExpr("int(id) AS key", failing_expr))
    assert to_multiset(table.read()) == {(1, "a"): 1}
    table.replace(rows((1, "c")))
    assert to_multiset(table.read()) == {(1, "c"): 1}


@pytest.fixture
def large(spark, work_dir, monkeypatch):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 16_000)
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(
        spark.range(10_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    return table


def test_single_key_lookup_prunes_files(large, rows):
    large.replace(rows((8, "new")))
    assert len(large.read().inputFiles()) > 30
    for key, value in [(7, hashlib.md5(b"7").hexdigest()), (8, "new")]:
        matched_df = large.read(matching=rows((key, "")))
        assert to_multiset(matched_df) == {(key, value): 1}
        assert len(matched_df.inputFiles()) == 2


def test_key_lookup_handles_versions_with_different_bucket_counts(spark, large):
    large.replace(
        spark.range(0, 10_000, 5).selectExpr("id AS key", "sha1(string(id)) AS value")
    )
    matched_df = large.read(matching=spark.range(20).toDF("key"))
    assert to_multiset(matched_df.selectExpr("length(value)")) == {(32,): 16, (40,): 4}


def test_read_shuffles_only_changed_rows(large, rows, no_broadcast, shuffled_sides):
    large.replace(rows((1, "new"), (2, "new")))
    assert to_multiset(large.read().selectExpr("value = 'new'")) == {
        (True,): 2,
        (False,): 9_998,
    }
    assert [side.count() for side in shuffled_sides] == [2]


def test_deleted_keys_are_absent_until_reinserted(spark, work_dir, rows):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    table.replace(rows((2, "d")), removing=rows((1, ""), (2, "")))
    assert collect_by_key(table.read(), "key", "value") == {2: "d", 3: "c"}
    table.update(rows((1, "e")))
    table.update(rows())
    assert collect_by_key(table.read(), "key", "value") == {1: "e", 2: "d", 3: "c"}
    assert table.versions() == [0, 1, 2]


@pytest.fixture
def many_rows(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed DataFrame large enough to fill many buckets."""
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 16_000)
    path = str(tmp_path / "rows")
    df = spark.range(10_000, numPartitions=2)
    df.selectExpr("int(id) AS key", "md5(string(id)) AS value").write.parquet(path)
    return spark.read.parquet(path)


def test_large_version_is_not_materialized_for_size_estimate(
    spark, work_dir, many_rows, scratch_copies
):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(many_rows.join(many_rows.select("key"), "key"))
    assert scratch_copies == []
    assert 16 <= len(table.read().inputFiles()) <= 64
    table.update(many_rows)
    assert scratch_copies == [(["key", "value"], 10_000)]
    assert to_multiset(table.read()) == to_multiset(many_rows)


def test_read_merges_bucketed_and_unbucketed_versions(spark, work_dir, many_rows, rows):
    unbucketed_table = KeyedTable(spark, work_dir, SCHEMA, ["key"], bucketed=False)
    unbucketed_table.replace(many_rows)
    assert len(unbucketed_table.read().inputFiles()) <= 2
    KeyedTable(spark, work_dir, SCHEMA, ["key"]).replace(many_rows.where("key > 7"))
    unbucketed_table.replace(rows((9, "new")))
    matched_df = unbucketed_table.read(matching=rows((7, ""), (8, ""), (9, "")))
    assert to_multiset(matched_df.selectExpr("key", "length(value)")) == {
        (7, 32): 1,
        (8, 32): 1,
        (9, 3): 1,
    }
    assert unbucketed_table.read().count() == 10_000


def test_single_change_set_is_read_without_shuffling_its_rows(
    spark, work_dir, rows, no_broadcast, shuffled_sides
):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"])
    table.replace(rows((1, "a")))
    table.replace(rows((2, "b"), (3, "c")))
    assert collect_by_key(table.read(), "key", "value") == {1: "a", 2: "b", 3: "c"}
    assert sum(side.count() for side in shuffled_sides) == 0


def test_unique_key_table_handles_null_and_deleted_keys(
    spark, work_dir, rows, no_broadcast
):
    table = KeyedTable(spark, work_dir, SCHEMA, ["key"], unique=True)
    table.replace(rows((1, "a"), (2, "b"), (None, "c")))
    table.replace(rows((None, "d")), removing=rows((1, ""), (None, "")))
    assert collect_by_key(table.read(), "key", "value") == {2: "b", None: "d"}
    table.replace(rows((None, "e")))
    assert collect_by_key(table.read(), "key", "value") == {2: "b", None: "e"}
