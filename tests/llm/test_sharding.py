import random
import re
import zlib
from collections import Counter

import pytest

from forgelake.llm.sharding import (
    NO_SHARD,
    SlotMapStore,
    assign_shards,
    rebalance_slots,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.compare import to_multiset, collect_by_key

ROWS = [(n, generate_prose(n % 1500, 5 + n % 50)) for n in range(2000)]


def compute_imbalance_ratio(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return max(shard_sizes.values()) / min(shard_sizes.values())


def assert_contiguous_positions(rows):
    row_counts = Counter(row.shard for row in rows)
    expected = {
        (shard, position)
        for shard, count in row_counts.items()
        for position in range(count)
    }
    assert {(row.shard, row.position) for row in rows} == expected


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, plan_of):
    assignments_df = assign_shards(make_documents_df(spark, ROWS), 8)
    rows = assignments_df.collect()
    assert {row.shard for row in rows} == set(range(8))
    assert compute_imbalance_ratio(rows) < 1.01
    assert len({(row.text_crc32, row.shard) for row in rows}) == 1500
    assert_contiguous_positions(rows)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan_of(assignments_df))
    assert to_multiset(
        assign_shards(make_documents_df(spark, ROWS[::-1], partitions=1), 8)
    ) == to_multiset(assignments_df)


def test_hot_key_is_spread_across_shards(spark):
    duplicates = [(10_000 + n, generate_prose(1, 30)) for n in range(1000)]
    assert (
        compute_imbalance_ratio(
            assign_shards(make_documents_df(spark, ROWS + duplicates), 8).collect()
        )
        < 1.01
    )


def test_adding_shard_creates_new_map_version_and_moves_few_records(spark, work_dir):
    docs_df = make_documents_df(spark, ROWS)
    before = collect_by_key(
        assign_shards(docs_df, 8, work_dir), "doc_id", "shard", "map_version"
    )
    assert (
        collect_by_key(
            assign_shards(docs_df, 8, work_dir), "doc_id", "shard", "map_version"
        )
        == before
    )

    resharded_rows = assign_shards(docs_df, 9, work_dir).collect()
    moved_rows = [row for row in resharded_rows if row.shard != before[row.doc_id][0]]
    assert compute_imbalance_ratio(resharded_rows) < 1.011
    assert sum(row.size for row in moved_rows) < 0.12 * sum(
        row.size for row in resharded_rows
    )
    store = SlotMapStore(spark, work_dir)
    assert sorted(store.versions()) == [1, 2]
    old_map, new_map = store.read(1), store.read(2)
    for row in resharded_rows:
        assert (old_map[row.virtual_slot], new_map[row.virtual_slot]) == (
            before[row.doc_id][0],
            row.shard,
        )
    with pytest.raises(ValueError, match="4096 slots"):
        assign_shards(docs_df, 9, work_dir, n_slots=64)


def test_removing_shard_reassigns_only_its_slots():
    slot_sizes = random.Random(1).choices(range(100), k=1000)
    before = rebalance_slots([NO_SHARD] * 1000, slot_sizes, 5, 0.01)
    after = rebalance_slots(before, slot_sizes, 4, 0.01)
    assert {old for old, new in zip(before, after) if old != new} == {4}
    assert set(after) == {0, 1, 2, 3}


def test_assigns_all_edge_case_rows(spark):
    rows = assign_shards(make_documents_df(spark, EDGE_CASE_ROWS), 3).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(tuple(row[:3]) for row in rows) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_contiguous_positions(rows)


def test_empty_input_creates_balanced_slot_map(spark, work_dir):
    assert (
        assign_shards(make_documents_df(spark, []), 4, work_dir, n_slots=16).count()
        == 0
    )
    assert Counter(SlotMapStore(spark, work_dir).read(1)) == dict.fromkeys(range(4), 4)
