import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forgelake.llm.arrays import Ragged, hash_to_bucket, splitmix64, split_by_weight
from forgelake.llm.columns import with_group_row_number, find_consecutive_runs
from forgelake.llm.sketches import (
    BroadcastBloomFilter,
    count_exact_tokens,
    count_hashed_tokens,
)
from forgelake.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, hash_shingles
from forgelake.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    split_on_whitespace,
)
from tests.support.compare import to_multiset, collect_by_key

TEXTS = st.lists(st.none() | st.text("aA b\n\x00É. ", max_size=30), max_size=6)
LISTS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


def as_lists(ragged):
    return [
        ragged.values[start:end].tolist()
        for start, end in zip(ragged.offsets, ragged.offsets[1:])
    ]


def assert_one_to_one(keys, hashes):
    pairs = set(zip(keys, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(keys)) == len(set(hashes.tolist()))


@hypothesis_settings
@given(LISTS)
def test_ragged_operations_match_python_lists(lists):
    ragged = Ragged.of_sizes(np.array(sum(lists, []), int), [len(row) for row in lists])
    assert as_lists(ragged.distinct()) == [sorted(set(row)) for row in lists]
    assert as_lists(ragged.where(ragged.values > 2)) == [
        [n for n in row if n > 2] for row in lists
    ]
    assert as_lists(ragged.take(np.arange(len(lists))[::-1])) == lists[::-1]
    assert ragged.sums().tolist() == [sum(row) for row in lists]


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [split_on_whitespace(ascii_lower(text)) for text in texts]
    hashes = TokenizedTexts(texts).hashes()
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    assert_one_to_one(sum(expected, []), hashes.values)

    tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert_one_to_one(
        sum(tokens, []), TokenizedTexts(texts, ALPHANUMERIC_TABLE).hashes().values
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    expected = [
        tuple(words[start : start + width])
        for words in (split_on_whitespace(ascii_lower(text)) for text in texts)
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    assert_one_to_one(
        expected, hash_shingles(TokenizedTexts(texts).hashes(), width).values
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert_one_to_one(words, TokenizedTexts(words).hashes().values)


def test_split_by_weight_ends_slice_after_oversized_item():
    assert split_by_weight(np.array([4, 4, 30, 1, 0]), 10) == [slice(0, 3), slice(3, 5)]
    assert split_by_weight(np.array([], int), 10) == []


def test_token_counts_cover_all_partitions(spark):
    def hash_words(texts):
        return TokenizedTexts(texts).hashes()

    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    hashes = hash_words([text for _, text in EDGE_CASE_ROWS]).values
    expected = np.bincount(hash_to_bucket(hashes, 15), minlength=1 << 15)
    assert np.array_equal(count_hashed_tokens(docs_df, hash_words, 15), expected)
    exact_counts = collect_by_key(
        count_exact_tokens(docs_df, hash_words), "token", "count"
    )
    assert exact_counts == Counter(hashes.view(np.int64).tolist())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = splitmix64(np.arange(100_000, dtype=np.uint64))
    inserted_keys_df = create_local_df(
        spark, zip(keys[:500].view(np.int64).tolist()), "key bigint"
    )
    matched_indices = BroadcastBloomFilter(inserted_keys_df).passing(keys)
    assert matched_indices[:500].tolist() == list(range(500))
    assert len(matched_indices) < 520
    assert len(BroadcastBloomFilter(inserted_keys_df.limit(0)).passing(keys)) == 0


def test_consecutive_positions_merge_into_runs(spark):
    runs = (
        spark.range(1)
        .select(find_consecutive_runs(lit([7, 1, 2, 2, 3, 9, 8, 5])))
        .first()[0]
    )
    assert [tuple(run) for run in runs] == [(1, 4), (5, 6), (7, 10)]


def test_group_row_numbers_are_contiguous_with_tied_sort_keys(spark):
    df = spark.range(3000).selectExpr(
        "id % 3 > 0 AS big", "id DIV 10 AS key", "0 AS lane"
    )
    numbered_df = with_group_row_number(df, "big", ["key"], "number")
    expected = [*((False, n) for n in range(1000)), *((True, n) for n in range(2000))]
    assert to_multiset(numbered_df, "big", "number") == Counter(expected)
    assert numbered_df.columns == [*df.columns, "number"]
