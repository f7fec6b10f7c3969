import os
import random
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelake.llm.cutting_stock import find_best_patterns, plan_bins
from forgelake.llm.packing import build_sequences, pack_pieces, tokenize_into_pieces
from forgelake.llm.tokenizing import DEFAULT_VOCABULARY, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
)

END, PAD = 2, 7


def make_reference_encoder(name=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_batch(encoder, texts):
    batches = [ids for _, ids in encoder.encode(pa.array(texts, pa.string()))]
    return [
        text_ids.tolist()
        for ids in batches
        for text_ids in np.split(ids.values, ids.offsets[1:-1])
    ]


def assert_valid_plan(plan, demand, capacity):
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(size * count for size, count in pattern.items()) <= capacity
        packed_counts.update({size: count * n_bins for size, count in pattern.items()})
    assert packed_counts == demand


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert encode_batch(encoder, EDGE_CASE_TEXTS) == list(
        map(make_reference_encoder(name), EDGE_CASE_TEXTS)
    )


def test_per_word_encoding_matches_reference_for_arbitrary_text():
    encoder = TextEncoder()
    reference_encoder = make_reference_encoder()
    alphabet = st.sampled_from("aAsé'.,? \n\x1c ́1Σİ") | st.characters(codec="utf-8")

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.text(alphabet, max_size=30), min_size=1, max_size=5))
    def assert_matches_reference(texts):
        assert encode_batch(encoder, texts) == list(map(reference_encoder, texts))

    assert_matches_reference()


def test_knapsack_finds_optimal_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.3, -0.2, 0.62])
    feasible_patterns = [
        np.array(n) for n in product(range(7), repeat=4) if np.dot(n, sizes) <= 20
    ]
    optimal_values = [
        max(n @ prices for n in feasible_patterns if n[index]) for index in range(4)
    ]
    patterns = find_best_patterns(sizes, prices, 20)
    assert patterns @ prices == pytest.approx(optimal_values)
    assert (patterns @ sizes <= 20).all() and patterns.diagonal().all()


def test_column_generation_beats_first_fit_decreasing():
    """This is the known worst case for first-fit decreasing, which needs 11 million bins."""
    demand = {51: 6 * 10**6, 27: 6 * 10**6, 26: 6 * 10**6, 23: 12 * 10**6}
    plan = plan_bins(demand, 100)
    assert_valid_plan(plan, demand, 100)
    assert sum(n_bins for _, n_bins in plan) == 9 * 10**6


@pytest.mark.parametrize("seed", range(4))
def test_triplet_instances_are_packed_near_optimally(seed):
    rng, demand = random.Random(seed), Counter()
    for _ in range(5000):
        first = rng.randint(33, 50)
        second = rng.randint(33, 45)
        demand.update([first, second, 128 - first - second])
    plan = plan_bins(demand, 128)
    assert_valid_plan(plan, demand, 128)
    assert sum(n_bins for _, n_bins in plan) <= 5006


@pytest.mark.parametrize(("capacity", "size_classes"), [(256, 512), (250, 64)])
def test_documents_round_trip_through_packed_sequences(spark, capacity, size_classes):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, generate_prose(n, n % 70)) for n in range(300)),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), TextEncoder(), capacity, END
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS size", "2 AS rank"), capacity, size_classes
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, capacity, PAD).collect()
    }
    sorted_pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    actual = Counter()
    for index, (sequence_id, pieces) in enumerate(
        groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ):
        ids, n_tokens = np.frombuffer(sequences[index].ids, "<u4").tolist(), 0
        for piece in pieces:
            assert (sequence_id, piece.offset, piece.size, piece.rank) == (
                index,
                n_tokens,
                1,
                2,
            )
            n_tokens += piece.length
            actual[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                *ids[piece.offset : n_tokens],
            ] += 1
        assert n_tokens == sequences[index].n_tokens <= capacity == len(ids)
        assert set(ids[n_tokens:]) <= {PAD}

    encode = make_reference_encoder()
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + capacity])
        for doc_id, ids in ((doc_id, [*encode(text), END]) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
    )
    assert sum(piece.length for piece in sorted_pieces) > 0.99 * capacity * len(
        sequences
    )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), TextEncoder(), 64, END
    )
    assert build_sequences(pack_pieces(pieces_df, 64), 64, PAD).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 64"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 65 AS length"), 64)
