import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from forgelake.llm import context_mixing, sketches, text_coding
from forgelake.llm.arrays import Ragged
from forgelake.llm.bit_mixing import (
    MixerInputs,
    Mixer,
    byte_windows,
    build_shard_counters,
    get_shard_ids,
)
from forgelake.llm.context_mixing import score_with_mixing_model, train_mixing_model
from forgelake.llm.text_coding import (
    MARGIN_STEP,
    compute_code_lengths,
    build_margin_lookup,
    compute_model_margins,
)
from forgelake.llm.unigrams import score_with_unigrams
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_prose,
    split_on_whitespace,
)
from tests.support.compare import to_multiset, collect_by_key

TRAINING_ROWS = [(n, generate_prose(100 + n, 300)) for n in range(100)]


@pytest.fixture(scope="module")
def model(spark):
    return train_mixing_model(make_documents_df(spark, TRAINING_ROWS))


def get_shard_counters(model, shard=0):
    windows = byte_windows(pa.array([text for _, text in TRAINING_ROWS])).values
    shard_windows = windows[get_shard_ids(windows, model.n_shards) == shard]
    return build_shard_counters(
        model.short_counters.value, *np.unique(shard_windows, return_counts=True)
    )


def compute_window_nats(model, windows, mixer=None):
    """Compute each text's code length in nats from its byte windows, in a single process."""
    unique_windows = np.unique(windows.values)
    margins = np.zeros((len(unique_windows), 8), np.int8)
    for shard in range(model.n_shards):
        in_shard = get_shard_ids(unique_windows, model.n_shards) == shard
        margins[in_shard] = compute_model_margins(
            unique_windows[in_shard],
            get_shard_counters(model, shard),
            mixer or model.mixer,
        )
    return compute_code_lengths(
        windows,
        build_margin_lookup(unique_windows, margins, model.short_counters.value),
    )


def compute_text_nats(model, texts, mixer=None):
    return compute_window_nats(model, byte_windows(pa.array(texts)), mixer)


def test_byte_windows_cover_current_word_without_crossing_documents():
    windows = (
        byte_windows(pa.array(["earlier", " A \n Longerword b"]))
        .take(np.array([1]))
        .values
    )
    assert [window.to_bytes(8).lstrip(b"\0") for window in windows.tolist()] == [
        *[
            b"a",
            b"a ",
            b"a l",
            b"a lo",
            b" lon",
            b" long",
            b" longe",
            b" longer",
            b" longerw",
        ],
        *[b"longerwo", b"ongerwor", b"ngerword", b"gerword ", b"rd b", b"d b\n"],
    ]


def test_next_byte_probabilities_sum_to_one(model):
    *prefix, last_window = byte_windows(pa.array([generate_prose(1)])).values.tolist()
    sequences = [prefix, *([*prefix, last_window & ~255 | byte] for byte in range(256))]
    windows = Ragged.of_sizes(
        np.array(sum(sequences, []), np.uint64),
        [len(sequence) for sequence in sequences],
    )
    nats = compute_window_nats(model, windows)
    assert np.exp(nats[0] - nats[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_batched_code_lengths_match_sequential_reference(model, monkeypatch):
    def compute_reference_nats(text):
        mixer_inputs = MixerInputs(
            get_shard_counters(model), byte_windows(pa.array([text])).values
        )
        logits = (
            np.rint(model.mixer.predict(mixer_inputs) / MARGIN_STEP).clip(-127, 127)
            * MARGIN_STEP
        )
        inputs = np.stack([logits, mixer_inputs.logits[..., 1]], axis=2)
        weights = np.array([1.0, 0.0])
        total_nats = 0
        block_size = text_coding.BLOCK_BYTES
        for start in range(0, len(inputs), block_size):
            block_inputs = inputs[start : start + block_size]
            bits = mixer_inputs.bits[start : start + block_size]
            probabilities = 1 / (1 + np.exp(-block_inputs @ weights))
            total_nats -= np.log(np.where(bits, probabilities, 1 - probabilities)).sum()
            gradient = np.einsum("wb,wbi->i", bits - probabilities, block_inputs) / (
                8 * block_size
            )
            weights += text_coding.ADAPTATION_RATE * gradient
        return total_nats

    monkeypatch.setattr(text_coding, "BLOCKS_PER_WAVE", 5)
    texts = [generate_prose(1, 200), "", generate_prose(2, 30), generate_prose(3, 400)]
    assert compute_text_nats(model, texts) == pytest.approx(
        [compute_reference_nats(text) for text in texts], rel=1e-4
    )


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark, model):
    chars = list(generate_prose(1, 300))
    random.Random(1).shuffle(chars)
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1, 300)), (2, "".join(chars))]
    )
    bits_per_byte = collect_by_key(
        score_with_mixing_model(docs_df, model), "doc_id", "bits_per_byte"
    )
    assert bits_per_byte[1] < 1.6 and bits_per_byte[2] > 6


def test_trained_mixer_beats_uniform_weights(model):
    held_out = [generate_prose(n, 300) for n in range(10)]
    assert (
        compute_text_nats(model, held_out).sum()
        < 0.97 * compute_text_nats(model, held_out, Mixer()).sum()
    )


def test_online_adaptation_reduces_code_length_of_out_of_domain_text(
    model, monkeypatch
):
    out_of_domain_texts = [generate_prose(1, 300)[::-1]]
    adaptive_nats = compute_text_nats(model, out_of_domain_texts)
    monkeypatch.setattr(text_coding, "ADAPTATION_RATE", 0)
    assert adaptive_nats < 0.9 * compute_text_nats(model, out_of_domain_texts)


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_mixing_model(
        make_documents_df(spark, TRAINING_ROWS[::-1], partitions=1)
    )
    assert np.array_equal(
        retrained_model.short_counters.value, model.short_counters.value
    )
    assert to_multiset(retrained_model.windows) == to_multiset(model.windows)
    assert np.array_equal(retrained_model.mixer.weights, model.mixer.weights)


def test_chunked_scoring_with_replicated_shards_matches_single_process(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(context_mixing, "QUESTIONS_PER_TASK", 2000)
    sharded_model = train_mixing_model(
        make_documents_df(spark, TRAINING_ROWS), shard_windows=2000
    )
    texts = [generate_prose(n, 10 * n) for n in range(30)]
    scores = collect_by_key(
        score_with_mixing_model(
            make_documents_df(spark, enumerate(texts)), sharded_model
        ),
        "doc_id",
        "score",
    )
    assert sharded_model.n_shards > 2
    assert scores == pytest.approx(
        dict(enumerate(-compute_text_nats(sharded_model, texts) / math.log(10))), 1e-5
    )


def test_model_scales_with_corpus_and_retains_vocabulary(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(120_000)
    ]
    texts = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ]
    large_model = train_mixing_model(make_documents_df(spark, enumerate(texts * 3)))
    scored_df = score_with_mixing_model(
        make_documents_df(spark, [(1, " ".join(rng.sample(words, 1000)))]), large_model
    )
    assert large_model.n_shards > 5
    # Encoding a word as a vocabulary index takes 1.3 bits per byte, versus 4.3 letter by letter.
    assert scored_df.first().bits_per_byte < 2


def test_edge_case_rows_get_finite_scores_matching_their_text(spark, model):
    scored_rows = score_with_mixing_model(
        make_documents_df(spark, EDGE_CASE_ROWS), model, keep=["doc_id", "text"]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        EDGE_CASE_ROWS
    )
    for row in scored_rows:
        assert -math.inf < row.score < 0
        assert row.n_bytes == len(" ".join(split_on_whitespace(row.text)).encode()) + 1
        assert -row.score * math.log(10) == pytest.approx(
            compute_text_nats(model, [row.text or ""])[0], 1e-5
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = train_mixing_model(empty_df)
    scored_df = score_with_mixing_model(
        make_documents_df(spark, [(1, generate_prose(1))]), untrained_model
    )
    assert scored_df.first().bits_per_byte == pytest.approx(8)
    assert score_with_mixing_model(empty_df, untrained_model).count() == 0


@pytest.mark.parametrize("tally_keys", [1, 40, 1 << 20])
def test_partial_counts_sum_to_totals_for_any_flush_threshold(monkeypatch, tally_keys):
    monkeypatch.setattr(sketches, "TALLY_KEYS", tally_keys)
    monkeypatch.setattr(sketches, "TALLY_BATCH", 7)
    rng, totals = np.random.default_rng(1), Counter()
    arrays = [
        rng.integers(0, 60, size, np.uint64) for size in (0, 1, 30, 0, 200, 5, 5, 0)
    ]
    for tokens, counts in sketches.iter_partial_counts(arrays):
        assert len(tokens) <= 7
        totals.update(dict(zip(tokens.tolist(), counts.tolist())))
    assert totals == Counter(np.concatenate(arrays).tolist())


@pytest.mark.parametrize("broadcast_words", [0, 20, 1 << 20])
def test_unigram_scores_match_python_reference(spark, broadcast_words):
    def tokenize(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    train_rows = EDGE_CASE_ROWS[::2]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    keep_columns = ["doc_id", "text"]
    scored_rows = score_with_unigrams(
        docs_df, make_documents_df(spark, train_rows), keep_columns, broadcast_words
    ).collect()
    assert Counter(tuple(row[:2]) for row in scored_rows) == Counter(EDGE_CASE_ROWS)
    for row in scored_rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        expected_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row[2:] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(expected_score),
        )


def test_unigram_score_is_zero_without_training_data(spark):
    scored_df = score_with_unigrams(
        make_documents_df(spark, [(1, "a b")]), make_documents_df(spark, [])
    )
    assert to_multiset(scored_df) == {(1, 3, 0, 0, 0.0): 1}
