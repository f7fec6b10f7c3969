"""Compute the code length of each text from a trained model's per-window predictions.

A *margin* is the logit that a predictor assigns to the observed bit. While a text is encoded, a
final mixer combines the model's margins with those of the order-1 predictor and learns online from
the bytes encoded so far. The mixer is reset for each text, so it down-weights the model on text
unlike the training corpus, and no score depends on any other scored text.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd

from forgelake.llm.arrays import Ragged, concat_ranges, find_run_boundaries
from forgelake.llm.bit_mixing import (
    WINDOW_BATCH_SIZE,
    MixerInputs,
    Mixer,
    unpack_bits,
    get_counter_indices,
    counts_to_logits,
)

# The per-text mixer updates its weights after each block of this many bytes.
BLOCK_BYTES = 128
ADAPTATION_RATE = 0.2
# Blocks per lookup batch. Windows are deduplicated within a batch before the lookup.
BLOCKS_PER_WAVE = 1 << 13
BLOCK_BATCH_SIZE = 128
WAVE_BYTES = BLOCKS_PER_WAVE * BLOCK_BYTES * 7 // 8
MAX_LOGIT = 30
# Quantization step for the model's margins, so that each fits in one byte.
MARGIN_STEP = np.float32(1 / 8)


def compute_model_margins(
    windows: np.ndarray, counters: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return the model's margins as a (windows, 8) int8 array in units of `MARGIN_STEP`."""
    margins = np.zeros((len(windows), 8), np.int8)
    # Sort for CPU cache locality: windows with the same context suffix read the same counters.
    context_order = np.argsort((windows >> 8).byteswap())
    for indices in np.array_split(context_order, len(windows) // WINDOW_BATCH_SIZE + 1):
        inputs = MixerInputs(counters, windows[indices])
        quantized_logits = np.rint(mixer.predict(inputs) / MARGIN_STEP).clip(-127, 127)
        margins[indices] = quantized_logits * (2 * inputs.bits - 1)
    return margins


def build_margin_lookup(
    known_windows: np.ndarray, margins: np.ndarray, low_order_counters: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from `known_windows` to model and order-1 margins, shaped (windows, 8, 2)."""
    index = pd.Index(known_windows)
    byte_pairs = np.arange(1 << 16, dtype=np.uint64)
    counts = low_order_counters.reshape(-1, 2)[
        get_counter_indices(byte_pairs, slice(1, 2))[..., 0]
    ]
    order1_margins = (
        counts_to_logits(counts) * (2 * unpack_bits(byte_pairs) - 1)
    ).astype(np.float32)

    def get_margins(windows: np.ndarray) -> np.ndarray:
        model_margins = margins.take(index.get_indexer(windows), axis=0) * MARGIN_STEP
        return np.stack(
            [model_margins, order1_margins.take(windows.astype(np.uint16), axis=0)],
            axis=2,
        )

    return get_margins


def compute_code_lengths(
    windows: Ragged, get_margins: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each text's code length in nats, processing all texts in lockstep, block by block."""
    n_blocks = -(-windows.sizes // BLOCK_BYTES)
    steps = concat_ranges(0, n_blocks)
    step_order = np.argsort(steps, kind="stable")
    text_ids = np.repeat(np.arange(len(windows)), n_blocks)[step_order]
    steps = steps[step_order]
    starts = windows.offsets[text_ids] + steps * BLOCK_BYTES
    sizes = np.minimum(windows.offsets[text_ids + 1] - starts, BLOCK_BYTES)

    nats = np.zeros(len(windows))
    weights = np.tile(np.float32([1, 0]), (len(windows), 1, 1))
    for chunk_start in range(0, len(text_ids), BLOCKS_PER_WAVE):
        chunk = slice(chunk_start, chunk_start + BLOCKS_PER_WAVE)
        codes, unique_windows = _index_blocks(
            windows.values, starts[chunk], sizes[chunk]
        )
        margins = np.concatenate(
            [get_margins(unique_windows), np.zeros((1, 8, 2), np.float32)]
        )
        batch_bounds = find_run_boundaries(
            steps[chunk], np.arange(len(codes)) // BLOCK_BATCH_SIZE
        )
        for start, end in pairwise(batch_bounds.tolist()):
            batch_text_ids = text_ids[chunk][start:end]
            inputs = margins.take(codes[start:end], axis=0).reshape(
                len(batch_text_ids), -1, 2
            )
            loss, update = _compute_block_loss_and_update(
                inputs, weights[batch_text_ids]
            )
            # Zero padding has no gradient but adds one bit of loss per padded bit, so subtract it.
            nats[batch_text_ids] += loss - (
                BLOCK_BYTES - sizes[chunk][start:end]
            ) * 8 * np.log(2)
            weights[batch_text_ids] += ADAPTATION_RATE * update
    return nats


def _index_blocks(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode each block's windows as a row, padded with the first unused index."""
    flat_codes, unique_windows = pd.factorize(
        windows[concat_ranges(starts, sizes)], size_hint=sizes.sum() // 8
    )
    codes = np.full((len(sizes), BLOCK_BYTES), len(unique_windows), np.int32)
    codes[np.arange(BLOCK_BYTES) < sizes[:, None]] = flat_codes
    return codes, unique_windows


def _compute_block_loss_and_update(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's log loss in nats and the gradient descent direction for its weights."""
    neg_logits = (inputs @ -weights.transpose(0, 2, 1))[..., 0]
    odds = np.exp(
        np.clip(neg_logits, -MAX_LOGIT, MAX_LOGIT, out=neg_logits), out=neg_logits
    )
    normalizer = odds + 1
    update = (odds / normalizer)[:, None, :] @ inputs / inputs.shape[1]
    return np.log(normalizer, out=normalizer).sum(axis=1, dtype=float), update
