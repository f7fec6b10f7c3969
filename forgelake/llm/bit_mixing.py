"""Vectorized context-mixing model that predicts the bits of a byte from the preceding bytes.

A *window* is a 64-bit integer with the target byte in its lowest bits and its context above it.
The context is the previous three bytes, or the current word so far if longer, up to seven bytes.
All eight bits of a window are processed together, so arrays have shape (windows, 8, ...).
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import Ragged, hash_to_bucket, splitmix64, concat_ranges
from forgelake.llm.words import LOW_BYTE_MASKS, SPACE, to_utf8_bytes

# Each predictor's context length in bytes, and the log2 size of its hash table.
CONTEXT_ORDERS = (0, 1, 2, 3, 5, 7)
TABLE_BITS = (1, 16, 18, 20, 21, 21)
# Short-context tables are shared by all windows. Long-context tables are built per shard.
SHORT, LONG = slice(0, 4), slice(4, None)
# A context's counters are contiguous, with one pair for each of the 255 bit prefixes of a byte.
TABLE_OFFSETS = np.cumsum([0, *((1 << bits) + 256 for bits in TABLE_BITS)])
N_COUNTERS = 2 * int(TABLE_OFFSETS[-1])
N_SHORT_COUNTERS = 2 * int(TABLE_OFFSETS[SHORT.stop])
PRIOR_COUNT = np.float32(0.02)
WINDOW_BATCH_SIZE = 2048

# Lookup tables by byte and bit position: the bit value, and the preceding bits with a leading 1.
BYTE_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
BIT_PREFIXES = (np.arange(256)[:, None] | 256) >> np.arange(8, 0, -1)

CONFIDENCE_LEVELS = 8
APM_KNOTS = np.linspace(-12, 12, 17, dtype=np.float32)


def byte_windows(texts: pa.Array) -> Ragged:
    """Return each text's windows after lowercasing A-Z, collapsing whitespace and adding a newline."""
    lines = [b" ".join(text.lower().split()) + b"\n" for text in to_utf8_bytes(texts)]
    sizes = np.array([len(line) for line in lines])
    buffer = b"".join([bytes(7), *lines])
    windows = np.ndarray(len(buffer) - 7, ">u8", buffer, strides=1).astype(np.uint64)
    positions = np.arange(len(windows), dtype=np.int32)
    follows_space = np.frombuffer(buffer, np.uint8)[6:-1] == SPACE
    context_sizes = np.clip(
        positions + 1 - np.maximum.accumulate(positions * follows_space), 3, 7
    )
    windows &= LOW_BYTE_MASKS[1:][context_sizes]
    # Mask the first windows of each text so that context does not leak from the previous text.
    by_text = Ragged.of_sizes(windows, sizes)
    head_sizes = np.minimum(sizes, 7)
    windows[concat_ranges(by_text.offsets[:-1], head_sizes)] &= LOW_BYTE_MASKS[
        concat_ranges(1, head_sizes)
    ]
    return by_text


def unpack_bits(windows: np.ndarray) -> np.ndarray:
    return BYTE_BITS[windows.astype(np.uint8)]


def get_shard_ids(windows: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign shard ids so that windows sharing any long context are in the same shard."""
    return (
        splitmix64(windows >> 8 & LOW_BYTE_MASKS[CONTEXT_ORDERS[LONG.start]], seed=1)
        % n_shards
    )


def get_counter_indices(
    windows: np.ndarray, predictors: slice = slice(None)
) -> np.ndarray:
    """Return the counter pair index per bit and predictor, with shape (windows, 8, predictors)."""
    context_offsets = [
        offset + hash_to_bucket(splitmix64(windows >> 8 & LOW_BYTE_MASKS[order]), bits)
        for order, bits, offset in list(zip(CONTEXT_ORDERS, TABLE_BITS, TABLE_OFFSETS))[
            predictors
        ]
    ]
    return (
        np.stack(context_offsets, axis=1)[:, None, :]
        + BIT_PREFIXES[windows.astype(np.uint8), :, None]
    )


def iter_counter_increments(
    windows: np.ndarray, occurrences: np.ndarray, predictors: slice
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (counter indices, increments) for the given windows and predictors."""
    for start in range(0, len(windows), WINDOW_BATCH_SIZE):
        batch = slice(start, start + WINDOW_BATCH_SIZE)
        indices = (
            2 * get_counter_indices(windows[batch], predictors)
            + unpack_bits(windows[batch])[:, :, None]
        )
        yield indices.ravel(), np.repeat(occurrences[batch], indices[0].size)


def build_shard_counters(
    short_counters: np.ndarray, windows: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Build a shard's counter pairs: the shared `short_counters`, then its long-context counts."""
    counters = np.zeros(N_COUNTERS, np.float32)
    counters[:N_SHORT_COUNTERS] = short_counters
    for indices, increments in iter_counter_increments(
        windows, occurrences.astype(np.float32), LONG
    ):
        np.add.at(counters, indices, increments)
    return counters.reshape(-1, 2)


def counts_to_logits(counts: np.ndarray) -> np.ndarray:
    """Convert each pair of 0 and 1 counts to the smoothed logit of a 1 bit."""
    return np.log((counts[..., 1] + PRIOR_COUNT) / (counts[..., 0] + PRIOR_COUNT))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class MixerInputs:
    """Per-predictor `logits` and weight-selecting `gates` for a batch of windows.

    A bit's gate combines its position in the byte with the bucketed count of its longest context.
    For windows already included in the counters, set `without_own` to subtract their own count
    (leave-one-out), so that they are scored like unseen text.
    """

    def __init__(
        self, counters: np.ndarray, windows: np.ndarray, without_own: bool = False
    ):
        self.bits = unpack_bits(windows).astype(np.float32)
        self.beginnings = BIT_PREFIXES[windows.astype(np.uint8)]
        counts = counters.take(get_counter_indices(windows), axis=0)
        if without_own:
            counts -= np.stack([1 - self.bits, self.bits], axis=2)[:, :, None, :]
        confidence = np.frexp(counts[:, :, -1, 0] + counts[:, :, -1, 1])[1]
        self.gates = np.minimum(confidence, CONFIDENCE_LEVELS - 1) * 8 + np.arange(8)
        self.logits = counts_to_logits(counts)


def _init_uniform_weights() -> np.ndarray:
    return np.full(
        (CONFIDENCE_LEVELS * 8, len(CONTEXT_ORDERS)),
        1 / len(CONTEXT_ORDERS),
        np.float32,
    )


def _init_corrections() -> np.ndarray:
    return np.zeros(256 * len(APM_KNOTS), np.float32)


@dataclass
class Mixer:
    """A logistic mixer with `weights` per gate, followed by an adaptive probability map (APM).

    For each bit prefix, the APM stores `corrections` to the mixed logit at the `APM_KNOTS`.
    """

    weights: np.ndarray = field(default_factory=_init_uniform_weights)
    corrections: np.ndarray = field(default_factory=_init_corrections)

    def predict(self, inputs: MixerInputs) -> np.ndarray:
        """Return the logit that each bit is 1."""
        return self._refine(inputs, self._mix(inputs))[0]

    def learn(
        self, inputs: MixerInputs, occurrences: np.ndarray, learning_rate: float
    ) -> None:
        """Take one gradient step on the log loss, weighting each window by its `occurrences`."""
        mixed = self._mix(inputs)
        sample_weights = np.repeat(occurrences, 8).astype(float)
        refined, knot, frac = self._refine(inputs, mixed)

        gates = inputs.gates.ravel()
        errors = (inputs.bits - sigmoid(mixed)).ravel() * sample_weights
        normalizer = np.bincount(gates, sample_weights, len(self.weights)) + 32
        for i, logits in enumerate(inputs.logits.reshape(-1, len(CONTEXT_ORDERS)).T):
            self.weights[:, i] += (
                learning_rate
                * np.bincount(gates, errors * logits, len(normalizer))
                / normalizer
            )

        errors = (inputs.bits - sigmoid(refined)).ravel() * sample_weights
        size = len(self.corrections)
        for indices, knot_weight in (knot.ravel(), 1 - frac.ravel()), (
            knot.ravel() + 1,
            frac.ravel(),
        ):
            normalizer = np.bincount(indices, sample_weights * knot_weight, size) + 32
            self.corrections += (
                learning_rate
                * np.bincount(indices, errors * knot_weight, size)
                / normalizer
            )

    def _mix(self, inputs: MixerInputs) -> np.ndarray:
        return np.einsum(
            "wbp,wbp->wb", self.weights.take(inputs.gates, axis=0), inputs.logits
        )

    def _refine(self, inputs: MixerInputs, mixed: np.ndarray) -> tuple[np.ndarray, ...]:
        position = np.clip(
            (mixed - APM_KNOTS[0]) / (APM_KNOTS[1] - APM_KNOTS[0]),
            0,
            len(APM_KNOTS) - 1.001,
        )
        knot = inputs.beginnings * len(APM_KNOTS) + position.astype(int)
        frac = position - np.floor(position)
        lower = self.corrections[knot]
        upper = self.corrections[knot + 1]
        return mixed + lower + (upper - lower) * frac, knot, frac
