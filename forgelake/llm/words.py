"""Tokenization, word hashing and shingle hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import Ragged, splitmix64, concat_ranges

SPACE = ord(" ")
# Entry n is the bitmask for the lowest n bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Words are delimited by ASCII whitespace.
NON_WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def to_utf8_bytes(texts: pa.Array | Sequence[str]) -> list[bytes]:
    """Encode each text as UTF-8, treating null as empty."""
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TokenizedTexts:
    """A batch of texts split into lowercased words, where word `i` is `buffer[starts[i]:ends[i]]`.

    Text `t` contains the words from `offsets[t]` up to, but excluding, `offsets[t + 1]`.
    """

    def __init__(
        self,
        texts: pa.Array | Sequence[str],
        translation_table: bytes = NON_WHITESPACE_TABLE,
    ):
        encoded = to_utf8_bytes(texts)
        self.buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self.buffer, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self.offsets = np.searchsorted(self.starts, text_starts)

    def first_bytes(self) -> np.ndarray:
        """Return up to eight leading bytes of each word as a little-endian integer."""
        return self._chunks(self.starts, self.ends)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each full word, grouped by text."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.first_bytes())
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_idx = concat_ranges(1, n_extra_chunks)
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunks = self._chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        hashes[long_words] += Ragged.of_sizes(
            splitmix64(chunks ^ splitmix64(chunk_idx.view(np.uint64))), n_extra_chunks
        ).sums()
        return Ragged(splitmix64(hashes + lengths.view(np.uint64)), self.offsets)

    def passages(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[bytes]:
        """Return the space-separated text of each inclusive range of word indices."""
        bounds = zip(
            self.starts[first_indices].tolist(), self.ends[last_indices].tolist()
        )
        return [self.buffer[start:end] for start, end in bounds]

    def _chunks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def count_windows(sizes: np.ndarray, width: int) -> np.ndarray:
    """Count sliding windows per row. A row shorter than `width` has one, an empty row none."""
    return np.maximum(sizes - width + 1, sizes > 0)


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every shingle of `width` consecutive words in each text, preserving order.

    A text with fewer words yields one shingle, hashed as if `width` were its word count.
    """
    starts = word_hashes.offsets[:-1] + np.arange(len(word_hashes)) * (width - 1)
    length = len(word_hashes.values) + len(word_hashes) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, word_hashes.sizes)] = word_hashes.values
    sums = np.zeros(length, np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(width, dtype=np.uint64)) | 1
    ):
        sums += padded[offset : offset + length] * multiplier
    sizes = count_windows(word_hashes.sizes, width)
    return Ragged.of_sizes(splitmix64(sums[concat_ranges(starts, sizes)]), sizes)
