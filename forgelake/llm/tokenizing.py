"""Encode batches of texts as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgelake.llm.arrays import Ragged, split_by_weight
from forgelake.llm.tasks import BATCH_BYTES
from forgelake.llm.words import to_utf8_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Larger batches have a smaller fraction of distinct words, so deduplication saves more work.
ENCODING_BATCH_BYTES = 1 << 25
WORDS_PER_CALL = 500
# Synthetic text that covers every kind of split made by word-level encoding.
PROBE_TEXT = (
    " It's  a Test,\tisn't it?\r\nYes... x.y,z 3.14 (É) é ́a ΟΔΟΣ. 日本語\x0b\x0c!\n"
)

OTHER, BLANK, LETTER, MARK = range(4)
BYTE_CLASSES = bytes(
    (
        BLANK
        if byte.isspace()
        else LETTER if byte.isalpha() else MARK if byte in b".,?" else OTHER
    )
    for byte in (bytes([value]) for value in range(256))
)


class TextEncoder:
    """Batch encoder that matches the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    A vocabulary that has an end-of-word suffix and drops whitespace encodes a word the same way in
    any context. In that case each distinct word in a batch is encoded only once, which is several
    times faster.

    The vocabulary file is read at construction and serialized to the executors with the encoder.
    It defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` folder. With `plain_text`, special
    token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, plain_text: bool = False):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_text = plain_text
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield consecutive slices of `texts` with their token ids. Null texts have no tokens."""
        if self._tokenizer is None:
            self._load()
        texts = texts.fill_null("")
        slices = split_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
        if self._by_words:
            return zip(
                slices,
                self._encode_by_words([texts[row_slice] for row_slice in slices]),
            )
        return (
            (row_slice, self._encode_each(texts[row_slice].to_pylist()))
            for row_slice in slices
        )

    def _load(self) -> None:
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = self._plain_text
        self._by_words = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            (probe_ids,) = self._encode_by_words([pa.array([PROBE_TEXT])])
            self._by_words = np.array_equal(
                probe_ids.values, self._encode_each([PROBE_TEXT]).values
            )

    def _encode_by_words(self, batches: Sequence[pa.Array]) -> Iterator[Ragged]:
        words, offsets = zip(*map(_split_words, batches))
        dict_array = pa.concat_arrays(words).dictionary_encode()
        batch_offsets = np.cumsum([0, *map(len, words)])
        del words
        ids = self._encode_words(dict_array.dictionary)
        for codes, bounds in zip(
            np.split(dict_array.indices.to_numpy(), batch_offsets[1:]), offsets
        ):
            ids_by_word = ids.take(codes)
            yield Ragged(ids_by_word.values, ids_by_word.offsets[bounds])

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        order = np.argsort(is_alpha, kind="stable")
        encoded = [self._encode_each([])]
        for start in range(0, len(order), WORDS_PER_CALL):
            indices = order[start : start + WORDS_PER_CALL]
            encode = self._encode_joined if is_alpha[indices[0]] else self._encode_each
            encoded.append(encode(words.take(indices).to_pylist()))
        values = np.concatenate([batch.values for batch in encoded])
        sizes = np.concatenate([batch.sizes for batch in encoded])
        return Ragged.of_sizes(values, sizes).take(np.argsort(order))

    def _encode_joined(self, words: Sequence[str]) -> Ragged:
        """Encode alphabetic words in one call, then split at each word's one end-of-word token."""
        ids = self._encode_each([" ".join(words)]).values
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._encode_each(words)
        return Ragged(ids, np.concatenate([[0], ends]))

    def _encode_each(self, texts: Sequence[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return Ragged.of_sizes(np.fromiter(chain(*ids), np.uint32), list(map(len, ids)))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and each text's word offset. Any of `.,?` after a letter starts a word."""
    encoded = to_utf8_bytes(texts)
    buffer = b" ".join([b"", *encoded])
    byte_classes = np.frombuffer(buffer.translate(BYTE_CLASSES), np.uint8)
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_start = (previous == BLANK) & (current != BLANK) | (previous == LETTER) & (
        current == MARK
    )
    starts = np.flatnonzero(is_start) + 1
    offsets = pa.py_buffer(np.append(starts, len(buffer)).astype(np.int32))
    words = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(buffer))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return pc.ascii_rtrim_whitespace(words), np.searchsorted(starts, text_starts)
