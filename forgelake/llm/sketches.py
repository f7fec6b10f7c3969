"""Bounded-size sketches of a whole table that are safe to broadcast."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from forgelake.llm.arrays import Ragged, hash_to_bucket, find_run_boundaries
from forgelake.llm.tasks import (
    Batches,
    Columns,
    to_unsigned_hashes,
    map_batches,
    split_text_batches,
)

BUCKETS_PER_SLICE = 1 << 13
# A task flushes its partial counts at TALLY_KEYS distinct keys, in batches of TALLY_BATCH rows.
TALLY_KEYS = 1 << 20
TALLY_BATCH = 1 << 16
BLOOM_MAX_WORDS = 1 << 23
# Offsets of the four 6-bit fields of a key that select the bits to set in its Bloom filter word.
BLOOM_HASH_SHIFTS = (34, 40, 46, 52)


def sum_bucket_counts(
    rows: DataFrame,
    increment_fn: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray | int]]],
    n_buckets: int,
) -> np.ndarray:
    """Sum `n_buckets` counters over all rows. `increment_fn` yields bucket indices and amounts.

    Each task fills a local counter table. The tables are split into slices and summed in parallel,
    so only the final table is collected to the driver.
    """
    shape = (-(-n_buckets // BUCKETS_PER_SLICE), BUCKETS_PER_SLICE)
    schema = "slice int, counters binary"

    def compress_slices(slices: dict[int, np.ndarray]) -> Columns:
        return [
            list(slices),
            [pa.compress(counts, "zstd", asbytes=True) for counts in slices.values()],
        ]

    def decompress_slice(counters: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(counters, 8 * BUCKETS_PER_SLICE, "zstd"), np.int64
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        local_table = np.zeros(shape, np.int64)
        for buckets, amounts in increment_fn(batches):
            np.add.at(local_table.reshape(-1), buckets, amounts)
        yield compress_slices(
            {
                slice_id: counts
                for slice_id, counts in enumerate(local_table)
                if counts.any()
            }
        )

    def merge_slices(batches: Batches) -> Iterator[Columns]:
        sums = defaultdict(int)
        for batch in batches:
            for slice_id, counters in zip(*batch.to_pydict().values()):
                sums[slice_id] += decompress_slice(counters)
        yield compress_slices(sums)

    table = np.zeros(shape, np.int64)
    slices_df = map_batches(rows, count_partition, schema).repartition("slice")
    for slice_id, counters in map_batches(slices_df, merge_slices, schema).collect():
        table[slice_id] = decompress_slice(counters)
    return table.reshape(-1)[:n_buckets]


def count_hashed_tokens(
    docs: DataFrame, tokenize: Callable[[pa.Array], Ragged], bits: int
) -> np.ndarray:
    """Count the tokens of all texts in `2 ** bits` buckets assigned by `hash_to_bucket`."""

    def iter_increments(batches: Batches) -> Iterator[tuple[np.ndarray, int]]:
        for batch in split_text_batches(batches):
            yield hash_to_bucket(tokenize(batch["text"]).values, bits), 1

    return sum_bucket_counts(docs.select("text"), iter_increments, 1 << bits)


def count_exact_tokens(
    docs: DataFrame, tokenize: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Return each distinct 64-bit `token` with its `count`, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        return iter_partial_counts(
            tokenize(batch["text"]).values for batch in split_text_batches(batches)
        )

    partial_counts_df = map_batches(
        docs.select("text"), count_partition, "token bigint, count bigint"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def iter_partial_counts(arrays: Iterable[np.ndarray]) -> Iterator[Columns]:
    """Yield tokens and partial counts that sum to the arrays' totals, using bounded memory."""

    def merge_counts(partials: list[Columns]) -> Columns:
        tokens, counts = map(np.concatenate, zip(*partials))
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        starts = find_run_boundaries(tokens)[:-1]
        return tokens[starts], np.add.reduceat(counts[order], starts)

    def iter_batches(tokens: np.ndarray, counts: np.ndarray) -> Iterator[Columns]:
        for start in range(0, len(tokens), TALLY_BATCH):
            yield tokens[start : start + TALLY_BATCH], counts[
                start : start + TALLY_BATCH
            ]

    partials, n_unmerged = [], 0
    for values in arrays:
        partials.append(np.unique(values, return_counts=True))
        n_unmerged += len(partials[-1][0])
        if 4 * n_unmerged >= TALLY_KEYS:
            partials, n_unmerged = [merge_counts(partials)], 0
            if len(partials[0][0]) >= TALLY_KEYS:
                yield from iter_batches(*partials.pop())
    if partials:
        yield from iter_batches(*merge_counts(partials))


class BroadcastBloomFilter:
    """A broadcast Bloom filter of at most 64 MB over a one-column table of 64-bit hashes.

    Used to drop rows that cannot match before a join. Too many keys raise the false positive rate.
    """

    def __init__(self, keys: DataFrame):
        n_words = min(4 << keys.count().bit_length(), BLOOM_MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in BLOOM_HASH_SHIFTS
        )
        keys_by_word = keys.toDF("key").groupBy(col("key").bitwiseAND(n_words - 1))
        word_indices, masks = keys_by_word.agg(bit_or(expr(mask_sql))).toArrow().columns
        words = np.zeros(n_words, np.uint64)
        words[word_indices.to_numpy()] = to_unsigned_hashes(masks)
        self._words = keys.sparkSession.sparkContext.broadcast(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the table."""
        words = self._words.value
        key_words = words[(keys & (len(words) - 1)).view(np.int64)]
        candidates = np.flatnonzero(key_words)
        for shift in BLOOM_HASH_SHIFTS:
            candidates = candidates[
                (key_words[candidates] >> (keys[candidates] >> shift & 63) & 1).astype(
                    bool
                )
            ]
        return candidates
