"""Text scoring with a byte-level language model, using logistic context mixing (Mahoney, 2005).

Six predictors count the bits that follow hashed contexts of different lengths. Their logits are
mixed by gated weights and refined by an adaptive probability map, both learned online.

The number of distinct long contexts grows with the corpus and would soon saturate a fixed-size
table. They are therefore hash-partitioned into as many shards as needed, and only the
short-context counters are broadcast. Texts are scored in chunks: each chunk sends a lookup request
for its distinct windows to each shard, and its code lengths are computed from the responses.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, lit, pmod, sequence, struct, xxhash64
from pyspark.sql.types import StructType

from forgelake.llm.arrays import splitmix64, find_run_boundaries
from forgelake.llm.bit_mixing import (
    N_SHORT_COUNTERS,
    SHORT,
    MixerInputs,
    Mixer,
    byte_windows,
    iter_counter_increments,
    build_shard_counters,
    get_shard_ids,
)
from forgelake.llm.columns import stored, text_or_empty
from forgelake.llm.sketches import sum_bucket_counts, count_exact_tokens
from forgelake.llm.tasks import (
    Batches,
    Columns,
    from_parcel,
    to_unsigned_hashes,
    map_batches,
    split_text_batches,
    serialize_batch,
)
from forgelake.llm.text_coding import (
    WAVE_BYTES,
    compute_code_lengths,
    build_margin_lookup,
    compute_model_margins,
)

STEPS_PER_SHARD = 400
LEARNING_RATE = 0.15
CHUNK_BYTES = 32 << 20
BATCHES_PER_MERGE = 8
# Shards are replicated across tasks when the window lookups per shard exceed this.
QUESTIONS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class MixingModel:
    """The distinct training `windows` (`shard`, `token`, `count`) and the state shared by shards.

    The shared state is the mixer and the short-context counters: 11 MB regardless of corpus size.
    """

    windows: DataFrame
    n_shards: int
    short_counters: Broadcast
    mixer: Mixer


def train_mixing_model(
    training_df: DataFrame, shard_windows: int = 200_000
) -> MixingModel:
    """Train a model on every byte of `text`. The result does not depend on the partitioning.

    The corpus is scanned once to count its distinct windows, with one shard per `shard_windows`
    of them. Null text is treated as empty and duplicate texts count every time. An empty input
    yields a model that assigns 8 bits to every byte.
    """
    windows = stored(count_exact_tokens(training_df, byte_windows), "byte-windows")
    n_shards = windows.count() // shard_windows + 1

    def iter_increments(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tokens, counts in (batch.columns for batch in batches):
            yield from iter_counter_increments(
                to_unsigned_hashes(tokens), counts.to_numpy(), SHORT
            )

    def add_shard_ids(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                get_shard_ids(to_unsigned_hashes(batch["token"]), n_shards),
                *batch.columns,
            ]

    short_counters = sum_bucket_counts(
        windows, iter_increments, N_SHORT_COUNTERS
    ).astype(np.float32)
    short_counters = training_df.sparkSession.sparkContext.broadcast(short_counters)
    sharded_df = map_batches(
        windows, add_shard_ids, "shard bigint, token bigint, count bigint"
    )
    return MixingModel(
        sharded_df, n_shards, short_counters, _train_mixer(sharded_df, short_counters)
    )


def score_with_mixing_model(
    docs: DataFrame, model: MixingModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns of each row with its `score`, `n_bytes` and `bits_per_byte`.

    Text is normalized to its words, with A-Z lowercased and single spaces between them, followed
    by a terminator byte; null or blank text is just the terminator. `score` is the log10
    probability of that sequence. Rows are scored independently, so ids may be null or duplicated.
    An empty input yields an empty result.
    """
    short_counters = model.short_counters
    n_shards = model.n_shards

    def score_chunk(payloads: pa.Table, responses: pa.Table) -> pa.Table:
        # Recomputing the requested windows is cheaper than shuffling them back with the responses.
        distinct_windows, _ = _get_distinct_windows(
            _deserialize_batches(payloads["parcel"]), n_shards
        )
        margins = np.concatenate(
            _deserialize_arrays(responses.sort_by("shard")["margins"])
        )
        margin_lookup = build_margin_lookup(
            distinct_windows, margins.reshape(-1, 8), short_counters.value
        )
        scored_tables = []
        for batch in _deserialize_batches(payloads["parcel"]):
            windows = byte_windows(batch["text"])
            nats = compute_code_lengths(windows, margin_lookup)
            metrics = [
                -nats / np.log(10),
                windows.sizes,
                nats / np.log(2) / windows.sizes,
            ]
            scored_tables.append(pa.table([batch["kept"], *metrics], schema.names))
        return pa.concat_tables(scored_tables)

    rows = docs.select(struct(*keep).alias("kept"), text_or_empty().alias("text"))
    metrics_schema = StructType.fromDDL(
        "score double, n_bytes bigint, bits_per_byte double"
    )
    schema = StructType([rows.schema["kept"], *metrics_schema])
    chunks = stored(_chunks(rows, n_shards), "chunks")
    responses = stored(
        _lookup_margins(chunks.where("shard IS NOT NULL"), model), "answers"
    ).groupBy("chunk")
    texts = chunks.where("shard IS NULL").select("chunk", "parcel").groupBy("chunk")
    return (
        texts.cogroup(responses)
        .applyInArrow(score_chunk, schema)
        .select("kept.*", *metrics_schema.names)
    )


def _chunks(rows: DataFrame, n_shards: int) -> DataFrame:
    """Serialize each `chunk` as its row batches plus a request per `shard` for `size` windows.

    Each request holds distinct windows. A chunk is a contiguous range of rows in one partition,
    so skewed keys or texts cannot make one chunk larger than another.
    """
    chunk_bytes = CHUNK_BYTES

    def build_requests(chunk_id: int, text_payloads: list[bytes]) -> Columns:
        windows, shard_ids = _get_distinct_windows(
            map(from_parcel, text_payloads), n_shards
        )
        boundaries = find_run_boundaries(shard_ids)
        payloads = [
            _serialize_array(part) for part in np.split(windows, boundaries[1:-1])
        ]
        return [
            [chunk_id] * len(payloads),
            shard_ids[boundaries[:-1]],
            np.diff(boundaries),
            payloads,
        ]

    def split_into_chunks(batches: Batches) -> Iterator[Columns]:
        chunk_id = TaskContext.get().partitionId() << 32
        n_bytes = 0
        text_payloads = []
        for batch in split_text_batches(batches, min(WAVE_BYTES, chunk_bytes)):
            text_payloads.append(serialize_batch(batch))
            yield [[chunk_id], [None], [None], text_payloads[-1:]]
            n_bytes += batch.nbytes
            if n_bytes >= chunk_bytes:
                yield build_requests(chunk_id, text_payloads)
                chunk_id = chunk_id + 1
                n_bytes = 0
                text_payloads = []
        if text_payloads:
            yield build_requests(chunk_id, text_payloads)

    return map_batches(
        rows,
        split_into_chunks,
        "chunk bigint, shard bigint, size bigint, parcel binary",
    )


def _get_distinct_windows(
    batches: Batches, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' distinct windows and their shard ids, sorted by shard, then by value."""

    def merge_distinct(parts: list[np.ndarray]) -> np.ndarray:
        windows = np.concatenate(parts)
        windows.sort()
        return windows[find_run_boundaries(windows)[:-1]]

    seen = []
    for batch in batches:
        seen.append(merge_distinct([byte_windows(batch["text"]).values]))
        if len(seen) > BATCHES_PER_MERGE:
            seen = [merge_distinct(seen)]
    windows = merge_distinct(seen)
    shard_ids = get_shard_ids(windows, n_shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    return windows[order], shard_ids[order]


def _lookup_margins(requests_df: DataFrame, model: MixingModel) -> DataFrame:
    """Return the serialized `margins` of the windows each `chunk` requests from each `shard`."""
    short_counters = model.short_counters
    mixer = model.mixer

    def process_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        window_arrays = _deserialize_arrays(requests["parcel"])
        responses = []
        if window_arrays:
            codes, distinct_windows = pd.factorize(
                np.concatenate(window_arrays), size_hint=len(shard)
            )
            margins = compute_model_margins(
                distinct_windows,
                build_shard_counters(short_counters.value, *_get_window_counts(shard)),
                mixer,
            )
            boundaries = np.cumsum([len(windows) for windows in window_arrays])[:-1]
            responses = [
                _serialize_array(margins[indices].ravel())
                for indices in np.split(codes, boundaries)
            ]
        responses = pa.array(responses, requests["parcel"].type)
        return requests.select(["chunk", "shard"]).append_column("margins", responses)

    n_lookups = requests_df.agg(F.sum("size")).first()[0] or 0
    n_replicas = lit(n_lookups // (model.n_shards * QUESTIONS_PER_TASK) + 1).cast(
        "bigint"
    )
    salted_df = requests_df.withColumn("copy", pmod(xxhash64("chunk"), n_replicas))
    replicas_df = model.windows.withColumn(
        "copy", explode(sequence(lit(0), n_replicas - 1))
    )
    cogrouped = salted_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        process_requests, "chunk bigint, shard bigint, margins binary"
    )


def _serialize_array(values: np.ndarray) -> bytes:
    return serialize_batch(pa.record_batch({"values": values}))


def _deserialize_batches(payloads: pa.ChunkedArray) -> Batches:
    return (from_parcel(payload.as_py()) for payload in payloads)


def _deserialize_arrays(payloads: pa.ChunkedArray) -> list[np.ndarray]:
    return [batch["values"].to_numpy() for batch in _deserialize_batches(payloads)]


def _get_window_counts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's windows and their counts, sorted to be independent of shuffle order."""
    shard = shard.sort_by("token")
    return to_unsigned_hashes(shard["token"]), shard["count"].to_numpy()


def _train_mixer(windows: DataFrame, short_counters: Broadcast) -> Mixer:
    """Train one mixer per shard with online learning, then average their parameters.

    All windows with the same context go to the same step, so each step sees full distributions.
    """

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_windows, counts = _get_window_counts(shard)
        counters = build_shard_counters(short_counters.value, shard_windows, counts)
        mixer = Mixer()
        steps = splitmix64(shard_windows >> 8) % STEPS_PER_SHARD
        order = np.argsort(steps, kind="stable")
        for step, (start, end) in enumerate(
            pairwise(find_run_boundaries(steps[order]).tolist())
        ):
            inputs = MixerInputs(
                counters, shard_windows[order[start:end]], without_own=True
            )
            learning_rate = LEARNING_RATE * (1 - step / STEPS_PER_SHARD)
            mixer.learn(inputs, counts[order[start:end]], learning_rate)
        params = np.concatenate([mixer.weights.ravel(), mixer.corrections])
        return pa.table({"place": np.arange(len(params)), "value": params})

    params_df = windows.groupBy("shard").applyInArrow(
        train_shard, "place bigint, value float"
    )
    averaged_df = stored(
        params_df.groupBy("place").agg(avg("value").alias("value")), "mixer"
    )
    means = np.float32([mean for _, mean in sorted(averaged_df.collect())])
    untrained_mixer = Mixer()
    if not len(means):
        return untrained_mixer
    weights, corrections = np.split(means, [untrained_mixer.weights.size])
    return Mixer(weights.reshape(untrained_mixer.weights.shape), corrections)
