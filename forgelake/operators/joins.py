"""Skew-aware joins between a large DataFrame and a lookup table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from forgelake.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    estimate_size_bytes,
    is_plain_scan,
    materialize,
)

ROWS_PER_SALT_BUCKET = 100_000
# Key frequencies are estimated from a sample with about this many rows per full salt bucket.
SAMPLES_PER_SALT_BUCKET = 100
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000
# A key filter has at most this many 64-bit words, so it is always safe to broadcast.
KEY_FILTER_WORDS = 1 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes the rows within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_for_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize a lookup derived from a large table, if needed for an accurate size estimate.

    Spark estimates a filter or an aggregate at the size of its input. Once materialized, the lookup
    may prove small enough to broadcast, which avoids shuffling the other side of the join.
    """
    return (
        rows
        if fits_broadcast(rows) or is_plain_scan(rows)
        else materialize(rows, "lookup")
    )


def materialize_if_shuffled(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame if its plan contains a shuffle, so it is cheap to read twice."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return (
        materialize(rows, "rows")
        if re.search(r"\bExchange \w*[pP]artition", plan)
        else rows
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    weighed_on: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `rows.join(lookup, keys, how)` for a lookup with few rows per key.

    The lookup is broadcast only if it is small enough. Otherwise both sides are shuffled, with
    the hot keys of `rows` salted. AQE skew join handling cannot be relied on for this: it skips
    a join whose lookup side is an aggregate on the join key, which is the usual case here.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The columns of `rows` come first.
    `weighed_on` has the same keys as `rows` and is cheaper to sample for hot keys. If it is omitted
    and `rows` involves a shuffle, `rows` is materialized before sampling so no shuffle runs twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join keeps no unmatched lookup rows, so it cannot be {how!r}"
        )
    if fits_broadcast(lookup):
        joined = rows.join(broadcast(lookup), list(keys), how)
    else:
        if weighed_on is None:
            weighed_on = rows = materialize_if_shuffled(rows)
        hot_keys = find_hot_keys(weighed_on, keys, rows_per_slice)
        joined = salted_join(rows, lookup, keys, hot_keys, how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def aggregate_lookup_join(
    aggregated: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on a large aggregate, first getting an accurate size for the lookup."""
    return lookup_join(aggregated, materialize_for_size_estimate(lookup), keys, how)


def sparse_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    weighed_on: DataFrame | None = None,
    bitmap: DataFrame | None = None,
    eager: bool = False,
) -> DataFrame:
    """Run a `lookup_join` with a low match rate, shuffling only the rows that may match.

    A lookup that is too large to broadcast is hashed into a bitmap of bounded size. Rows whose bit
    is not set cannot match and bypass the join. Keys must have the same types on both sides.
    Joins against the same lookup can reuse its `key_filter` by passing it as `bitmap`.

    If `eager` is set, candidate rows are materialized, so hot key detection needs no extra scan.
    If the join type keeps unmatched rows, the joined rows are materialized too: each read of the
    result then scans `rows` once instead of twice, with no shuffle.
    """
    lookup = materialize_for_size_estimate(lookup)
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, keys, how)
    keeps_unmatched = how not in ("inner", "left_semi")
    if keeps_unmatched:
        rows = materialize_if_shuffled(rows)
    candidates, unmatched = split_by_key_filter(rows, lookup, keys, bitmap)
    if eager:
        candidates = materialize(candidates, "candidates", HIGH_COMPRESSION_CODEC)
    joined = lookup_join(candidates, lookup, keys, how, weighed_on=weighed_on)
    if not keeps_unmatched:
        return joined
    if eager:
        joined = materialize(joined, "joined", HIGH_COMPRESSION_CODEC)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def key_filter(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build and materialize a bounded-size bitmap (single-hash Bloom filter) of the lookup keys."""
    word_index, bit_offset = _key_bit_position(keys)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return materialize(bitmap, "key-filter")


def split_by_key_filter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    bitmap: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches, without shuffling them.

    Keys must have the same types on both sides. Pass `bitmap` to reuse an existing `key_filter`
    for the lookup.
    """
    if bitmap is None:
        bitmap = key_filter(lookup, keys)
    word_index, bit_offset = _key_bit_position(keys)
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = getbit("_bits", bit_offset).eqNullSafe(1)
    return (
        joined.where(may_match).drop("_word", "_bits"),
        joined.where(~may_match).drop("_word", "_bits"),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt bucket counts, or None.

    This scans the key columns eagerly but shuffles only a sample. The estimate affects how a join
    is distributed across tasks, never its result. It is materialized because both sides of the
    join must use the same estimate.

    Only the `MAX_HOT_KEYS` most frequent keys are returned, so the result is safe to broadcast. Any
    key beyond that limit holds less than 1 / `MAX_HOT_KEYS` of the rows and is joined unsalted.
    """
    fraction = min(SAMPLES_PER_SALT_BUCKET / rows_per_slice, 1.0)
    num_buckets = ceil(col("count") / (fraction * rows_per_slice))
    top_keys = (
        rows.select(*[col(key).alias(f"_hot_{key}") for key in keys])
        .sample(fraction, seed=0)
        .groupBy(*[f"_hot_{key}" for key in keys])
        .count()
        .where(num_buckets > 1)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .withColumn("_slices", least(num_buckets, lit(MAX_SALT_BUCKETS)).cast("int"))
        .drop("count")
    )
    hot_keys = materialize(top_keys, "hot-keys")
    return None if hot_keys.isEmpty() else hot_keys


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted in `rows` and their lookup rows replicated to every salt bucket.

    The salt is derived from the input partition id. Unlike a row hash, this can spread exact
    duplicates across buckets, and unlike a random salt, it is deterministic across task retries.
    """
    if hot is None:
        return rows.join(lookup, list(keys), how)
    num_buckets = coalesce(col("_slices"), lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
        joined = df.join(broadcast(hot), join_condition, "left")
        return joined.select(*df.columns, salt.alias("_slice"))

    salted_rows = add_salt(rows, pmod(spark_partition_id(), num_buckets))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")


def _key_bit_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and bit offset in the key filter bitmap."""
    word_index = pmod(shiftright(xxhash64(*keys), 6), lit(KEY_FILTER_WORDS))
    return word_index, xxhash64(*keys).bitwiseAND(63).cast("int")
