"""Line-level deduplication across documents, detecting duplicates without shuffling any text.

Line hashes are range-partitioned and sorted together with their document and position. The
partition key includes the document, so a very common line is spread over many tasks to avoid skew.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    length,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forgelake.llm.arrays import find_run_boundaries
from forgelake.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    doc_key,
    select_keyed_texts,
    let,
    find_consecutive_runs,
    stored,
    get_unique_column_name,
    text_or_empty,
)
from forgelake.llm.tasks import Batches, Columns, map_batches


def build_line_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_key`, `n_dropped` and `keep_runs` for each document that has lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased; keys are compared by a 128-bit hash. If a key has at least
    `min_length` characters, its lines are kept only in the smallest `doc_id` that contains it,
    including any repeats within that document. Rows with the same id count as one document, as do
    all rows with a null id, which sort last. A null text is treated as one empty line.

    `keep_runs` is a run-length encoded bitmap that alternates counts of kept and dropped lines.
    Lines after the last run are kept, so a document missing from the result keeps all its lines.
    """
    sort_keys = ["hash_high", "hash_low", "id", "text_hash", "position"]
    # Materialize the hashes so the sampling pass for range bounds does not rehash the corpus.
    lines = stored(_hash_lines(docs, min_length), "line-hashes")
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = sorted_lines.withColumn("is_dropped", lit(True)).schema
    marked_lines = stored(
        map_batches(sorted_lines, _mark_duplicate_lines, schema), "line-marks"
    )

    first_id = F.min("id").over(Window.partitionBy("hash_high", "hash_low"))
    boundary_lines = marked_lines.where("NOT is_dropped").withColumn(
        "is_dropped", col("id") > first_id
    )
    return (
        marked_lines.unionByName(boundary_lines)
        .where("is_dropped")
        .groupBy("id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
        .select(
            struct("id", "text_hash").alias("doc_key"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
            let(find_consecutive_runs(col("dropped")), _to_run_lengths).alias(
                "keep_runs"
            ),
        )
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Remove dropped lines from `text`, preserving all rows and columns.

    A text that is null or loses every line becomes an empty string. If `counts` is set, the columns
    `n_lines` (before dropping) and `n_dropped` are added or replaced.
    """
    key_col = get_unique_column_name(docs, "doc_key")
    bitmap_col = get_unique_column_name(docs, "bitmap")
    bitmaps = bitmaps.select("doc_key", struct("n_dropped", "keep_runs")).toDF(
        key_col, bitmap_col
    )
    runs = coalesce(col(bitmap_col)["keep_runs"], array())
    drop_mask = flatten(
        transform(runs, lambda size, index: array_repeat(index % 2 == 1, size))
    )
    lines = split(text_or_empty(), "\n")
    kept_lines = zip_with(
        lines, drop_mask, lambda line, drop: when(~drop.eqNullSafe(True), line)
    )
    output_cols = {"text": array_join(kept_lines, "\n")}
    if counts:
        output_cols["n_lines"] = F.size(lines).cast("bigint")
        output_cols["n_dropped"] = coalesce(col(bitmap_col)["n_dropped"], lit(0))
    joined = docs.withColumn(key_col, doc_key()).join(bitmaps, key_col, "left")
    return joined.withColumns(output_cols).drop(key_col, bitmap_col)


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove the duplicate lines found by `build_line_keep_bitmaps`, keeping all rows and columns."""
    return apply_keep_bitmaps(docs, build_line_keep_bitmaps(docs, min_length))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).select("doc_key", posexplode(split("text", "\n")))
    stripped = btrim("col", lit(ASCII_WHITESPACE))
    eligible_lines = lines.where(length(stripped) >= min_length).withColumn(
        "stripped", stripped
    )
    return eligible_lines.withColumn("key", ascii_lower(col("stripped"))).select(
        xxhash64("key").alias("hash_high"),
        xxhash64(lit("low"), "key").alias("hash_low"),
        "doc_key.*",
        col("pos").alias("position"),
    )


def _mark_duplicate_lines(batches: Batches) -> Iterator[Columns]:
    """Scan sorted lines and emit those after each key's first document, marked as dropped.

    The first and last key of a batch may continue in other batches. Their first occurrences are
    also emitted, unmarked, so the caller can resolve them across batch boundaries.
    """
    for batch in batches:
        ids = batch["id"].to_numpy()
        starts = find_run_boundaries(
            batch["hash_high"].to_numpy(), batch["hash_low"].to_numpy()
        )
        is_dropped = ids > np.repeat(ids[starts[:-1]], np.diff(starts))
        emit_mask = is_dropped.copy()
        emit_mask[: starts[1]] = emit_mask[starts[-2] :] = True
        yield [*batch.filter(emit_mask).columns, is_dropped[emit_mask]]


def _to_run_lengths(dropped_runs: Column) -> Column:
    def encode_run(run: Column, index: Column) -> Column:
        previous_end = coalesce(get(dropped_runs, index - 1)["end"], lit(0))
        return array(run["start"] - previous_end, run["end"] - run["start"])

    return flatten(transform(dropped_runs, encode_run))
