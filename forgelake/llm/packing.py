"""Pack tokenized documents into fixed-length training sequences with little padding.

`tokenize_into_pieces` tokenizes the documents, `pack_pieces` assigns each piece to a sequence, and
`build_sequences` concatenates the token ids. A document is split only if it exceeds one sequence.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from forgelake.llm.arrays import concat_ranges
from forgelake.llm.columns import with_group_row_number, stored, get_unique_column_name
from forgelake.llm.cutting_stock import PackingPlan, plan_bins
from forgelake.llm.tasks import Columns, flat_map_texts
from forgelake.llm.tokenizing import ENCODING_BATCH_BYTES, TextEncoder
from forgelake.sources.tables import create_local_df

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens`,
    and `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS
    token. Rows are tokenized independently, so document ids may be null or duplicated.
    """

    def tokenize_and_split(texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        for row_slice, encoded in encoder.encode(texts):
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype(
                TOKEN_ID_DTYPE
            )
            doc_lengths = encoded.sizes + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            starts = concat_ranges(0, n_pieces) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            pieces = [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            yield row_slice.start + doc_indices, [
                starts,
                lengths,
                doc_lengths[doc_indices],
                pieces,
            ]

    schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_texts(
        docs, tokenize_and_split, schema, ["doc_id"], ENCODING_BATCH_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int, size_classes: int = 512) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it. Both start at 0 and leave no gaps.

    Pieces must have a `doc_id`, a `start` and a `length` from 1 to `capacity`. Other columns pass
    through, except that existing `sequence_id` and `offset` columns are replaced. Lengths are
    rounded up into `size_classes` buckets. Only their histogram is collected to the driver, to plan
    how many sequences use each combination of sizes. Pieces are then ranked within each size and
    fill that size's slots in the plan in rank order. Duplicate pieces each get their own slot, and
    empty input gives an empty result.
    """
    pieces, id_col = pieces.drop("sequence_id", "offset"), get_unique_column_name(
        pieces, "piece"
    )
    pieces = stored(pieces.withColumn(id_col, monotonically_increasing_id()), "pieces")
    metadata = pieces.select(col(id_col).alias("piece"), "doc_id", "start", "length")
    assignments = _assign_to_sequences(
        metadata, capacity, size_classes
    ).withColumnRenamed("piece", id_col)
    return pieces.join(assignments, id_col).drop(id_col)


def build_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with its padded `ids`, `n_tokens` and piece `offsets`."""
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _assign_to_sequences(
    pieces: DataFrame, capacity: int, size_classes: int
) -> DataFrame:
    tokens_per_unit = -(-capacity // size_classes)
    bin_capacity = capacity // tokens_per_unit
    size = least(ceil(col("length") / tokens_per_unit), lit(bin_capacity))
    sized_pieces = pieces.withColumn(
        "size", when(col("length").between(1, capacity), size)
    )
    size_counts = dict(sized_pieces.groupBy("size").count().collect())
    if None in size_counts:
        raise ValueError(
            f"{size_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    # The plan is safe to broadcast: it has a few rows per size class, regardless of piece count.
    schema = "size bigint, first bigint, last bigint, sequence bigint, each bigint"
    plan = create_local_df(
        pieces.sparkSession,
        _iter_placements(plan_bins(size_counts, bin_capacity)),
        schema,
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    return (
        with_group_row_number(sized_pieces, "size", ["doc_id", "start"], "rank")
        .join(broadcast(plan), "size")
        .where("rank BETWEEN first AND last")
        .withColumn("sequence_id", expr("sequence + (rank - first) div each"))
        .select("piece", "sequence_id", (end_offset - col("length")).alias("offset"))
    )


def _iter_placements(plan: PackingPlan) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (size, first rank, last rank, first sequence, items per sequence) per pattern and size."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        for size, n_items in pattern.items():
            yield size, next_rank[size], next_rank[
                size
            ] + n_items * n_sequences - 1, sequence_id, n_items
            next_rank[size] += n_items * n_sequences
        sequence_id += n_sequences
