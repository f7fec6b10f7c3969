"""Helpers for running vectorized functions over the partitions of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.llm.arrays import Ragged, split_by_weight

# Small enough for the arrays derived from one batch of text to fit in the CPU cache.
BATCH_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | Ragged | pa.Array | list]


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert columns to a record batch, reinterpreting uint64 hashes as int64 for Spark."""

    def to_arrow_array(column, data_type: pa.DataType) -> pa.Array:
        if isinstance(column, Ragged):
            values = to_arrow_array(column.values, data_type.value_type)
            return pa.ListArray.from_arrays(
                pa.array(column.offsets, pa.int32()), values, data_type
            )
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        list(map(to_arrow_array, columns, schema.types)), schema=schema
    )


def to_unsigned_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a Spark column of signed integers as uint64 hashes."""
    return column.to_numpy().view(np.uint64)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to one compressed value, which is far cheaper to shuffle than its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    options.compression = "zstd"
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_parcel(parcel: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by `serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel, options=options).read_next_batch()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain lists of columns."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, schema)


def split_text_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `batch_bytes` bytes of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in split_by_weight(sizes, batch_bytes)
        )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable[tuple[np.ndarray, Columns]]],
    schema: str,
    keep_cols: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each `text` to zero or more rows, with `keep_cols` followed by the `schema` columns.

    `func` takes an array of texts and yields each output row's source index and the new columns.
    """

    def flat_map_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, batch_bytes):
            for source_indices, columns in func(batch["text"]):
                yield [
                    *(batch[name].take(source_indices) for name in keep_cols),
                    *columns,
                ]

    df = df.select(*dict.fromkeys([*keep_cols, "text"])).withColumn(
        "text", df.text.cast("string")
    )
    fields = [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(schema)]
    return map_batches(df, flat_map_partition, StructType(fields))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep_cols: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like `flat_map_texts`, but for a function that returns exactly one row per text."""

    def map_with_indices(texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        yield np.arange(len(texts)), func(texts)

    return flat_map_texts(df, map_with_indices, schema, keep_cols, batch_bytes)
