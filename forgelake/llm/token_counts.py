"""Count the tokens per document in flat, unindexed token files.

Each file is a sequence of token ids of one integer type, with an end-of-document id after each
document. Files are read in parallel blocks, so one huge file parallelizes as well as many small
ones.
"""

from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
)

from forgelake.llm.columns import stored
from forgelake.llm.tasks import Batches, Columns, map_batches

BYTES_PER_TASK = 1 << 27


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and byte `length` of the files in a folder or glob without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(col("_metadata.file_path").alias("path"), "length")
    )


def count_document_tokens(
    files: DataFrame, end_id: int, id_type: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document in `files`, a DataFrame of `path` and `length` in bytes.

    The output has `path`, `doc_index` (zero-based within the file), `start` (token offset in the
    file), `n_tokens` (excluding the end id) and `is_terminated`. Two consecutive end ids delimit an
    empty document. Ids after a file's last end id form an unterminated document, and trailing bytes
    that do not form a whole id are ignored. Files are deduplicated by path; a file that is empty,
    or has a null path or length, yields no documents. Paths must be absolute or URIs, on a
    filesystem that PyArrow supports.
    """
    dtype = np.dtype(id_type)
    if not np.iinfo(dtype).min <= end_id <= np.iinfo(dtype).max:
        raise ValueError(f"the end id {end_id} does not fit the type {id_type}")
    blocks_df = stored(_scan_blocks(files, end_id, dtype, block_tokens), "token-blocks")

    # The prefix scan runs over two summary values per block, never over individual documents.
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = blocks_df.select(
        "path",
        "block",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, col("n_ends"))
    bounds = arrays_zip(previous_ends.alias("previous"), col("ends").alias("own"))
    documents_df = blocks_df.join(offsets_df, ["path", "block"]).select(
        "path",
        "file_tokens",
        "docs_before",
        posexplode(bounds).alias("in_block", "ends"),
    )
    return documents_df.select(
        "path",
        (col("docs_before") + col("in_block")).alias("doc_index"),
        (col("ends.previous") + 1).alias("start"),
        (col("ends.own") - col("ends.previous") - 1).alias("n_tokens"),
        (col("ends.own") < col("file_tokens")).alias("is_terminated"),
    )


def _scan_blocks(
    files: DataFrame, end_id: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return one row per block with the file-level token offsets at which its documents end."""
    file_sizes = files.where("path IS NOT NULL").groupBy("path")
    file_sizes = file_sizes.agg(
        expr(f"max(length) div {dtype.itemsize}").alias("file_tokens")
    )
    file_sizes = file_sizes.where("file_tokens > 0")
    block_ids = sequence(lit(0), expr(f"(file_tokens - 1) div {block_tokens}"))
    total_bytes = (
        file_sizes.agg(F.sum("file_tokens")).first()[0] or 0
    ) * dtype.itemsize
    n_tasks = max(
        total_bytes // BYTES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = file_sizes.withColumn("block", explode(block_ids)).repartition(
        n_tasks, "path", "block"
    )

    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for path, file_tokens, block in zip(*batch.to_pydict().values()):
                start = block * block_tokens
                n_tokens = min(block_tokens, file_tokens - start)
                ids = _read_token_ids(path, dtype, start, n_tokens)
                ends = np.flatnonzero(ids == end_id) + start
                if start + n_tokens == file_tokens and ids[-1] != end_id:
                    ends = np.append(ends, file_tokens)
                last_end = ends[-1] if len(ends) else None
                yield [[path], [file_tokens], [block], [len(ends)], [last_end], [ends]]

    summary_schema = (
        "path string, file_tokens bigint, block bigint, n_ends int, last_end bigint"
    )
    return map_batches(
        blocks_df, scan_partition, f"{summary_schema}, ends array<bigint>"
    )


def _read_token_ids(
    path: str, dtype: np.dtype, start: int, n_tokens: int
) -> np.ndarray:
    filesystem, location = FileSystem.from_uri(path)
    with filesystem.open_input_file(location) as file:
        content = file.read_at(n_tokens * dtype.itemsize, start * dtype.itemsize)
    if len(content) < n_tokens * dtype.itemsize:
        raise OSError(f"{path} is shorter than its listed length")
    return np.frombuffer(content, dtype)
