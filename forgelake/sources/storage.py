"""File system helpers for shared storage that is accessible to all executors."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
# Always write the success marker, regardless of cluster defaults.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Parquet codec for large datasets. Spark's default compresses hashes and short strings poorly.
HIGH_COMPRESSION_CODEC = "zstd"
# Concurrent writers let a partitioned write skip the sort when there are only a few partitions.
CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_scratch_dirs: ContextVar[list[str]] = ContextVar("scratch_folders")


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto `folder`, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory for intermediate data.

    A checkpoint directory is required, except in local mode, which falls back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for this application under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        get_shared_dir(spark), "forgelake", app_id, f"{label}-{uuid.uuid4().hex}"
    )


def write_folder(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    """Write rows to a new Parquet directory with a success marker, and read them back.

    Raises `FileExistsError` if the path is not empty, so existing files are never overwritten.
    """
    if not is_missing_or_empty(rows.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    writer = (
        rows.write.options(**WRITE_OPTIONS).mode("append").partitionBy(*partition_by)
    )
    writer.parquet(folder, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared directory.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has a known size, so
    downstream queries can prune columns and choose join strategies from accurate statistics.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, label)
    _scratch_dirs.get([]).append(scratch_dir)
    return write_folder(rows, scratch_dir, codec=codec)


def materialize_partitioned(
    rows: DataFrame, label: str, partition_by: Sequence[str], codec: str | None = None
) -> DataFrame:
    """Like `materialize`, but partitioned so that filters on `partition_by` prune partitions.

    The partition columns should have low cardinality. Spark sorts the rows by them unless
    `CONCURRENT_WRITER_OPTIONS` is applied.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, label)
    _scratch_dirs.get([]).append(scratch_dir)
    return write_folder(rows, scratch_dir, partition_by, codec)


def get_partition_split_options(spark: SparkSession, parts: int) -> dict[str, str]:
    """Return session options that scale down the split size to scan one of `parts` partitions.

    At the full split size, a task would get more of that partition's rows than it would from
    unpartitioned files.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return {"spark.sql.files.maxPartitionBytes": str(max(split_bytes // parts, 1))}


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that `materialize` created inside the block.

    Use this for steps that persist all their results elsewhere, such as a streaming micro-batch.
    """
    created_dirs = []
    token = _scratch_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for scratch_dir in created_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def keeping_scratch() -> Iterator[None]:
    """Exempt data materialized inside the block from cleanup by the enclosing `scratch_scope`."""
    token = _scratch_dirs.set([])
    try:
        yield
    finally:
        _scratch_dirs.reset(token)


def get_latest_build_path(spark: SparkSession, table: str) -> str:
    """Return the path of the table's latest complete build, or the table path if there is none."""
    builds = list_complete_dirs(spark, table, "build-*")
    return join_path(table, max(builds)) if builds else table


def get_next_build_path(spark: SparkSession, table: str) -> str:
    """Return a unique path that becomes the table's latest build once its write completes."""
    numbers = [
        int(name.split("-")[1]) for name in list_complete_dirs(spark, table, "build-*")
    ]
    return join_path(
        table, f"build-{max(numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:8]}"
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the DataFrame is an untransformed scan, whose actual size is known."""
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def get_scan_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each file scan in the plan, or [] if it has any other source."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if (
        any(source.nodeName() != "LogicalRelation" for source in sources)
        or not rows.inputFiles()
    ):
        return []
    return [int(source.stats().sizeInBytes()) for source in sources]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path.

    The catalog would resolve a relative path against its own warehouse directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path does not exist or is an empty directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not (fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)))


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a success marker."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_complete_dirs(
    spark: SparkSession, parent: str, pattern: str = "*"
) -> list[str]:
    """List the names of the matching subdirectories of `parent` that have a success marker."""
    fs, marker_glob = _resolve_hadoop_path(
        spark, join_path(parent, pattern, SUCCESS_MARKER)
    )
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(marker_glob) or ()
    ]


def list_names(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the names of the entries in `parent` that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, join_path(parent, pattern))
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path on any storage that Spark supports."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
