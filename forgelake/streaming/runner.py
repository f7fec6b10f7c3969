"""Helpers for reading input tables as file streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id

from forgelake.session import session_options
from forgelake.sources.schemas import INPUT_TABLES
from forgelake.sources.storage import is_file, scratch_scope
from forgelake.sources.tables import locate_table, table_path
from forgelake.sources.versioned import AppendTable, KeyedTable
from forgelake.sources.workspace import Workspace

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
FILES_PER_BATCH = 10_000
MAX_COPIES = 256


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    schema = INPUT_TABLES[name]
    path = locate_table(spark, data_dir, name)
    # The file source requires a directory or a glob, so express a single file as a glob.
    if is_file(spark, path):
        path = table_path(data_dir, f"{{{name}}}")
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(path).to(schema)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    checkpoint_name: str,
    poll_seconds: int | None = None,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch of data that has arrived since the last checkpoint.

    The query then stops or, with `poll_seconds`, polls for files at that interval until terminated.

    After a failure, the last batch is replayed with the same rows and batch ID, so `process_batch`
    must key its writes on that ID. For a stateful query it must also evaluate the rows every time,
    since that is what updates the state store. Scratch directories are deleted after each batch.

    No watermark ever evicts state here, so unless the session overrides it, state is kept on disk
    in RocksDB and partitioned across all cores.
    """
    spark = workspace.spark

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    defaults = {
        STATE_STORE_SETTING: ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    missing_options = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = {"availableNow": True}
    if poll_seconds is not None:
        trigger = {"processingTime": f"{poll_seconds} seconds"}
    with session_options(spark, missing_options):
        query = (
            stream.writeStream.outputMode(mode)
            .option(
                "checkpointLocation", workspace.path("checkpoints", checkpoint_name)
            )
            .trigger(**trigger)
            .foreachBatch(process_with_cleanup)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def table_sink(table: AppendTable | KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return an idempotent batch handler that uses the batch ID as the table version."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()
        elif isinstance(table, KeyedTable):
            table.replace(batch_df, batch_id)
        else:
            table.append(batch_df, batch_id)

    return write_batch


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row exactly once, in the first micro-batch that contains it."""
    return thin_copies(stream).distinct()


def thin_copies(stream: DataFrame) -> DataFrame:
    """Partially deduplicate a stream, emitting each distinct row between 1 and `MAX_COPIES` times.

    Salting spreads a heavily duplicated row across up to that many tasks instead of one, and the
    few remaining duplicates are cheap to drop downstream.
    """
    salt = pmod(spark_partition_id(), lit(MAX_COPIES))
    return stream.withColumn("_lane", salt).distinct().drop("_lane")
