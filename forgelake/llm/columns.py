"""Column expressions and DataFrame transformations shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from forgelake.operators.joins import sparse_lookup_join
from forgelake.session import session_options
from forgelake.sources.storage import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"
DOC_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
MAX_DOC_ID = 2**63 - 1
ROW_NUMBER_BUCKETS = 1024
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. It sorts by id, nulls last."""
    sortable_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID))
    return struct(sortable_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc_id`, `doc_key` and `text` of each document."""
    return docs.select(
        "doc_id", doc_key().alias("doc_key"), text_or_empty().alias("text")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_documents(
    docs: DataFrame, listed_df: DataFrame, keep_listed: bool
) -> DataFrame:
    """Keep or drop documents whose `doc_key` is in a materialized table, preserving all columns.

    Almost no unlisted text is shuffled, even if `listed_df` is too large to broadcast.
    """
    keyed_df = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    keys = listed_df.select("doc_key")
    how = "left_semi" if keep_listed else "left_anti"
    return sparse_lookup_join(keyed_df, keys, ["doc_key"], how, weighed_on=keys).select(
        "row.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how or where `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses Spark's much faster `lower`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def find_consecutive_runs(positions: Column) -> Column:
    """Return the maximal runs of consecutive integers, sorted, as `start` and exclusive `end`."""

    def build_runs(values: Column) -> Column:
        successors = transform(values, lambda position: position + 1)
        return zip_with(
            sort_array(array_except(values, successors)),
            sort_array(array_except(successors, values)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(positions, build_runs)


def total_run_length(runs: Column) -> Column:
    """Sum the lengths of the runs returned by `find_consecutive_runs`."""
    return aggregate(
        runs, lit(0).cast("bigint"), lambda acc, run: acc + run["end"] - run["start"]
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_options(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def with_group_row_number(
    df: DataFrame, group_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a contiguous 0-based row number per group, in a fixed pseudo-random order of `keys`.

    Each group is hashed into buckets that are numbered in parallel, each offset by the row count
    of the preceding buckets, so no task processes a whole group. The remaining columns break
    ties, so a retried task assigns the same numbers. The input is scanned twice.
    """
    bucket_col = get_unique_column_name(df, "lane")
    offset_col = get_unique_column_name(df, "lane_start")
    bucketed_df = df.withColumn(
        bucket_col, pmod(xxhash64(*keys), lit(ROW_NUMBER_BUCKETS))
    )
    offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy(group_col, bucket_col)
        .count()
        .select(group_col, bucket_col, offset.alias(offset_col))
    )
    sort_cols = dict.fromkeys([*keys, *df.columns])
    index_in_bucket = (
        row_number().over(Window.partitionBy(group_col, bucket_col).orderBy(*sort_cols))
        - 1
    )
    numbered_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        output_col, col(offset_col) + index_in_bucket
    )
    return numbered_df.drop(bucket_col, offset_col)
