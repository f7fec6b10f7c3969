"""Union and row count helpers for multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union like `union_all`, prepending a `tag_col` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each DataFrame, using a single query that reads no columns."""
    tagged = union_with_source_tag(
        {name: df.select() for name, df in dfs.items()}, "frame"
    )
    return {**dict.fromkeys(dfs, 0), **dict(tagged.groupBy("frame").count().collect())}
