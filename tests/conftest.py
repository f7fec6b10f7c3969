"""Shared fixtures: a local Spark session, test data directories and execution spies."""

import os
import re
from collections import Counter
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forgelake.operators import joins
from forgelake.session import build_session, session_options
from forgelake.sources import storage
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables

# Test tables are tiny, so tune the JVM for startup time rather than peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that resolves the sample data directory for a scale factor.

    Only tests that call it need the sample data; they are skipped if TEST_DATA_DIR is unset.
    """

    def get_sample_dir(scale):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
            )
        return str(Path(os.environ["TEST_DATA_DIR"], f"sf{scale}"))

    return get_sample_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates, ties and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path):
    """Return a factory that writes rows to a new data directory. Omitted tables are empty."""
    dir_counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"data-{next(dir_counter)}", **tables
    )


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    """Return a function that renders a DataFrame's physical plan, with later operators on top."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_sides(monkeypatch):
    """Record the large side of every shuffled lookup join at planning time."""
    original_salted_join = joins.salted_join
    shuffled_dfs = []

    def salted_join_spy(df, *args):
        shuffled_dfs.append(df)
        return original_salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    return shuffled_dfs


@pytest.fixture
def scratch_copies(monkeypatch):
    """Record the columns and row count of every materialized intermediate result."""
    original_write_folder = storage.write_folder
    writes = []

    def write_folder_spy(*args, **kwargs):
        written_df = original_write_folder(*args, **kwargs)
        writes.append((written_df.columns, written_df.count()))
        return written_df

    monkeypatch.setattr(storage, "write_folder", write_folder_spy)
    return writes


@pytest.fixture
def passes_over(monkeypatch):
    """Return a function giving the highest scan count among files whose path contains a substring.

    A file's scan count is the number of Parquet writes that read it.
    """
    original_parquet = DataFrameWriter.parquet
    scan_counts = Counter()

    def parquet_spy(writer, *args, **kwargs):
        scan_counts.update(writer._df.inputFiles())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda substring: max(
        num_scans for file, num_scans in scan_counts.items() if substring in file
    )


@pytest.fixture
def partition_filters(monkeypatch):
    """Return a function listing the scan partition filters for each output path containing a substring."""
    original_parquet = DataFrameWriter.parquet
    filters_by_path = {}

    def parquet_spy(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        filters_by_path[path] = " ".join(
            re.findall(r"PartitionFilters: (.*?), PushedFilters", plan)
        )
        return original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda substring: [
        filters for path, filters in filters_by_path.items() if substring in path
    ]
