"""Fixtures for the corpus operator tests."""

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forgelake.session import session_options

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
}


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a data directory factory. Omitted tables are empty and omitted values are null."""
    dir_ids = count()

    def write(**tables):
        output_dir = tmp_path / f"corpus-{next(dir_ids)}"
        output_dir.mkdir()
        for name, columns in SCHEMAS.items():
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            pq.write_table(table, output_dir / f"{name}.parquet")
        return str(output_dir)

    return write


@pytest.fixture
def small_batches(spark):
    """Use a small Arrow batch size so that rows with the same key span multiple batches."""
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
