"""Tests of the LLM jobs, run against a data directory."""

import zlib
from collections import Counter

import duckdb
import pytest

from forgelake.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_prose
from tests.support.compare import to_multiset, collect_by_key

SQL_BY_QUERY = {
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.deduplicated_lines: statements.DEDUPLICATED_LINES_SQL,
    queries.quality_rule_verdicts: statements.QUALITY_RULE_VERDICTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_reference_sql(spark, sample_dir, corpus_dir, tables, job):
    benchmark_rows = [
        (2, "One"),
        (10, generate_prose(1, 30)),
        (9, generate_prose(1, 12)),
        (4, None),
    ]
    # The SQL is quadratic in word count, so skip the last (longest) document. Brute-force tests cover it.
    edge_case_dir = corpus_dir(
        documents=EDGE_CASE_DOCUMENTS[:-1], benchmark=benchmark_rows
    )
    input_dir = sample_dir(0.01) if tables == "sample" else edge_case_dir
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        expected = conn.sql(SQL_BY_QUERY[job])
        actual_df = job(spark, input_dir)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == Counter(expected.fetchall())


def test_held_out_texts_do_not_affect_training_set_scores(spark, corpus_dir):
    held_out = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n in range(-5, 25)}

    def compute_training_scores(seed_offset):
        rows = [
            (n, generate_prose(n + seed_offset * is_held_out))
            for n, is_held_out in held_out.items()
        ]
        scored_df = queries.language_model_scores(spark, corpus_dir(documents=rows))
        assert collect_by_key(scored_df, "doc_id", "held_out") == held_out
        return to_multiset(scored_df.where("NOT held_out"))

    assert compute_training_scores(0) == compute_training_scores(100)


def test_packed_piece_includes_token_id_checksum(spark, corpus_dir):
    pieces_df = queries.packed_pieces(spark, corpus_dir(documents=[(7, None)]))
    assert to_multiset(pieces_df) == {(7, 0, 1, zlib.crc32(b"\2\0\0\0"), 1, 0, 0): 1}


def test_shard_assignments_measure_size_in_bytes(spark, corpus_dir):
    assignments_df = queries.shard_assignments(spark, corpus_dir(documents=[(7, "é")]))
    assert assignments_df.first()[:7] == (
        7,
        3,
        zlib.crc32("é".encode()),
        "bytes",
        0,
        0,
        None,
    )
