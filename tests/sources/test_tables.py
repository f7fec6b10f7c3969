import pytest

from forgelake.session import session_options
from forgelake.sources.schemas import INPUT_TABLES
from forgelake.sources.tables import read_table, table_path
from tests.support.compare import collect_by_key
from tests.support.rows import add_file, parse_ts, make_commit


def test_declared_schemas_match_sample_tables(spark, sample_dir):
    for name, schema in INPUT_TABLES.items():
        assert spark.read.parquet(table_path(sample_dir(0.001), name)).schema == schema


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_timezone_aware_timestamps_are_read_as_utc(spark, work_dir, encoding):
    df = spark.sql(
        "SELECT 'a' AS sha, TIMESTAMP '2025-07-01T12:30:00+02:00' AS committed_at"
    )
    with session_options(spark, {"spark.sql.parquet.outputTimestampType": encoding}):
        df.write.parquet(table_path(work_dir, "raw_commits"))
    commits_df = read_table(spark, work_dir, "raw_commits")
    assert collect_by_key(commits_df, "sha", "committed_at") == {
        "a": parse_ts("2025-07-01 10:30")
    }


def test_partitioned_table_has_only_declared_columns(spark, tmp_path):
    for day in (1, 2):
        add_file(
            tmp_path, "raw_commits", [make_commit(f"sha{day}")], partition=f"day={day}"
        )
    commits_df = read_table(spark, str(tmp_path), "raw_commits")
    assert commits_df.schema == INPUT_TABLES["raw_commits"]
    assert collect_by_key(commits_df, "sha", "repo_id") == {"sha1": 1, "sha2": 1}
