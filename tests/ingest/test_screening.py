from forgelake.ingest.entities import COMMITS
from forgelake.ingest.screening import classify_records, validate_and_flatten
from forgelake.session import session_options
from forgelake.sources.tables import read_table
from tests.support.compare import collect_by_key
from tests.support.rows import make_fetched_record


def test_json_is_not_shuffled_when_repo_lookup_exceeds_broadcast_threshold(
    spark, data_dir, plan_of
):
    data = data_dir(
        api_commits=[
            make_fetched_record(n, {"sha": "a"}, repo_id=n) for n in (-1, 0, 7)
        ]
    )
    records_df = read_table(spark, data, "api_commits")
    repo_lookup_df = spark.range(5000).selectExpr(
        "concat('acme/repo', id) AS full_name", "nullif(id, 0) AS repo_id"
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "hashpartitioning" not in plan_of(
            classify_records(COMMITS, records_df, repo_lookup_df)
        )
        validated_df = validate_and_flatten(COMMITS, records_df, repo_lookup_df)
        plan = plan_of(validated_df)
        assert plan.index("SortMergeJoin") < plan.index("Generate")
        assert collect_by_key(validated_df, "record_id", "reason", "repo_id") == {
            -1: ("untracked", None),
            0: ("unknown_repo", None),
            7: (None, 7),
        }
