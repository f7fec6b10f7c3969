"""Tests of the physical plan properties that the models rely on at scale."""

import re

import pytest

from forgelake.jobs import JOBS
from forgelake.models.registry import (
    MODELS,
    plan_model,
    plan_models,
    materialize_shared_aggregates,
)
from forgelake.models.staging import STAGED_COLUMNS
from forgelake.operators import joins
from forgelake.quality.suite import dq_not_null, dq_report
from forgelake.sources.workspace import ANALYTICS
from tests.support.compare import assert_matches_definition
from tests.support.rows import make_commit, make_repo


def test_fct_commits_avoids_shuffle_when_repos_table_is_small(spark, odd_dir, plan_of):
    assert "hashpartitioning" not in plan_of(plan_model(spark, odd_dir, "fct_commits"))


def test_snapshots_are_partially_deduplicated_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        plan_model(spark, odd_dir, "stg_pull_requests")
    )


def test_repo_activity_scans_each_table_once_and_prunes_text_columns(
    spark, odd_dir, plan_of
):
    plan = plan_of(plan_model(spark, odd_dir, "agg_repo_activity"))
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == 4
    assert not re.search("message|title|description", "".join(read_schemas))


def test_null_checks_are_pushed_down_to_parquet_scan(spark, odd_dir, plan_of):
    plan = plan_of(dq_not_null(spark, odd_dir))
    assert re.search(r"PushedFilters: .*IsNull\(committed_at\)", plan)


@pytest.mark.parametrize(
    "name", [name for name in MODELS if MODELS[name].layer == ANALYTICS]
)
def test_tables_above_threshold_are_not_broadcast(
    spark, no_broadcast, odd_dir, plan_of, name
):
    model_df = plan_model(spark, odd_dir, name)
    assert "Broadcast" not in plan_of(model_df)
    assert_matches_definition(model_df, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        *[
            "fct_pull_requests",
            "dq_report",
            "dq_merged_after_created",
            "commit_item_links",
        ],
        *[
            "newcomer_merge_outcomes",
            "approx_resolution_percentiles",
            "recommend_repos",
        ],
    ],
)
def test_hot_key_detection_input_requires_no_shuffle(
    spark, no_broadcast, odd_dir, plan_of, monkeypatch, name
):
    captured_plans = []
    monkeypatch.setattr(
        joins, "find_hot_keys", lambda df, *_: captured_plans.append(plan_of(df))
    )
    JOBS[name](spark, odd_dir)
    assert captured_plans and not re.search("partitioning", "".join(captured_plans))


def test_dq_report_joins_only_commits_of_duplicated_repos(
    spark, no_broadcast, data_dir, shuffled_sides
):
    commits = [make_commit(str(n), 1 if n < 3 else 2) for n in range(100)]
    dq_report(
        spark,
        data_dir(
            raw_repos=[make_repo(1), make_repo(1), make_repo(2)], raw_commits=commits
        ),
    )
    assert [df.count() for df in shuffled_sides if "commit_id" in df.columns] == [3]


def test_rollups_from_shared_aggregates_do_not_rescan_commits(spark, odd_dir):
    staging_dfs = plan_models(spark, odd_dir, STAGED_COLUMNS)
    shared_aggregates = materialize_shared_aggregates(spark, staging_dfs)
    for name in ("agg_repo_activity", "agg_language_trends", "agg_contributor_stats"):
        rollup_df = MODELS[name].build(
            *MODELS[name].inputs_from(staging_dfs, shared_aggregates)
        )
        assert "raw_commits" not in "".join(rollup_df.inputFiles())
        assert_matches_definition(rollup_df, odd_dir, name)
