"""The suite of 45 data tests for the models, and the jobs that run them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake.functions.measures import DISCUSSION_LEVELS, PR_SIZES
from forgelake.models.facts import with_issue_measures, with_pull_request_measures
from forgelake.models.registry import MODELS, plan_model, plan_models
from forgelake.operators.joins import materialize_for_size_estimate, sparse_lookup_join
from forgelake.quality.rules import (
    AcceptedValues,
    MergedAfterCreated,
    Models,
    NotNull,
    Relationship,
    WeightedModel,
    Rule,
    Unique,
    get_required_models,
    find_violations,
    build_test_report,
)
from forgelake.sources.workspace import Workspace

logger = logging.getLogger(__name__)

VALID_STATES = ("open", "closed")

# The source staging model for each fact table, and the function that adds its derived columns.
FACT_SOURCES = {
    "fct_commits": ("stg_commits", lambda commits: commits),
    "fct_pull_requests": ("stg_pull_requests", with_pull_request_measures),
    "fct_issues": ("stg_issues", with_issue_measures),
}


class FailedDataTests(Exception):
    """Raised when a data test fails in a strict run."""


def _build_table_rules(
    model: str, keys: Sequence[str], filled: Sequence[str]
) -> list[Rule]:
    """Build not-null rules for `keys` and `filled`, and uniqueness rules for `keys`.

    The first column listed is used as the record key when reporting nulls.
    """
    columns = [*keys, *filled]
    return [
        *(NotNull(model, column, record_key=columns[0]) for column in columns),
        *(Unique(model, key) for key in keys),
    ]


MERGED_AFTER_CREATED_RULE = MergedAfterCreated(
    "fct_pull_requests", "pr_merged_at", created="pr_created_at"
)

RULES: tuple[Rule, ...] = (
    *_build_table_rules(
        "stg_repos", keys=["repo_id", "repo_full_name"], filled=["primary_language"]
    ),
    *_build_table_rules(
        "stg_commits", keys=["commit_id"], filled=["repo_id", "committed_at"]
    ),
    *_build_table_rules(
        "stg_pull_requests", keys=["pr_id"], filled=["repo_id", "pr_state"]
    ),
    *_build_table_rules(
        "stg_issues", keys=["issue_id"], filled=["repo_id", "issue_state"]
    ),
    *_build_table_rules(
        "stg_contributors", keys=[], filled=["repo_id", "contribution_count"]
    ),
    *_build_table_rules(
        "dim_repos", keys=["repo_id", "repo_full_name"], filled=["primary_language"]
    ),
    *_build_table_rules("dim_users", keys=["user_login"], filled=["total_commits"]),
    *_build_table_rules(
        "fct_commits", keys=["commit_id"], filled=["repo_id", "committed_at"]
    ),
    *_build_table_rules("fct_pull_requests", keys=["pr_id"], filled=["repo_id"]),
    *_build_table_rules("fct_issues", keys=["issue_id"], filled=["repo_id"]),
    AcceptedValues("stg_pull_requests", "pr_state", VALID_STATES),
    AcceptedValues("stg_issues", "issue_state", VALID_STATES),
    AcceptedValues("fct_pull_requests", "pr_size", PR_SIZES),
    AcceptedValues("fct_issues", "discussion_level", DISCUSSION_LEVELS),
    Relationship("fct_commits", "repo_id", parent="dim_repos"),
    Relationship("fct_pull_requests", "repo_id", parent="dim_repos"),
    Relationship("fct_issues", "repo_id", parent="dim_repos"),
    MERGED_AFTER_CREATED_RULE,
)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests on models derived from the raw tables, and return one row per test."""
    return build_test_report(_plan_required_models(spark, data_dir, RULES), RULES)


def dq_stored_models(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Run all data tests on the models persisted in `work_dir`, without modifying them.

    `data_dir` must contain the raw tables of that build, which the staging views read. Unlike
    `dq_report`, this detects corruption introduced after a table was built.
    """
    workspace = Workspace(spark, work_dir)

    def read_model(name: str) -> DataFrame:
        if MODELS[name].is_view:
            return plan_model(spark, data_dir, name)
        return workspace.read(MODELS[name].layer, name)

    return build_test_report(
        {name: read_model(name) for name in get_required_models(RULES)}, RULES
    )


def log_results(report_df: DataFrame, strict: bool = False) -> None:
    """Log a persisted test report. If `strict` is set, raise `FailedDataTests` on any failure."""
    failed_tests = report_df.where("NOT passed").drop("passed").take(len(RULES))
    logger.info(
        "%d of %d data tests passed", len(RULES) - len(failed_tests), len(RULES)
    )
    for model, column, rule, failures in sorted(failed_tests):
        logger.warning("%s.%s breaks %s: %d failures", model, column, rule, failures)
    if strict and failed_tests:
        raise FailedDataTests(f"{len(failed_tests)} of {len(RULES)} data tests failed")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that have a null in a required column."""
    violations = _find_violations_by_type(spark, data_dir, NotNull)
    return violations.withColumnsRenamed(
        {"value": "record_key", "rows": "failing_rows"}
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate key values in each model."""
    violations = _find_violations_by_type(spark, data_dir, Unique)
    return violations.withColumnsRenamed(
        {"value": "repeated_value", "rows": "occurrences"}
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states, pull request sizes and discussion levels that are not accepted values."""
    violations = _find_violations_by_type(spark, data_dir, AcceptedValues)
    return violations.withColumnsRenamed({"value": "bad_value", "rows": "occurrences"})


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the repository ids in each fact table that are missing from the repository dimension."""
    return _find_violations_by_type(spark, data_dir, Relationship).select(
        "model",
        col("value").cast("bigint").alias("repo_id"),
        col("rows").alias("orphan_rows"),
    )


def dq_merged_after_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pull requests whose merge timestamp precedes their creation timestamp."""
    fact = MODELS[MERGED_AFTER_CREATED_RULE.model]
    pull_requests, repos = plan_models(spark, data_dir, fact.inputs).values()
    violations = fact.build(
        pull_requests.where(MERGED_AFTER_CREATED_RULE.suspect()), repos
    )
    return violations.select("pr_id", "repo_id", "pr_created_at", "pr_merged_at")


def _find_violations_by_type(
    spark: SparkSession, data_dir: str, rule_type: type[Rule]
) -> DataFrame:
    rules = [rule for rule in RULES if isinstance(rule, rule_type)]
    return find_violations(_plan_required_models(spark, data_dir, rules), rules).drop(
        "rule"
    )


def _plan_required_models(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> Models:
    """Plan the models the rules need, representing each fact as staging rows weighted by `copies`.

    Few repositories have multiple snapshots, so nearly all rows avoid the join that adds the
    repository language. A fact is only built in full if a rule reads a column that cannot be
    derived from its staging model.
    """
    snapshot_counts = (
        plan_model(spark, data_dir, "stg_repos").groupBy("repo_id").count()
    )
    duplicate_repos = materialize_for_size_estimate(
        snapshot_counts.where("count > 1").toDF("repo_id", "copies")
    )
    model_names, models = get_required_models(rules), {}
    for fact in sorted(FACT_SOURCES.keys() & model_names):
        source, with_measures = FACT_SOURCES[fact]
        rule_columns = [
            rule.columns() for rule in rules if rule.model in (fact, source)
        ]
        required_columns = sorted({"repo_id"}.union(*rule_columns))
        staging_df = with_measures(plan_model(spark, data_dir, source))
        if set(required_columns) <= set(staging_df.columns):
            weighted_df = sparse_lookup_join(
                staging_df.select(*required_columns),
                duplicate_repos,
                ["repo_id"],
                "left",
            )
            models |= {
                source: weighted_df.fillna(1, "copies"),
                fact: WeightedModel(source),
            }
    return models | plan_models(
        spark, data_dir, [name for name in model_names if name not in models]
    )
