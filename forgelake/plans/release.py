"""Write-audit-publish release: build models from cleaned rows and publish if all tests pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from forgelake.models.registry import MODEL_DESCRIPTIONS, MODELS
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_for_size_estimate,
)
from forgelake.operators.ranking import latest_per_key
from forgelake.plans.build import store_all_models
from forgelake.plans.refresh import REPORTS
from forgelake.quality.rules import (
    AcceptedValues,
    MergedAfterCreated,
    NotNull,
    Relationship,
    build_test_report,
)
from forgelake.quality.suite import RULES, VALID_STATES, log_results
from forgelake.session import run_in_parallel, session_options
from forgelake.sources.storage import (
    SUCCESS_MARKER,
    CONCURRENT_WRITER_OPTIONS,
    materialize_partitioned,
    get_next_build_path,
    scratch_scope,
    write_text,
)
from forgelake.sources.tables import read_snapshots
from forgelake.sources.workspace import STAGING, Workspace

RELEASED, SUPERSEDED = "released", "superseded"

# Deduplication keys for each raw table, applied one at a time in the order listed.
UNIQUE_COLUMNS = {
    "raw_repos": ["repo_id", "full_name"],
    "raw_commits": ["sha"],
    "raw_pull_requests": ["pr_id"],
    "raw_issues": ["issue_id"],
    "raw_contributors": [],
}
# Raw-table equivalents of the data tests. A row is reported under the first rule that it fails.
ENTRY_RULES = (
    NotNull("raw_repos", "language", "repo_id"),
    NotNull("raw_commits", "committed_at", "sha"),
    NotNull("raw_pull_requests", "state", "pr_id"),
    NotNull("raw_issues", "state", "issue_id"),
    NotNull("raw_contributors", "contributions", "repo_id"),
    AcceptedValues("raw_pull_requests", "state", VALID_STATES),
    AcceptedValues("raw_issues", "state", VALID_STATES),
    MergedAfterCreated("raw_pull_requests", "merged_at", "created_at"),
)
REPO_DEPENDENT_TABLES = ("raw_commits", "raw_pull_requests", "raw_issues")


def release_tested_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean the raw tables, build and test the models, and publish them only if all tests pass.

    Duplicates are dropped as `superseded`, and rows that would fail a test are written to
    `quarantine/`, tagged with the test name. All output goes to a new directory under `releases/`,
    which is marked complete and registered in the catalog only at the end. A test failure, which
    raises `FailedDataTests`, or an interrupted run therefore leaves the published models unchanged.
    Returns raw row counts by table, repository and outcome.
    """
    release = Workspace(
        spark, get_next_build_path(spark, Workspace(spark, work_dir).path("releases"))
    )
    raw_dfs = {name: read_snapshots(spark, data_dir, name) for name in UNIQUE_COLUMNS}
    clean_dfs, quarantined_dfs = {}, {}

    def clean_table(name: str) -> None:
        df = _validate_records(name, raw_dfs[name], clean_dfs.get("raw_repos"))
        df = df.withColumn("passed", df.outcome == RELEASED)
        df = materialize_partitioned(df, "judged", ["passed"])
        failed_df = df.where("NOT passed").drop("passed")
        quarantined_dfs[name] = release.write(failed_df, "quarantine", name)
        clean_dfs[name] = df.where("passed").drop("passed")

    with scratch_scope(spark), session_options(spark, CONCURRENT_WRITER_OPTIONS):
        clean_table("raw_repos")
        run_in_parallel(spark, clean_table, raw_dfs.keys() - clean_dfs.keys())
        models = store_all_models(clean_dfs, release)
    log_results(
        release.write(build_test_report(models, RULES), REPORTS, "data_tests"),
        strict=True,
    )

    write_text(spark, release.path(SUCCESS_MARKER), "")
    outcome_counts = {}
    for name, model in MODELS.items():
        folder = release.folder(model.layer, name)
        schema = models[name].schema
        df = release.bind_table(
            folder, schema, model.layer, name, MODEL_DESCRIPTIONS[name]
        )
        if model.layer == STAGING:
            (table,) = model.inputs
            snapshots = raw_dfs[table] if UNIQUE_COLUMNS[table] else None
            outcome_counts[table] = _count_outcomes(
                snapshots, df, quarantined_dfs[table]
            )
    return union_with_source_tag(outcome_counts, "table_name")


def _validate_records(
    name: str, raw_df: DataFrame, repos: DataFrame | None
) -> DataFrame:
    """Keep the latest row per key and set `outcome` to its first failed rule, or `released`."""
    df = raw_df
    for column in UNIQUE_COLUMNS[name]:
        df = latest_per_key(df, [column], ["ingested_at", "repo_id", "record_id"])
    rules = [rule for rule in ENTRY_RULES if rule.model == name]
    failure_reasons = [when(expr(rule.suspect()), rule.name) for rule in rules]
    if name in REPO_DEPENDENT_TABLES:
        df = _with_has_repo(df, raw_df, repos)
        failure_reasons.append(when(~col("has_repo"), Relationship.name))
    return df.withColumn("outcome", coalesce(*failure_reasons, lit(RELEASED))).drop(
        "has_repo"
    )


def _with_has_repo(rows: DataFrame, raw_df: DataFrame, repos: DataFrame) -> DataFrame:
    """Add `has_repo` to `rows`, a subset of `raw_df`: whether its `repo_id` exists in `repos`.

    If `repos` is too large to broadcast, only the raw table's distinct ids are checked against it.
    The unmatched ids are usually few enough to broadcast, which avoids copying the rows and
    shuffling them a second time.
    """
    lookup_df = repos.select("repo_id", lit(True).alias("has_repo"))
    default_has_repo = lit(False)
    if not fits_broadcast(lookup_df):
        orphan_ids = materialize_for_size_estimate(
            raw_df.select("repo_id").distinct().join(lookup_df, "repo_id", "left_anti")
        )
        lookup_df = orphan_ids.withColumn("has_repo", lit(False))
        default_has_repo = isnotnull("repo_id")
    joined_df = lookup_join(rows, lookup_df, ["repo_id"], "left", weighed_on=raw_df)
    return joined_df.withColumn("has_repo", coalesce("has_repo", default_has_repo))


def _count_outcomes(
    raw_df: DataFrame | None, released_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count rows by repository and outcome. Rows neither released nor quarantined are superseded.

    Pass `None` as `raw_df` for a table that is not deduplicated and so has no superseded rows.
    """
    outcome = col("outcome")
    dfs = [
        released_df.select("repo_id", lit(RELEASED).alias("outcome")),
        quarantined_df,
    ]
    outcome_names = dict.fromkeys(
        [RELEASED, Relationship.name, *(rule.name for rule in ENTRY_RULES)]
    )
    counts = [count_if(outcome == name).alias(name) for name in outcome_names]
    if raw_df is not None:
        dfs.append(raw_df.select("repo_id"))
        counts.append((count_if(outcome.isNull()) - count(outcome)).alias(SUPERSEDED))
    return (
        union_all(dfs)
        .groupBy("repo_id")
        .agg(*counts)
        .unpivot("repo_id", None, "outcome", "row_count")
        .where("row_count > 0")
    )
