"""Incrementally update the repository rollup from rows ingested since the last run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from forgelake.functions.dates import utc_timestamp_literal
from forgelake.functions.measures import total
from forgelake.models.aggregates import (
    aggregate_issues,
    pull_request_tallies,
    build_repo_activity_rollup,
)
from forgelake.models.registry import plan_model
from forgelake.models.staging import STAGED_COLUMNS, rename
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.operators.ranking import latest_per_key
from forgelake.session import run_in_parallel
from forgelake.sources.storage import materialize, scratch_scope
from forgelake.sources.tables import list_table_files, create_local_df, read_table_files
from forgelake.sources.versioned import AppendTable, KeyedTable
from forgelake.sources.workspace import Workspace

CATCH_UP_CUTOFFS = (datetime(2025, 6, 1), datetime(2025, 6, 29))
SOURCE_TABLES = ("raw_commits", "raw_pull_requests", "raw_issues")

REPO_KEY_COLUMNS = ["repo_id", "repo_full_name"]
COMMIT_METRICS = ("commits", "unique_commit_authors")
PR_METRICS = ("prs", "merged", "timed_merges", "merge_hours", "sized_prs", "lines")
ISSUE_METRICS = ("issues", "closed", "timed_closes", "close_hours")
ADDITIVE_METRICS = (*COMMIT_METRICS, *PR_METRICS, *ISSUE_METRICS)

PROGRESS_SCHEMA = (
    "source string, ingested_through timestamp_ntz, file string, size bigint"
)
AUTHORS_SCHEMA = "repo_id bigint, repo_full_name string, author_login string"
PULL_REQUESTS_SCHEMA = (
    "pr_id bigint, repo_id bigint, pr_created_at timestamp_ntz, pr_merged_at timestamp_ntz, "
    "lines_added int, lines_deleted int, ingested_at timestamp_ntz, record_id bigint"
)
TOTALS_SCHEMA = (
    "repo_id bigint, repo_full_name string, first_commit_at timestamp_ntz, "
    "last_commit_at timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in ADDITIVE_METRICS)
)


@dataclass(frozen=True)
class IngestProgress:
    """Per-source checkpoint: rows in `files` (with sizes) are processed up to the watermark."""

    files: dict[str, dict[str, int]]
    marks: dict[str, datetime]


class ActivityRollup:
    """Maintains the stored `agg_repo_activity` table and the state needed to update it.

    - `progress`: new files and the `ingested_at` high watermark for each run and source.
    - `authors`: authors already counted for each repository, to prevent double counting.
    - `pull_requests`: each pull request's latest version, so its metrics can be retracted later.
    - `tallies`: running totals per repository, with one row per repository name for commit metrics
      and a row with a null name for the other metrics.

    Run n writes version n of each table, `progress` first and `rollup` last. An interrupted run is
    completed over the same rows before the next one starts. Rows in a new file are processed even
    if their `ingested_at` is behind the watermark. A deleted or rewritten file raises an error
    because its rows cannot be retracted. `raw_repos` is assumed not to change.
    """

    def __init__(self, data_dir: str, workspace: Workspace):
        spark = self.spark = workspace.spark
        self.data_dir = data_dir
        self.repos = plan_model(spark, data_dir, "stg_repos")

        def state_path(name: str) -> str:
            return workspace.path("state", "repo_activity", name)

        self.progress = AppendTable(spark, state_path("progress"), PROGRESS_SCHEMA)
        self.authors = KeyedTable(
            spark,
            state_path("authors"),
            AUTHORS_SCHEMA,
            [*REPO_KEY_COLUMNS, "author_login"],
        )
        self.pull_requests = KeyedTable(
            spark, state_path("pull_requests"), PULL_REQUESTS_SCHEMA, ["pr_id"]
        )
        self.tallies = KeyedTable(
            spark, state_path("tallies"), TOTALS_SCHEMA, ["repo_id"]
        )
        self.rollup = KeyedTable(
            spark,
            workspace.path("current", "repo_activity"),
            self._roll_up(create_local_df(spark, [], TOTALS_SCHEMA)).schema,
            ["repo_id"],
        )

    def update(self, before: datetime | None = None) -> None:
        """Process new rows, optionally only those ingested before a cutoff.

        No new version is written if there are no such rows.
        """
        run_id = max(self.rollup.versions(), default=-1) + 1
        if self.progress.has(run_id):
            self._apply(run_id)
            run_id += 1
        checkpoint = self._progress_before(run_id)
        files = {
            source: list_table_files(self.spark, self.data_dir, source)
            for source in SOURCE_TABLES
        }
        pending_by_source = {
            name: self._rows_after(name, checkpoint, files[name])
            for name in SOURCE_TABLES
        }
        pending_df = union_with_source_tag(pending_by_source, "source")
        if before is not None:
            pending_df = pending_df.where(
                col("ingested_at") < utc_timestamp_literal(before)
            )
        watermarks = pending_df.groupBy("source").agg(F.max("ingested_at")).collect()
        if watermarks:
            progress_rows = [
                (source, watermark, None, None) for source, watermark in watermarks
            ] + [
                (source, None, *file)
                for source in SOURCE_TABLES
                for file in files[source].items() - checkpoint.files[source].items()
            ]
            self.progress.append(
                create_local_df(self.spark, progress_rows, PROGRESS_SCHEMA).coalesce(1),
                run_id,
            )
            self._apply(run_id)

    def _progress_before(self, run_id: int) -> IngestProgress:
        checkpoint = IngestProgress({source: {} for source in SOURCE_TABLES}, {})
        for source, watermark, file, size in self.progress.read(
            before=run_id
        ).collect():
            if file is None:
                checkpoint.marks[source] = max(
                    watermark, checkpoint.marks.get(source, watermark)
                )
            else:
                checkpoint.files[source][file] = size
        return checkpoint

    def _rows_after(
        self, source: str, checkpoint: IngestProgress, files: dict[str, int]
    ) -> DataFrame:
        """Return the rows in `files` that are unprocessed as of `checkpoint`."""
        known_files = checkpoint.files[source]
        if changed_files := sorted(known_files.items() - files.items()):
            raise ValueError(
                f"{changed_files[0][0]} is gone or rewritten; start in a new work folder"
            )
        known_files_df, new_files_df = (
            read_table_files(self.spark, self.data_dir, source, sorted(file_names))
            for file_names in (known_files, files.keys() - known_files)
        )
        if source in checkpoint.marks:
            known_files_df = known_files_df.where(
                col("ingested_at") > utc_timestamp_literal(checkpoint.marks[source])
            )
        return known_files_df.union(new_files_df)

    def _apply(self, run_id: int) -> None:
        with scratch_scope(self.spark):
            self._add_rows(
                run_id, self._progress_before(run_id), self._progress_before(run_id + 1)
            )

    def _add_rows(
        self, run_id: int, start: IngestProgress, end: IngestProgress
    ) -> None:
        """Aggregate the rows between two checkpoints and update the affected repositories."""
        aggregators = {
            "raw_commits": lambda df: self._commit_changes(df, run_id),
            "raw_pull_requests": lambda df: self._pull_request_changes(df, run_id),
            "raw_issues": lambda df: aggregate_issues(rename("stg_issues", df)),
        }

        def compute_deltas(source: str) -> DataFrame:
            df = self._rows_after(source, start, end.files[source])
            return aggregators[source](
                df.where(col("ingested_at") <= utc_timestamp_literal(end.marks[source]))
            )

        deltas_df = union_all(run_in_parallel(self.spark, compute_deltas, end.marks))
        deltas_df = materialize(deltas_df, "changes")
        totals_df = (
            union_all([self.tallies.read(before=run_id, matching=deltas_df), deltas_df])
            .groupBy(*REPO_KEY_COLUMNS)
            .agg(
                F.min("first_commit_at").alias("first_commit_at"),
                F.max("last_commit_at").alias("last_commit_at"),
                *[total(name).alias(name) for name in ADDITIVE_METRICS],
            )
        )
        self.rollup.replace(
            self._roll_up(self.tallies.replace(totals_df, run_id)), run_id
        )

    def _commit_changes(self, commits_df: DataFrame, run_id: int) -> DataFrame:
        """Return commit metric deltas, recording and counting only authors new to a repository."""
        batch_authors_df = commits_df.select(*self.authors.keys).dropna()
        known_authors_df = self.authors.read(before=run_id, matching=batch_authors_df)
        new_authors_df = self.authors.replace(
            batch_authors_df.distinct().subtract(known_authors_df), run_id
        )
        commit_counts_df = commits_df.groupBy(*REPO_KEY_COLUMNS).agg(
            count("*").alias("commits"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("last_commit_at"),
        )
        author_counts_df = new_authors_df.groupBy(*REPO_KEY_COLUMNS).agg(
            count("*").alias("unique_commit_authors")
        )
        return union_all([commit_counts_df, author_counts_df])

    def _pull_request_changes(
        self, observations_df: DataFrame, run_id: int
    ) -> DataFrame:
        """Upsert pull requests and return deltas: the latest metrics minus the stored ones."""
        batch_df = observations_df.selectExpr(
            *STAGED_COLUMNS["stg_pull_requests"], "record_id"
        )
        batch_df = batch_df.to(self.pull_requests.schema)
        existing_df = materialize(
            self.pull_requests.read(before=run_id, matching=batch_df), "stored"
        )
        latest_df = latest_per_key(
            batch_df.union(existing_df), ["pr_id"], ["ingested_at", "record_id"]
        )
        latest_df = self.pull_requests.replace(latest_df, run_id)
        previous_totals_df = pull_request_tallies(existing_df)
        retractions_df = previous_totals_df.withColumns(
            {name: -col(name) for name in PR_METRICS}
        )
        return pull_request_tallies(latest_df).unionByName(retractions_df)

    def _roll_up(self, totals_df: DataFrame) -> DataFrame:
        has_repo_name = isnotnull("repo_full_name")
        commit_totals_df = totals_df.where(has_repo_name).drop(
            *PR_METRICS, *ISSUE_METRICS
        )
        pr_issue_totals_df = totals_df.where(~has_repo_name).select(
            "repo_id", *PR_METRICS, *ISSUE_METRICS
        )
        return build_repo_activity_rollup(
            commit_totals_df.join(pr_issue_totals_df, "repo_id", "left"), self.repos
        )


def incremental_repo_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    steps: Sequence[datetime] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Incrementally update the stored repository rollup and return it.

    The backlog is processed in one run per cutoff in `steps`, plus a final run for the remaining
    rows. Cutoffs with no pending rows are skipped. The choice of cutoffs does not affect the result.
    """
    rollup = ActivityRollup(data_dir, Workspace(spark, work_dir))
    for cutoff in (*steps, None):
        rollup.update(cutoff)
    return rollup.rollup.read()
