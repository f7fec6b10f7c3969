"""Incrementally merge a fetched batch into the raw tables and propagate changes to all models."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, first, lit, struct, when

from forgelake.ingest.entities import ENTITIES
from forgelake.ingest.screening import get_accepted_records
from forgelake.models.registry import MODELS, materialize_shared_aggregates
from forgelake.models.staging import STAGED_COLUMNS, rename
from forgelake.operators.frames import union_all
from forgelake.operators.joins import (
    fits_broadcast,
    key_filter,
    lookup_join,
    sparse_lookup_join,
)
from forgelake.operators.ranking import latest_per_key
from forgelake.plans.refresh import REPORTS, ingest_all
from forgelake.quality.rules import build_test_report
from forgelake.quality.suite import RULES, log_results
from forgelake.session import run_in_parallel
from forgelake.sources.schemas import RAW_TABLES, RECORD_KEYS, get_snapshot_schema
from forgelake.sources.storage import (
    HIGH_COMPRESSION_CODEC,
    is_plain_scan,
    keeping_scratch,
    materialize,
    scratch_scope,
)
from forgelake.sources.tables import create_local_df, read_snapshots
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace

# Upsert keys for each persisted table. The other four models are views.
TABLE_KEYS = {
    **RECORD_KEYS,
    "raw_contributors": ["repo_id"],
    "stg_pull_requests": ["pr_id"],
    "dim_repos": ["repo_id"],
    "dim_users": ["user_login"],
    "fct_commits": ["repo_id", "commit_id"],
    "fct_pull_requests": ["pr_id"],
    "fct_issues": ["issue_id"],
    "agg_repo_activity": ["repo_id"],
    "agg_language_trends": ["primary_language"],
    "agg_contributor_stats": ["author_login", "repo_id"],
}
ANALYTICS_MODELS = [name for name in MODELS if name not in STAGED_COLUMNS]
FACT_TABLES = ("fct_commits", "fct_pull_requests", "fct_issues")

DataFramesByName = Mapping[str, DataFrame]


class _AffectedKeys:
    """Keys whose rows must be recomputed, materialized and hashed once for reuse across joins."""

    def __init__(self, keys: DataFrame):
        self.keys = materialize(keys.dropna().distinct(), "scope")
        self._bitmap = (
            None if fits_broadcast(self.keys) else key_filter(self.keys, keys.columns)
        )

    def join(
        self, df: DataFrame, how: str, weighed_on: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the affected keys using `sparse_lookup_join`."""
        return sparse_lookup_join(
            df, self.keys, self.keys.columns, how, weighed_on, self._bitmap
        )


class Warehouse:
    """Raw tables and models, persisted as keyed tables in `current/warehouse`.

    Each batch writes the same version number to every table, starting with the raw tables. The
    model rows to recompute are derived from those versions alone, so an interrupted run can resume
    without its batch. Tables are not bucketed because rollups and data tests scan them on every run.
    """

    def __init__(self, workspace: Workspace):
        self.spark, self.tables = workspace.spark, {}
        empty_dfs = {
            name: create_local_df(self.spark, [], get_snapshot_schema(name))
            for name in RAW_TABLES
        }
        for name, model in MODELS.items():
            empty_dfs[name] = model.build(
                *(empty_dfs[source] for source in model.inputs)
            )
        for name, keys in TABLE_KEYS.items():
            table_path = workspace.path("current", "warehouse", name)
            schema = empty_dfs[name].schema
            self.tables[name] = KeyedTable(
                self.spark, table_path, schema, keys, bucketed=False
            )

    def read(self, name: str, eager: bool = False) -> DataFrame:
        """Read the current state of a raw table or model. Use `eager` if it is reused often."""
        if name in self.tables:
            return self.tables[name].read(eager=eager)
        return rename(name, self.read(MODELS[name].inputs[0], eager))

    def start(self, data_dir: str) -> None:
        """Run the initial load of raw tables and models, or resume an interrupted run."""
        version = self._next_version()
        if version == 0:
            initial_dfs = {
                name: read_snapshots(self.spark, data_dir, name) for name in RAW_TABLES
            }
            self._write(initial_dfs, version)
        elif any(self.tables[name].has(version) for name in RAW_TABLES):
            self._write(
                {name: self.read(name).limit(0) for name in RAW_TABLES}, version
            )

    def merge(self, batch: DataFramesByName) -> dict[str, DataFrame]:
        """Upsert a batch of landed rows, keyed by raw table name, and return the updated models.

        Nothing is written if the batch contains no changes.
        """
        staging_dfs = {}
        with scratch_scope(self.spark):
            existing_dfs = self._each(
                lambda name: self._stored(name, batch[name]), batch
            )
            changes = self._each(
                lambda name: self._changes(name, existing_dfs[name], batch[name]), batch
            )
            # Once one table has changes, write the rest directly without materializing them first.
            for name in batch:
                changes[name] = materialize(
                    changes[name], "changes", HIGH_COMPRESSION_CODEC
                )
                if not changes[name].isEmpty():
                    staging_dfs = self._write(
                        changes, self._next_version(), existing_dfs
                    )
                    break
        return self._each(
            lambda name: staging_dfs[name] if name in staging_dfs else self.read(name),
            MODELS,
        )

    def _next_version(self) -> int:
        return (
            min(
                max(self.tables[name].versions(), default=-1)
                for name in ANALYTICS_MODELS
            )
            + 1
        )

    def _stored(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Read existing rows for the batch's keys, materializing record tables for reuse."""
        existing_df = self.tables[name].read(matching=batch_df, eager=True)
        return (
            materialize(existing_df, "stored", HIGH_COMPRESSION_CODEC)
            if name in RECORD_KEYS
            else existing_df
        )

    def _changes(
        self, name: str, existing_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Return all replacement rows for the raw table keys that the batch changes."""
        table = self.tables[name]
        if name in RECORD_KEYS:
            combined_df = union_all(
                [existing_df, batch_df.withColumn("is_new", lit(True))]
            )
            latest_df = latest_per_key(
                combined_df, table.keys, ["ingested_at", "is_new", "record_id"]
            )
            # Join on the deduplication keys to avoid reshuffling the latest rows.
            row_struct = struct(*existing_df.columns)
            single_row = when(count("*") == 1, first(row_struct)).alias("sole")
            joined_df = latest_df.join(
                existing_df.groupBy(*table.keys).agg(single_row), table.keys, "left"
            )
            return joined_df.where(~row_struct.eqNullSafe(col("sole"))).select(
                *existing_df.columns
            )
        changed_keys_df = (
            _find_changed_rows(existing_df, batch_df).select(*table.keys).distinct()
        )
        return sparse_lookup_join(batch_df, changed_keys_df, table.keys, "left_semi")

    def _write(
        self,
        raw_dfs: DataFramesByName,
        version: int,
        existing_dfs: DataFramesByName | None = None,
    ) -> DataFramesByName:
        """Write a version of every table and return the updated staging models.

        If provided, `existing_dfs` must hold the current rows for at least the keys in `raw_dfs`.
        """

        def stage_new_rows(name: str) -> DataFrame:
            """Build this version's staging rows. A raw table and its staging model share a key."""
            staging_df = MODELS[name].build(new_dfs[MODELS[name].inputs[0]])
            return (
                self.tables[name].replace(staging_df, version)
                if name in self.tables
                else staging_df
            )

        def get_replaced_records(name: str) -> DataFrame:
            """Return the existing records that this version replaces."""
            table = self.tables[name]
            if name not in prefetched_tables:
                return table.read(before=version, matching=new_dfs[name], eager=True)
            join_key = struct(*table.keys).alias("_key")
            existing_df = existing_dfs[name].select("*", join_key)
            new_keys_df = new_dfs[name].select(join_key)
            return lookup_join(existing_df, new_keys_df, ["_key"], "left_semi").drop(
                "_key"
            )

        def update_model(name: str) -> None:
            table = self.tables[name]
            affected_keys = affected_keys_by_model.get(name)
            model = MODELS[name]
            inputs, delete_keys_df = (
                model.inputs_from(source_dfs, shared_aggregates),
                None,
            )
            if name in fact_input_dfs:
                inputs[0] = fact_input_dfs[name]
            elif affected_keys is not None:
                inputs = [
                    self._within(*source, affected_keys)
                    for source in zip(model.inputs, inputs)
                ]
                delete_keys_df = affected_keys.keys.toDF(*table.keys)
            table.replace(model.build(*inputs), version, removing=delete_keys_df)

        # A version written by an interrupted run may contain different keys from `raw_dfs`.
        prefetched_tables = [
            name for name in existing_dfs or () if not self.tables[name].has(version)
        ]
        with scratch_scope(self.spark):
            new_dfs = self._each(
                lambda name: self.tables[name].replace(raw_dfs[name], version), raw_dfs
            )
            new_staging_dfs = self._each(stage_new_rows, STAGED_COLUMNS)
            with keeping_scratch():
                staging_dfs = self._each(
                    lambda name: self.read(name, eager=True), STAGED_COLUMNS
                )
            source_dfs, fact_input_dfs, affected_keys_by_model = (
                dict(staging_dfs),
                {},
                {},
            )
            if version:
                # Nearly every model joins `stg_repos`, so materialize it to merge its versions once.
                source_dfs["stg_repos"] = materialize(
                    staging_dfs["stg_repos"], "repos", HIGH_COMPRESSION_CODEC
                )
                old_dfs = self._each(get_replaced_records, RECORD_KEYS)
                fact_input_dfs = self._fact_rows(
                    old_dfs, new_dfs, new_staging_dfs, source_dfs
                )
                affected_keys_by_model = self._scopes(
                    old_dfs, new_dfs, fact_input_dfs, source_dfs["stg_repos"]
                )
            # The language rollup needs aggregates over all rows; other models use a subset of them.
            shared_aggregates = materialize_shared_aggregates(self.spark, source_dfs)
            run_in_parallel(self.spark, update_model, ANALYTICS_MODELS)
        return staging_dfs

    def _fact_rows(
        self,
        old_dfs: DataFramesByName,
        new_dfs: DataFramesByName,
        new_staging_dfs: DataFramesByName,
        staging_dfs: DataFramesByName,
    ) -> DataFramesByName:
        """Return, per fact table, staging rows that are new or whose repository changed language.

        Fact keys are never deleted, so these are the only rows that need recomputing.
        """
        # A fact row depends on its repository only through the languages in its snapshots.
        repo_language_dfs = [
            dfs["raw_repos"].select("repo_id", "language") for dfs in (old_dfs, new_dfs)
        ]
        changed_repo_keys = _AffectedKeys(
            _find_changed_rows(*repo_language_dfs).select("repo_id")
        )

        def get_rows_to_recompute(fact_table: str) -> DataFrame:
            source = MODELS[fact_table].inputs[0]
            affected_keys = changed_repo_keys
            if fact_table == "fct_issues":
                # An issue's snapshots are replaced together and may span several repositories.
                affected_keys = _AffectedKeys(
                    self._within(source, staging_dfs[source], affected_keys).select(
                        "issue_id"
                    )
                )
            remaining_new_df = affected_keys.join(new_staging_dfs[source], "left_anti")
            recompute_df = self._within(
                source, staging_dfs[source], affected_keys
            ).unionByName(remaining_new_df)
            return materialize(recompute_df, "redone", HIGH_COMPRESSION_CODEC)

        return self._each(get_rows_to_recompute, FACT_TABLES)

    def _scopes(
        self,
        old_dfs: DataFramesByName,
        new_dfs: DataFramesByName,
        fact_input_dfs: DataFramesByName,
        repos_df: DataFrame,
    ) -> dict[str, _AffectedKeys]:
        """Return the keys that a version may affect in each dimension and rollup."""
        contributor_key = ["author_login", "repo_id"]

        def union_old_and_new(name: str, *columns: str) -> DataFrame:
            return old_dfs[name].union(new_dfs[name]).select(*columns)

        commit_keys_df = union_old_and_new("raw_commits", *contributor_key).withColumn(
            "by_commit", lit(True)
        )
        other_dfs = [
            old_dfs["raw_pull_requests"],
            old_dfs["raw_issues"],
            *fact_input_dfs.values(),
        ]
        grouped = union_all(
            [commit_keys_df, *(df.select(*contributor_key) for df in other_dfs)]
        ).groupBy(*contributor_key)
        activity_df = materialize(
            grouped.agg(bool_or("by_commit").alias("by_commit")), "affected"
        )
        active_repo_keys = _AffectedKeys(activity_df.select("repo_id"))
        languages_df = self._within("stg_repos", repos_df, active_repo_keys).select(
            "primary_language"
        )
        repo_id_dfs = [
            new_dfs[name].select("repo_id")
            for name in ("raw_repos", "raw_contributors")
        ]
        key_dfs = {
            "dim_repos": union_all(repo_id_dfs),
            "dim_users": activity_df.where("by_commit").select("author_login"),
            "agg_language_trends": languages_df.union(
                union_old_and_new("raw_repos", "language")
            ),
            "agg_contributor_stats": activity_df.select(*contributor_key),
        }
        affected_keys_by_model = dict(
            zip(key_dfs, run_in_parallel(self.spark, _AffectedKeys, key_dfs.values()))
        )
        return {**affected_keys_by_model, "agg_repo_activity": active_repo_keys}

    def _within(
        self, name: str, df: DataFrame, affected_keys: _AffectedKeys
    ) -> DataFrame:
        """Filter staging rows or aggregates to the affected keys; no-op if a key column is missing."""
        if not set(affected_keys.keys.columns) <= set(df.columns):
            return df
        if is_plain_scan(df):
            return affected_keys.join(df, "left_semi", weighed_on=df)
        if name in self.tables:
            unmerged_df = self.tables[name].read_unmerged()
        else:
            unmerged_df = rename(
                name, self.tables[MODELS[name].inputs[0]].read_unmerged()
            )
        return affected_keys.join(df, "left_semi", weighed_on=unmerged_df)

    def _each(
        self, func: Callable[[str], DataFrame], names: Collection[str]
    ) -> dict[str, DataFrame]:
        return dict(zip(names, run_in_parallel(self.spark, func, names)))


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge a fetched batch into the warehouse, run data tests, and return the language rollup.

    The first run loads the raw tables in `data_dir`. Each fetched repository, commit, pull request
    or issue is deduplicated to its latest row, and a fetched contributor list replaces the stored
    one. Models are recomputed only for affected keys, including existing facts of repositories
    whose language changed, and are registered as temp views under their own names. Test failures
    are logged, and also raise an error if `strict` is set.
    """
    workspace = Workspace(spark, work_dir)
    warehouse = Warehouse(workspace)
    warehouse.start(data_dir)
    landed_dfs = ingest_all(data_dir, workspace)
    batch = {
        entity.raw_table: get_accepted_records(entity, landed_dfs[entity.name])
        for entity in ENTITIES
    }

    models = warehouse.merge(batch)
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    log_results(
        workspace.write(build_test_report(models, RULES), REPORTS, "data_tests"), strict
    )
    return models["agg_language_trends"]


def _find_changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
