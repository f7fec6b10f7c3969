"""Registry of the thirteen models with their target layers, inputs and build functions."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from forgelake.models.aggregates import (
    author_tallies,
    contributor_stats,
    language_trends,
    pull_request_tallies,
    repo_activity,
)
from forgelake.models.dimensions import repo_dimension, user_dimension
from forgelake.models.facts import commit_fact, issue_fact, pull_request_fact
from forgelake.models.staging import rename, stage_pull_requests
from forgelake.session import run_in_parallel
from forgelake.sources.storage import HIGH_COMPRESSION_CODEC, materialize
from forgelake.sources.tables import read_snapshots
from forgelake.sources.workspace import ANALYTICS, STAGING


@dataclass(frozen=True)
class Model:
    """A model definition, where `build` takes one DataFrame for each name in `inputs`.

    A model that only renames columns is published as a view, which copies no data. Inputs listed
    in `tallied` may be passed pre-aggregated (see `materialize_shared_aggregates`).
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    is_view: bool = False
    tallied: tuple[str, ...] = ()

    def inputs_from(
        self, tables: Mapping[str, DataFrame], aggregates: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        """Return the arguments for `build`, using pre-aggregated inputs where supported."""
        return [
            aggregates[name] if name in self.tallied else tables[name]
            for name in self.inputs
        ]


def _staging_model(model_name: str, raw_table: str) -> Model:
    return Model(STAGING, partial(rename, model_name), (raw_table,), is_view=True)


_ACTIVITY_INPUTS = ("stg_commits", "stg_pull_requests", "stg_issues", "stg_repos")
_SHARED_AGGREGATORS = {
    "stg_commits": author_tallies,
    "stg_pull_requests": pull_request_tallies,
}

MODELS: Mapping[str, Model] = {
    "stg_repos": _staging_model("stg_repos", "raw_repos"),
    "stg_commits": _staging_model("stg_commits", "raw_commits"),
    "stg_pull_requests": Model(STAGING, stage_pull_requests, ("raw_pull_requests",)),
    "stg_issues": _staging_model("stg_issues", "raw_issues"),
    "stg_contributors": _staging_model("stg_contributors", "raw_contributors"),
    "dim_repos": Model(ANALYTICS, repo_dimension, ("stg_repos", "stg_contributors")),
    "dim_users": Model(ANALYTICS, user_dimension, ("stg_commits",)),
    "fct_commits": Model(ANALYTICS, commit_fact, ("stg_commits", "stg_repos")),
    "fct_pull_requests": Model(
        ANALYTICS, pull_request_fact, ("stg_pull_requests", "stg_repos")
    ),
    "fct_issues": Model(ANALYTICS, issue_fact, ("stg_issues", "stg_repos")),
    "agg_repo_activity": Model(
        ANALYTICS, repo_activity, _ACTIVITY_INPUTS, tallied=tuple(_SHARED_AGGREGATORS)
    ),
    "agg_language_trends": Model(
        ANALYTICS,
        language_trends,
        ("stg_commits", "stg_pull_requests", "stg_repos"),
        tallied=tuple(_SHARED_AGGREGATORS),
    ),
    "agg_contributor_stats": Model(
        ANALYTICS, contributor_stats, _ACTIVITY_INPUTS, tallied=("stg_commits",)
    ),
}

# The grain of each model, with caveats that affect row counts.
MODEL_DESCRIPTIONS: Mapping[str, str] = {
    "stg_repos": "A sighting of a repository. One that landed twice has two rows.",
    "stg_commits": "A sighting of a commit in a repository. Forks and reloads repeat it.",
    "stg_pull_requests": "A pull request, as its most recently landed sighting shows it.",
    "stg_issues": "A sighting of an issue. Pull requests are not among them.",
    "stg_contributors": "An entry in a repository's contributor list: a user, a bot or a name.",
    "dim_repos": "A sighting of a repository, with its number of distinct human contributors.",
    "dim_users": "A commit author's account, with its latest name, totals and active period.",
    "fct_commits": "A staged commit with its week and month, once per sighting of its repository.",
    "fct_pull_requests": "A pull request with its size and merge time, per repository sighting.",
    "fct_issues": "A staged issue with its closing time and discussion, per repository sighting.",
    "agg_repo_activity": "A repository id and name with commits: its volumes, rates and times.",
    "agg_language_trends": "A language: the popularity and the activity of its repositories.",
    "agg_contributor_stats": "An author in a repository that they committed to, with their work.",
}


def materialize_shared_aggregates(
    spark: SparkSession, staging_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize each pre-aggregation shared by the rollups once, keyed by staging model."""

    def materialize_aggregate(name: str) -> DataFrame:
        return materialize(
            _SHARED_AGGREGATORS[name](staging_dfs[name]),
            "tallies",
            HIGH_COMPRESSION_CODEC,
        )

    return dict(
        zip(
            _SHARED_AGGREGATORS,
            run_in_parallel(spark, materialize_aggregate, _SHARED_AGGREGATORS),
            strict=True,
        )
    )


def plan_models(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Build DataFrames for the named models or raw tables from `data_dir`, without publishing."""

    @cache
    def build_plan(name: str) -> DataFrame:
        if name not in MODELS:
            return read_snapshots(spark, data_dir, name)
        return MODELS[name].build(*map(build_plan, MODELS[name].inputs))

    return {name: build_plan(name) for name in names}


def plan_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build the DataFrame for one model or raw table from `data_dir`."""
    return plan_models(spark, data_dir, [name])[name]
