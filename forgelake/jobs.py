"""Registry of the jobs exposed by the CLI, grouped by subject.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Any
additional parameters become command-line options.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from forgelake.incremental import upserts
from forgelake.incremental.activity import incremental_repo_activity
from forgelake.incremental.backfill import backfill_from_archive
from forgelake.incremental.commits import incremental_fct_commits
from forgelake.incremental.history import repo_history
from forgelake.incremental.warehouse import incremental_refresh
from forgelake.ingest import audits as fetch_audits
from forgelake.ingest import landing
from forgelake.ingest.archive import ingest_archive
from forgelake.ingest.archive_audit import archive_file_audit
from forgelake.ingest.cursors import fetch_cursors
from forgelake.ingest.drift import payload_key_coverage
from forgelake.ingest.recovery import recover_skipped_records
from forgelake.ingest.screening import repo_id_lookup
from forgelake.learning import outcomes
from forgelake.learning.forecast import forecast_weekly_commits
from forgelake.learning.labels import suggest_issue_labels
from forgelake.learning.recommend import recommend_repos
from forgelake.learning.segments import segment_contributors
from forgelake.models import publish
from forgelake.models.labels import dim_labels
from forgelake.network import identities, influence, shared_contributors
from forgelake.plans import build, refresh, release
from forgelake.quality import audits, distortions, profiling, suite, volumes
from forgelake.reports import (
    backlog,
    contributors,
    links,
    rankings,
    recency,
    resolution,
    trends,
)
from forgelake.reports.growth import repo_star_growth
from forgelake.reports.merge_curve import merge_curve_by_language
from forgelake.sketches import estimates
from forgelake.streaming.commits import stream_commit_sessions, stream_weekly_commits
from forgelake.streaming.issues import stream_issue_transitions
from forgelake.streaming.landing import stream_ingest_commits
from forgelake.streaming.pull_requests import (
    stream_merge_commit_match,
    stream_pull_request_state,
)
from forgelake.warehouse import checksums, ddl, loading

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: Mapping[str, tuple[Job, ...]] = {
    "Whole runs": (
        refresh.full_refresh,
        refresh.ingest_and_load,
        build.build_models,
        release.release_tested_models,
        build.query_models,
    ),
    "Landing": (
        landing.ingest_repos,
        landing.ingest_commits,
        landing.ingest_pull_requests,
        landing.ingest_issues,
        landing.ingest_contributors,
        ingest_archive,
        archive_file_audit,
        repo_id_lookup,
        fetch_audits.ingest_rejects,
        fetch_audits.lookup_misses,
        fetch_audits.ingest_outcome_by_repo,
        fetch_audits.fetch_page_audit,
        payload_key_coverage,
        recover_skipped_records,
        fetch_cursors,
    ),
    "Warehouse": (
        loading.load_raw_tables,
        loading.load_part_files,
        checksums.load_and_verify_columns,
        ddl.publish_ddl,
    ),
    "Models": (
        publish.stg_repos,
        publish.stg_commits,
        publish.stg_pull_requests,
        publish.stg_issues,
        publish.stg_contributors,
        publish.dim_repos,
        publish.dim_users,
        dim_labels,
        publish.fct_commits,
        publish.fct_pull_requests,
        publish.fct_issues,
        publish.agg_repo_activity,
        publish.agg_language_trends,
        publish.agg_contributor_stats,
    ),
    "Data quality": (
        suite.dq_report,
        suite.dq_stored_models,
        suite.dq_not_null,
        suite.dq_unique,
        suite.dq_accepted_values,
        suite.dq_relationships,
        suite.dq_merged_after_created,
        profiling.profile_raw_tables,
        profiling.data_dictionary,
        audits.contributor_type_breakdown,
        audits.source_freshness,
        volumes.daily_load_volumes,
        audits.repeated_record_audit,
        audits.reconcile_contributions,
        distortions.timeline_anomalies,
        distortions.stale_sightings,
        distortions.fact_inflation_by_repo,
    ),
    "Reports": (
        rankings.rank_repos_by_activity,
        rankings.top_contributors,
        rankings.rank_languages_by_activity,
        resolution.merge_time_by_repo,
        resolution.close_time_by_repo,
        resolution.merge_time_by_pr_size,
        resolution.close_time_by_discussion,
        resolution.newcomer_merge_outcomes,
        merge_curve_by_language,
        recency.recent_commits_per_repo,
        recency.commit_window_coverage,
        recency.recent_items_per_repo,
        recency.leading_contributors_per_repo,
        trends.weekly_repo_activity,
        trends.monthly_language_trends,
        trends.topic_trends,
        repo_star_growth,
        backlog.issue_backlog_by_week,
        backlog.open_item_aging,
        contributors.contributor_retention,
        contributors.repo_bus_factor,
        contributors.bot_activity_share,
        links.commit_item_links,
    ),
    "Incremental updates": (
        upserts.upsert_pull_requests,
        upserts.upsert_issues,
        incremental_fct_commits,
        incremental_repo_activity,
        repo_history,
        backfill_from_archive,
        incremental_refresh,
    ),
    "Streams": (
        stream_ingest_commits,
        stream_pull_request_state,
        stream_weekly_commits,
        stream_issue_transitions,
        stream_commit_sessions,
        stream_merge_commit_match,
    ),
    "Networks": (
        identities.author_identities,
        identities.repo_fork_families,
        influence.repo_influence_rank,
        shared_contributors.repo_contributor_overlap,
        shared_contributors.approx_similar_repos,
        shared_contributors.repo_communities,
    ),
    "Estimates": (
        estimates.approx_distinct_authors,
        estimates.approx_resolution_percentiles,
        estimates.approx_top_committers,
    ),
    "Predictions": (
        outcomes.predict_pr_merge,
        outcomes.predict_issue_close_time,
        suggest_issue_labels,
        recommend_repos,
        segment_contributors,
        forecast_weekly_commits,
    ),
}

JOBS: Mapping[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
