from pathlib import Path

import pytest

from forgelake.incremental.activity import ActivityRollup, incremental_repo_activity
from forgelake.incremental.backfill import backfill_from_archive
from forgelake.incremental.commits import incremental_fct_commits
from forgelake.incremental.history import repo_history
from forgelake.incremental.upserts import upsert_pull_requests
from forgelake.sources.workspace import Workspace
from tests.support.compare import assert_matches_definition, to_multiset, collect_by_key
from tests.support.rows import (
    add_file,
    parse_ts,
    make_commit,
    make_fetched_record,
    make_issue,
    pull_request,
    make_repo,
    repo_name,
    make_tracked_repos,
)

JAN = parse_ts("2025-01-01")
FEB = parse_ts("2025-02-01")
MAR = parse_ts("2025-03-01")
KNOWN_REPO = {
    "tracked_repos": make_tracked_repos(repo_name(1)),
    "raw_repos": [make_repo(1, language="Go")],
}


def list_data_files(*folder):
    return set(Path(*folder).rglob("part-*"))


def test_the_latest_landing_wins_an_upsert_and_a_repeat_changes_nothing(
    spark, data_dir, work_dir
):
    batch = [(1, "older", JAN), (2, "tied", FEB), (4, "first", MAR), (4, "second", MAR)]
    data = data_dir(
        **KNOWN_REPO,
        raw_pull_requests=[
            pull_request(n, title="stored", ingested_at=FEB) for n in (1, 2, 3)
        ],
        api_pull_requests=[
            make_fetched_record(
                record_id, {"id": pr_id, "number": 1, "title": title}, fetched_at=time
            )
            for record_id, (pr_id, title, time) in enumerate(batch)
        ],
    )
    for _ in range(2):
        assert collect_by_key(
            upsert_pull_requests(spark, data, work_dir), "pr_id", "title", "origin"
        ) == {
            1: ("stored", "kept"),
            2: ("tied", "updated"),
            3: ("stored", "kept"),
            4: ("second", "inserted"),
        }


def test_only_unseen_commits_are_appended_and_stored_files_stay(
    spark, data_dir, work_dir
):
    batch = [
        ("a", "again", MAR),
        ("b", "first", MAR),
        ("b", "second", MAR),
        ("b", "earlier", FEB),
    ]
    data = data_dir(
        **KNOWN_REPO,
        raw_commits=[make_commit("a", message="stored")] * 2
        + [make_commit("b", 2, message="in a fork")],
        api_commits=[
            make_fetched_record(
                record_id, {"sha": sha, "commit": {"message": message}}, fetched_at=time
            )
            for record_id, (sha, message, time) in enumerate(batch)
        ],
    )
    stored = set()
    for _ in range(2):
        fact = incremental_fct_commits(spark, data, work_dir)
        assert to_multiset(fact, "commit_message") == {
            ("stored",): 2,
            ("in a fork",): 1,
            ("second",): 1,
        }
        assert stored <= list_data_files(work_dir, "current")
        stored = list_data_files(work_dir, "current")


def test_a_fetch_that_is_dated_inside_a_version_splits_it(spark, data_dir, work_dir):
    data = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_repos=[
            make_repo(1, topics="", ingested_at=JAN),
            make_repo(1, topics="", ingested_at=MAR),
        ],
        api_repos=[
            make_fetched_record(1, {"id": 1, "full_name": "brief/name"}, fetched_at=FEB)
        ],
    )
    for _ in range(2):
        history = repo_history(spark, data, work_dir)
        assert collect_by_key(
            history, "valid_from", "valid_to", "is_current", "full_name"
        ) == {
            JAN: (FEB, False, repo_name(1)),
            FEB: (MAR, False, "brief/name"),
            MAR: (None, True, repo_name(1)),
        }


def test_a_stopped_rollup_is_finished_and_touches_only_affected_repositories(
    spark, data_dir, work_dir, monkeypatch
):
    data = data_dir(
        raw_commits=[
            make_commit("a", n, author_login="ada", ingested_at=JAN) for n in (1, 2, 3)
        ],
        raw_pull_requests=[
            pull_request(1, 1, created_at=JAN, merged_at=FEB, ingested_at=JAN)
        ],
        raw_issues=[make_issue(1, 4, ingested_at=JAN)],
    )
    activity = ActivityRollup(data, Workspace(spark, work_dir))
    activity.update()

    # The pull request moves from repository 1 to 2, and repository 4 gets its first commit.
    add_file(
        data, "raw_commits", [make_commit("b", n, author_login="ada") for n in (2, 4)]
    )
    add_file(data, "raw_pull_requests", [pull_request(1, 2)])

    def stop(*_):
        raise InterruptedError

    monkeypatch.setattr(activity.rollup, "replace", stop)
    with pytest.raises(InterruptedError):
        activity.update()

    rollup = incremental_repo_activity(spark, data, work_dir, steps=[])
    assert_matches_definition(rollup, data, "agg_repo_activity")
    rewritten = spark.read.parquet(f"{work_dir}/current/repo_activity/changes")
    assert collect_by_key(rewritten, "repo_id", "total_prs") == {1: 0, 2: 1, 4: 0}

    files = list_data_files(work_dir)
    incremental_repo_activity(spark, data, work_dir)
    assert list_data_files(work_dir) == files


def test_rows_that_arrive_at_or_below_the_mark_still_count(spark, data_dir, work_dir):
    data = data_dir(
        raw_commits=[make_commit("a", author_login="ada", ingested_at=FEB)],
        raw_pull_requests=[pull_request(1, merged_at=FEB, ingested_at=FEB)],
    )
    incremental_repo_activity(spark, data, work_dir, steps=[])
    late = [
        make_commit("b", author_login="bo", ingested_at=FEB),
        make_commit("c", ingested_at=JAN),
    ]
    add_file(data, "raw_commits", late)
    add_file(
        data, "raw_pull_requests", [pull_request(n, ingested_at=JAN) for n in (1, 2)]
    )
    rollup = incremental_repo_activity(spark, data, work_dir, steps=[])
    assert to_multiset(rollup, "total_commits", "total_prs", "merged_prs") == {
        (3, 2, 1): 1
    }
    assert_matches_definition(rollup, data, "agg_repo_activity")

    with pytest.raises(ValueError, match="gone or rewritten"):
        incremental_repo_activity(spark, data_dir(raw_commits=late), work_dir)


@pytest.mark.parametrize(
    "job",
    [
        upsert_pull_requests,
        incremental_fct_commits,
        repo_history,
        backfill_from_archive,
    ],
)
def test_a_rerun_adds_no_state(spark, odd_dir, work_dir, job):
    def state():
        return list_data_files(work_dir, "current") | list_data_files(work_dir, "state")

    job(spark, odd_dir, work_dir)
    files = state()
    assert_matches_definition(job(spark, odd_dir, work_dir), odd_dir, job.__name__)
    assert state() == files
