"""A stream's result depends neither on the order of arrival, nor on batch cuts, nor on restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from forgelake.sources.storage import get_shared_dir
from forgelake.streaming.commits import stream_commit_sessions, stream_weekly_commits
from forgelake.streaming.issues import stream_issue_transitions
from forgelake.streaming.landing import stream_ingest_commits
from forgelake.streaming.pull_requests import (
    stream_merge_commit_match,
    stream_pull_request_state,
)
from tests.support.compare import assert_matches_definition, to_multiset, collect_by_key
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import (
    add_file,
    parse_ts,
    make_commit,
    make_fetched_record,
    pull_request,
    make_repo,
    repo_name,
    make_tracked_repos,
)

STREAMED_TABLES = {
    stream_ingest_commits: ["api_commits"],
    stream_pull_request_state: ["raw_pull_requests"],
    stream_weekly_commits: ["raw_commits"],
    stream_issue_transitions: ["raw_issues"],
    stream_commit_sessions: ["raw_commits"],
    stream_merge_commit_match: ["raw_pull_requests", "raw_commits"],
}
NOON = parse_ts("2025-01-06 12:00")


def noon_plus_minutes(number):
    return NOON + timedelta(minutes=number)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_arrivals_with_a_crash_between_write_and_checkpoint(
    spark, data_dir, work_dir, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=2)
    late = {}
    for name in STREAMED_TABLES[job]:
        random.Random(1).shuffle(tables[name])
        tables[name], late[name] = (
            tables[name][::2],
            tables[name][1::2] + tables[name][:20],
        )
    data = data_dir(**tables)
    job(spark, data, work_dir)
    for name, rows in late.items():
        add_file(data, name, rows)

    for_each_batch = DataStreamWriter.foreachBatch

    def crashing(writer, handle_batch):
        def write_then_crash(rows, batch):
            handle_batch(rows, batch)
            raise InterruptedError("crashed")

        return for_each_batch(writer, write_then_crash)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", crashing)
        job(spark, data, work_dir)

    assert_matches_definition(job(spark, data, work_dir), data, job.__name__)


def test_a_late_commit_joins_two_sessions(spark, data_dir, work_dir):
    def commits_at(*times):
        return [
            make_commit(str(n), author_login="ada", committed_at=noon_plus_minutes(n))
            for n in times
        ]

    data = data_dir(raw_commits=commits_at(0, 120, 181))
    assert stream_commit_sessions(spark, data, work_dir).count() == 3
    add_file(data, "raw_commits", commits_at(0, 60))
    sessions = stream_commit_sessions(spark, data, work_dir)
    assert collect_by_key(sessions, "session_start", "session_end", "commits") == {
        noon_plus_minutes(0): (noon_plus_minutes(120), 3),
        noon_plus_minutes(181): (noon_plus_minutes(181), 1),
    }


def test_one_timely_sighting_in_any_batch_makes_a_commit_timely(spark, data_dir):
    week = 168 * 60
    sightings = [("a", week + 1), ("a", week), ("b", week + 1), ("b", week + 2)]
    commits = [
        make_commit(sha, committed_at=NOON, ingested_at=noon_plus_minutes(n))
        for sha, n in sightings
    ]
    counts = stream_weekly_commits(
        spark, data_dir(files=2, raw_commits=commits), files_per_batch=1
    )
    assert to_multiset(counts) == {(None, parse_ts("2025-01-06"), 2, 1): 1}


def test_a_merge_matches_commits_up_to_ten_minutes_away(spark, data_dir):
    offsets = (-10.01, -10, 10, 10.01)
    data = data_dir(
        raw_pull_requests=[pull_request(7, merged_at=NOON)] * 2,
        raw_commits=[
            make_commit(str(n), message="Fix (#7)", committed_at=noon_plus_minutes(n))
            for n in offsets
        ],
    )
    assert collect_by_key(stream_merge_commit_match(spark, data), "sha", "pr_id") == {
        "-10": 7,
        "10": 7,
    }


def test_files_may_arrive_in_new_partitions(spark, tmp_path, work_dir):
    data = str(tmp_path / "data")
    for day, state in enumerate(["open", "closed"]):
        sighting = pull_request(1, state=state, ingested_at=noon_plus_minutes(day))
        add_file(data, "raw_pull_requests", [sighting], partition=f"day={day}")
        states = stream_pull_request_state(spark, data, work_dir)
        assert collect_by_key(states, "pr_id", "pr_state", "first_ingested_at") == {
            1: (state, NOON)
        }


def test_a_polling_stream_lands_files_as_they_arrive(spark, data_dir, work_dir):
    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not Path(work_dir, "checkpoints/commits/commits", str(number)).exists():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    records = [make_fetched_record(1, {"sha": "a"})]
    data = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_repos=[make_repo()],
        api_commits=records,
    )
    with ThreadPoolExecutor() as pool:
        running = pool.submit(
            stream_ingest_commits, spark, data, work_dir, poll_seconds=1
        )
        try:
            wait_for_batch(0)
            add_file(data, "api_commits", [make_fetched_record(2, {"sha": "b"})])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_by_key(running.result(), "record_id", "sha") == {1: "a", 2: "b"}


def test_batches_leave_no_folders_behind(spark, odd_dir, work_dir):
    shared = Path(urlsplit(get_shared_dir(spark)).path)
    before = set(shared.glob("forgelake/*/*"))
    stream_commit_sessions(spark, odd_dir, work_dir, files_per_batch=1)
    assert set(shared.glob("forgelake/*/*")) == before
