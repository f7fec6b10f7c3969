"""Tests for the shuffle and scan behavior of backfills. All events are synthetic."""

import json
from hashlib import sha256

from forgelake.incremental.backfill import backfill_from_archive, merge_history
from forgelake.session import session_options
from forgelake.sources.tables import create_local_df
from forgelake.sources.versioned import KeyedTable
from forgelake.sources.workspace import Workspace
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import INGESTED_AT, make_commit, repo_name, make_tracked_repos


def make_push_event(line_id, sha, repo_id):
    event = {
        "id": line_id,
        "type": "PushEvent",
        "created_at": "2025-01-31T10:30:00Z",
        "repo": {"id": repo_id, "name": repo_name(repo_id)},
        "payload": {"commits": [{"sha": sha}]},
    }
    return {"line_id": line_id, "file_name": "events.json", "line": json.dumps(event)}


def test_large_tracked_repo_list_does_not_shuffle_records(
    spark, data_dir, work_dir, shuffled_sides
):
    other_repo_names = [sha256(str(n).encode()).hexdigest() for n in range(5000)]
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1), *other_repo_names),
        raw_commits=[make_commit("a"), make_commit("b")],
        archive_lines=[
            make_push_event(1, "b", 1),
            make_push_event(2, "c", 1),
            make_push_event(3, "d", 2),
        ],
    )
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        counts_df = backfill_from_archive(spark, input_dir, work_dir)

    assert to_multiset(counts_df.select("repo_id", "added", "kept", "unarchived")) == {
        (1, 1, 1, 1): 1
    }
    quarantine_df = Workspace(spark, work_dir).read("quarantine", "commits")
    assert collect_by_key(quarantine_df, "sha", "reason") == {"d": "untracked"}
    assert shuffled_sides == []


def test_existing_rows_are_not_shuffled_before_merge(
    spark, work_dir, no_broadcast, shuffled_sides
):
    base_schema = "sha string, ingested_at timestamp_ntz"
    table = KeyedTable(spark, work_dir, f"{base_schema}, origin string", ["sha"])
    existing_rows = [(sha, INGESTED_AT, "unarchived") for sha in "ab"]
    table.replace(create_local_df(spark, existing_rows, table.schema))

    archived_rows = [(sha, INGESTED_AT, 1) for sha in "bc"]
    merge_history(
        table, create_local_df(spark, archived_rows, f"{base_schema}, event_id bigint")
    )

    assert shuffled_sides == []
    assert collect_by_key(table.read(), "sha", "origin") == {
        "a": "unarchived",
        "b": "kept",
        "c": "added",
    }


def test_backfill_prunes_event_partitions_and_scans_snapshot_once(
    spark, data_dir, work_dir, no_broadcast, passes_over, partition_filters
):
    # Synthetic lines: malformed, null, missing an event type, or of an unsupported type.
    bad_lines = ["{not json", None, "{}", '{"type": ""}', '{"type": "pushevent"}']
    bad_rows = [
        {"line_id": n, "file_name": "odd.json", "line": line}
        for n, line in enumerate(bad_lines, 9)
    ]
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_commits=[
            make_commit("a"),
            make_commit("a"),
            make_commit(None),
            make_commit(None),
        ],
        archive_lines=[
            make_push_event(1, "a", 1),
            make_push_event(2, "b", 1),
            make_push_event(3, "b", 1),
            make_push_event(4, None, 1),
            *bad_rows,
        ],
    )
    counts_df = backfill_from_archive(spark, input_dir, work_dir)

    assert to_multiset(counts_df, "entity", "added", "kept", "unarchived") == {
        ("commits", 1, 1, 1): 1
    }
    quarantine_df = Workspace(spark, work_dir).read("quarantine", "events")
    assert to_multiset(quarantine_df, "reason") == {
        ("bad_json",): 2,
        ("missing_key",): 2,
    }
    assert "rejected" in partition_filters("quarantine/events")[0]
    assert "PushEvent" in partition_filters("quarantine/commits")[0]
    assert ["Event)" in filters for filters in partition_filters("/changes-")] == [
        True
    ] * 3
    assert passes_over("backfilled_commits/snapshots") == 1
