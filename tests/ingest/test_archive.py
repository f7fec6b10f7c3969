import gzip
import json

from forgelake.ingest.archive import ingest_archive
from forgelake.sources.workspace import Workspace
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import parse_ts


def make_event(event_type, day, event_id=None, **payload):
    common_fields = {
        "repo": {"id": 7, "name": "acme/app"},
        "created_at": f"2025-01-{day:02}T12:00:00Z",
    }
    return json.dumps(
        {"id": event_id, "type": event_type, **common_fields, "payload": payload}
    )


def test_overlapping_archives_are_deduplicated(spark, tmp_path, work_dir):
    push_event = make_event("PushEvent", 1, commits=[{"sha": "a"}, {"sha": "b"}])
    partially_valid_event = make_event("PushEvent", 2, commits=[{"sha": "c"}, {}])
    # Synthetic line, intentionally truncated.
    truncated_line = push_event[:40]
    earlier_lines = [
        push_event,
        make_event("IssuesEvent", 1, issue={"id": 5, "number": 1, "state": "open"}),
        "",
    ]
    later_lines = [
        *[
            push_event,
            partially_valid_event,
            truncated_line,
            make_event("WatchEvent", 2),
        ],
        make_event(
            "IssuesEvent", 3, "10", issue={"id": 5, "number": 1, "state": "closed"}
        ),
        make_event(
            "IssuesEvent", 3, "9", issue={"id": 5, "number": 1, "state": "open"}
        ),
        make_event("PullRequestEvent", 3, pull_request={"id": 9, "number": 2}),
    ]
    archive_dir = tmp_path / "archive"
    (archive_dir / "2025").mkdir(parents=True)
    (archive_dir / "early.json").write_text("\n".join(earlier_lines))
    (archive_dir / "2025/late.json.gz").write_bytes(
        gzip.compress("\n".join(later_lines).encode())
    )

    coverage_df = ingest_archive(spark, str(archive_dir), work_dir)

    assert collect_by_key(coverage_df, "table_name", "sightings", "records") == {
        "raw_commits": (3, 3),
        "raw_pull_requests": (1, 1),
        "raw_issues": (2, 1),
    }
    assert collect_by_key(
        spark.table("raw.raw_issues"), "state", "repo_id", "ingested_at"
    ) == {
        "open": (7, parse_ts("2025-01-01 12:00")),
        "closed": (7, parse_ts("2025-01-03 12:00")),
    }
    quarantine_df = Workspace(spark, work_dir).read("quarantine", "events")
    assert to_multiset(quarantine_df) == {
        ("bad_json", truncated_line): 1,
        ("missing_key", partially_valid_event): 1,
    }


def test_event_without_payload_record_is_quarantined_as_missing_key(
    spark, tmp_path, work_dir
):
    incomplete_events = [
        make_event("PushEvent", 1),
        make_event("IssuesEvent", 1),
        make_event("PushEvent", 1, commits=None),
    ]
    (tmp_path / "day.json").write_text(
        "\n".join([*incomplete_events, make_event("PushEvent", 2, commits=[])])
    )
    assert ingest_archive(spark, str(tmp_path / "day.json"), work_dir).count() == 0
    quarantine_df = Workspace(spark, work_dir).read("quarantine", "events")
    assert collect_by_key(quarantine_df, "line", "reason") == dict.fromkeys(
        incomplete_events, "missing_key"
    )
