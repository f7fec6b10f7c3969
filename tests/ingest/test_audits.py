from forgelake.ingest.audits import (
    fetch_page_audit,
    ingest_outcome_by_repo,
    ingest_rejects,
    lookup_misses,
)
from forgelake.ingest.cursors import fetch_cursors
from forgelake.ingest.drift import payload_key_coverage
from forgelake.ingest.entities import ENTITIES
from forgelake.ingest.recovery import recover_skipped_records
from forgelake.sources.tables import read_table
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import (
    parse_ts,
    make_commit,
    make_fetched_record,
    make_repo,
    repo_name,
    make_tracked_repos,
)


def test_lookup_misses_reports_reason_for_each_unresolved_name(spark, data_dir):
    input_dir = data_dir(
        tracked_repos=make_tracked_repos("noslash", *map(repo_name, [1, 2, 3, 4])),
        raw_repos=[make_repo(1)],
        api_repos=[
            make_fetched_record(1, {"message": "Not Found"}, repo_id=2),
            make_fetched_record(2, {"full_name": "first/try"}, repo_id=3),
            make_fetched_record(3, {"full_name": "new/name"}, repo_id=3),
            make_fetched_record(4, {"full_name": repo_name(4)}, repo_id=4),
        ],
    )
    assert collect_by_key(
        lookup_misses(spark, input_dir), "full_name", "reason", "returned_name"
    ) == {
        "noslash": ("malformed", None),
        repo_name(2): ("not_found", None),
        repo_name(3): ("renamed", "new/name"),
        repo_name(4): ("not_loaded", repo_name(4)),
    }


def test_bad_record_fails_only_its_own_repo(spark, data_dir, work_dir):
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(*map(repo_name, [1, 2, 3])),
        raw_repos=[make_repo(1), make_repo(2)],
        api_issues=[
            make_fetched_record(1, {"id": 10, "number": 1}),
            make_fetched_record(2, {"pull_request": None}),
            make_fetched_record(3, {"id": 20, "number": 1}, repo_id=2),
            make_fetched_record(4, {"id": 21}, repo_id=2),
            make_fetched_record(5, {"id": 30, "number": 1}, repo_id=3),
        ],
    )
    outcomes_df = ingest_outcome_by_repo(spark, input_dir, work_dir).where(
        "entity = 'issues'"
    )
    assert collect_by_key(
        outcomes_df, "full_name", "outcome", "records", "bad_records", "rows_kept"
    ) == {
        repo_name(1): ("loaded", 2, 0, 1),
        repo_name(2): ("failed", 2, 1, 0),
        repo_name(3): ("skipped", 1, 0, 0),
    }
    written_df = read_table(spark, f"{work_dir}/whole_repos", "raw_issues")
    assert collect_by_key(written_df, "issue_id", "repo_id") == {10: 1}


def test_page_audit_detects_incomplete_pagination(spark, data_dir):
    pages = [(1, 1, 100), (1, 2, 1), (2, 1, 100), (2, 4, 1), (3, 1, 100)]
    pages += [(4, 1, 3), (4, 2, 1), (5, 1, 50), (5, 1, 50)]
    records = [
        make_fetched_record(
            1000 * attempt + n,
            {"sha": f"{page}-{n}", "attempt": attempt},
            repo_id,
            page=page,
        )
        for attempt, (repo_id, page, page_size) in enumerate(pages)
        for n in range(page_size)
    ]
    audit_df = fetch_page_audit(spark, data_dir(api_commits=records))
    assert collect_by_key(
        audit_df, "requested_name", "status", "missing_pages", "short_pages"
    ) == {
        repo_name(1): ("complete", 0, 0),
        repo_name(2): ("gaps", 2, 0),
        repo_name(3): ("open_ended", 0, 0),
        repo_name(4): ("gaps", 0, 1),
        repo_name(5): ("complete", 0, 0),
    }


def test_payload_with_injected_closing_bracket_is_rejected_for_all_entities(
    spark, data_dir
):
    # Synthetic payloads, intentionally malformed.
    valid_json = '{"id": 1, "number": 1, "sha": "a", "full_name": "a/b"}'
    records = [
        make_fetched_record(1, valid_json + '],"x":[1'),
        make_fetched_record(2, valid_json + '],"complete":true} <html>'),
    ]
    tables = {entity.api_table: records for entity in ENTITIES}
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_repos=[make_repo(1)],
        **tables,
    )
    assert to_multiset(ingest_rejects(spark, input_dir), "reason") == {
        ("bad_json",): 10
    }


def test_renamed_repo_records_are_recovered_by_repo_id(spark, data_dir, work_dir):
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(*map(repo_name, [1, 2, 3])),
        raw_repos=[make_repo(1), make_repo(2, full_name="new/name")],
        api_repos=[
            make_fetched_record(1, {"id": 1, "full_name": repo_name(1)}),
            make_fetched_record(2, {"id": 2, "full_name": "new/name"}, repo_id=2),
        ],
        api_commits=[make_fetched_record(n, {"sha": f"in{n}"}, n) for n in (1, 2, 3)],
    )
    report_df = recover_skipped_records(spark, input_dir, work_dir)
    assert to_multiset(report_df) == {("commits", repo_name(2), 2, "new/name", 1): 1}
    recovered_df = read_table(spark, f"{work_dir}/recovered", "raw_commits")
    assert collect_by_key(recovered_df, "sha", "repo_id") == {"in2": 2}


def test_future_dated_commit_does_not_advance_cursor(spark, data_dir):
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(*map(repo_name, [1, 2, 3])),
        raw_repos=[make_repo(1), make_repo(2)],
        raw_commits=[
            make_commit("a", committed_at=parse_ts("2025-05-20")),
            make_commit("b", committed_at=parse_ts("2045-01-01")),
            make_commit("c", 2, committed_at=parse_ts("1970-01-01")),
        ],
    )
    cursors_df = fetch_cursors(spark, input_dir, overlap_days=2).where(
        "entity = 'commits'"
    )
    assert collect_by_key(cursors_df, "full_name", "since") == {
        repo_name(1): parse_ts("2025-05-18"),
        repo_name(2): parse_ts("2024-01-01"),
        repo_name(3): parse_ts("2024-01-01"),
    }


def test_key_coverage_counts_new_null_and_missing_keys(spark, data_dir):
    payloads = [
        {"sha": "a", "url": {"sha": "b"}},
        {"sha": None},
        {"sha": "c"},
        {},
        "[]",
        None,
    ]
    input_dir = data_dir(
        api_commits=[
            make_fetched_record(n, payload) for n, payload in enumerate(payloads)
        ]
    )
    coverage_df = (
        payload_key_coverage(spark, input_dir)
        .where("entity = 'commits'")
        .drop("entity")
    )
    assert collect_by_key(coverage_df, *coverage_df.columns) == {
        "sha": (True, 3, 1, 0.75),
        "url": (False, 1, 0, 0.25),
        "author": (True, 0, 0, 0.0),
        "commit": (True, 0, 0, 0.0),
    }
