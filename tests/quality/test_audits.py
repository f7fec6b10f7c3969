from datetime import timedelta

from forgelake.quality import audits, distortions
from forgelake.quality.volumes import daily_load_volumes
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import (
    parse_ts,
    make_commit,
    contributor,
    make_issue,
    pull_request,
    make_repo,
)

JAN = parse_ts("2025-01-01")
FEB = parse_ts("2025-02-01")
MAR = parse_ts("2025-03-01")


def test_freshness_status_changes_just_past_each_threshold(spark, data_dir):
    input_dir = data_dir(
        raw_repos=[make_repo(ingested_at=parse_ts("2025-01-09 12:00"))],
        raw_commits=[make_commit("a", ingested_at=parse_ts("2025-01-09 11:59"))],
        raw_pull_requests=[pull_request(1, ingested_at=parse_ts("2025-01-07 12:00"))],
        raw_issues=[make_issue(1, ingested_at=parse_ts("2025-01-07 11:59"))],
    )
    freshness_df = audits.source_freshness(
        spark, input_dir, checked_at=parse_ts("2025-01-10 12:00")
    )
    assert collect_by_key(freshness_df, "age_hours", "status") == {
        24: "pass",
        25: "warn",
        72: "warn",
        73: "error",
        None: "error",
    }


def test_value_shifted_to_adjacent_column_counts_as_new_version(spark, data_dir):
    issues = [
        *[make_issue(1, title="open", ingested_at=JAN)] * 2,
        make_issue(1, title="open", ingested_at=FEB),
        make_issue(1, state="open", ingested_at=MAR),
        make_issue(2),
    ]
    audit_df = audits.repeated_record_audit(spark, data_dir(raw_issues=issues))
    assert collect_by_key(
        audit_df, "record_key", "row_count", "sightings", "versions"
    ) == {"1": (4, 3, 2)}


def test_reported_contributions_are_reconciled_with_distinct_commits(spark, data_dir):
    reported_counts = {"ada": 1, "bo": 2, "cy": 0, "ed": 1}
    input_dir = data_dir(
        raw_contributors=[
            contributor(login, contributions=n) for login, n in reported_counts.items()
        ],
        raw_commits=[
            make_commit(login, author_login=login)
            for login in ["ada", "bo", "cy", "di"] * 2
        ],
    )
    assert collect_by_key(
        audits.reconcile_contributions(spark, input_dir), "login", "status"
    ) == {
        "ada": "complete",
        "bo": "partial",
        "cy": "excess",
        "di": "unlisted",
        "ed": "partial",
    }


def test_timeline_anomalies_consider_only_latest_records(spark, data_dir):
    input_dir = data_dir(
        raw_commits=[
            make_commit("a", committed_at=parse_ts("1970-01-01")),
            make_commit("b", ingested_at=FEB),
            make_commit("b", committed_at=JAN),
        ],
        raw_pull_requests=[
            pull_request(1, state="open", created_at=FEB, closed_at=JAN)
        ],
    )
    assert collect_by_key(
        distortions.timeline_anomalies(spark, input_dir), "anomaly", "record_kind"
    ) == {
        "clock_unset": "commit",
        "resolved_before_opened": "pull_request",
        "open_with_closing_time": "pull_request",
    }


def test_late_arriving_older_version_is_flagged_as_stale(spark, data_dir):
    issues = [
        make_issue(
            1, state="closed", updated_at=parse_ts("2025-01-02"), ingested_at=FEB
        ),
        make_issue(1, state="open", updated_at=JAN, ingested_at=MAR),
        make_issue(2, state="open", updated_at=JAN, ingested_at=FEB),
        make_issue(2, state="closed", updated_at=FEB, ingested_at=MAR),
    ]
    stale_df = distortions.stale_sightings(spark, data_dir(raw_issues=issues))
    assert to_multiset(stale_df) == {("issue", 1, 1, "open", "closed", 24): 1}


def test_excess_fact_rows_are_broken_down_by_cause(spark, data_dir):
    commits = [
        make_commit("a"),
        make_commit("a"),
        make_commit("b"),
        make_commit("a", 2),
    ]
    input_dir = data_dir(
        raw_repos=[make_repo(1), make_repo(1), make_repo(2)], raw_commits=commits
    )
    inflation_df = distortions.fact_inflation_by_repo(spark, input_dir)
    assert to_multiset(inflation_df) == {("fct_commits", 1, 2, 6, 1, 3, 3.0): 1}


def test_load_volume_is_compared_with_same_weekday_baseline(spark, data_dir):
    row_counts = [8, 8, 0, 1, 40]
    load_days = [
        JAN + timedelta(weeks=week)
        for week, count in enumerate(row_counts)
        for _ in range(count)
    ]
    input_dir = data_dir(
        raw_commits=[make_commit("a", ingested_at=day) for day in load_days]
    )
    statuses = [
        row.status for row in sorted(daily_load_volumes(spark, input_dir).collect())
    ]
    assert statuses[::7] == ["unrated", "usual", "missing", "low", "high"]
    assert statuses.count("unrated") == 25


def test_doubled_halved_and_missing_loads_are_flagged(spark, data_dir):
    def make_weekly_loads(row, *row_counts):
        weeks = [week for week, count in enumerate(row_counts) for _ in range(count)]
        return [{**row, "ingested_at": JAN + timedelta(weeks=week)} for week in weeks]

    input_dir = data_dir(
        raw_commits=make_weekly_loads(make_commit("a"), 10, 10, 20),
        raw_issues=make_weekly_loads(make_issue(1), 10, 10, 5),
        raw_pull_requests=make_weekly_loads(pull_request(1), 10, 10),
        raw_repos=make_weekly_loads(make_repo(), 10, 10, 12),
    )
    volumes_df = daily_load_volumes(spark, input_dir).where("load_date = '2025-01-15'")
    assert collect_by_key(volumes_df, "table_name", "status") == {
        "raw_commits": "high",
        "raw_issues": "low",
        "raw_pull_requests": "missing",
        "raw_repos": "usual",
    }
    extended_df = daily_load_volumes(
        spark, input_dir, last_day=parse_ts("2025-01-22").date()
    )
    assert to_multiset(extended_df.where("load_date = '2025-01-22'"), "status") == {
        ("missing",): 4
    }
