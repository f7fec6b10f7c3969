"""Edge-case tests for the reports, using small inputs with hand-computed expected results."""

from datetime import date, timedelta

from forgelake.reports import (
    backlog,
    contributors,
    rankings,
    recency,
    resolution,
    trends,
)
from forgelake.reports.growth import repo_star_growth
from forgelake.reports.links import commit_item_links
from forgelake.reports.merge_curve import merge_curve_by_language
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import (
    parse_ts,
    make_commit,
    make_fetched_record,
    make_issue,
    pull_request,
    make_repo,
    repo_name,
    make_tracked_repos,
)

MONDAY = parse_ts("2025-01-06")


def monday_plus(**offset):
    return MONDAY + timedelta(**offset)


def make_daily_commits(repo_id=1, **counts_by_login):
    """Return the given number of commits for each login, one per day starting on `MONDAY`."""
    return [
        make_commit(
            f"{login}{n}", repo_id, author_login=login, committed_at=monday_plus(days=n)
        )
        for login, count in counts_by_login.items()
        for n in range(count)
    ]


def test_top_contributors_breaks_ties_by_lowest_login_and_repo_id(spark, data_dir):
    input_dir = data_dir(
        raw_commits=make_daily_commits(2, cy=2, bo=1, ada=3)
        + make_daily_commits(1, bo=1)
    )
    top_df = rankings.top_contributors(spark, input_dir, limit=2)
    assert collect_by_key(
        top_df, "contributor_rank", "author_login", "top_repo_id"
    ) == {
        1: ("ada", 2),
        2: ("bo", 1),
    }


def test_equally_active_languages_share_rank(spark, data_dir):
    input_dir = data_dir(
        raw_repos=[
            make_repo(1, language="Go"),
            make_repo(2, language="C"),
            make_repo(3, language="Zig"),
        ],
        raw_commits=[make_commit("a", 1)],
        raw_issues=[make_issue(1, 2)],
    )
    ranked_df = rankings.rank_languages_by_activity(spark, input_dir)
    assert collect_by_key(
        ranked_df, "primary_language", "activity_rank", "activity_share"
    ) == {
        "Go": (1, 0.5),
        "C": (1, 0.5),
        "Zig": (3, 0.0),
    }


def test_merge_time_percentiles_are_not_interpolated(spark, data_dir):
    merged_prs = [
        pull_request(n, created_at=MONDAY, merged_at=monday_plus(hours=n))
        for n in (-2, 4, 6, 40)
    ]
    input_dir = data_dir(
        raw_pull_requests=[*merged_prs, pull_request(7), pull_request(8, 2)]
    )
    assert to_multiset(resolution.merge_time_by_repo(spark, input_dir)) == {
        (1, 5, 4, 12.0, 4, 40): 1,
        (2, 1, 0, None, None, None): 1,
    }


def test_merge_curve_censors_open_pull_requests_at_last_ingestion(spark, data_dir):
    end_events = [
        ("merged_at", 1),
        ("ingested_at", 2),
        ("closed_at", 3),
        ("merged_at", 5),
    ]
    rows = [
        pull_request(day, created_at=MONDAY, **{column: monday_plus(days=day)})
        for column, day in end_events
    ]
    curve_df = merge_curve_by_language(spark, data_dir(raw_pull_requests=rows))
    assert collect_by_key(curve_df, "age_days", "waiting", "merged_share") == {
        1: (4, 0.25),
        2: (3, 0.25),
        3: (2, 0.25),
        5: (1, 0.25 + 0.75 * 0.5),
    }


def test_experience_counts_commits_strictly_before_pull_request(spark, data_dir):
    created_times = [
        monday_plus(days=0),
        monday_plus(seconds=1),
        monday_plus(days=9),
        monday_plus(days=9, seconds=1),
    ]
    input_dir = data_dir(
        raw_commits=make_daily_commits(ada=10) * 2,
        raw_pull_requests=[
            pull_request(n, author_login="ada", created_at=ts)
            for n, ts in enumerate(created_times)
        ],
    )
    outcomes = collect_by_key(
        resolution.newcomer_merge_outcomes(spark, input_dir), "experience", "total_prs"
    )
    assert outcomes == {"newcomer": 1, "occasional": 2, "regular": 1}


def test_recent_commits_applies_date_filter_and_row_limit(spark, data_dir):
    input_dir = data_dir(
        raw_commits=make_daily_commits(1, a=3, b=3) + make_daily_commits(2, c=2)
    )
    recent_df = recency.recent_commits_per_repo(
        spark, input_dir, limit=3, since=monday_plus(days=1)
    )
    assert collect_by_key(recent_df, "sha", "recency_rank") == {
        "a2": 1,
        "b2": 2,
        "a1": 3,
        "c1": 1,
    }


def test_commit_window_at_limit_excludes_earlier_commits_and_authors(spark, data_dir):
    input_dir = data_dir(
        raw_commits=[*make_daily_commits(a=3, b=1), make_commit("undated", 2)]
    )
    assert to_multiset(recency.commit_window_coverage(spark, input_dir, limit=2)) == {
        (1, 4, 2, 2, 1, monday_plus(days=1), 0.5): 1,
        (2, 1, 0, 0, 0, None, 0.0): 1,
    }


def test_four_week_rolling_sum_uses_calendar_weeks_not_rows(spark, data_dir):
    commits = [
        make_commit(str(week), committed_at=monday_plus(weeks=week))
        for week in (0, 3, 4, 8)
    ]
    weekly_df = trends.weekly_repo_activity(spark, data_dir(raw_commits=commits))
    assert collect_by_key(weekly_df, "week_start", "commits_4_weeks") == {
        monday_plus(weeks=week): count
        for week, count in {0: 1, 3: 2, 4: 2, 8: 1}.items()
    }


def test_growth_is_null_after_month_without_commits(spark, data_dir):
    months = ["2024-12-01", "2025-01-01", "2025-01-01", "2025-03-01"]
    commits = [
        make_commit(str(n), committed_at=parse_ts(month))
        for n, month in enumerate(months)
    ]
    input_dir = data_dir(raw_repos=[make_repo(language="Go")], raw_commits=commits)
    assert collect_by_key(
        trends.monthly_language_trends(spark, input_dir), "commit_month", "growth"
    ) == {
        parse_ts("2024-12-01"): None,
        parse_ts("2025-01-01"): 1.0,
        parse_ts("2025-03-01"): None,
    }


def test_backlog_carries_forward_over_inactive_weeks_and_is_never_negative(
    spark, data_dir
):
    issues = [
        make_issue(1, created_at=MONDAY, closed_at=monday_plus(weeks=2)),
        make_issue(2, created_at=MONDAY, closed_at=monday_plus(weeks=-5)),
        make_issue(3, created_at=MONDAY),
    ]
    backlog_df = backlog.issue_backlog_by_week(spark, data_dir(raw_issues=issues))
    assert collect_by_key(backlog_df, "week_start", "opened", "closed", "backlog") == {
        MONDAY: (3, 1, 2),
        monday_plus(weeks=1): (0, 0, 2),
        monday_plus(weeks=2): (0, 1, 1),
    }


def test_open_item_aging_uses_calendar_days(spark, data_dir):
    issues = [
        make_issue(age, created_at=monday_plus(days=-age, hours=23))
        for age in (29, 30, 90, 179, 180)
    ]
    aging_df = backlog.open_item_aging(
        spark, data_dir(raw_issues=issues), date(2025, 1, 6)
    )
    assert to_multiset(aging_df) == {(1, "issue", 5, 1, 3, 1, 3, 180, 180): 1}


def test_bus_factor_requires_strict_majority_of_commits(spark, data_dir):
    commits = (
        make_daily_commits(1, a=2, b=1, c=1)
        + make_daily_commits(2, a=3, b=2)
        + make_daily_commits(3, c=1, b=1, d=1)
    )
    bus_factor_df = contributors.repo_bus_factor(spark, data_dir(raw_commits=commits))
    assert collect_by_key(bus_factor_df, "repo_id", "bus_factor", "top_author") == {
        1: (2, "a"),
        2: (1, "a"),
        3: (2, "b"),
    }


def test_commit_item_links_keeps_unmatched_mentions(spark, data_dir):
    input_dir = data_dir(
        raw_commits=[make_commit("a", message="Closes #1, #2 and #3; see #1")],
        raw_pull_requests=[
            pull_request(11, pr_number=1),
            pull_request(10, pr_number=1),
        ],
        raw_issues=[make_issue(20, issue_number=2), make_issue(30, 2, issue_number=3)],
    )
    links = collect_by_key(
        commit_item_links(spark, input_dir), "item_number", "pr_id", "issue_id"
    )
    assert links == {1: (10, None), 2: (None, 20), 3: (None, None)}


def test_star_growth_tracks_renamed_repo(spark, data_dir):
    payload = {
        "id": 1,
        "full_name": "new/name",
        "stargazers_count": 130,
        "forks_count": 2,
    }
    input_dir = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1)),
        raw_repos=[
            make_repo(1, stargazers_count=100, forks_count=3, ingested_at=MONDAY),
            make_repo(2),
        ],
        api_repos=[make_fetched_record(1, payload, fetched_at=monday_plus(days=4))],
    )
    assert to_multiset(repo_star_growth(spark, input_dir)) == {
        (1, "new/name", 130, 4, 30, -1, 7.5): 1
    }
