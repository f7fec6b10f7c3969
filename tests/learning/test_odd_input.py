"""Check that prediction jobs score exactly the expected rows, even with little or no training data."""

import math
from datetime import timedelta

import pytest

from forgelake.definitions import build_sql_definition
from forgelake.jobs import JOBS_BY_SUBJECT
from forgelake.learning.features import with_group_effects
from forgelake.learning.forecast import forecast_weekly_commits
from forgelake.learning.labels import suggest_issue_labels
from forgelake.learning.outcomes import predict_issue_close_time, predict_pr_merge
from forgelake.learning.recommend import recommend_repos
from forgelake.learning.segments import segment_contributors
from forgelake.sources.tables import create_local_df
from tests.support.compare import assert_matches_sql, to_multiset, collect_by_key
from tests.support.rows import parse_ts, make_commit, make_issue, pull_request

EARLY = parse_ts("2025-01-01")
LATE = parse_ts("2025-05-01")


@pytest.mark.parametrize("job", JOBS_BY_SUBJECT["Predictions"])
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_scores_all_pull_requests_outside_training_set(spark, odd_dir):
    predictions_df = predict_pr_merge(spark, odd_dir)
    query = f"""
        SELECT pr_id, repo_id, CASE
            WHEN merged_at NOTNULL THEN TRUE WHEN closed_at NOTNULL THEN FALSE
        END AS was_merged
        FROM ({build_sql_definition("current_pull_requests")})
        WHERE created_at NOTNULL AND (created_at >= '2025-03-01' OR was_merged ISNULL)
    """
    assert_matches_sql(predictions_df.drop("merge_probability"), odd_dir, query)
    assert all(
        0 <= probability <= 1
        for (probability,) in to_multiset(predictions_df, "merge_probability")
    )


def test_scores_all_issues_outside_training_set(spark, odd_dir):
    predictions_df = predict_issue_close_time(spark, odd_dir)
    query = f"""
        SELECT issue_id, repo_id, CASE WHEN closed_at >= created_at THEN date_diff(
            'hour', date_trunc('hour', created_at), date_trunc('hour', closed_at)
        ) END AS hours_to_close
        FROM ({build_sql_definition("current_issues")})
        WHERE created_at NOTNULL AND (created_at >= '2025-03-01' OR hours_to_close ISNULL)
    """
    assert_matches_sql(predictions_df.drop("predicted_hours"), odd_dir, query)
    assert all(
        0 <= hours < math.inf
        for (hours,) in to_multiset(predictions_df, "predicted_hours")
    )


def test_close_time_falls_back_to_log_scale_mean_without_features(spark, data_dir):
    closed_issues = [
        make_issue(
            hours, hours, created_at=EARLY, closed_at=EARLY + timedelta(hours=hours)
        )
        for hours in (1, 7)
    ]
    data = data_dir(raw_issues=[*closed_issues, make_issue(9, 9, created_at=LATE)])
    predicted = collect_by_key(
        predict_issue_close_time(spark, data), "issue_id", "predicted_hours"
    )
    assert predicted == pytest.approx({9: 3.0})


def test_merge_prediction_has_no_target_leakage(spark, data_dir):
    train_prs = [
        pull_request(
            n, created_at=EARLY, closed_at=EARLY, merged_at=EARLY if n % 3 else None
        )
        for n in range(10, 30)
    ]
    test_prs = [
        pull_request(
            1, author_login="ada", created_at=LATE, merged_at=LATE, comments=9
        ),
        pull_request(
            2, author_login="bo", created_at=LATE, closed_at=LATE, state="closed"
        ),
    ]
    predictions_df = predict_pr_merge(
        spark, data_dir(raw_pull_requests=train_prs + test_prs)
    )
    probabilities = collect_by_key(predictions_df, "pr_id", "merge_probability")
    assert probabilities[1] == probabilities[2]


def test_group_effects_use_leave_one_out_encoding(spark):
    rows = [(1, "a", 1.0), (2, "a", 0.0), (3, "a", None), (4, "b", 1.0), (5, None, 1.0)]
    df = create_local_df(spark, rows, "id int, team string, label double")
    effects = collect_by_key(
        with_group_effects(df, ["team"], 0.25), "id", "team_effect"
    )
    assert effects == pytest.approx({1: -0.25 / 6, 2: 0.75 / 6, 3: 0.5 / 7, 4: 0, 5: 0})


def test_label_suggestion_ignores_case_and_handles_missing_title(spark, data_dir):
    issues = [
        make_issue(1, title="crash on start", labels="Bug", created_at=EARLY),
        make_issue(2, title="crash on exit", labels="ui, bug", created_at=EARLY),
        make_issue(3, title="how to start", labels="question", created_at=EARLY),
        make_issue(4, title="HOW TO", labels="bug,question", created_at=EARLY),
        make_issue(5, title="how to", labels="bug", created_at=LATE),
        make_issue(6),
    ]
    suggestions_df = suggest_issue_labels(spark, data_dir(raw_issues=issues))
    assert collect_by_key(
        suggestions_df, "issue_id", "known_label", "suggested_label"
    ) == {
        4: (None, "question"),
        5: ("bug", "question"),
        6: (None, "bug"),
    }


def test_suggests_majority_class_without_training_titles(spark, data_dir):
    labels = ["bug", "question", "question"]
    issues = [
        make_issue(n, labels=label, created_at=EARLY) for n, label in enumerate(labels)
    ]
    suggestions_df = suggest_issue_labels(
        spark, data_dir(raw_issues=[*issues, make_issue(9, title="crash")])
    )
    assert collect_by_key(suggestions_df, "issue_id", "suggested_label") == {
        9: "question"
    }


def test_recommends_remaining_repos_when_author_has_seen_most(spark, data_dir):
    repos_by_author = {"nearly": range(18), "everywhere": range(20), "newcomer": [3]}
    commits = [
        make_commit(f"{login}{n}", n, author_login=login, committed_at=EARLY)
        for login, repo_ids in repos_by_author.items()
        for n in repo_ids
    ]
    held_out_commit = make_commit("later", 99, author_login="nearly", committed_at=LATE)
    rows = sorted(
        recommend_repos(
            spark, data_dir(raw_commits=[*commits, held_out_commit])
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        *[("nearly", rank) for rank in (1, 2)],
        *[("newcomer", rank) for rank in (1, 2, 3, 4, 5)],
    ]
    assert {row.repo_id for row in rows[:2]} == {18, 19}
    assert [row.score for row in rows[2:]] == sorted(
        (row.score for row in rows[2:]), reverse=True
    )


def test_segment_activity_counts_match_sql(spark, odd_dir):
    segments_df = segment_contributors(spark, odd_dir)
    query = f"""
        SELECT
            author_login,
            count(*) FILTER (activity_kind = 'commit') AS total_commits,
            count(*) FILTER (activity_kind = 'pull_request') AS total_prs,
            count(*) FILTER (activity_kind = 'issue') AS total_issues,
            count(DISTINCT repo_id) AS total_repos
        FROM ({build_sql_definition("current_activity")})
        WHERE NOT ends_with(author_login, '[bot]')
        GROUP BY author_login
    """
    assert_matches_sql(segments_df.drop("segment"), odd_dir, query)
    assert all(0 <= segment <= 4 for (segment,) in to_multiset(segments_df, "segment"))


def test_contributors_with_identical_features_share_a_segment(spark, data_dir):
    commits = [make_commit(login, author_login=login) for login in "abc"]
    assert (
        len(
            to_multiset(
                segment_contributors(spark, data_dir(raw_commits=commits)), "segment"
            )
        )
        == 1
    )


def test_forecast_has_no_leakage_from_forecast_horizon(spark, data_dir):
    dates_by_repo = {
        1: ["2025-03-10"],
        2: ["2025-03-10", "2025-06-02", "2025-06-08"],
        3: ["2025-03-09"],
    }
    commits = [
        make_commit(day, n, committed_at=parse_ts(day))
        for n, days in dates_by_repo.items()
        for day in days
    ]
    forecast_df = forecast_weekly_commits(spark, data_dir(raw_commits=commits))
    assert to_multiset(forecast_df, "repo_id", "actual_commits") == {
        (1, 0): 4,
        (2, 2): 1,
        (2, 0): 3,
    }
    assert len(to_multiset(forecast_df, "predicted_commits")) == 1


def test_outcome_models_learn_from_large_vocabulary_of_rare_words(spark, data_dir):
    def make_fields(item_id):
        created_at = EARLY if item_id < 18_000 else LATE
        closes_quickly = item_id % 2 == 0
        closed_at = created_at + timedelta(hours=1 if closes_quickly else 500)
        return {
            "title": f"word{item_id % 6000}",
            "created_at": created_at,
            "closed_at": closed_at,
        }

    item_ids = range(24_000)
    prs = [
        pull_request(n, **make_fields(n), merged_at=None if n % 2 else LATE)
        for n in item_ids
    ]
    data = data_dir(
        raw_pull_requests=prs,
        raw_issues=[make_issue(n, **make_fields(n)) for n in item_ids],
    )
    merge_df = predict_pr_merge(spark, data).selectExpr(
        "was_merged = (merge_probability > 0.5)"
    )
    close_time_df = predict_issue_close_time(spark, data)
    close_time_df = close_time_df.selectExpr(
        "(hours_to_close > 30) = (predicted_hours > 30)"
    )
    assert to_multiset(merge_df) == to_multiset(close_time_df) == {(True,): 6000}


def test_label_model_learns_from_large_vocabulary_of_rare_words(spark, data_dir):
    def make_title(issue_index, n_words):
        return " ".join(f"w{issue_index}x{position}" for position in range(n_words))

    labels = ["bug", "question"] * 1000
    train_issues = [
        make_issue(n, title=make_title(n, 50), labels=labels[n], created_at=EARLY)
        for n in range(2000)
    ]
    test_issues = [
        make_issue(-1 - n, title=make_title(n, 1), labels=labels[n])
        for n in range(2000)
    ]
    suggestions_df = suggest_issue_labels(
        spark, data_dir(raw_issues=train_issues + test_issues)
    )
    assert to_multiset(suggestions_df.selectExpr("known_label = suggested_label")) == {
        (True,): 2000
    }
