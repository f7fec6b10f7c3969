"""Evaluate each model on held-out data against a simple baseline."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from forgelake.definitions import build_sql_definition
from forgelake.learning.forecast import forecast_weekly_commits
from forgelake.learning.labels import ISSUE_CLASSES, suggest_issue_labels
from forgelake.learning.outcomes import predict_issue_close_time, predict_pr_merge
from forgelake.learning.recommend import recommend_repos
from forgelake.learning.segments import segment_contributors
from tests.support.compare import fetch_sql_rows


@pytest.fixture(params=[0.01, 0.1])
def data(request, sample_dir):
    return sample_dir(request.param)


def test_merge_prediction_meets_minimum_auc(spark, data, record_property):
    predictions = (
        predict_pr_merge(spark, data).where("was_merged IS NOT NULL").toPandas()
    )
    positive_ranks = predictions.merge_probability.rank()[predictions.was_merged]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    record_property("area_under_roc_curve", auc)
    assert auc >= 0.64


def test_close_time_prediction_beats_median_baseline(spark, data, record_property):
    query = f"""
        SELECT median(date_diff('hour', created_at, closed_at))
        FROM ({build_sql_definition("current_issues")})
        WHERE created_at < '2025-03-01' AND closed_at >= created_at
    """
    ((median,),) = fetch_sql_rows(data, query)
    predictions = (
        predict_issue_close_time(spark, data)
        .where("hours_to_close IS NOT NULL")
        .toPandas()
    )

    def log_mae(hours):
        return np.abs(np.log1p(hours) - np.log1p(predictions.hours_to_close)).mean()

    record_property(
        "error_ratio", log_mae(predictions.predicted_hours) / log_mae(median)
    )
    assert log_mae(predictions.predicted_hours) <= 0.9 * log_mae(median)


def test_label_suggestions_meet_minimum_accuracy(spark, data, record_property):
    suggestions = suggest_issue_labels(spark, data).toPandas()
    labeled = suggestions.dropna(subset="known_label")
    accuracy = (labeled.known_label == labeled.suggested_label).mean()
    record_property("accuracy", accuracy)
    assert suggestions.suggested_label.isin(ISSUE_CLASSES).all()
    assert accuracy >= 0.68


def test_recommendations_beat_popularity_baseline(spark, data, record_property):
    query = """
        SELECT DISTINCT author_login, repo_id, committed_at < '2025-03-01' FROM raw_commits
        WHERE committed_at NOTNULL AND NOT ends_with(author_login, '[bot]')
    """
    train_repos = defaultdict(set)
    test_repos = defaultdict(set)
    recommended = defaultdict(set)
    for login, repo_id, is_train in fetch_sql_rows(data, query):
        (train_repos if is_train else test_repos)[login].add(repo_id)
    for row in recommend_repos(spark, data).collect():
        recommended[row.author_login].add(row.repo_id)
    author_counts = Counter(
        repo_id for repos in train_repos.values() for repo_id in repos
    )
    popular_repos = sorted(
        author_counts, key=lambda repo_id: (-author_counts[repo_id], repo_id)
    )

    hits = baseline_hits = 0
    for login, seen_repos in train_repos.items():
        assert len(recommended[login] - seen_repos) == 5
        unseen_repos = (
            repo_id for repo_id in popular_repos if repo_id not in seen_repos
        )
        hits += not test_repos[login].isdisjoint(recommended[login])
        baseline_hits += not test_repos[login].isdisjoint(islice(unseen_repos, 5))
    record_property("hit_ratio", hits / baseline_hits)
    assert hits >= 1.3 * baseline_hits


def test_segments_have_low_within_cluster_variance(spark, data, record_property):
    contributors = segment_contributors(spark, data).toPandas()
    features = np.log1p(contributors.filter(like="total_"))
    centroids = features.groupby(contributors.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    unexplained_variance = (
        squared_distances[contributors.index, contributors.segment].mean()
        / features.var(ddof=0).sum()
    )
    record_property("remaining_spread", unexplained_variance)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert unexplained_variance <= 0.4
    assert (squared_distances.argmin(axis=1) == contributors.segment).mean() >= 0.9


def test_forecast_beats_last_week_baseline(spark, data, record_property):
    query = f"""
        SELECT repo_id, count(*) FROM ({build_sql_definition("current_commits")})
        WHERE date_trunc('week', committed_at) = '2025-05-26' GROUP BY repo_id
    """
    forecast = forecast_weekly_commits(spark, data).toPandas()
    last_week = forecast.repo_id.map(dict(fetch_sql_rows(data, query))).fillna(0)

    def log_mse(commits):
        return ((np.log1p(commits) - np.log1p(forecast.actual_commits)) ** 2).mean()

    record_property(
        "error_ratio", log_mse(forecast.predicted_commits) / log_mse(last_week)
    )
    assert log_mse(forecast.predicted_commits) <= 0.9 * log_mse(last_week)
