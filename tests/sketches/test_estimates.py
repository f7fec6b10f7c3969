"""Tests that each estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from forgelake.definitions import build_sql_definition
from forgelake.sketches import estimates
from tests.support.compare import collect_by_key, fetch_sql_rows

LANGUAGES_SQL = (
    f"(SELECT repo_id, language FROM ({build_sql_definition('current_repos')}))"
)


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request, sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir(0.1), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_reports_heavy_hitters(spark, input_dir):
    exact_counts = dict(
        fetch_sql_rows(
            input_dir, "SELECT author_login, count(*) FROM raw_commits GROUP BY ALL"
        )
    )
    exact_counts.pop(None, None)
    exact_total = sum(exact_counts.values())
    approx_df = estimates.approx_top_committers(spark, input_dir)
    heavy_hitters = collect_by_key(
        approx_df, "author_login", "approx_commits", "total_rows"
    )

    assert heavy_hitters.keys() >= {
        login for login, count in exact_counts.items() if count >= 0.001 * exact_total
    }
    for login, (estimate, total_rows) in heavy_hitters.items():
        assert total_rows == exact_total
        assert (
            abs(estimate - exact_counts[login])
            <= 0.0005 * exact_total
            <= exact_counts[login]
        )


def test_approx_distinct_authors_within_error_bound(spark, data):
    sql = f"""
        SELECT
            ['language_month', 'language', 'month', 'all'][grouping(language, month) + 1],
            language, month, count(*), count(DISTINCT author_login)
        FROM (SELECT *, date_trunc('month', committed_at)::TIMESTAMP AS month FROM raw_commits)
        JOIN {LANGUAGES_SQL} USING (repo_id)
        WHERE language NOTNULL AND month NOTNULL AND author_login NOTNULL
        GROUP BY CUBE (language, month)
        HAVING count(*) > 0
    """
    exact_counts = {row[:4]: row[4] for row in fetch_sql_rows(data, sql)}
    approx_counts = {
        row[:4]: row[4]
        for row in estimates.approx_distinct_authors(spark, data).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_resolution_percentiles_within_error_bound(spark, data):
    sql = f"""
        SELECT item_kind, language, list(hours ORDER BY hours)
        FROM (
            SELECT *, date_diff(
                'hour',
                date_trunc('hour', created_at),
                date_trunc('hour', if(item_kind = 'issue', closed_at, merged_at))
            ) AS hours
            FROM ({build_sql_definition("current_items")})
        )
        LEFT JOIN {LANGUAGES_SQL} USING (repo_id)
        WHERE hours NOTNULL
        GROUP BY ALL
    """
    hours_by_group = {row[:2]: row[2] for row in fetch_sql_rows(data, sql)}
    approx_rows = estimates.approx_resolution_percentiles(spark, data).collect()

    assert {row[:3] for row in approx_rows} == {
        (*key, len(hours)) for key, hours in hours_by_group.items()
    }
    for row in approx_rows:
        hours = hours_by_group[row[:2]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert value in hours
            assert bisect_left(hours, value) <= (quantile + 0.005) * len(hours)
            assert bisect_right(hours, value) >= (quantile - 0.005) * len(hours)


def test_approx_top_committers_within_error_bound(spark, data):
    assert_reports_heavy_hitters(spark, data)


def test_approx_top_committers_when_cardinality_exceeds_sketch_capacity(
    spark, data_dir, monkeypatch
):
    input_dir = data_dir()
    login_expr = """
        CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 600 = 1 THEN 'just above'
        WHEN id % 2100 = 2 THEN 'just below' ELSE string(id) END AS author_login
    """
    commits_df = spark.range(600_000, numPartitions=6).selectExpr(login_expr)
    commits_df.write.mode("overwrite").parquet(f"{input_dir}/raw_commits.parquet")
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    assert_reports_heavy_hitters(spark, input_dir)
