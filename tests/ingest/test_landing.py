import pytest

from forgelake.ingest import landing
from forgelake.sources.schemas import RAW_COMMITS
from forgelake.sources.workspace import Workspace
from tests.support.compare import to_multiset, collect_by_key
from tests.support.rows import (
    FETCHED_AT,
    parse_ts,
    make_fetched_record,
    make_repo,
    repo_name,
    make_tracked_repos,
)


@pytest.fixture
def fetch_of(data_dir):
    """Return a factory that writes a data directory with API payloads for one tracked repository."""

    def write(table, *payloads):
        records = [
            make_fetched_record(record_id, payload)
            for record_id, payload in enumerate(payloads)
        ]
        return data_dir(
            tracked_repos=make_tracked_repos(repo_name(1)),
            raw_repos=[make_repo()],
            **{table: records}
        )

    return write


def test_ingest_repos_uses_full_name_from_payload(spark, fetch_of):
    data = fetch_of(
        "api_repos",
        {
            "id": 2**40,
            "full_name": "new/name",
            "owner": {"login": "new"},
            "topics": ["z", "a"],
        },
        {"id": 2, "full_name": " As/Is ", "owner": None, "topics": None},
    )
    repos_df = landing.ingest_repos(spark, data)
    assert collect_by_key(
        repos_df, "repo_id", "full_name", "owner_login", "topics"
    ) == {
        2**40: ("new/name", "new", "z,a"),
        2: (" As/Is ", None, ""),
    }


def test_ingest_commits_uses_author_without_committer_fallback(spark, fetch_of):
    author = {
        "name": "Ada",
        "email": "ada@example.org",
        "date": "2025-07-01T01:00:00+02:00",
    }
    details = {"author": author, "message": "🙂" * 501}
    data = fetch_of(
        "api_commits",
        {"sha": "a", "author": {"login": "ada"}, "commit": details},
        {
            "sha": "b",
            "author": None,
            "committer": {"login": "bo"},
            "commit": {"committer": author},
        },
    )
    commits_df = landing.ingest_commits(spark, data)
    assert commits_df.schema == RAW_COMMITS
    assert collect_by_key(
        commits_df.drop("repo_id", "repo_full_name"), "sha", *RAW_COMMITS.names[3:]
    ) == {
        "a": (
            "ada",
            "Ada",
            "ada@example.org",
            "🙂" * 500,
            parse_ts("2025-06-30 23:00"),
            FETCHED_AT,
        ),
        "b": (None, None, None, "", None, FETCHED_AT),
    }


def test_missing_counts_default_to_zero_and_nulls_are_preserved(spark, fetch_of):
    payload = {
        "id": 1,
        "number": 5,
        "title": "t" * 301,
        "additions": 7,
        "deletions": None,
    }
    prs_df = landing.ingest_pull_requests(spark, fetch_of("api_pull_requests", payload))
    assert to_multiset(prs_df, "title", "additions", "deletions", "commits") == {
        ("t" * 300, 7, None, 0): 1
    }


def test_ingest_issues_excludes_pull_requests(spark, fetch_of):
    data = fetch_of(
        "api_issues",
        {"id": 1, "number": 1, "labels": [{"name": "bug"}, {"name": "UI"}]},
        {"id": 2, "number": 2, "title": "pull_request", "links": {"pull_request": {}}},
        {"id": 3, "number": 3, "pull_request": {}},
        {"id": 4, "number": 4, "pull_request": None},
    )
    assert collect_by_key(landing.ingest_issues(spark, data), "issue_id", "labels") == {
        1: "bug,UI",
        2: "",
    }


def test_contributor_name_is_set_only_for_anonymous_contributors(spark, fetch_of):
    base_payload = {"login": "ada", "name": "Ada"}
    data = fetch_of(
        "api_contributors",
        base_payload,
        {**base_payload, "type": "Anonymous", "contributions": 3},
        {**base_payload, "type": None, "contributions": None},
    )
    contributors_df = landing.ingest_contributors(spark, data)
    columns = [
        "contributor_type",
        "contributor_login",
        "contributor_name",
        "contributions",
    ]
    assert collect_by_key(contributors_df, *columns) == {
        "User": ("ada", None, 0),
        "Anonymous": (None, "Ada", 3),
        None: ("ada", None, None),
    }


def test_ingestion_quarantines_invalid_records_and_is_idempotent(
    spark, data_dir, work_dir
):
    # The truncated payload is synthetic.
    records = [
        make_fetched_record(1, {"sha": "a"}),
        make_fetched_record(2, {"sha": "a"}),
        make_fetched_record(3, '{"sha": "b"'),
        make_fetched_record(4, {"sha": None}),
        make_fetched_record(5, None, repo_id=2),
        make_fetched_record(6, None, repo_id=3),
    ]
    data = data_dir(
        tracked_repos=make_tracked_repos(repo_name(1), repo_name(1), repo_name(2)),
        raw_repos=[make_repo(1), make_repo(1), make_repo(3)],
        api_commits=records,
    )
    for _ in range(2):
        assert to_multiset(
            landing.ingest_commits(spark, data, work_dir), "sha", "repo_id"
        ) == {("a", 1): 2}

    workspace = Workspace(spark, work_dir)
    rejected_df = spark.read.parquet(
        workspace.folder("landing", "commits") + "/outcome=rejected"
    )
    assert collect_by_key(rejected_df, "record_id", "reason", "payload") == {
        3: ("bad_json", '{"sha": "b"'),
        4: ("missing_key", '{"sha": null}'),
        5: ("unknown_repo", None),
        6: ("untracked", None),
    }
    unmatched_df = spark.read.parquet(
        workspace.folder("landing", "names") + "/id=missing"
    )
    assert to_multiset(unmatched_df, "full_name") == {(repo_name(2),): 1}


def test_reused_repo_name_resolves_to_latest_repo_id(spark, data_dir):
    name = repo_name(1)
    repos = [
        make_repo(9, full_name=name, ingested_at=parse_ts("2025-01-01")),
        make_repo(2, full_name=name, ingested_at=parse_ts("2025-01-02")),
        make_repo(3, full_name=name, ingested_at=parse_ts("2025-01-02")),
    ]
    records = [make_fetched_record(1, {"sha": "a"})]
    data = data_dir(
        tracked_repos=make_tracked_repos(name), raw_repos=repos, api_commits=records
    )
    assert collect_by_key(landing.ingest_commits(spark, data), "sha", "repo_id") == {
        "a": 3
    }
