"""Explicit schemas for the input tables. No job relies on schema inference."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRACKED_REPOS = build_struct(full_name=TEXT)

FETCHED_RECORDS = build_struct(
    record_id=BIGINT,
    requested_name=TEXT,
    page=INT,
    fetched_at=TIME,
    payload=TEXT,
)

ARCHIVE_LINES = build_struct(line_id=BIGINT, file_name=TEXT, line=TEXT)

RAW_REPOS = build_struct(
    repo_id=BIGINT,
    full_name=TEXT,
    owner_login=TEXT,
    name=TEXT,
    description=TEXT,
    language=TEXT,
    stargazers_count=BIGINT,
    forks_count=BIGINT,
    watchers_count=BIGINT,
    open_issues_count=BIGINT,
    created_at=TIME,
    updated_at=TIME,
    topics=TEXT,
    ingested_at=TIME,
)

RAW_COMMITS = build_struct(
    sha=TEXT,
    repo_id=BIGINT,
    repo_full_name=TEXT,
    author_login=TEXT,
    author_name=TEXT,
    author_email=TEXT,
    message=TEXT,
    committed_at=TIME,
    ingested_at=TIME,
)

RAW_PULL_REQUESTS = build_struct(
    pr_id=BIGINT,
    pr_number=BIGINT,
    repo_id=BIGINT,
    repo_full_name=TEXT,
    title=TEXT,
    state=TEXT,
    author_login=TEXT,
    created_at=TIME,
    updated_at=TIME,
    closed_at=TIME,
    merged_at=TIME,
    comments=INT,
    review_comments=INT,
    commits=INT,
    additions=INT,
    deletions=INT,
    changed_files=INT,
    ingested_at=TIME,
)

RAW_ISSUES = build_struct(
    issue_id=BIGINT,
    issue_number=BIGINT,
    repo_id=BIGINT,
    repo_full_name=TEXT,
    title=TEXT,
    state=TEXT,
    author_login=TEXT,
    created_at=TIME,
    updated_at=TIME,
    closed_at=TIME,
    comments=INT,
    labels=TEXT,
    ingested_at=TIME,
)

RAW_CONTRIBUTORS = build_struct(
    repo_id=BIGINT,
    repo_full_name=TEXT,
    contributor_login=TEXT,
    contributor_name=TEXT,
    contributions=INT,
    contributor_type=TEXT,
    ingested_at=TIME,
)

RAW_TABLES = {
    "raw_repos": RAW_REPOS,
    "raw_commits": RAW_COMMITS,
    "raw_pull_requests": RAW_PULL_REQUESTS,
    "raw_issues": RAW_ISSUES,
    "raw_contributors": RAW_CONTRIBUTORS,
}

INPUT_TABLES = {
    "tracked_repos": TRACKED_REPOS,
    "api_repos": FETCHED_RECORDS,
    "api_commits": FETCHED_RECORDS,
    "api_pull_requests": FETCHED_RECORDS,
    "api_issues": FETCHED_RECORDS,
    "api_contributors": FETCHED_RECORDS,
    "archive_lines": ARCHIVE_LINES,
    **RAW_TABLES,
}

# Natural keys that identify a record across snapshots. `raw_contributors` has no such key.
RECORD_KEYS = {
    "raw_repos": ["repo_id"],
    "raw_commits": ["repo_id", "sha"],
    "raw_pull_requests": ["pr_id"],
    "raw_issues": ["issue_id"],
}


def get_snapshot_schema(table: str) -> StructType:
    """Return a raw table's schema plus `record_id`, the tiebreaker for equal ingestion times.

    Only tables loaded by a refresh have this column. It reads as null from all other files.
    """
    return StructType(list(RAW_TABLES[table])).add("record_id", BIGINT)
