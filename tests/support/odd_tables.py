"""Random tables sampled from small pools of edge-case values to cover many combinations.

All data is synthetic, including the malformed payloads and email addresses. The tables preserve
the raw data's only invariant: rows with the same record key and ingestion time are exact duplicates.
"""

import json
import random

from forgelake.ingest.entities import PR_COUNTERS
from forgelake.sources.schemas import RECORD_KEYS
from tests.support.rows import parse_ts, make_fetched_record, make_tracked_repos

MAX_INT = 2**31 - 1
LARGE_ID = 2**40

# Skew the data: the first repository and the first login are hot keys.
REPO_IDS = [1, 1, 1, 1, 2, 3, 4, 5, -6, LARGE_ID]
LOGINS = [
    "ada",
    "ada",
    "ada",
    "Ada",
    "bo",
    "cy",
    "di",
    "ｚoe",
    "😀",
    "",
    " ",
    "ci[bot]",
    None,
]
REPO_NAMES = ["acme/one", "acme/one", "acme/two", "Acme/Two", "acme/three", "ünï/çode"]
EDGE_CASE_REPO_NAMES = [
    "acme/one ",
    "acme/old",
    "acme/new",
    "noslash",
    "a/b/c",
    "/x",
    "",
]
EMAILS = [
    "ada@example.org",
    " ADA@example.org ",
    "bo@example.org",
    "É@example.org",
    "",
    None,
]
LANGUAGES = ["Go", "Go", "go", "Rust", "", None]
STATES = ["open", "open", "closed", "closed", "OPEN", "closed ", "", None]
CONTRIBUTOR_TYPES = ["User"] * 8 + ["Bot", "Anonymous", "user", None]
LABEL_LISTS = ["bug", "Bug, bug ,ui", "question,ÉTÉ", "enhancement", " , ,", "", None]
COUNTS = [0, 0, 1, 4, 5, 24, 25, 49, 50, 125, 249, -3, MAX_INT, None]
TEXTS = [
    "Fix it (#1)",
    "(#2) and (#02) #3_",
    "see #1\n#4, #1",
    "#" + "9" * 19,
    "🙂" * 9,
    "",
    None,
]
TIMESTAMPS = [
    *map(
        parse_ts,
        [
            "1969-12-31 23:59:59",
            "2023-12-31 23:59:59.999999",
            "2024-01-01",
            "2045-01-01",
        ],
    ),
    *map(
        parse_ts,
        [
            "2025-03-09 01:59",
            "2025-03-09 02:09",
            "2025-03-09 02:59",
            "2025-03-09 04:00",
        ],
    ),
    *map(
        parse_ts,
        ["2025-01-01", "2025-02-28 23:30", "2025-04-01", "2025-05-31", "2025-06-02"],
    ),
    None,
    None,
]
INGESTION_TIMESTAMPS = [
    *map(
        parse_ts,
        ["2024-06-01", "2025-03-16 02:09", "2025-03-16 02:09:00.000001", "2025-06-01"],
    ),
    *map(parse_ts, ["2025-06-28 23:59", "2025-06-29", "2025-08-25"]),
]
TIMESTAMP_STRINGS = [
    "2025-07-01T10:30:00Z",
    "2025-07-01T01:30:00+05:30",
    "2025-03-09T02:30:00-08:00",
    "1969-12-31T23:59:59Z",
    "2025-02-30T10:00:00Z",
    "soon",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"id": 1, "sha": "a',
    '{"message": "No"}',
]


def generate_edge_case_tables(seed):
    """Generate all input tables as a dict from table name to a list of rows."""
    rng = random.Random(seed)

    def sample_rows(size, **choices):
        return [
            {key: rng.choice(pool) for key, pool in choices.items()}
            for _ in range(size)
        ]

    def sample_raw_rows(table, size, **choices):
        rows = sample_rows(size, ingested_at=INGESTION_TIMESTAMPS, **choices)
        keys = [*RECORD_KEYS.get(table, choices), "ingested_at"]
        first_by_key = {}
        return [
            first_by_key.setdefault(tuple(row[key] for key in keys), row)
            for row in rows + rows[:9]
        ]

    def sample_objects(size, **choices):
        rows = sample_rows(size, **choices)
        return [{key: row[key] for key in row if rng.random() > 0.1} for row in rows]

    def sample_api_records(size, **choices):
        payloads = sample_objects(size, **choices) + MALFORMED_PAYLOADS
        fetch_metadata = sample_rows(
            len(payloads),
            requested_name=REPO_NAMES * 3 + EDGE_CASE_REPO_NAMES + ["not/tracked"],
            page=[1, 1, 2, 4],
            fetched_at=INGESTION_TIMESTAMPS[-4:],
        )
        return [
            make_fetched_record(n, payload, **fetch_metadata[n])
            for n, payload in enumerate(payloads)
        ]

    shas = [f"{i:03x}" for i in range(120)]
    item_ids = [*range(1, 50), LARGE_ID]
    repo_keys = {"repo_id": [*REPO_IDS, 404], "repo_full_name": REPO_NAMES[:3]}
    item_fields = {"title": TEXTS, "state": STATES, "comments": COUNTS}
    timestamp_columns = ("created_at", "updated_at", "closed_at")
    raw_item_fields = {
        **repo_keys,
        **item_fields,
        "author_login": LOGINS,
        **dict.fromkeys(timestamp_columns, TIMESTAMPS),
    }
    counters = dict.fromkeys(PR_COUNTERS, COUNTS)
    repo_attributes = {
        "language": LANGUAGES,
        "stargazers_count": COUNTS,
        "forks_count": COUNTS,
    }
    accounts = [*sample_objects(12, login=LOGINS), None]
    api_item_fields = {
        **item_fields,
        "id": [*item_ids, 77, 78, None],
        "number": [1, 2, 3, None],
        "title": [*TEXTS, "🙂" * 301],
        "user": accounts,
        **dict.fromkeys(timestamp_columns, TIMESTAMP_STRINGS),
    }
    signatures = [
        *sample_objects(12, name=LOGINS, email=EMAILS, date=TIMESTAMP_STRINGS),
        None,
    ]
    commit_details = sample_objects(
        20, message=[*TEXTS, "🙂" * 501], author=signatures, committer=signatures
    )
    labels = [[{"name": "bug"}, {"name": "a,b"}], [], None]
    api_issues = sample_api_records(60, **api_item_fields, labels=labels)
    issues_with_pr_field = [
        {"id": 1, "number": 1, "pull_request": pr_ref}
        for pr_ref in (None, {"url": "x"})
    ]

    def sample_archive_lines():
        pushes = [
            sample_objects(size, sha=[*shas[:20], "new"], commit=commit_details)
            for size in range(6)
        ]
        items = [*sample_objects(30, **api_item_fields), None]
        payloads = sample_objects(
            50,
            commits=[*pushes, None],
            pull_request=items,
            issue=items + issues_with_pr_field,
        )
        events = sample_objects(
            200,
            type=["PushEvent", "PullRequestEvent", "IssuesEvent", "WatchEvent"],
            repo=sample_objects(
                20, id=repo_keys["repo_id"], name=[*REPO_NAMES, "not/tracked"]
            ),
            created_at=TIMESTAMP_STRINGS[:4] * 3 + TIMESTAMP_STRINGS,
            payload=payloads,
        )
        lines = [
            json.dumps({"id": n or None, **event}) for n, event in enumerate(events)
        ]
        lines += [*MALFORMED_PAYLOADS, *lines[:30], lines[1] + lines[2]]
        return [
            {"line_id": n, "file_name": f"day{n // 90}.json", "line": line}
            for n, line in enumerate(lines)
        ]

    return {
        "tracked_repos": make_tracked_repos(*REPO_NAMES, *EDGE_CASE_REPO_NAMES),
        "raw_repos": sample_raw_rows(
            "raw_repos",
            14,
            repo_id=REPO_IDS,
            full_name=REPO_NAMES,
            topics=LABEL_LISTS,
            **repo_attributes,
        ),
        "raw_commits": sample_raw_rows(
            "raw_commits",
            400,
            **repo_keys,
            sha=shas,
            author_login=LOGINS,
            author_name=LOGINS,
            author_email=EMAILS,
            message=TEXTS,
            committed_at=TIMESTAMPS,
        ),
        "raw_pull_requests": sample_raw_rows(
            "raw_pull_requests",
            150,
            **{**raw_item_fields, **counters},
            pr_id=item_ids,
            pr_number=[1, 2, 3],
            merged_at=TIMESTAMPS + [None] * 6,
        ),
        "raw_issues": sample_raw_rows(
            "raw_issues",
            150,
            **raw_item_fields,
            issue_id=item_ids,
            issue_number=[1, 4],
            labels=LABEL_LISTS,
        ),
        "raw_contributors": sample_raw_rows(
            "raw_contributors",
            120,
            **repo_keys,
            contributor_login=LOGINS,
            contributor_name=[None, None, "Anon"],
            contributions=COUNTS,
            contributor_type=CONTRIBUTOR_TYPES,
        ),
        "api_repos": sample_api_records(
            40,
            **repo_attributes,
            id=[*REPO_IDS, 9, None],
            full_name=[*REPO_NAMES, "acme/new", None],
            owner=accounts,
            created_at=TIMESTAMP_STRINGS,
            topics=[["cli", "Web UI"], ["bug"], [], None],
        ),
        "api_commits": sample_api_records(
            60,
            sha=[*shas[:20], "new", None],
            author=accounts,
            commit=[*commit_details, None],
        ),
        "api_pull_requests": sample_api_records(
            60, **{**api_item_fields, **counters}, merged_at=TIMESTAMP_STRINGS
        ),
        "api_issues": api_issues
        + [
            make_fetched_record(900 + n, issue, requested_name=REPO_NAMES[0])
            for n, issue in enumerate(issues_with_pr_field)
        ],
        "api_contributors": sample_api_records(
            60, type=CONTRIBUTOR_TYPES, login=LOGINS, name=LOGINS, contributions=COUNTS
        ),
        "archive_lines": sample_archive_lines(),
    }
