"""Row factories for the input tables. All names, addresses and text values are synthetic.

Each row specifies only the columns relevant to its test; the rest are null.
"""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgelake.sources.schemas import INPUT_TABLES

parse_ts = datetime.fromisoformat

INGESTED_AT = parse_ts("2025-06-01")
FETCHED_AT = parse_ts("2025-08-01")


def repo_name(repo_id):
    return f"acme/repo{repo_id}"


def make_tracked_repos(*names):
    return [{"full_name": name} for name in names]


def make_repo(repo_id=1, **values):
    return {
        "repo_id": repo_id,
        "full_name": repo_name(repo_id),
        "ingested_at": INGESTED_AT,
        **values,
    }


def make_commit(sha, repo_id=1, **values):
    return _make_repo_row(repo_id, {"sha": sha, **values})


def pull_request(pr_id, repo_id=1, **values):
    return _make_repo_row(repo_id, {"pr_id": pr_id, "pr_number": pr_id, **values})


def make_issue(issue_id, repo_id=1, **values):
    return _make_repo_row(
        repo_id, {"issue_id": issue_id, "issue_number": issue_id, **values}
    )


def contributor(login, repo_id=1, **values):
    return _make_repo_row(
        repo_id, {"contributor_login": login, "contributor_type": "User", **values}
    )


def make_fetched_record(record_id, payload, repo_id=1, **values):
    """Build a fetched API record. Dict payloads are serialized to JSON; others are unchanged."""
    return {
        "record_id": record_id,
        "requested_name": repo_name(repo_id),
        "page": 1,
        "fetched_at": FETCHED_AT,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **values,
    }


def write_tables(data_dir, files=1, **tables):
    """Write each input table round-robin across `files` files and return the data directory."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        for file_index in range(files):
            add_file(data_dir, name, tables.get(name, [])[file_index::files])
    return str(data_dir)


def add_file(data_dir, table, rows, partition=""):
    """Append a Parquet file to a table in the data directory, optionally within a partition."""
    schema = to_arrow_schema(INPUT_TABLES[table])
    assert all(row.keys() <= set(schema.names) for row in rows)
    target_dir = Path(data_dir, f"{table}.parquet", partition)
    target_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(target_dir.iterdir()))
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), target_dir / "_arriving")
    (target_dir / "_arriving").rename(target_dir / f"part-{file_index}.parquet")


def _make_repo_row(repo_id, values):
    defaults = {
        "repo_id": repo_id,
        "repo_full_name": repo_name(repo_id),
        "ingested_at": INGESTED_AT,
    }
    return {**defaults, **values}
