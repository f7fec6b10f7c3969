"""JSON schemas and raw table column mappings for the five API entities."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when
from pyspark.sql.types import ArrayType, StructType, VariantType

from forgelake.functions.dates import parse_iso_timestamp
from forgelake.functions.payloads import default_if_missing
from forgelake.functions.text import join_list
from forgelake.sources.schemas import BIGINT, RAW_TABLES, TEXT, TIME, build_struct

# Maximum lengths of the two free-text columns in the raw tables, in code points.
MAX_MESSAGE_LENGTH = 500
MAX_TITLE_LENGTH = 300

# Pull request count fields. The API's list responses often omit them.
PR_COUNTERS = (
    "comments",
    "review_comments",
    "commits",
    "additions",
    "deletions",
    "changed_files",
)

# Type for fields where a missing key must be distinguished from an explicit null.
OPTIONAL_FIELD_TYPE = VariantType()
ACCOUNT_SCHEMA = build_struct(login=TEXT)

BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"


@dataclass(frozen=True)
class Entity:
    """Schema, validation rules and column mapping for one record type.

    Each raw column maps to the top-level key of the same name unless `derive` provides an
    expression for it. A record must have all `required` keys. A record with the `foreign_mark` key,
    even if null, belongs to another entity and is rejected with that key as the reason.
    """

    name: str
    record_schema: StructType
    required: tuple[str, ...]
    derive: Callable[[Column], dict[str, Column]]
    foreign_mark: str | None = None

    @property
    def api_table(self) -> str:
        """Name of the source table of API records."""
        return f"api_{self.name}"

    @property
    def raw_table(self) -> str:
        """Name of the target raw table."""
        return f"raw_{self.name}"

    def problem(self, record: Column) -> Column:
        """Return the rejection reason for a parsed record, or null if it is valid."""
        reason = when(record.isNull(), BAD_JSON)
        if self.foreign_mark:
            reason = reason.when(
                record[self.foreign_mark].isNotNull(), self.foreign_mark
            )
        for key in self.required:
            reason = reason.when(record[key].isNull(), MISSING_KEY)
        return reason

    def raw_columns(self, record: Column, **extra_columns: Column) -> list[Column]:
        """Map a parsed record to raw table columns. `extra_columns` supplies those it lacks."""
        columns = {**extra_columns, **self.derive(record)}
        schema = RAW_TABLES[self.raw_table]
        for field in schema:
            if field.name not in columns:
                value = record[field.name]
                columns[field.name] = (
                    parse_iso_timestamp(value) if field.dataType == TIME else value
                )
        return [columns[name].alias(name) for name in schema.names]


def _repo_columns(repo: Column) -> dict[str, Column]:
    return {
        "repo_id": repo["id"],
        "owner_login": repo["owner"]["login"],
        "topics": join_list(repo["topics"]),
    }


def _commit_columns(commit: Column) -> dict[str, Column]:
    """Take the login from the linked account, and name, email and timestamp from the Git author."""
    git_author = commit["commit"]["author"]
    message = coalesce(commit["commit"]["message"], lit(""))
    return {
        "author_login": commit["author"]["login"],
        "author_name": git_author["name"],
        "author_email": git_author["email"],
        "message": substring(message, 1, MAX_MESSAGE_LENGTH),
        "committed_at": parse_iso_timestamp(git_author["date"]),
    }


def _item_columns(
    item: Column, prefix: str, count_fields: tuple[str, ...]
) -> dict[str, Column]:
    """Return the columns shared by pull requests and issues."""
    return {
        f"{prefix}_id": item["id"],
        f"{prefix}_number": item["number"],
        "title": substring(item["title"], 1, MAX_TITLE_LENGTH),
        "author_login": item["user"]["login"],
        **{name: default_if_missing(item[name], "int", 0) for name in count_fields},
    }


def _pull_request_columns(pull_request: Column) -> dict[str, Column]:
    return _item_columns(pull_request, "pr", PR_COUNTERS)


def _issue_columns(issue: Column) -> dict[str, Column]:
    labels = join_list(issue["labels"]["name"])
    return {**_item_columns(issue, "issue", ("comments",)), "labels": labels}


def _contributor_columns(contributor: Column) -> dict[str, Column]:
    """Identify anonymous contributors by name and all others by login."""
    contributor_type = default_if_missing(contributor["type"], "string", "User")
    is_anonymous = contributor_type.eqNullSafe("Anonymous")
    return {
        "contributor_login": when(~is_anonymous, contributor["login"]),
        "contributor_name": when(is_anonymous, contributor["name"]),
        "contributions": default_if_missing(contributor["contributions"], "int", 0),
        "contributor_type": contributor_type,
    }


_ITEM_FIELDS = {
    "id": BIGINT,
    "number": BIGINT,
    "title": TEXT,
    "state": TEXT,
    "user": ACCOUNT_SCHEMA,
    "created_at": TEXT,
    "updated_at": TEXT,
    "closed_at": TEXT,
}

REPOS = Entity(
    name="repos",
    record_schema=build_struct(
        id=BIGINT,
        full_name=TEXT,
        owner=ACCOUNT_SCHEMA,
        name=TEXT,
        description=TEXT,
        language=TEXT,
        stargazers_count=BIGINT,
        forks_count=BIGINT,
        watchers_count=BIGINT,
        open_issues_count=BIGINT,
        created_at=TEXT,
        updated_at=TEXT,
        topics=ArrayType(TEXT),
    ),
    required=("id", "full_name"),
    derive=_repo_columns,
)

COMMITS = Entity(
    name="commits",
    record_schema=build_struct(
        sha=TEXT,
        author=ACCOUNT_SCHEMA,
        commit=build_struct(
            message=TEXT, author=build_struct(name=TEXT, email=TEXT, date=TEXT)
        ),
    ),
    required=("sha",),
    derive=_commit_columns,
)

PULL_REQUESTS = Entity(
    name="pull_requests",
    record_schema=build_struct(
        **_ITEM_FIELDS,
        merged_at=TEXT,
        **dict.fromkeys(PR_COUNTERS, OPTIONAL_FIELD_TYPE),
    ),
    required=("id", "number"),
    derive=_pull_request_columns,
)

ISSUES = Entity(
    name="issues",
    record_schema=build_struct(
        **_ITEM_FIELDS,
        comments=OPTIONAL_FIELD_TYPE,
        labels=ArrayType(build_struct(name=TEXT)),
        pull_request=OPTIONAL_FIELD_TYPE,
    ),
    required=("id", "number"),
    derive=_issue_columns,
    foreign_mark="pull_request",
)

CONTRIBUTORS = Entity(
    name="contributors",
    record_schema=build_struct(
        type=OPTIONAL_FIELD_TYPE,
        login=TEXT,
        name=TEXT,
        contributions=OPTIONAL_FIELD_TYPE,
    ),
    required=(),
    derive=_contributor_columns,
)

# These entities' payloads do not identify their repository; it is looked up by the requested name.
ACTIVITY_ENTITIES = (COMMITS, PULL_REQUESTS, ISSUES, CONTRIBUTORS)
ENTITIES = (REPOS, *ACTIVITY_ENTITIES)
