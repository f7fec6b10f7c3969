"""String expressions for names, logins, messages and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    endswith,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

BOT_SUFFIX = "[bot]"
FULL_NAME_PATTERN = r"^[^/]+/[^/]+\z"
# Matches `#12` unless a word character follows. Up to 18 digits always fit in a 64-bit integer.
MENTION_PATTERN = r"#([0-9]{1,18})(?![A-Za-z0-9_])"
# Matches `(#12)`, which the hosting service adds to the commit message on merge.
MERGE_TAG_PATTERN = r"\(#(-?[0-9]+)\)"


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def join_list(items: Column) -> Column:
    """Join an array with commas. A null or empty array returns an empty string."""
    return coalesce(array_join(items, ","), lit(""))


def fold_name(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase, non-empty entries."""
    return array_distinct(array_compact(transform(split(text, ","), fold_name)))


def split_full_name(full_name: Column) -> tuple[Column, Column]:
    """Split `owner/name` into owner and name. Both are null if the format does not match."""
    parts = when(full_name.rlike(FULL_NAME_PATTERN), split(full_name, "/"))
    return parts[0], parts[1]


def is_human_login(login: Column | str) -> Column:
    """Check that a login has no bot suffix. Null returns null, so filters drop bots and nulls."""
    return ~endswith(login, lit(BOT_SUFFIX))


def extract_mentioned_numbers(message: Column | str) -> Column:
    """Extract the distinct pull request or issue numbers mentioned in a message."""
    return array_distinct(
        regexp_extract_all(message, lit(MENTION_PATTERN)).cast("array<bigint>")
    )


def extract_merge_tags(message: Column | str) -> Column:
    """Extract the distinct numbers from a message's `(#12)` tags, as unparsed strings."""
    return array_distinct(regexp_extract_all(message, lit(MERGE_TAG_PATTERN)))
