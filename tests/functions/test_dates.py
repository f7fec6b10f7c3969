import pytest
from pyspark.sql.functions import array, col

from forgelake.functions import dates
from forgelake.session import session_options
from tests.support.rows import parse_ts

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


@pytest.fixture(autouse=True, params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def any_session_zone(spark, request):
    with session_options(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_iso_timestamp_returns_utc_or_null_if_invalid(evaluate):
    expected = {
        "2025-07-01T10:30:00Z": parse_ts("2025-07-01 10:30"),
        "2025-07-01T01:30:00+05:30": parse_ts("2025-06-30 20:00"),
        "2025-03-09T02:30:00.25Z": parse_ts("2025-03-09 02:30:00.250"),
        "1969-12-31T23:59:59-00:00": parse_ts("1969-12-31 23:59:59"),
        **dict.fromkeys(
            ["2025-02-30T10:00:00Z", "2025-07-01T25:00:00Z", "2025", "now", "", None]
        ),
    }
    assert (
        evaluate(dates.parse_iso_timestamp(col("a")), "a string", expected) == expected
    )


def test_hours_between_counts_hour_boundaries(evaluate):
    expected = {
        (parse_ts("2025-01-01 10:59"), parse_ts("2025-01-01 12:01")): 2,
        (parse_ts("2025-01-01 12:01"), parse_ts("2025-01-01 10:59")): -2,
        (parse_ts("2025-01-01 10:00"), parse_ts("2025-01-01 10:59:59")): 0,
        (parse_ts("2025-03-09 01:30"), parse_ts("2025-03-09 03:30")): 2,
        (parse_ts("1969-12-31 23:59"), parse_ts("1970-01-01 00:00")): 1,
        (parse_ts("2025-01-01"), None): None,
    }
    assert (
        evaluate(dates.hours_between("a", "b"), TIMESTAMP_PAIR_SCHEMA, expected)
        == expected
    )


def test_days_between_counts_day_boundaries(evaluate):
    expected = {
        (parse_ts("2025-01-01 23:00"), parse_ts("2025-01-02 01:00")): 1,
        (parse_ts("2025-01-01 00:00"), parse_ts("2025-01-01 23:59")): 0,
        (parse_ts("2024-03-01"), parse_ts("2024-02-28")): -2,
    }
    assert (
        evaluate(dates.days_between("a", "b"), TIMESTAMP_PAIR_SCHEMA, expected)
        == expected
    )


def test_weeks_start_on_monday_and_months_on_the_first(evaluate):
    expected = {
        parse_ts("2025-01-05 23:59:59"): [
            parse_ts("2024-12-30"),
            parse_ts("2025-01-01"),
        ],
        parse_ts("2025-01-06"): [parse_ts("2025-01-06"), parse_ts("2025-01-01")],
        parse_ts("1969-12-31 12:00"): [parse_ts("1969-12-29"), parse_ts("1969-12-01")],
        None: [None, None],
    }
    period_starts = array(dates.week_start("a"), dates.month_start("a"))
    assert evaluate(period_starts, "a timestamp_ntz", expected) == expected


def test_timezone_aware_literal_is_converted_to_utc(evaluate):
    utc_literal = dates.utc_timestamp_literal(parse_ts("2025-03-09 08:00+05:30"))
    assert evaluate(utc_literal, "a int", [0]) == {0: parse_ts("2025-03-09 02:30")}
