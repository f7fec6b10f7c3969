"""Check each job against its SQL definition on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelake.definitions import definition_files
from forgelake.jobs import JOBS, JOBS_BY_SUBJECT
from forgelake.operators import joins
from tests.support.compare import assert_matches_definition

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in definition_files()]
CATALOG_WRITERS = [
    job
    for subject in ("Whole runs", "Warehouse", "Models")
    for job in JOBS_BY_SUBJECT[subject]
]

# Results must not depend on session config, such as the time zone or broadcast join threshold.
SESSION_OPTIONS = {
    "sample": {},
    "odd": {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {"spark.sql.caseSensitive": "true"},
}
SMALL_SALT_BUCKET_ROWS = 10


@pytest.fixture(scope="module")
def small_slices():
    """Lower the hot-key threshold so that shuffle joins are salted on small test data."""
    find_hot_keys = joins.find_hot_keys

    def find_hot_keys_with_low_threshold(df, keys, _):
        return find_hot_keys(df, keys, SMALL_SALT_BUCKET_ROWS)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "find_hot_keys", find_hot_keys_with_low_threshold)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir, small_slices):
    """Submit all selected comparisons up front, since serial runs would leave most cores idle.

    Each uses its own SparkSession. Jobs that write to the shared catalog run serially.
    """

    def compare(tables, name):
        input_dir = {"odd": odd_dir, "empty": empty_dir}.get(tables) or sample_dir(0.01)
        session = spark.newSession()
        for option, value in SESSION_OPTIONS[tables].items():
            session.conf.set(option, value)
        assert_matches_definition(JOBS[name](session, input_dir), input_dir, name)

    serial_pool = ThreadPoolExecutor(1)
    parallel_pool = ThreadPoolExecutor(3)
    futures = {}
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            params = test.callspec.params
            pool = (
                serial_pool
                if JOBS[params["name"]] in CATALOG_WRITERS
                else parallel_pool
            )
            futures[params["tables"], params["name"]] = pool.submit(compare, **params)
    yield futures
    for pool in (serial_pool, parallel_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", SESSION_OPTIONS)
def test_job_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()


def test_every_sql_file_is_a_job_definition_or_dependency():
    all_sql = "".join(
        path.read_text(encoding="utf-8") for path in definition_files().values()
    )
    assert definition_files().keys() == {
        *JOBS_WITH_SQL_DEFINITIONS,
        *re.findall(r"-- uses: (\w+)", all_sql),
    }
