import pytest

from forgelake.session import run_in_parallel, session_options


def test_session_options_are_restored_after_error(spark):
    options = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.cbo.enabled": "true",
    }
    with pytest.raises(KeyError), session_options(spark, options):
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        raise KeyError
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.cbo.enabled", None) is None


def test_run_in_parallel_preserves_input_order(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_run_in_parallel_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
