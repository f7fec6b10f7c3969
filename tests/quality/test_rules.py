from collections import Counter

import pytest

from forgelake.quality import rules
from forgelake.quality.suite import RULES
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset, collect_by_key

SAMPLE_RULES = [
    rules.NotNull("child", "state", record_key="id"),
    rules.Unique("child", "id"),
    rules.AcceptedValues("child", "state", ("open", "won't fix")),
    rules.Relationship("child", "repo_id", parent="parent"),
    rules.MergedAfterCreated("child", "merged", created="created"),
]


@pytest.fixture
def models(spark):
    child_rows = [
        (1, 10, "open", 5, 5),
        (2, 10, "won't fix", 5, 4),
        *[(3, 99, "OPEN", None, 4)] * 3,
        *[(None, None, None, 5, None)] * 2,
    ]
    child_schema = "id int, repo_id long, state string, created int, merged int"
    return {
        "child": create_local_df(spark, child_rows, child_schema),
        "parent": create_local_df(spark, [(10,), (10,), (None,)], "repo_id long"),
    }


def test_violations_are_listed_and_nulls_fail_only_not_null_rule(models):
    assert to_multiset(
        rules.find_violations(models, SAMPLE_RULES), "rule", "value", "rows"
    ) == {
        ("not_null", None, 2): 1,
        ("unique", "3", 3): 1,
        ("accepted_values", "OPEN", 3): 1,
        ("relationships", "99", 3): 1,
        ("merged_after_created", "4", 1): 1,
    }


def test_failures_count_distinct_values_or_rows_depending_on_rule(models):
    assert collect_by_key(
        rules.build_test_report(models, SAMPLE_RULES), "rule", "failures"
    ) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 1,
        "relationships": 3,
        "merged_after_created": 1,
    }


def test_valid_rows_pass_all_rules(models):
    valid_models = {**models, "child": models["child"].where("id = 1")}
    assert to_multiset(
        rules.build_test_report(valid_models, SAMPLE_RULES), "failures", "passed"
    ) == {(0, True): 5}


def test_suite_has_45_distinct_rules():
    assert Counter(rule.name for rule in set(RULES)) == {
        "not_null": 26,
        "unique": 11,
        "accepted_values": 4,
        "relationships": 3,
        "merged_after_created": 1,
    }
