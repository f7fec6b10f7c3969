from pyspark.sql.functions import col

from forgelake.functions.measures import (
    classify_discussion_level,
    lines_changed,
    format_percent,
    pr_size,
)


def test_classify_pr_size(evaluate):
    expected = {
        (49, 0): "small",
        (25, 25): "medium",
        (0, 249): "medium",
        (125, 125): "large",
        (2**31 - 1, 2**31 - 1): "large",
        (1, None): "large",
    }
    assert (
        evaluate(pr_size(lines_changed("a", "b")), "a int, b int", expected) == expected
    )


def test_classify_discussion_level(evaluate):
    expected = {
        0: "no discussion",
        -1: "light discussion",
        4: "light discussion",
        5: "heavy discussion",
        None: "heavy discussion",
    }
    assert evaluate(classify_discussion_level(col("a")), "a int", expected) == expected


def test_format_percent_rounds_half_up_and_handles_zero_or_null_denominator(evaluate):
    expected = {
        (1, 2): "50.0%",
        (2, 3): "66.7%",
        (1, 16): "6.3%",
        (7, 7): "100.0%",
        (0, 7): "0.0%",
        (0, 0): "0%",
        (None, None): "0%",
    }
    assert evaluate(format_percent("a", "b"), "a long, b long", expected) == expected
