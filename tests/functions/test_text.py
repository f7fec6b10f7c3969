from pyspark.sql.functions import array, col

from forgelake.functions import text


def test_split_list_trims_lowercases_and_deduplicates(evaluate):
    expected = {
        "Bug, bug ,ÉTÉ,,good first": ["bug", "été", "good first"],
        " , ": [],
        None: None,
    }
    assert evaluate(text.split_list("a"), "a string", expected) == expected


def test_split_full_name_requires_exactly_two_non_empty_parts(evaluate):
    expected = {
        "a/b ": ["a", "b "],
        **dict.fromkeys(["a", "a/b/c", "/b", "a/", ""], [None, None]),
    }
    name_parts = array(*text.split_full_name(col("a")))
    assert evaluate(name_parts, "a string", expected) == expected


def test_extract_mentioned_numbers_matches_integers_up_to_18_digits(evaluate):
    expected = {
        "x#12, #012\n(#7)": [12, 7],
        "#12a #13_ #fff # 4": [],
        "#" + "9" * 18: [10**18 - 1],
        "#" + "9" * 19: [],
    }
    assert (
        evaluate(text.extract_mentioned_numbers("a"), "a string", expected) == expected
    )


def test_extract_merge_tags_preserves_leading_zeros(evaluate):
    expected = {"(#1) (#01) (#1) ( #2) #3": ["1", "01"]}
    assert evaluate(text.extract_merge_tags("a"), "a string", expected) == expected


def test_bot_detection_requires_exact_suffix(evaluate):
    expected = {"ci[bot]": False, "ci[BOT]": True, "robot": True, None: None}
    assert evaluate(text.is_human_login("a"), "a string", expected) == expected


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    special_chars = "it's a \\ and a `"
    row = spark.sql(
        f"SELECT {text.sql_text(special_chars)} AS {text.quote_identifier(special_chars)}"
    ).first()
    assert row.asDict() == {special_chars: special_chars}
