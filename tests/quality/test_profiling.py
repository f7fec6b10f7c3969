from collections import Counter

from forgelake.definitions import build_sql_definition
from forgelake.models.registry import MODELS
from forgelake.quality.profiling import COUNT_COLUMNS, data_dictionary, profile_tables
from forgelake.sources.storage import materialize
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset, collect_by_key, run_sql


def test_profile_treats_empty_string_as_non_null_and_measures_length_in_code_points(
    spark,
):
    rows = [("🙂🙂", 1, None), ("", 1, None), (None, 2, None)]
    df = create_local_df(spark, rows, "`a b` string, n int, nothing string")
    assert collect_by_key(
        profile_tables({"t": df}),
        "column_name",
        "ordinal",
        *COUNT_COLUMNS,
        "max_length"
    ) == {
        "a b": (1, 3, 1, 2, 2),
        "n": (2, 3, 0, 2, None),
        "nothing": (3, 3, 3, 0, None),
    }


def test_data_dictionary_covers_all_model_columns(spark, odd_dir):
    expected = Counter()
    for model in MODELS:
        for column, values in (
            run_sql(odd_dir, build_sql_definition(model)).to_pydict().items()
        ):
            expected[
                model,
                column,
                len(values),
                values.count(None),
                len(set(values) - {None}),
            ] += 1

    dictionary_df = materialize(data_dictionary(spark, odd_dir), "dictionary")

    assert (
        to_multiset(dictionary_df, "model", "column_name", *COUNT_COLUMNS) == expected
    )
    repo_id_df = dictionary_df.where("column_name = 'repo_id'")
    metadata_by_model = collect_by_key(
        repo_id_df, "model", "layer", "built_from", "tests"
    )
    assert metadata_by_model["stg_repos"] == ("staging", "raw_repos", "not_null,unique")
    assert metadata_by_model["fct_issues"] == (
        "analytics",
        "stg_issues,stg_repos",
        "not_null,relationships",
    )
    assert len(
        to_multiset(dictionary_df.where("model_description != ''"), "model_description")
    ) == len(MODELS)
