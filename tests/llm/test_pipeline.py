import pytest

import corpus_pipeline
from forgelake.llm.columns import stored
from forgelake.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_prose,
)
from tests.support.compare import collect_by_key

FOOTER = "\nAll rights reserved by nobody"


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    texts = {
        1: generate_prose(1, 200) + FOOTER,
        2: generate_prose(2, 200) + FOOTER,
        3: replace_random_words(generate_prose(1, 200), 1, 2),
        4: f"{generate_prose(4)} {generate_prose(99, 15)} {generate_prose(5)}",
        5: generate_prose(2, 200) + FOOTER,
        0: "too short" + FOOTER,
    }
    input_dir = corpus_dir(
        documents=texts.items(), benchmark=[(1, generate_prose(99, 15))]
    )
    docs_df = read_corpus_table(spark, input_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "n_chars"]
        docs_df = stage_outputs[name] = stored(stage(spark, docs_df, input_dir), name)

    assert {
        name: sorted(collect_by_key(df, "doc_id")) for name, df in stage_outputs.items()
    } == {
        "quality_rules": [1, 2, 3, 4, 5],
        "line_dedup": [1, 2, 3, 4],
        "near_duplicates": [1, 2, 4],
        "decontamination": [1, 2],
        "packing": [1, 2],
    }
    assert collect_by_key(
        stage_outputs["decontamination"], "doc_id", "text", "n_chars"
    ) == {
        1: (texts[1], len(texts[1])),
        2: (generate_prose(2, 200), len(generate_prose(2, 200))),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, corpus_dir, name, stage):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, corpus_dir(benchmark=[(1, "one"), (None, None)]))
    assert name == "packing" or result_df.columns == docs_df.columns
    assert 2**40 in {row.doc_id for row in result_df.collect()}


def test_empty_input_returns_no_pieces(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir()).count() == 0
