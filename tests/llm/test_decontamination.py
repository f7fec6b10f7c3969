import re
from collections import Counter

import pytest

from forgelake.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from forgelake.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_prose,
)
from tests.support.compare import to_multiset, collect_by_key

# Synthetic benchmark items.
QUESTION = (
    "Which river flows through the three oldest towns of the northern plain, and why?"
)
BENCHMARK_ITEMS = [
    *[
        (1, QUESTION),
        (1, QUESTION),
        (10, QUESTION.upper()),
        (2, "one"),
        (3, "Two, words!"),
    ],
    *[
        (4, "a a a a a"),
        (5, None),
        (6, "?!"),
        (None, generate_prose(3, 12)),
        (7, generate_prose(1)[200:400]),
    ],
    *[(8, "ho " * 12), (9, "école école")],
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string")


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(text):
    item_ids_by_window = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        for start in range(
            max(len(tokenize(item_text)) - 9, bool(tokenize(item_text)))
        ):
            item_ids_by_window.setdefault(
                tokenize(item_text)[start : start + 10], set()
            ).add(item_id)
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for start in range(len(words)):
        for end in range(start + 1, min(start + 10, len(words)) + 1):
            if words[start:end] in item_ids_by_window:
                hit_positions.update(range(start, end))
                item_ids |= item_ids_by_window[words[start:end]]
    return len(words), len(hit_positions), tuple(sorted(item_ids - {None}))


def test_contamination_matches_brute_force_search(spark, no_broadcast):
    words = QUESTION.split()
    texts = [
        *(" ".join(words[start:end]) for start in (0, 1, 4) for end in (9, 10, 13, 14)),
        *[
            f"{generate_prose(5)} {QUESTION}\n{generate_prose(6)} {QUESTION}",
            " ... ".join(words),
            "ho " * 9,
        ],
        *["ho " * 25, " ".join(reversed(words)), "two", "words two"],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    actual = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in actual
    ) == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_overlapping_matches_merge_into_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, f"First {QUESTION} then {QUESTION}{QUESTION}")]
    )
    spans = find_contamination(docs_df, make_benchmark_df(spark)).first().hit_spans
    assert [tuple(span) for span in spans] == [(1, 15), (16, 44)]


def test_partial_containment_tolerates_one_replaced_word(spark):
    words = [f"w{n}" for n in range(10)]
    rows = [(n, " ".join([*words[:n], "other", *words[n + 1 :]])) for n in range(10)]
    docs_df = make_documents_df(spark, [*rows, (10, "w0 w1 x w3 w4 w5 x w7 w8 w9")])
    rule = MatchRule(shingle_words=2, containment=0.75)
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, " ".join(words))]), rule
    )
    assert collect_by_key(result_df, "doc_id", "n_hit") == {
        **dict.fromkeys(range(10), 10),
        10: 0,
    }


def test_drops_only_contaminated_rows(spark, no_broadcast):
    docs_df = make_documents_df(
        spark, [(1, QUESTION), (1, "clean"), (None, QUESTION), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == {(1, "clean"): 1, (None, None): 1}


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert to_multiset(result_df, "n_words", "n_hit") == {(14, 0): 1}


def test_rejects_shingle_longer_than_window():
    with pytest.raises(ValueError, match="fit"):
        MatchRule(window_words=3)
