import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np
import pytest

from forgelake.llm import crowds
from forgelake.llm import jaccard_join as joining
from forgelake.llm.arrays import Ragged, splitmix64
from forgelake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from forgelake.llm.set_filters import (
    JaccardFilters,
    compute_overlap_matrix,
    find_component_roots,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    replace_random_words,
    generate_prose,
    split_on_whitespace,
)
from tests.support.compare import to_multiset
from tests.support.graphs import brute_force_components

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(rows, width, threshold):
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_on_whitespace(ascii_lower(text)) for _, text in rows)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= Fraction(str(threshold))
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = {**{n: n for n in range(len(rows))}, **brute_force_components(edges)}
    degrees = Counter(node for edge in edges for node in edge)

    def get_min_doc_id(node):
        ids = [
            rows[other][0]
            for other in components
            if components[other] == components[node]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (rows[n][0], len(shingle_sets[n]), get_min_doc_id(n), degrees[n])
        for n in components
    )


def make_mixed_corpus():
    """Build a corpus of near-duplicates around the threshold, an edit chain, exact duplicates and boilerplate."""
    variants = [
        replace_random_words(generate_prose(10, 120), seed, seed % 6)
        for seed in range(90)
    ]
    edit_chain = list(
        accumulate(
            range(25),
            lambda text, n: replace_random_words(text, n, 1),
            initial=generate_prose(11),
        )
    )
    pairs = [
        replace_random_words(generate_prose(20 + n // 2), n, n % 2 * (n % 5))
        for n in range(40)
    ]
    extended = [
        generate_prose(12, 100) + " " + generate_prose(13, n_extra)
        for n_extra in range(0, 40, 4)
    ]
    templated = [
        generate_prose(14, 100) + " " + generate_prose(100 + n, n) for n in range(40)
    ]
    texts = variants + edit_chain + pairs + extended + templated
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def make_ragged(token_sets):
    values = np.array([token for tokens in token_sets for token in tokens], np.uint64)
    return Ragged.of_sizes(splitmix64(values), [len(tokens) for tokens in token_sets])


@pytest.mark.parametrize(
    ("width", "threshold", "n_orders", "crowd_size"),
    [(4, 0.85, 3, 32), (5, 0.8, 2, 1000), (3, 0.7, 1, 2)],
)
def test_join_matches_brute_force(
    spark, monkeypatch, width, threshold, n_orders, crowd_size
):
    monkeypatch.setattr(crowds, "TILE_WEIGHT", 20_000)
    rows = make_mixed_corpus()
    result_df = jaccard_join(
        make_documents_df(spark, rows), width, threshold, n_orders, crowd_size
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force(rows, width, threshold)


def test_join_is_exact_with_hot_tokens_and_small_batches(
    spark, monkeypatch, small_batches, no_broadcast
):
    monkeypatch.setattr(joining, "HOT_LEVEL", 5)
    rows = make_mixed_corpus()
    result_df = jaccard_join(make_documents_df(spark, rows), crowd_size=10)
    assert to_multiset(result_df, *COLUMNS) == brute_force(rows, 5, 0.8)


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    words = [f"w{n}" for n in range(23)]
    rows = [*EDGE_CASE_ROWS, *((100 + n, " ".join(words[:n])) for n in (23, 20, 17))]
    actual = to_multiset(
        jaccard_join(make_documents_df(spark, rows), 4, 0.85), *COLUMNS
    )
    assert actual == brute_force(rows, 4, 0.85)
    assert {(123, 20, 120, 1), (117, 14, 117, 0)} <= actual.keys()


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    """An all-pairs comparison would have to check 200 million pairs."""
    original_tile_pairs = crowds._tile_pairs
    pair_counts = []

    def spy_tile_pairs(members):
        pair_counts.append(original_tile_pairs(members).count())
        return original_tile_pairs(members)

    monkeypatch.setattr(crowds, "_tile_pairs", spy_tile_pairs)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{generate_prose(1)} no', id) AS text"
    )
    assert to_multiset(jaccard_join(docs_df), "component_id", "n_links") == {
        (0, 19_999): 20_000
    }
    assert pair_counts == [0]


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    near_duplicate = replace_random_words(generate_prose(1, 200), 1, 1)
    rows = [
        (5, generate_prose(1, 200)),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, near_duplicate),
        (7, generate_prose(2)),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, ""), (9, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "doc_key") == {
        (n, "extra"): 1 for n in (3, 7, 8, 9)
    }


def test_each_additional_token_ordering_prunes_candidate_pairs():
    token_sets = make_ragged([range(94 * n, 94 * n + 100) for n in range(200)])
    filters = JaccardFilters(
        Fraction(4, 5), 3, 0, SimpleNamespace(value=np.zeros(4, np.uint8))
    )
    prefixes = [filters.prefixes(token_sets, order) for order in range(3)]
    candidate_masks = [
        np.triu(compute_overlap_matrix(prefix, prefix), 1) > 0 for prefix in prefixes
    ]
    n_after_first, n_after_second, n_after_third = (
        mask.sum() for mask in accumulate(candidate_masks, np.logical_and)
    )
    assert n_after_first > n_after_second > n_after_third


def test_overlap_matrix_counts_common_and_rare_tokens():
    rng = random.Random(1)
    token_sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(40))}
        for _ in range(90)
    ]
    overlaps = compute_overlap_matrix(
        make_ragged(token_sets[:50]), make_ragged(token_sets[50:])
    )
    assert overlaps.tolist() == [
        [len(a & b) for b in token_sets[50:]] for a in token_sets[:50]
    ]


def test_component_root_is_minimum_node_id():
    rng = random.Random(1)
    edges = [(rng.randrange(-50, 250), rng.randrange(250)) for _ in range(200)]
    assert dict(
        zip(*find_component_roots(*np.array(edges).T))
    ) == brute_force_components(edges)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)
