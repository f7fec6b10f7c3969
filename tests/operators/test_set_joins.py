import random
from collections import Counter

import pytest

from forgelake.operators.overlap import find_overlapping_pairs
from forgelake.operators.similarity import generate_candidate_pairs, find_similar_pairs
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset
from tests.support.graphs import brute_force_overlaps


@pytest.fixture(scope="module")
def sets():
    """Return sets with skewed item frequencies, plus one set of all items and two identical sets."""
    rng = random.Random(1)
    items = [f"item{i}" for i in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    random_sets = {
        set_id: set(rng.choices(items, weights, k=rng.randint(1, 14)))
        for set_id in range(70)
    }
    return {**random_sets, 70: set(items), 71: set(items[-6:]), 72: set(items[-6:])}


@pytest.fixture
def members(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_local_df(spark, rows, "set_id long, item string")


@pytest.mark.parametrize(
    ("minimum", "rare_up_to", "hold_up_to"),
    [(3, 20, 8), (3, 0, 4), (1, 5, 2), (4, 1000, 1)],
)
def test_overlaps_match_brute_force_regardless_of_thresholds(
    members, sets, minimum, rare_up_to, hold_up_to
):
    assert to_multiset(
        find_overlapping_pairs(members, minimum, rare_up_to, hold_up_to)
    ) == Counter(
        (a, b, overlap, len(sets[a]), len(sets[b]))
        for (a, b), (overlap, _) in brute_force_overlaps(sets).items()
        if overlap >= minimum
    )


def test_overlap_avoids_self_join_on_items_common_to_all_sets(spark):
    """A self-join on an item common to all sets would produce five billion rows."""
    members_df = spark.range(100_000).selectExpr(
        "id AS set_id", "explode(array(-1, -2, id DIV 2)) AS item"
    )
    assert to_multiset(
        find_overlapping_pairs(members_df, 3).selectExpr("b - a", "shared")
    ) == {(1, 3): 50_000}


@pytest.mark.parametrize("threshold", [0.2, 0.4])
def test_similar_pairs_match_brute_force(members, sets, threshold):
    expected = Counter(
        (a, b, similarity)
        for (a, b), (_, similarity) in brute_force_overlaps(sets).items()
        if similarity >= threshold and min(len(sets[a]), len(sets[b])) >= 5
    )
    assert to_multiset(find_similar_pairs(members, threshold, min_size=5)) == expected
    assert (71, 72, 1.0) in expected and expected.total() > 20


@pytest.mark.parametrize("common", [3, 5])
def test_items_common_to_all_sets_generate_no_candidate_pairs(spark, common):
    """The ten-item sets form identical pairs; different pairs share only the common items."""
    pair_items_expr = f"sequence(id DIV 2 * 10 + {common}, id DIV 2 * 10 + 9)"
    item_expr = f"explode(concat(sequence(-{common}, -1), {pair_items_expr})) AS item"
    candidates_df = generate_candidate_pairs(
        spark.range(50_000).selectExpr("id AS set_id", item_expr), 0.4, 5
    )
    assert to_multiset(candidates_df.selectExpr("b - a")) == {(1,): 25_000}
