from collections import Counter

import pytest

from forgelake.definitions import build_sql_definition
from forgelake.network.identities import author_identities, repo_fork_families
from forgelake.network.shared_contributors import approx_similar_repos, repo_communities
from tests.support.compare import to_multiset, collect_by_key, fetch_sql_rows
from tests.support.graphs import brute_force_components, compute_modularity
from tests.support.rows import make_commit, contributor

OVERLAP_SQL = build_sql_definition("repo_contributor_overlap")


def test_aliases_are_resolved_transitively_and_case_insensitively(spark, data_dir):
    commit_authors = [
        ("a", "Ada", "one@example.org"),
        ("b", "ada2", " ONE@example.org"),
        ("b", "ada2", "two@example.org"),
        ("c", None, "two@example.org"),
        ("d", "bo", " "),
        ("e", None, ""),
    ]
    commits = [
        make_commit(sha, author_login=login, author_email=email)
        for sha, login, email in commit_authors
    ]
    identities_df = author_identities(spark, data_dir(raw_commits=commits))
    ada_aliases = [
        "email:one@example.org",
        "email:two@example.org",
        "login:ada",
        "login:ada2",
    ]
    assert collect_by_key(
        identities_df, "author_alias", "identity_key", "alias_count", "identity_commits"
    ) == {
        **dict.fromkeys(ada_aliases, (ada_aliases[0], 4, 3)),
        "login:bo": ("login:bo", 1, 1),
    }


def test_transitive_forks_belong_to_same_family(spark, data_dir):
    shas_by_repo = {3: "ab", 2: "bc", 5: "cdd", 9: "e"}
    commits = [
        make_commit(sha, repo_id)
        for repo_id in shas_by_repo
        for sha in shas_by_repo[repo_id]
    ]
    families_df = repo_fork_families(spark, data_dir(raw_commits=commits))
    assert collect_by_key(families_df, *families_df.columns) == {
        2: (2, 3, 0, 4),
        3: (2, 3, 1, 4),
        5: (2, 3, 1, 4),
        9: (9, 1, 1, 1),
    }


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_communities_are_connected_and_have_high_modularity(spark, sample_dir, scale):
    edge_weights = {
        (a, b): jaccard
        for a, b, *_, jaccard in fetch_sql_rows(sample_dir(scale), OVERLAP_SQL)
    }
    actual = repo_communities(spark, sample_dir(scale)).collect()
    community_ids = {row.repo_id: row.community_id for row in actual}

    degrees = Counter(node for edge in edge_weights for node in edge)
    sizes = Counter(community_ids.values())
    intra_community_edges = [
        (a, b) for a, b in edge_weights if community_ids[a] == community_ids[b]
    ]
    component_ids = {
        **{node: node for node in degrees},
        **brute_force_components(intra_community_edges),
    }
    assert sorted(map(tuple, actual)) == [
        (node, degrees[node], component_ids[node], sizes[component_ids[node]])
        for node in sorted(degrees)
    ]
    assert compute_modularity(edge_weights, community_ids) >= 0.7


def test_communities_are_independent_of_row_order_and_duplicates(spark, data_dir):
    rows = [
        contributor(f"p{(n + offset) % 12}", n)
        for n in range(12)
        for offset in range(5)
    ]
    expected = to_multiset(repo_communities(spark, data_dir(raw_contributors=rows)))
    reordered_dir = data_dir(
        files=3, raw_contributors=rows[::-1] + rows[:7] + [contributor(None)]
    )
    assert expected.total() == 12
    assert to_multiset(repo_communities(spark, reordered_dir)) == expected


def test_approx_similar_repos_has_high_recall_and_no_false_positives(spark, sample_dir):
    expected = Counter(
        (a, b, jaccard)
        for a, b, _, size_a, size_b, jaccard in fetch_sql_rows(
            sample_dir(0.1), OVERLAP_SQL
        )
        if jaccard >= 0.4 and min(size_a, size_b) >= 5
    )
    actual = to_multiset(approx_similar_repos(spark, sample_dir(0.1)))
    assert actual <= expected
    assert actual.total() >= 0.9 * expected.total() > 0


@pytest.mark.parametrize("job", [approx_similar_repos, repo_communities])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
