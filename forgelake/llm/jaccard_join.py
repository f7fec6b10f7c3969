"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs must share a prefix token under each of several global token orderings (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013). Prefixes for the first
ordering are shuffled to generate candidates. Prefixes for the other orderings are computed only for
those candidates, and pairs that pass every prefix filter are verified on their full sets. Identical
sets are deduplicated into one node. Sets that share much of their prefix with many others form
dense groups (the `crowd` column), which are joined without enumerating their pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from forgelake.llm.arrays import Ragged, splitmix64, concat_ranges, find_run_boundaries
from forgelake.llm.columns import (
    DOC_KEY_TYPE,
    filter_documents,
    select_keyed_texts,
    let,
    stored,
)
from forgelake.llm.crowds import link_dense_groups
from forgelake.llm.set_filters import (
    RANK_BITS,
    JaccardFilters,
    quantize_frequencies,
    find_component_roots,
)
from forgelake.llm.sketches import BroadcastBloomFilter, count_hashed_tokens
from forgelake.llm.tasks import (
    Batches,
    Columns,
    to_unsigned_hashes,
    map_batches,
    map_texts,
    split_text_batches,
)
from forgelake.llm.words import TokenizedTexts, hash_shingles
from forgelake.operators.graphs import connected_components
from forgelake.operators.joins import lookup_join, sparse_lookup_join

# Tokens at or above this frequency level are assumed to be hot and are not shuffled to one task.
HOT_LEVEL = 8

ShingleFn = Callable[[pa.Array], Ragged]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orders: int = 3,
    crowd_size: int = 32,
    slack: float = 0.08,
    frequency_bits: int = 22,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each set holds the 64-bit hashes of
    the distinct n-grams of `shingle_words` words; a shorter text yields a single shingle.

    The remaining options affect performance only, not results. A token that occurs in more than
    `crowd_size` prefixes is hot. Token frequencies are estimated with `2 ** frequency_bits`
    counters; if the corpus is too large for them, increasing `slack` keeps dense groups small.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    its connected component), `n_links` (the number of other rows linked to it), `doc_key`, and its
    component's `first_key`. Null or blank texts have no shingles and no links. Duplicate rows are
    linked like any identical texts, null ids sort last, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or n_orders < 1:
        raise ValueError(
            "the threshold must be in (0, 1], with at least one word and one order"
        )

    def shingle_fn(texts: pa.Array) -> Ragged:
        return hash_shingles(TokenizedTexts(texts).hashes(), shingle_words).distinct()

    docs = select_keyed_texts(docs)
    levels = quantize_frequencies(count_hashed_tokens(docs, shingle_fn, frequency_bits))
    levels = docs.sparkSession.sparkContext.broadcast(levels)
    filters = JaccardFilters(
        Fraction(threshold).limit_denominator(), n_orders, slack, levels
    )

    profiles = _build_set_profiles(docs, shingle_fn, filters)
    nodes = profiles.where("size > 0").groupBy("digest", "size")
    nodes = nodes.agg(
        count("*").alias("copies"), F.min(struct("doc_key", "node")).alias("one")
    )
    nodes = stored(nodes.select("digest", "size", "copies", "one.*"), "nodes")
    candidates = stored(
        _find_candidate_pairs(profiles, nodes, filters, crowd_size), "prefix-sharing"
    )
    hot_token_stats = _summarize_hot_tokens(candidates.where("dst < 0"))
    pairs = stored(
        _filter_by_min_matches(candidates.where("dst >= 0"), hot_token_stats), "pairs"
    )

    dense_groups = hot_token_stats.where("crowd IS NOT NULL").select("node", "crowd")
    paired_nodes = pairs.select(explode(array("src", "dst")).alias("node")).distinct()
    candidate_nodes = nodes.join(
        paired_nodes.join(dense_groups, "node", "full"), "node"
    ).drop("digest")
    sets = stored(
        _with_shingle_sets(
            stored(candidate_nodes, "needed"), docs, shingle_fn, filters
        ),
        "sets",
    )
    pair_links = _verify_pairs(
        _apply_extra_prefix_filters(pairs, sets, filters), sets, filters
    )
    group_members = sets.where("crowd IS NOT NULL").drop(
        *_get_extra_prefix_columns(filters)
    )
    links = stored(pair_links.union(link_dense_groups(group_members, filters)), "links")
    return _build_document_results(profiles, nodes, links)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, with all its columns."""
    key_counts = jaccard_join(docs, **options).groupBy("doc_key", "first_key").count()
    duplicate_keys = stored(
        key_counts.where("doc_key != first_key OR count > 1"), "surplus"
    )
    repeated_docs = filter_documents(
        docs, duplicate_keys.where("doc_key = first_key"), keep_listed=True
    )
    unique_docs = filter_documents(docs, duplicate_keys, keep_listed=False)
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_set_profiles(
    docs: DataFrame, shingle_fn: ShingleFn, filters: JaccardFilters
) -> DataFrame:
    """Compute each row's `node` id and its set's `size`, 128-bit `digest` and first `prefix`."""

    def compute_profiles(texts: pa.Array) -> Columns:
        sets = shingle_fn(texts)
        digests = np.stack(
            [sets.sums(), sets.with_values(splitmix64(sets.values)).sums()], axis=1
        )
        return [
            sets.sizes,
            [digest.tobytes() for digest in digests],
            filters.prefixes(sets, 0),
        ]

    schema = "size bigint, digest binary, prefix array<bigint>"
    profiles = map_texts(docs, compute_profiles, schema, ["doc_id", "doc_key"])
    return stored(
        profiles.withColumn("node", monotonically_increasing_id()), "profiles"
    )


def _find_candidate_pairs(
    profiles: DataFrame, nodes: DataFrame, filters: JaccardFilters, crowd_size: int
) -> DataFrame:
    """Find (`src`, `dst`) pairs that pass the first ordering's prefix, length and position filters.

    `count` is the number of prefix tokens a pair matched on and `needed` is the minimum required.
    Nodes with a hot token are paired with the token instead, encoded as a negative `dst`. For these
    rows, `needed` is the fewest matches that any pair involving the node requires.
    """

    def build_hot_token_edges(
        token: np.ndarray, node: np.ndarray, size: np.ndarray, _
    ) -> Columns:
        return [node, ~token, filters.witnesses(filters.least_shared(size))]

    def generate_pairs(batches: Batches) -> Iterator[Columns]:
        buffer = np.zeros((4, 0), np.int64)
        for batch in batches:
            # Overlap batches so a token spanning two is either seen in full or detected as hot.
            # Overlapping rows are counted twice, which can only add false positive candidates.
            token, node, size, remaining = buffer = np.hstack(
                [buffer[:, -crowd_size:], _batch_to_matrix(batch)]
            )
            starts = find_run_boundaries(token)
            run_lengths = np.diff(starts)
            is_hot_token = np.repeat(run_lengths > crowd_size, run_lengths)
            rows = np.arange(len(token))
            yield build_hot_token_edges(*buffer[:, is_hot_token])

            n_following = np.where(
                is_hot_token, 0, np.repeat(starts[1:], run_lengths) - rows - 1
            )
            pair_indices = np.stack(
                [np.repeat(rows, n_following), concat_ranges(rows + 1, n_following)]
            )
            min_size = size[pair_indices].min(axis=0)
            min_matches = filters.witnesses(min_size)
            max_overlap = np.minimum(
                min_matches - 1 + remaining[pair_indices].min(axis=0), min_size
            )
            is_candidate = filters.are_similar(max_overlap, *size[pair_indices])
            yield [
                *np.sort(node[pair_indices[:, is_candidate]], axis=0),
                min_matches[is_candidate],
            ]

    def emit_hot_token_edges(batches: Batches) -> Iterator[Columns]:
        return (build_hot_token_edges(*_batch_to_matrix(batch)) for batch in batches)

    duplicate_nodes = stored(
        profiles.select("node").join(nodes, "node", "left_anti"), "copies"
    )
    postings = (
        sparse_lookup_join(profiles, duplicate_nodes, ["node"], "left_anti")
        .select("node", "size", posexplode("prefix").alias("position", "token"))
        .selectExpr("token", "node", "int(size)", "int(size - position) AS remaining")
    )
    is_hot = col("token") >= HOT_LEVEL << RANK_BITS
    schema = "src long, dst long, needed long"
    sorted_postings = (
        postings.where(~is_hot).repartition("token").sortWithinPartitions("token")
    )
    matches = map_batches(sorted_postings, generate_pairs, schema)
    matches = matches.union(
        map_batches(postings.where(is_hot), emit_hot_token_edges, schema)
    )
    return matches.groupBy("src", "dst", "needed").count()


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _summarize_hot_tokens(hot_edges: DataFrame) -> DataFrame:
    """Count the hot prefix tokens of each `node` that has any, and find its dense group, if any.

    Candidate generation misses a pair only if all of its required matches are hot tokens. Only
    nodes with at least that many hot tokens are therefore assigned a dense group (`crowd`), along
    with all other such nodes that share one of those tokens.
    """
    counts = hot_edges.groupBy("src").agg(count("*").alias("n_crowded"))
    dense_groups = _find_connected_components(
        hot_edges.join(counts, "src").where("n_crowded >= needed")
    )
    stats = counts.toDF("node", "n_crowded").join(
        dense_groups.toDF("node", "crowd"), "node", "left"
    )
    return stored(stats, "crowding")


def _filter_by_min_matches(pairs: DataFrame, hot_token_stats: DataFrame) -> DataFrame:
    """Keep pairs that may have enough prefix matches and are not in the same dense group."""
    max_hot_matches = (
        "least(coalesce(src_end.n_crowded, 0), coalesce(dst_end.n_crowded, 0))"
    )
    pairs = _with_node_attributes(pairs, hot_token_stats).where(
        f"count + {max_hot_matches} >= needed"
    )
    return pairs.where("(src_end.crowd = dst_end.crowd) IS NOT TRUE").select(
        "src", "dst"
    )


def _with_shingle_sets(
    nodes: DataFrame, docs: DataFrame, shingle_fn: ShingleFn, filters: JaccardFilters
) -> DataFrame:
    """Add `shingles` and extra prefixes to `nodes`. Recomputing is cheaper than storing every set."""
    bloom_filter = BroadcastBloomFilter(nodes.select(xxhash64("doc_key")))

    def compute_sets(batches: Batches) -> Iterator[Columns]:
        filtered = (
            batch.take(bloom_filter.passing(to_unsigned_hashes(batch["probe"])))
            for batch in batches
        )
        for batch in split_text_batches(filtered):
            sets = shingle_fn(batch["text"])
            prefixes = [
                filters.prefixes(sets, order) for order in range(1, filters.n_orders)
            ]
            # 32 bits are enough: a hash collision only sends an extra pair to verification.
            prefixes = [
                prefix.with_values(prefix.values.astype(np.int32))
                for prefix in prefixes
            ]
            yield [batch["doc_key"], sets, *prefixes]

    probes = docs.select(xxhash64("doc_key").alias("probe"), "doc_key", "text")
    prefix_fields = "".join(
        f", {name} array<int>" for name in _get_extra_prefix_columns(filters)
    )
    sets = map_batches(
        probes,
        compute_sets,
        f"doc_key {DOC_KEY_TYPE}, shingles array<bigint>{prefix_fields}",
    )
    return nodes.join(sets.dropDuplicates(["doc_key"]), "doc_key").drop("doc_key")


def _get_extra_prefix_columns(filters: JaccardFilters) -> list[str]:
    return [f"prefix_{order}" for order in range(1, filters.n_orders)]


def _apply_extra_prefix_filters(
    pairs: DataFrame, sets: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Keep pairs that also share a prefix token under every additional ordering."""
    pairs = _with_node_attributes(
        pairs, sets.select("node", *_get_extra_prefix_columns(filters))
    )
    for name in _get_extra_prefix_columns(filters):
        pairs = pairs.where(arrays_overlap(f"src_end.{name}", f"dst_end.{name}"))
    return pairs.select("src", "dst")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, filters: JaccardFilters
) -> DataFrame:
    """Return the similar pairs in both directions, with the copy count of `dst` as `partners`."""
    overlap = F.size(array_intersect("src_end.shingles", "dst_end.shingles")).cast(
        "bigint"
    )
    pairs_with_sets = _with_node_attributes(
        pairs, sets.select("node", "copies", "size", "shingles")
    )
    similar_pairs = pairs_with_sets.where(
        let(
            overlap,
            lambda n: filters.are_similar(n, col("src_end.size"), col("dst_end.size")),
        )
    )
    return similar_pairs.selectExpr(
        "stack(2, src, dst, dst_end.copies, dst, src, src_end.copies) AS (src, dst, partners)"
    )


def _with_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node attributes onto both endpoints. A node's prefix bounds its pairs, limiting skew."""
    attributes = nodes.select("node", struct(*nodes.drop("node").columns))
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            attributes.toDF(endpoint, f"{endpoint}_end"), endpoint, "left"
        )
    return pairs


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Find connected components, first reducing each batch of edges to a spanning forest."""

    def to_spanning_forest(batches: Batches) -> Iterator[Columns]:
        return (find_component_roots(batch["src"], batch["dst"]) for batch in batches)

    return connected_components(
        map_batches(
            links.select("src", "dst"), to_spanning_forest, "src long, dst long"
        )
    )


def _build_document_results(
    profiles: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    groups = nodes.join(_find_connected_components(links), "node", "left").join(
        link_counts, "node", "left"
    )
    groups = groups.selectExpr(
        "digest",
        "doc_key",
        "coalesce(component, node) AS component",
        "coalesce(partners, 0) + copies - 1 AS n_links",
    )
    groups = stored(groups, "groups")
    first_keys = groups.groupBy("component").agg(F.min("doc_key").alias("first_key"))
    by_digest = lookup_join(groups, first_keys, ["component"]).select(
        "digest", "first_key", "n_links"
    )
    results = profiles.select("doc_id", "doc_key", "size", "digest")
    results = lookup_join(results, by_digest, ["digest"], "left")
    return results.withColumn("first_key", coalesce("first_key", "doc_key")).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(first_key.id = doc_key.id, doc_id, first_key.id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "doc_key",
        "first_key",
    )
