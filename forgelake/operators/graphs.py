"""Graph algorithms as iterative joins and aggregations over an edge list (`src`, `dst`).

Adjacency lists are never collected: messages from neighbours are aggregated, and the joins spread
the edges of high-degree nodes across many tasks. Intermediate results are materialized to shared
storage, so a lost executor only requires recomputing one step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from forgelake.operators.joins import (
    find_hot_keys,
    lookup_join,
    materialize_for_size_estimate,
    salted_join,
)
from forgelake.sources.storage import materialize

STEPS_PER_CHECKPOINT = 5
# Weights are quantized to integer multiples of this unit, so that sums are order-independent.
WEIGHT_UNIT = 1e-7


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = links.drop("src", "dst").columns
    return links.select(inline(array(struct("src", "dst"), reverse_edge)), *other_cols)


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with the minimum node reachable from it as `component`.

    Each step relabels every node with the minimum of itself and its neighbours, then contracts
    nodes with the same label. Nodes are compared by hash, so a long path of ascending ids contracts
    in parallel instead of one edge per step. Converged components drop out of later steps.
    """
    links = materialize(symmetrize_edges(links).where("src != dst").distinct(), "links")
    nodes = links.select(col("src").alias("node")).distinct()
    steps = []
    while not links.isEmpty():
        min_node = F.min(least(_hash_sort_key("src"), _hash_sort_key("dst")))["node"]
        leaders = links.groupBy(col("src").alias("node")).agg(min_node.alias("leader"))
        leaders = materialize_for_size_estimate(leaders)
        # Pointer jumping to the leader's leader roughly halves the number of steps.
        steps.append(materialize(_relabel_nodes(leaders, "leader", leaders), "merges"))
        links = materialize(
            _relabel_edges(links, steps[-1]).where("src != dst").distinct(), "links"
        )
    return _resolve_groups(nodes, steps).select(
        "node", col("least_node").alias("component")
    )


def modularity_communities(links: DataFrame) -> DataFrame:
    """Detect communities by greedy modularity optimization over edges with a `weight` column.

    Returns `node`, `community` (its minimum node) and `community_size`. In each step, every
    community picks the neighbour with the highest modularity gain. It merges into that neighbour
    only if the neighbour ranks higher and is not itself merging, so communities stay connected.
    Ranking is by order of magnitude of the weighted degree, then by a hash that varies per step,
    so a steady fraction of communities merges in each step, even on a path graph. Iteration stops
    when no merge would increase modularity. The result is independent of row order.
    """
    quantized_weight = ceil(col("weight") / WEIGHT_UNIT)
    links = materialize(
        symmetrize_edges(links).withColumn("weight", quantized_weight), "links"
    )
    nodes = links.select(col("src").alias("node")).distinct()
    total_weight = links.agg(F.sum("weight")).first()[0]
    steps = []
    while total_weight:
        merges = materialize(_best_merges(links, total_weight, len(steps)), "merges")
        if merges.isEmpty():
            break
        steps.append(merges)
        grouped_edges = _relabel_edges(links, steps[-1]).groupBy("src", "dst")
        links = materialize(grouped_edges.agg(F.sum("weight").alias("weight")), "links")
    return _resolve_groups(nodes, steps).toDF("node", "community", "community_size")


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its PageRank `score` after `iterations` from a uniform start.

    Edges are treated as undirected and must have a positive `weight`. Nodes are first assigned
    integer ids, so that the iterations join and shuffle integers instead of names.
    """
    links = materialize(symmetrize_edges(links), "links")
    strengths = links.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes = materialize(
        strengths.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    for endpoint in ("src", "dst"):
        links = lookup_join(
            links,
            nodes.toDF(endpoint, f"{endpoint}_strength", f"{endpoint}_id"),
            [endpoint],
        )
    transitions = links.selectExpr(
        "src_id AS id", "dst_id", "weight / src_strength AS share"
    )
    transitions = materialize(transitions, "shares")
    hot_keys = find_hot_keys(transitions, ["id"])

    uniform_score = 1 / max(nodes.count(), 1)
    incoming_score = F.sum(col("score") * col("share"))
    new_score = (uniform_score * (1 - damping) + incoming_score * damping).alias(
        "score"
    )
    scores = nodes.select("id", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = salted_join(transitions, scores, ["id"], hot_keys)
        scores = contributions.groupBy(col("dst_id").alias("id")).agg(new_score)
        # Iterations between two checkpoints form one plan, which shuffles the edges only once.
        if iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return nodes.join(scores, "id").select("node", "score")


def _best_merges(links: DataFrame, total_weight: int, step: int) -> DataFrame:
    """Return this step's merges: each merging community (`node`) and its target (`leader`)."""

    def rank_key(endpoint: str) -> Column:
        magnitude = floor(log2(f"{endpoint}_strength"))
        return struct(
            magnitude, xxhash64(endpoint, lit(step)), col(endpoint).alias("node")
        )

    strengths = links.groupBy("src").agg(F.sum("weight").cast("double"))
    cross_edges = links.where("src != dst")
    for endpoint in ("src", "dst"):
        endpoint_strengths = strengths.toDF(endpoint, f"{endpoint}_strength")
        cross_edges = lookup_join(
            cross_edges, endpoint_strengths, [endpoint], weighed_on=links
        )
    gain = col("weight") - col("src_strength") * col("dst_strength") / total_weight
    candidate = struct(
        gain.alias("gain"),
        "dst",
        (rank_key("dst") > rank_key("src")).alias("ranks_higher"),
    )
    proposed_merges = materialize(
        cross_edges.groupBy(col("src").alias("node"))
        .agg(F.max(candidate).alias("best"))
        .where("best.gain > 0 AND best.ranks_higher")
        .select("node", col("best.dst").alias("leader")),
        "choices",
    )
    return lookup_join(
        proposed_merges,
        proposed_merges.select("node").toDF("leader"),
        ["leader"],
        "left_anti",
    )


def _hash_sort_key(node_col: str) -> Column:
    return struct(xxhash64(node_col).alias("hash"), col(node_col).alias("node"))


def _relabel_nodes(
    rows: DataFrame,
    node_col: str,
    merges: DataFrame,
    weighed_on: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in `node_col` with its leader. Nodes without a leader are unchanged."""
    leaders = merges.toDF(node_col, "_leader")
    joined = lookup_join(rows, leaders, [node_col], "left", weighed_on=weighed_on)
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def _relabel_edges(links: DataFrame, merges: DataFrame) -> DataFrame:
    return _relabel_nodes(
        _relabel_nodes(links, "src", merges), "dst", merges, weighed_on=links
    )


def _resolve_groups(nodes: DataFrame, steps: Sequence[DataFrame]) -> DataFrame:
    """Apply all merge steps and return each `node` with its group's `least_node` and `size`."""
    members = nodes.withColumn("group", col("node"))
    for step, merges in enumerate(steps, start=1):
        members = _relabel_nodes(members, "group", merges)
        if step % STEPS_PER_CHECKPOINT == 0 or step == len(steps):
            members = materialize(members, "groups")
    groups = members.groupBy("group").agg(
        F.min("node").alias("least_node"), count("*").alias("size")
    )
    return lookup_join(members, groups, ["group"]).drop("group")
