"""Exact Jaccard self-join within dense groups, which have too many candidate pairs to enumerate.

In a dense group (`crowd`) of near-duplicates, most sets are so close to the group's consensus that
any two of them are provably similar. These core sets are linked without being compared. The
remaining (fringe) sets are compared with the whole group in tiles of bounded size, which return
link counts and spanning edges instead of all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from forgelake.llm.arrays import Ragged
from forgelake.llm.columns import stored
from forgelake.llm.set_filters import JaccardFilters, find_component_roots
from forgelake.operators.joins import lookup_join

# Target tile size in shingles. Each set counts as `SET_OVERHEAD_WEIGHT` additional shingles.
TILE_WEIGHT = 1_000_000
SET_OVERHEAD_WEIGHT = 800
SETS_PER_SLICE = 2_000


def link_dense_groups(members: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Self-join the sets (`node`, `copies`, `size`, `shingles`) within each `crowd`.

    Returns edges from `src` to `dst`. Summing `partners` by `src` gives the total `copies` of all
    other sets that are similar to it.
    """
    members = stored(_with_core_flags(members, filters), "crowd-members")
    weight = col("size") + SET_OVERHEAD_WEIGHT
    is_core = col("is_core")
    group_stats = members.groupBy("crowd").agg(
        F.min(when(is_core, col("node"))).alias("core_node"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        ceil(F.sum(when(is_core, weight).otherwise(0)) / TILE_WEIGHT).alias(
            "core_tiles"
        ),
        ceil(F.sum(when(is_core, 0).otherwise(weight)) / TILE_WEIGHT).alias(
            "fringe_tiles"
        ),
    )
    members = lookup_join(
        members, stored(group_stats, "crowds"), ["crowd"], "inner", SETS_PER_SLICE
    )
    core_edges = members.where(is_core).selectExpr(
        "node AS src", "core_node AS dst", "core_copies - copies AS partners"
    )

    def join_tiles(key: tuple[pa.Scalar, ...], sets: pa.Table) -> pa.Table:
        return _compute_tile_links(sets, key[1].as_py(), key[2].as_py(), filters)

    by_tile_pair = _tile_pairs(members).groupBy("crowd", "left_tile", "right_tile")
    return core_edges.union(
        by_tile_pair.applyInArrow(join_tiles, "src long, dst long, partners long")
    )


def _with_core_flags(members: DataFrame, filters: JaccardFilters) -> DataFrame:
    """Add `is_core` for sets close to the consensus: the shingles in most of their group's sets.

    Two sets that are missing m and m' of the c consensus shingles, and have e and e' extra ones,
    have an intersection of at least c - m - m' and a union of at most c + e + e'. The threshold
    is linear in these terms, so if each set passes with its own m and e doubled, the pair passes.
    """
    shingle_counts = members.select("crowd", explode("shingles").alias("shingle"))
    shingle_counts = (
        shingle_counts.groupBy("crowd", "shingle").count().where("count > 1")
    )
    group_sizes = members.groupBy("crowd").agg(count("*").alias("n_sets"))
    consensus_df = (
        lookup_join(
            shingle_counts,
            group_sizes,
            ["crowd"],
            "inner",
            SETS_PER_SLICE,
            weighed_on=members,
        )
        .where("2 * count > n_sets")
        .groupBy("crowd")
        .agg(collect_list("shingle").alias("consensus"))
    )
    consensus = coalesce("consensus", array())
    overlap = size(array_intersect("shingles", consensus)).cast("bigint")
    is_core = filters.are_similar(
        2 * overlap - size(consensus), col("size"), col("size")
    )
    return (
        lookup_join(
            members,
            stored(consensus_df, "consensus"),
            ["crowd"],
            "left",
            SETS_PER_SLICE,
        )
        .withColumn("is_core", is_core)
        .drop("consensus")
    )


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each set to every tile pair that includes its tile, except core-core pairs."""
    is_core = col("is_core")
    n_fringe = col("fringe_tiles")
    n_core = col("core_tiles")
    node_hash = xxhash64("node")
    tile = when(is_core, n_fringe + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_fringe)
    )
    paired_tiles = sequence(
        lit(0), when(is_core, n_fringe).otherwise(n_fringe + n_core) - 1
    )
    paired_df = (
        members.where(n_fringe > 0)
        .withColumn("tile", tile)
        .select("*", explode(paired_tiles))
    )
    return paired_df.select(
        least("tile", "col").alias("left_tile"),
        greatest("tile", "col").alias("right_tile"),
        *["crowd", "tile", "node", "copies", "shingles"],
    )


def _compute_tile_links(
    sets: pa.Table, left_tile: int, right_tile: int, filters: JaccardFilters
):
    tiles, nodes, copies = (
        sets[name].to_numpy() for name in ("tile", "node", "copies")
    )
    shingles = Ragged.from_arrow(sets["shingles"])
    shingles = shingles.with_values(shingles.values.view(np.uint64))
    left = np.flatnonzero(tiles == left_tile)
    right = np.flatnonzero(tiles == right_tile)
    adjacency = filters.links(shingles.take(left), shingles.take(right))
    if left_tile == right_tile:
        adjacency = np.triu(adjacency, 1)
    partner_counts = np.zeros(len(nodes), np.int64)
    partner_counts[left] += adjacency @ copies[right]
    partner_counts[right] += copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    linked, roots = find_component_roots(left[rows], right[columns])
    return pa.table(
        {"src": nodes[linked], "dst": nodes[roots], "partners": partner_counts[linked]}
    )
