"""Repository overlap, similarity and communities based on shared contributors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from forgelake.operators.graphs import symmetrize_edges, modularity_communities
from forgelake.operators.overlap import find_overlapping_pairs, with_jaccard
from forgelake.operators.similarity import find_similar_pairs
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table

MIN_SHARED_CONTRIBUTORS = 3
PAIR_COLUMN_NAMES = {
    "a": "repo_id_a",
    "b": "repo_id_b",
    "shared": "shared_contributors",
    "size_a": "contributors_a",
    "size_b": "contributors_b",
}


def read_contributor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct repository (`set_id`) and login (`item`) pairs for `User` contributors."""
    contributors = (
        read_table(spark, data_dir, "raw_contributors")
        .where((col("contributor_type") == "User") & isnotnull("contributor_login"))
        .select(col("repo_id").alias("set_id"), col("contributor_login").alias("item"))
    )
    return materialize(contributors.distinct(), "contributors")


def repo_contributor_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED_CONTRIBUTORS
) -> DataFrame:
    """Return all pairs of repositories with at least `min_shared` contributors in common."""
    pairs = find_overlapping_pairs(read_contributor_sets(spark, data_dir), min_shared)
    return with_jaccard(pairs).withColumnsRenamed(PAIR_COLUMN_NAMES)


def approx_similar_repos(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.4,
    min_contributors: int = 5,
) -> DataFrame:
    """Return repository pairs whose contributor sets have a Jaccard similarity >= `threshold`.

    Prefix filtering avoids computing every overlap: only repositories that share one of their
    least frequent contributors are compared. This produces no false negatives.
    """
    pairs = find_similar_pairs(
        read_contributor_sets(spark, data_dir), threshold, min_contributors
    )
    return pairs.withColumnsRenamed(PAIR_COLUMN_NAMES)


def repo_communities(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED_CONTRIBUTORS
) -> DataFrame:
    """Detect communities among repositories with overlapping contributors.

    Edges are weighted by Jaccard similarity. This prevents a very large repository, which shares
    a few contributors with nearly all others, from merging them into a single community.
    """
    overlaps = repo_contributor_overlap(spark, data_dir, min_shared)
    weighted_edges = overlaps.selectExpr(
        "repo_id_a AS src", "repo_id_b AS dst", "jaccard AS weight"
    )
    edges = materialize(weighted_edges, "overlaps")
    degrees = (
        symmetrize_edges(edges).groupBy("src").count().toDF("repo_id", "linked_repos")
    )
    communities = modularity_communities(edges).toDF(
        "repo_id", "community_id", "community_size"
    )
    return degrees.join(communities, "repo_id")
