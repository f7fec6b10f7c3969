"""Recommend repositories to commit authors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from forgelake.functions.dates import utc_timestamp_literal
from forgelake.functions.text import is_human_login
from forgelake.learning.features import TRAIN_CUTOFF
from forgelake.operators.frames import union_all
from forgelake.operators.graphs import symmetrize_edges
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import with_global_row_number, top_per_group
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table

MOST_POPULAR = "popular"


def recommend_repos(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    train_before: datetime = TRAIN_CUTOFF,
) -> DataFrame:
    """Recommend `count` repositories that each author had not committed to by `train_before`.

    An author's primary repository (`home`) is the one they commit to most. Two repositories are
    similar to the extent that authors with one as their primary also commit to the other. Those
    most similar to the author's primary rank first (score above 1), followed by the most popular
    as a fallback (score below 1).

    Pairing each repository only with its authors' primary repositories, rather than with all of
    their repositories, keeps the cost linear in the number of author-repository pairs.
    """
    interactions = materialize(
        read_table(spark, data_dir, "raw_commits")
        .where(
            is_human_login("author_login")
            & (col("committed_at") < utc_timestamp_literal(train_before))
        )
        .groupBy("author_login", "repo_id")
        .agg(count_distinct("sha").alias("commits")),
        "visits",
    )
    authors = interactions.groupBy("author_login").agg(
        F.min(struct(-col("commits"), "repo_id"))["repo_id"].alias("home"),
        F.count("*").alias("repos"),
    )
    authors = materialize(authors, "authors")
    author_lists = authors.select(
        "author_login",
        explode(array(col("home").cast("string"), lit(MOST_POPULAR))).alias("list"),
    )
    candidates = _get_unvisited_candidates(
        _build_ranked_lists(interactions, authors), author_lists, interactions, count
    )
    scored = candidates.groupBy("author_login", "repo_id").agg(
        F.max("score").alias("score")
    )
    order = [desc("score"), asc("repo_id")]
    recommendations = top_per_group(scored, ["author_login"], order, count, "rank")
    return recommendations.select(
        "author_login",
        col("rank").cast("int").alias("recommendation_rank"),
        "repo_id",
        "score",
    )


def _build_ranked_lists(interactions: DataFrame, authors: DataFrame) -> DataFrame:
    """Build per-repository similarity lists and a popularity list, numbered globally by `place`."""
    edges = (
        lookup_join(interactions, authors, ["author_login"])
        .where(col("repo_id") != col("home"))
        .select(col("home").alias("src"), col("repo_id").alias("dst"), "repos")
    )
    # Down-weight authors who commit to many repositories, as they are a weak similarity signal.
    similar = (
        symmetrize_edges(edges)
        .groupBy(col("src").cast("string").alias("list"), col("dst").alias("repo_id"))
        .agg((1 + F.round(F.sum(1 / col("repos")), 6)).alias("score"))
    )
    popular = interactions.groupBy("repo_id").agg(
        lit(MOST_POPULAR).alias("list"),
        (F.count("*") / (F.count("*") + 1)).alias("score"),
    )
    order = [asc("list"), desc("score"), asc("repo_id")]
    return materialize(
        with_global_row_number(union_all([similar, popular]), order, "place"), "lists"
    )


def _get_unvisited_candidates(
    ranked_lists: DataFrame,
    author_lists: DataFrame,
    interactions: DataFrame,
    count: int,
) -> DataFrame:
    """Return candidates each author has not committed to, including the top `count` of each list.

    Each of those is at most `count` positions after the start of its list or after a repository
    the author has committed to. Checking only these ranges finds them at any depth without
    scanning a full list per author.
    """
    list_starts = ranked_lists.groupBy("list").agg((F.min("place") - 1).alias("place"))
    seen = lookup_join(interactions, author_lists, ["author_login"])
    anchors = union_all(
        [
            lookup_join(author_lists, list_starts, ["list"]),
            lookup_join(seen, ranked_lists, ["list", "repo_id"]),
        ]
    )
    next_positions = explode(sequence(col("place") + 1, col("place") + count))
    positions = anchors.select("author_login", "list", next_positions.alias("place"))
    candidates = lookup_join(positions, ranked_lists, ["list", "place"])
    return candidates.join(interactions, ["author_login", "repo_id"], "left_anti")
