"""Influence ranking on the author-repository commit graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count_distinct, lit, split

from forgelake.functions.text import is_human_login
from forgelake.operators.graphs import page_rank
from forgelake.sources.tables import read_table


def repo_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for authors and repositories, weighting edges by distinct commit count.

    Unlike a commit count, this rewards a repository for attracting authors who are influential
    elsewhere. Bots are excluded. The scores sum to 1.
    """
    edges = (
        read_table(spark, data_dir, "raw_commits")
        .where(is_human_login("author_login"))
        .groupBy("author_login", "repo_id")
        .agg(count_distinct("sha").alias("weight"))
        .select(
            concat_ws(":", lit("author"), "author_login").alias("src"),
            concat_ws(":", lit("repo"), "repo_id").alias("dst"),
            "weight",
        )
    )
    node_parts = split("node", ":", 2)
    return page_rank(edges, iterations, damping).select(
        node_parts[0].alias("node_kind"), node_parts[1].alias("node_key"), "score"
    )
