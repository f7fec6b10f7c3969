"""Entity resolution for author aliases and repository forks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from forgelake.functions.measures import total
from forgelake.functions.text import fold_name
from forgelake.operators.frames import union_all
from forgelake.operators.graphs import connected_components
from forgelake.operators.joins import lookup_join
from forgelake.sources.storage import materialize
from forgelake.sources.tables import read_table


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logins and email addresses that co-occur on commits into author identities.

    Returns each alias (`login:...` or `email:...`, trimmed and lowercased) with its identity's
    minimum alias, alias count and distinct commit count. Author names are not used for matching,
    since too many people share the same name.
    """
    login = concat(lit("login:"), fold_name("author_login"))
    email = concat(lit("email:"), fold_name("author_email"))
    # A commit with only one alias produces a self-loop.
    src = coalesce(login, email).alias("src")
    dst = coalesce(email, login).alias("dst")
    commits = read_table(spark, data_dir, "raw_commits")
    login_email_pairs = commits.select("author_login", "author_email").distinct()
    edges = materialize(login_email_pairs.select(src, dst), "aliases").dropna()
    aliases = edges.select(
        explode(array("src", "dst")).alias("author_alias")
    ).distinct()
    members = _assign_components(aliases, "author_alias", edges, "identity_key")

    alias_counts = members.groupBy("identity_key").agg(count("*").alias("alias_count"))
    commit_counts = (
        lookup_join(
            commits.select("sha", src), members.toDF("src", "identity_key"), ["src"]
        )
        .groupBy("identity_key")
        .agg(count_distinct("sha").alias("identity_commits"))
    )
    identities = materialize(
        alias_counts.join(commit_counts, "identity_key"), "identities"
    )
    return lookup_join(members, identities, ["identity_key"])


def repo_fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories that share commits, so that their common history can be counted once.

    `own_commits` counts commits found in no other repository. Each commit is attributed to the
    lowest `repo_id` that contains it, and the other repositories link only to that one. A commit in
    n forks thus yields n edges instead of n squared, and a family's distinct commit count is a sum.
    """
    commits = read_table(spark, data_dir, "raw_commits").select("repo_id", "sha")
    min_repo_id = F.min("repo_id")
    # Only shared commits still need their sha; nulling the rest keeps the materialized data small.
    commit_owners = commits.groupBy("sha").agg(
        min_repo_id.alias("least_repo"),
        when(min_repo_id < F.max("repo_id"), col("sha")).alias("shared"),
    )
    commit_owners = materialize(commit_owners.drop("sha"), "holders")
    shared_commits = commit_owners.dropna().withColumnRenamed("shared", "sha")
    edges = lookup_join(commits, shared_commits, ["sha"]).select(
        "repo_id", "least_repo"
    )
    attributed_commits = commit_owners.selectExpr(
        "least_repo AS repo_id", "shared IS NULL AS is_own"
    )
    repos = (
        union_all([attributed_commits, commits.select("repo_id")])
        .groupBy("repo_id")
        .agg(
            count_if("is_own").alias("own_commits"),
            count("is_own").alias("credited_commits"),
        )
    )
    members = _assign_components(
        repos, "repo_id", edges.toDF("src", "dst"), "family_id"
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("family_size"),
        total("credited_commits").alias("family_commits"),
    )
    return lookup_join(members, families, ["family_id"]).select(
        "repo_id", "family_id", "family_size", "own_commits", "family_commits"
    )


def _assign_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Materialize the nodes with their connected component. Isolated nodes map to themselves."""
    joined = nodes.join(
        connected_components(edges).toDF(node_col, component_col), node_col, "left"
    )
    return materialize(
        joined.withColumn(component_col, coalesce(component_col, node_col)), "members"
    )
