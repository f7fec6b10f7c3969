"""Set overlap join. Input sets are represented as distinct (`set_id`, `item`) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from forgelake.operators.joins import lookup_join, materialize_for_size_estimate
from forgelake.operators.ranking import top_per_group
from forgelake.sources.storage import materialize

# An item that appears in more sets than this is considered frequent.
MAX_RARE_ITEM_FREQUENCY = 20
# Maximum number of frequent items that each set withholds from probing.
MAX_WITHHELD_ITEMS = 8
# Self-joins have a high fan-out, so they use smaller salt buckets than regular lookup joins.
SELF_JOIN_ROWS_PER_BUCKET = 1_000


def find_overlapping_pairs(
    members: DataFrame,
    min_overlap: int,
    max_rare_frequency: int = MAX_RARE_ITEM_FREQUENCY,
    max_withheld: int = MAX_WITHHELD_ITEMS,
) -> DataFrame:
    """Return exactly the set pairs `a` < `b` that have at least `min_overlap` items in common.

    Each pair includes its overlap count, `shared`, and its set sizes, `size_a` and `size_b`.

    A naive self-join on item would be quadratic in the highest item frequency. Instead, each set
    withholds its most frequent items, as in prefix filtering (Chaudhuri et al., ICDE 2006), and
    probes for candidates only with the rest. Items withheld by both sets are missed by that join
    and are counted afterwards by intersecting the two short arrays.

    Sets that share only withheld items are joined on combinations of `min_overlap` such items, as
    in the size-aware join of Deng et al. (SIGMOD 2018), so every such match belongs in the result.

    `max_rare_frequency` and `max_withheld` shift work between the two strategies and never affect
    the result.
    """
    sets = materialize(
        _summarize_sets(members, min_overlap, max_rare_frequency, max_withheld), "sets"
    )
    pairs = materialize(
        _pair_by_shared_item(members, sets)
        .unionByName(_pair_by_withheld_combination(sets, min_overlap))
        .groupBy("a", "b")
        .agg(
            F.sum("found").alias("found"),
            F.max("hidden_at_most").alias("hidden_at_most"),
        )
        .where(col("found") + col("hidden_at_most") >= min_overlap),
        "pairs",
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, sets.toDF(side, f"size_{side}", f"held_{side}"), [side]
        )
    shared_count = col("found") + size(array_intersect("held_a", "held_b"))
    overlaps = pairs.select("a", "b", shared_count.alias("shared"), "size_a", "size_b")
    return overlaps.where(col("shared") >= min_overlap)


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add the `jaccard` similarity: intersection size divided by union size."""
    union_size = col("size_a") + col("size_b") - col("shared")
    return pairs.withColumn("jaccard", col("shared") / union_size)


def _summarize_sets(
    members: DataFrame, min_size: int, max_rare_frequency: int, max_withheld: int
) -> DataFrame:
    """Return `set_id`, `size` and sorted withheld items (`held`) for sets of `min_size` or more."""
    frequent_items = materialize_for_size_estimate(
        members.groupBy("item").count().where(col("count") > max_rare_frequency)
    )
    most_frequent_first = [desc("count"), asc("item")]
    candidates = lookup_join(members, frequent_items, ["item"])
    withheld_items = (
        top_per_group(candidates, ["set_id"], most_frequent_first, max_withheld, "rank")
        .groupBy("set_id")
        .agg(sort_array(collect_list("item")).alias("held"))
    )
    return (
        members.groupBy("set_id")
        .agg(count("*").alias("size"))
        .where(col("size") >= min_size)
        .join(withheld_items, "set_id", "left")
        .withColumn("held", coalesce("held", array()))
    )


def _pair_by_shared_item(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set pair and shared item, excluding items withheld by both sets."""
    flagged_members = materialize(
        lookup_join(members, sets, ["set_id"]).select(
            "item",
            "set_id",
            size("held").alias("holds"),
            array_contains("held", col("item")).alias("is_held"),
        ),
        "members",
    )
    probes = (
        flagged_members.where("NOT is_held")
        .drop("is_held")
        .toDF("item", "seeker", "seeker_holds")
    )
    # Deduplicate: two sets that both probe with the same item would otherwise match twice.
    dedup_condition = col("is_held") | (col("seeker") < col("set_id"))
    return (
        lookup_join(
            flagged_members, probes, ["item"], rows_per_slice=SELF_JOIN_ROWS_PER_BUCKET
        )
        .where(dedup_condition)
        .select(
            least("set_id", "seeker").alias("a"),
            greatest("set_id", "seeker").alias("b"),
            lit(1).alias("found"),
            least("holds", "seeker_holds").alias("hidden_at_most"),
        )
    )


def _pair_by_withheld_combination(sets: DataFrame, combination_size: int) -> DataFrame:
    """Return one row per set pair and combination of `combination_size` items withheld by both."""
    combinations = sets.select(
        "set_id", lit(0).alias("combination"), col("held").alias("rest")
    )
    for _ in range(combination_size):
        combinations = combinations.select(
            "*", posexplode("rest").alias("place", "item")
        ).select(
            "set_id",
            xxhash64("combination", "item").alias("combination"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
    combinations = materialize(combinations.drop("rest"), "combinations")
    # Repartition before the join, because a few rows can fan out into a very large number of pairs.
    repartitioned = combinations.repartition(
        sets.sparkSession.sparkContext.defaultParallelism, "set_id"
    )
    left = repartitioned.toDF("a", "combination")
    right = combinations.toDF("b", "combination")
    return (
        lookup_join(
            left, right, ["combination"], rows_per_slice=SELF_JOIN_ROWS_PER_BUCKET
        )
        .where("a < b")
        .select(
            "a",
            "b",
            lit(0).alias("found"),
            lit(combination_size).alias("hidden_at_most"),
        )
    )
