"""Set similarity join using prefix filtering. Input sets are distinct (`set_id`, `item`) rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from forgelake.operators.joins import lookup_join, materialize_for_size_estimate
from forgelake.operators.overlap import SELF_JOIN_ROWS_PER_BUCKET, with_jaccard
from forgelake.sources.storage import materialize

# Number of hash buckets used to break ties between equally frequent items.
TIE_BREAK_BUCKETS = 1024


def find_similar_pairs(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return all pairs `a` < `b` of sets with size >= `min_size` and `jaccard` >= `threshold`."""
    pairs = materialize(
        generate_candidate_pairs(members, threshold, min_size), "candidates"
    )
    items_of_a = lookup_join(
        members.select(col("set_id").alias("a"), "item"), pairs, ["a"]
    )
    items_of_b = members.select(col("set_id").alias("b"), "item")
    shared_items = items_of_a.join(items_of_b, ["b", "item"], "left_semi")
    overlaps = shared_items.groupBy(*pairs.columns).agg(count("*").alias("shared"))
    similar_pairs = with_jaccard(overlaps).where(col("jaccard") >= threshold)
    return similar_pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
    )


def generate_candidate_pairs(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return distinct candidates `a`, `b` with `size_a` <= `size_b`, covering all similar pairs.

    With items ordered by ascending frequency, two similar sets must share an item in their prefixes
    (Xiao et al., WWW 2008): for threshold t, their overlap is at least t of the larger set and
    2t / (1 + t) of the smaller one. Very frequent items sort last, so they generate candidates only
    for sets that consist mostly of such items.
    """

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        return col("size") - col("before") >= col("size") * min_overlap_ratio - 1e-9

    prefixes = _rank_items_by_frequency(members).where(
        (col("size") >= min_size) & is_in_prefix(threshold)
    )
    prefixes = materialize(prefixes, "prefixes")
    set_sort_key = struct("size", "set_id")
    larger = prefixes.select("item", set_sort_key.alias("larger"))
    smaller = prefixes.where(is_in_prefix(2 * threshold / (1 + threshold)))
    smaller = smaller.select("item", set_sort_key.alias("smaller"))
    return (
        lookup_join(larger, smaller, ["item"], rows_per_slice=SELF_JOIN_ROWS_PER_BUCKET)
        .where(col("smaller") < col("larger"))
        .where(col("smaller.size") / col("larger.size") >= threshold)
        .select("smaller.*", "larger.*")
        .toDF("size_a", "a", "size_b", "b")
        .distinct()
    )


def _rank_items_by_frequency(members: DataFrame) -> DataFrame:
    """Return items found in multiple sets, with the set's `size` and the item's position in it.

    The position, `before`, is a lower bound on the number of preceding items. Items are counted per
    frequency bucket instead of sorted, so even a very large set is cheap for a single task.
    """
    shared_items = (
        members.groupBy("item").agg(count("*").alias("sets")).where("sets > 1")
    )
    tie_breaker = pmod(xxhash64("item"), lit(TIE_BREAK_BUCKETS))
    item_buckets = materialize_for_size_estimate(
        shared_items.select(
            "item", (col("sets") * TIE_BREAK_BUCKETS + tie_breaker).alias("class")
        )
    )
    items = materialize(lookup_join(members, item_buckets, ["item"], "left"), "items")
    set_window = Window.partitionBy("set_id")
    bucket_offsets = (
        items.groupBy("set_id", "class")
        .count()
        .select(
            "set_id",
            "class",
            F.sum("count").over(set_window).alias("size"),
            (F.sum("count").over(set_window.orderBy("class")) - col("count")).alias(
                "before"
            ),
        )
    )
    return items.join(bucket_offsets, ["set_id", "class"]).drop("class")
