"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. Sorted rarest first by corpus
frequency, the first few form its prefix: a passage that has none of them cannot match the window.
Only prefix shingles are joined with the corpus. Neither the benchmark nor the corpus is collected
or broadcast, and the only corpus text shuffled is the few words around each candidate match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from forgelake.llm.arrays import Ragged, hash_to_bucket, concat_ranges
from forgelake.llm.columns import (
    filter_documents,
    select_keyed_texts,
    let,
    find_consecutive_runs,
    stored,
    total_run_length,
    text_or_empty,
)
from forgelake.llm.sketches import BroadcastBloomFilter, count_hashed_tokens
from forgelake.llm.tasks import Columns, flat_map_texts
from forgelake.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    hash_shingles,
    count_windows,
)
from forgelake.operators.joins import lookup_join

FREQUENCY_BITS = 22


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document passage to a window of a benchmark item.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    passage of the same length must contain at least the fraction `containment` of the window's
    shingles, at the same positions. 1 requires an exact match; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                f"shingles must fit a window, and containment be in (0, 1]: {self}"
            )

    @property
    def share(self) -> Fraction:
        return Fraction(self.containment).limit_denominator()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Measure each document's overlap with the items (`item_id`, `text`) of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. For each
    row, returns `doc_id`, `n_words`, `n_hit` (the number of words covered by any match),
    `hit_spans` (those words as ranges), the sorted matching `item_ids`, and `doc_key`.

    Null text has no words, and an item without words has no windows. An item with a null id counts
    toward hits but is omitted from `item_ids`, and items that share an id count as one. Duplicate
    rows each get the same result. An empty benchmark produces no matches.
    """
    docs = select_keyed_texts(docs)
    prefixes = stored(_build_window_prefixes(benchmark, docs, rule), "window-prefixes")
    probes = stored(_build_probes(docs, prefixes, rule), "probes")
    matches = _find_window_matches(probes.where("token IS NOT NULL"), prefixes, rule)

    spans = collect_set(
        struct("start", (col("start") + col("length") - 1).alias("last"))
    )
    hit_positions = flatten(
        transform(spans, lambda span: sequence(span["start"], span["last"]))
    )
    hits = matches.groupBy("doc_key").agg(
        find_consecutive_runs(hit_positions).alias("hit_spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_spans, item_ids = (
        coalesce(name, array()).alias(name) for name in hits.columns[1:]
    )
    n_hit = total_run_length(hit_spans).alias("n_hit")
    docs_with_hits = probes.where("token IS NULL").join(hits, "doc_key", "left")
    return docs_with_hits.select(
        "doc_id", "n_words", n_hit, hit_spans, item_ids, "doc_key"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the documents in which `find_contamination` finds a match, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, rule).where("n_hit > 0").select("doc_key")
    )
    return filter_documents(
        docs, stored(contaminated_keys, "contaminated"), keep_listed=False
    )


def _build_window_prefixes(
    benchmark: DataFrame, docs: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return each `window`'s prefix `token`s, with their offset (`place`) and window `length`."""

    def compute_shingles(texts: pa.Array) -> Ragged:
        return hash_shingles(
            TokenizedTexts(texts, ALPHANUMERIC_TABLE).hashes(), rule.shingle_words
        )

    shingle_counts = count_hashed_tokens(docs, compute_shingles, FREQUENCY_BITS).astype(
        np.float32
    )
    shingle_counts = docs.sparkSession.sparkContext.broadcast(shingle_counts)

    def select_prefixes(texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        tokens = compute_shingles(texts)
        n_words = np.diff(words.offsets)
        n_windows = count_windows(n_words, rule.window_words)
        item_idx = np.repeat(np.arange(len(texts)), n_windows)
        start = concat_ranges(0, n_windows)
        length = np.minimum(n_words[item_idx], rule.window_words)
        n_tokens = count_windows(length, rule.shingle_words)

        first_token = tokens.offsets[item_idx] + start
        token_idx = Ragged.of_sizes(concat_ranges(first_token, n_tokens), n_tokens)
        frequency = shingle_counts.value[hash_to_bucket(tokens.values, FREQUENCY_BITS)][
            token_idx.values
        ]
        rarest_first = token_idx.with_values(
            token_idx.values[np.lexsort([frequency, token_idx.rows])]
        )
        min_overlap = -(-n_tokens * rule.share.numerator // rule.share.denominator)
        prefix = rarest_first.heads(n_tokens - min_overlap + 1)

        window_idx = prefix.rows
        first_word = (words.offsets[item_idx] + start)[prefix.rows]
        passages = words.passages(first_word, first_word + length[window_idx] - 1)
        offset = prefix.values - first_token[window_idx]
        yield item_idx[window_idx], [
            tokens.values[prefix.values],
            offset,
            length[window_idx],
            passages,
        ]

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = "token bigint, place int, length int, window string"
    return flat_map_texts(items, select_prefixes, schema, ["item_id"]).distinct()


def _build_probes(docs: DataFrame, prefixes: DataFrame, rule: MatchRule) -> DataFrame:
    """Emit one null-token row per document, and one row per shingle that may be in a prefix.

    Each candidate shingle starts at word `position`. Its `context` starts `lead` words earlier and
    covers every window-length passage that includes the shingle.
    """
    bloom_filter = BroadcastBloomFilter(prefixes.select("token"))
    widths = (
        prefixes.select(least("length", lit(rule.shingle_words))).distinct().collect()
    )
    widths, context_radius = [width for (width,) in widths], rule.window_words - 1

    def generate_probes(texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        yield np.arange(len(texts)), [hashes.sizes, *[pa.nulls(len(texts))] * 4]
        for width in widths:
            tokens = hash_shingles(hashes, width)
            candidate_idx = bloom_filter.passing(tokens.values)
            row_idx = np.searchsorted(tokens.offsets, candidate_idx, side="right") - 1
            position = candidate_idx - tokens.offsets[row_idx]
            n_words = hashes.sizes[row_idx]
            n_before = np.minimum(position, context_radius)
            n_after = np.minimum(n_words - position - 1, context_radius)
            word_idx = words.offsets[row_idx] + position
            context = words.passages(word_idx - n_before, word_idx + n_after)
            yield row_idx, [
                n_words,
                tokens.values[candidate_idx],
                position,
                n_before,
                context,
            ]

    schema = "n_words bigint, token bigint, position bigint, lead int, context string"
    return flat_map_texts(docs, generate_probes, schema, ["doc_id", "doc_key"])


def _find_window_matches(
    probes: DataFrame, prefixes: DataFrame, rule: MatchRule
) -> DataFrame:
    """Align each window on the shared token and keep it if it is in bounds and its words match."""
    start = col("position") - col("place")
    length = col("length")
    long_enough = col("n_words") >= length
    in_bounds = (start >= 0) & (start + length <= col("n_words"))

    passage = F.slice(split("context", " +"), col("lead") - col("place") + 1, length)
    word_matches = zip_with(
        passage, split("window", " +"), lambda left, right: left == right
    )
    width = least(length, lit(rule.shingle_words))
    n_shingles = length - width + 1

    def meets_containment(match_flags: Column) -> Column:
        positions = sequence(lit(1), n_shingles)
        n_matched = size(
            F.filter(positions, lambda pos: array_min(F.slice(match_flags, pos, width)))
        )
        return n_matched * rule.share.denominator >= n_shingles * rule.share.numerator

    candidates = lookup_join(probes, prefixes, ["token"])
    verified = candidates.where(
        when(long_enough & in_bounds, let(word_matches, meets_containment))
    )
    return verified.select("doc_key", "item_id", start.alias("start"), "length")
