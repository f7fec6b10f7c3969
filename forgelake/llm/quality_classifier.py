"""A weakly supervised quality classifier trained on heuristics, not labels (Ratner et al., 2016).

Overlapping labeling functions (LFs) vote on every document. Expectation-maximization estimates each
LF's accuracy from their agreement, which turns the votes into a probability of good quality. These
soft labels train a linear scorer on hashed features, which also scores documents no LF covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from forgelake.llm.arrays import Ragged, hash_to_bucket, splitmix64
from forgelake.llm.columns import let, text_or_empty
from forgelake.llm.linear import FEATURE_SCHEMA, LinearScorer, SparseRows, fit_logistic
from forgelake.llm.quality_rules import Rule, compute_text_counts
from forgelake.llm.tasks import Columns, map_texts
from forgelake.llm.words import TokenizedTexts, to_utf8_bytes

GOOD, BAD = 1, -1
FEATURE_BITS = 16
# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MAX_EM_STEPS = 500
WEIGHT_DECAY = 0.01
# Lowercase letters, uppercase letters and digits each form one class. Non-ASCII counts as lowercase.
BYTE_CLASSES = np.arange(256, dtype=np.uint64)
BYTE_CLASSES[128:] = ord("a")
for first, last in (b"az", b"AZ", b"09"):
    BYTE_CLASSES[first : last + 1] = first


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that emits `vote` if a text satisfies all its rules and abstains otherwise."""

    name: str
    vote: int
    rules: tuple[Rule, ...]


def _make_labeling_function(
    name: str, vote: int, *conditions: tuple
) -> LabelingFunction:
    return LabelingFunction(
        name, vote, tuple(Rule(name, *condition) for condition in conditions)
    )


# Each condition is (numerator count, denominator count or None, minimum, optional maximum).
_HAS_WORDS = ("n_words", None, 1)
_HAS_STOP_WORDS = ("n_stop_words", "n_words", 0.1)
_HAS_VARIED_WORDS = ("n_distinct_words", "n_words", 0.55)
_HAS_SENTENCES = ("n_sentence_ends", "n_words", 0.02, 0.3)
_HAS_FEW_SYMBOLS = ("n_symbols", "n_words", 0, 0.05)
_IS_SHORT = ("n_words", None, 1, 100)
_HAS_MIN_LENGTH = ("n_words", None, 20)

LABELING_FUNCTIONS = (
    _make_labeling_function("symbols", BAD, _HAS_WORDS, ("n_symbols", "n_words", 0.2)),
    _make_labeling_function(
        "shouting", BAD, _HAS_WORDS, ("n_capitals", "word_chars", 0.4)
    ),
    _make_labeling_function(
        "monotonous", BAD, _HAS_WORDS, ("n_distinct_words", "n_words", 0, 0.2)
    ),
    _make_labeling_function(
        "stammering", BAD, _IS_SHORT, ("n_distinct_words", "n_words", 0, 0.5)
    ),
    _make_labeling_function(
        "no_stop_words", BAD, _HAS_MIN_LENGTH, ("n_stop_words", "n_words", 0, 0.04)
    ),
    _make_labeling_function(
        "exclamations", BAD, _HAS_MIN_LENGTH, ("n_sentence_ends", "n_words", 0.5)
    ),
    _make_labeling_function(
        "repeated_lines", BAD, _HAS_WORDS, ("n_dup_lines", "n_lines", 0.5)
    ),
    _make_labeling_function(
        "grammatical", GOOD, _HAS_MIN_LENGTH, _HAS_STOP_WORDS, _HAS_VARIED_WORDS
    ),
    _make_labeling_function(
        "sentences",
        GOOD,
        _HAS_WORDS,
        _HAS_SENTENCES,
        _HAS_VARIED_WORDS,
        _HAS_FEW_SYMBOLS,
    ),
    _make_labeling_function(
        "article",
        GOOD,
        ("n_distinct_words", None, 200),
        _HAS_STOP_WORDS,
        _HAS_SENTENCES,
    ),
)


@dataclass(frozen=True)
class QualityModel:
    """The trained scorer and the estimated accuracy of each labeling function."""

    scorer: LinearScorer
    accuracies: dict[str, float]


def train_quality_model(
    docs: DataFrame,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_rows: int = 20_000,
    sample_bytes: int = 1 << 25,
) -> QualityModel:
    """Estimate LF accuracies on every `text`, then fit the scorer to the posterior labels.

    The scorer is trained on a hash-based sample of whole texts: about `sample_bytes` in total and
    at most `max_rows` rows. Null texts are treated as empty and duplicates count each time. Empty
    input gives a scorer that predicts 0.5.
    """
    docs = docs.select(
        xxhash64("doc_id", "text").alias("draw"), text_or_empty().alias("text")
    )
    votes = _compute_votes(lfs).alias("votes")
    # Safe to collect: there are at most 2 ** len(lfs) distinct vote patterns.
    patterns = (
        docs.groupBy(votes).agg(count("*"), F.sum(octet_length("text"))).toArrow()
    )
    counts, byte_sizes = (column.to_numpy() for column in patterns.columns[1:])
    accuracies = estimate_accuracies(
        _votes_to_matrix(patterns["votes"], len(lfs)), counts
    )

    fraction = min(
        max_rows / max(counts.sum(), 1), sample_bytes / max(byte_sizes.sum(), 1)
    )
    sample = docs.where(pmod("draw", lit(2**40)) < fraction * 2**40).select("*", votes)
    keep_cols = ["draw", "votes"]
    rows = map_texts(
        sample,
        lambda texts: _extract_features(texts).columns(),
        FEATURE_SCHEMA,
        keep_cols,
    )
    rows = rows.orderBy("draw").limit(max_rows).toArrow()
    targets = compute_posteriors(_votes_to_matrix(rows["votes"], len(lfs)), accuracies)
    scorer = fit_logistic(
        SparseRows.from_table(rows),
        targets,
        1 << FEATURE_BITS,
        lambda w: WEIGHT_DECAY * w,
        0.5,
    )
    names = [lf.name for lf in lfs]
    return QualityModel(scorer, dict(zip(names, accuracies.tolist())))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and `kept` flag (`score >= threshold`).

    Null or blank texts score 0. Rows are scored independently, so ids may be null or duplicated.
    """

    def score_batch(texts: pa.Array) -> Columns:
        rows = _extract_features(texts)
        return [model.scorer.probabilities(rows) * (rows.features.sizes > 0)]

    scores = map_texts(docs, score_batch, "score double", ["doc_id"])
    return scores.withColumn("kept", col("score") >= threshold)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each LF's accuracy when it does not abstain, from vote patterns and their counts.

    Assumes that LFs make independent errors and are no worse than chance.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    n_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(MAX_EM_STEPS):
        n_good = counts * compute_posteriors(votes, accuracies)
        n_correct = n_good @ (votes == GOOD) + (counts - n_good) @ (votes == BAD)
        previous = accuracies
        accuracies = np.maximum(
            (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / n_votes, 0.5
        )
        if np.allclose(accuracies, previous, rtol=0, atol=1e-7):
            break
    return accuracies


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of good quality per row of votes, given a uniform prior."""
    return 0.5 + 0.5 * np.tanh(0.5 * votes @ np.log(accuracies / (1 - accuracies)))


def _compute_votes(lfs: Sequence[LabelingFunction]) -> Column:
    def apply_lf(lf: LabelingFunction, counts: Column) -> Column:
        all_rules_met = reduce(and_, (rule.is_met(counts) for rule in lf.rules))
        return when(all_rules_met, lf.vote).otherwise(0)

    counts = compute_text_counts([rule for lf in lfs for rule in lf.rules])
    return let(
        counts, lambda row_counts: array(*(apply_lf(lf, row_counts) for lf in lfs))
    )


def _votes_to_matrix(votes: pa.ChunkedArray, n_lfs: int) -> np.ndarray:
    return Ragged.from_arrow(votes).values.reshape(-1, n_lfs)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features, each valued at the square root of its per-word frequency in the text.

    Every word contributes three features: its hash, its word shape, and its log-bucketed term
    frequency crossed with the log-bucketed text length.
    """
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_bytes = np.frombuffer(b" ".join([b"", *to_utf8_bytes(texts), b""]), np.uint8)
    char_classes = BYTE_CLASSES[
        text_bytes[np.stack([words.starts, words.starts + 1, words.ends - 1])]
    ]
    shapes = char_classes[0] | char_classes[1] << 8 | char_classes[2] << 16

    _, term_freqs = hashes.tallied()
    exponents = np.frexp(
        [np.repeat(term_freqs, term_freqs), np.repeat(hashes.sizes, hashes.sizes)]
    )[1]
    freq_codes = (exponents[0] << 8 | np.minimum(exponents[1], 10)).astype(np.uint64)

    buckets = hash_to_bucket(
        np.column_stack([hashes.values, splitmix64(shapes), splitmix64(freq_codes, 1)]),
        FEATURE_BITS,
    )
    features, counts = Ragged(
        buckets.astype(np.int32).ravel(), 3 * words.offsets
    ).tallied()
    return SparseRows(
        features, np.sqrt(counts / np.repeat(hashes.sizes, features.sizes))
    )
