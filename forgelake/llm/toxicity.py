"""Toxicity classifier trained with a counterfactual fairness penalty on identity terms.

Labelled toxic text often names the groups it attacks, so a plain classifier learns to treat the
identity terms themselves as toxic. To reduce this bias, each labelled sentence with an identity
term is paired with counterfactuals that name another group, and the logit difference is penalised
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    explode,
    lower,
    split,
    xxhash64,
)

from forgelake.llm.arrays import Ragged, hash_to_bucket, splitmix64
from forgelake.llm.columns import stored, text_or_empty
from forgelake.llm.linear import FEATURE_SCHEMA, LinearScorer, SparseRows, fit_logistic
from forgelake.llm.sketches import sum_bucket_counts
from forgelake.llm.tasks import (
    Batches,
    Columns,
    flat_map_texts,
    map_texts,
    split_text_batches,
)
from forgelake.llm.words import ALPHANUMERIC_TABLE, LOW_BYTE_MASKS, TokenizedTexts

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "hispanic"),
    ("american", "mexican", "chinese", "indian", "nigerian", "german", "french"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
FEATURE_BITS = 22
# Byte lengths of the word prefixes used as extra features, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Significance threshold for the G-statistic, which is chi-squared with one degree of freedom.
MIN_EVIDENCE = 12
# Minimum frequency ratio. If toxic texts are slightly longer, every common word skews toxic.
MIN_RATIO = 1.5
# Constant logit used when the training data has no toxic examples.
UNTRAINED_LOGIT = -5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear scorer and its broadcast lookup table from hash bucket to feature index."""

    numbers: Broadcast
    scorer: LinearScorer


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    sparsity: float = 2.0,
    max_rows: int = 50_000,
) -> ToxicityModel:
    """Train a model on the `text` of the documents in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_rows` labels are sampled by id hash. Labels containing a null are dropped, and an
    id with conflicting labels counts as toxic. `fairness` scales the counterfactual penalty
    relative to the label loss, and `sparsity` scales the L1 penalty on weakly predictive features.

    Features are a text's distinct words and their stems. Weights are non-negative, so benign text
    around an insult cannot lower its score. With no toxic labels, nothing scores as toxic.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("int") != 0).cast("int").alias("toxic"))
    labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(labels), "doc_id"
    )
    sample = stored(sample.drop("doc_id"), "toxicity-sample")

    feature_index, log_ratios = _select_features(sample)
    feature_index = docs.sparkSession.sparkContext.broadcast(feature_index)
    rows = map_texts(
        sample,
        lambda t: _build_feature_rows(t, feature_index).columns(),
        FEATURE_SCHEMA,
        ["toxic"],
    )
    rows = rows.toArrow()
    targets = rows["toxic"].to_numpy()
    if not targets.any():
        return ToxicityModel(feature_index, LinearScorer(np.zeros(0), UNTRAINED_LOGIT))
    delta_table = _compute_counterfactual_deltas(
        sample, identity_terms, feature_index
    ).toArrow()
    deltas = SparseRows.from_table(delta_table)
    penalty_weights = fairness * delta_table["weight"].to_numpy()

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        logit_gaps = deltas.times(weights)
        fairness_gradient = deltas.transposed_times(
            2 * penalty_weights * logit_gaps, len(weights)
        )
        return fairness_gradient + (sparsity + weights / log_ratios) / log_ratios**2

    rows = SparseRows.from_table(rows)
    scorer = fit_logistic(
        rows, targets, len(log_ratios), penalty_gradient, 0.2, least_weight=0
    )
    return ToxicityModel(feature_index, scorer)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

    A null or empty text gets the model's minimum score. Rows are scored independently, so ids may
    be null or duplicated.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return [model.scorer.probabilities(_build_feature_rows(texts, model.numbers))]

    return map_texts(docs, score_batch, "score double", ["doc_id"], 1 << 21)


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return a lowercased copy of the sentence for each possible identity term swap."""
    parts = re.split(r"(\w+)", sentence.lower())
    return [
        "".join(
            {term: replacement, replacement: term}.get(part, part) for part in parts
        )
        for term_group in identity_terms
        for term in term_group
        if term in parts
        for replacement in term_group
        if replacement != term
    ]


def _hash_features(texts: pa.Array | Sequence[str]) -> tuple[Ragged, Ragged]:
    """Return the distinct word ids of each text and the hash buckets of each word id."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    word_ids, unique_hashes = pd.factorize(hashes.values)
    occurrence_idx = np.zeros(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    stems = splitmix64(
        words.first_bytes()[occurrence_idx, None] & LOW_BYTE_MASKS[list(STEM_LENGTHS)]
    )
    feature_mask = (words.ends - words.starts)[occurrence_idx, None] > (
        0,
        *STEM_LENGTHS,
    )
    buckets = hash_to_bucket(
        np.column_stack([unique_hashes, stems])[feature_mask], FEATURE_BITS
    )
    return hashes.with_values(word_ids).distinct(), Ragged.of_sizes(
        buckets, feature_mask.sum(axis=1)
    )


def _build_feature_rows(
    texts: pa.Array | Sequence[str], feature_index: Broadcast
) -> SparseRows:
    """Build binary feature vectors, so a feature counts once regardless of text length."""
    word_ids, buckets = _hash_features(texts)
    feature_ids = feature_index.value[buckets.values]
    by_word = (
        buckets.with_values(feature_ids).where(feature_ids >= 0).take(word_ids.values)
    )
    features = Ragged(by_word.values, by_word.offsets[word_ids.offsets]).distinct()
    return SparseRows(features, np.ones(len(features.values), np.float32))


def _select_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Index the hash buckets that are significantly more frequent in toxic texts; others get -1.

    Also returns the log ratio of toxic to non-toxic document frequency for each selected bucket.
    """

    def emit_increments(batches: Batches) -> Iterator[tuple[np.ndarray, int]]:
        for batch in split_text_batches(batches, 1 << 21):
            word_ids, buckets = _hash_features(batch["text"])
            by_word = buckets.take(word_ids.values)
            doc_buckets = Ragged(
                by_word.values, by_word.offsets[word_ids.offsets]
            ).distinct()
            yield 2 * doc_buckets.values + batch["toxic"].to_numpy()[
                doc_buckets.rows
            ], 1

    counts = sum_bucket_counts(sample, emit_increments, 2 << FEATURE_BITS).reshape(
        -1, 2
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    class_counts = np.array([class_counts.get(0, 0), class_counts.get(1, 0)]) + 0.5
    buckets = np.flatnonzero(counts[:, 1])
    doc_freqs = counts[buckets] + 0.25
    observed = np.stack([doc_freqs, class_counts - doc_freqs], axis=1)
    expected = observed.sum(axis=2, keepdims=True) * class_counts / class_counts.sum()
    g_statistics = 2 * (observed * np.log(observed / expected)).sum(axis=(1, 2))
    log_ratios = np.diff(np.log(doc_freqs / class_counts))[:, 0]
    is_selected = (g_statistics >= MIN_EVIDENCE) & (log_ratios >= np.log(MIN_RATIO))
    feature_index = np.full(1 << FEATURE_BITS, -1, np.int32)
    feature_index[buckets[is_selected]] = np.arange(is_selected.sum())
    return feature_index, log_ratios[is_selected]


def _compute_counterfactual_deltas(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]], feature_index: Broadcast
) -> DataFrame:
    """Return each distinct feature delta caused by an identity term swap, with its total `weight`.

    The weights of one sentence's counterfactuals sum to 1.
    """

    def compute_deltas(sentences: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        changed_features, signs, weights = [], [], []
        for sentence in sentences.to_pylist():
            counterfactuals = generate_counterfactuals(sentence, identity_terms)
            features = _build_feature_rows(
                [sentence.lower(), *counterfactuals], feature_index
            ).features
            original, *variants = np.split(features.values, features.offsets[1:-1])
            for variant in variants:
                changed_features.append(np.setxor1d(original, variant))
                signs.append(
                    np.where(np.isin(changed_features[-1], original), 1, -1).astype(
                        np.float32
                    )
                )
                weights.append(1 / len(variants))
        yield np.zeros(len(weights), int), [changed_features, signs, weights]

    terms = [term for term_group in identity_terms for term in term_group]
    has_identity_term = exists(
        split(lower("text"), r"(?U)\W+"), lambda word: word.isin(terms)
    )
    sentences = sample.select(explode(split("text", r"[.!?\n]+")).alias("text"))
    schema = f"{FEATURE_SCHEMA}, weight double"
    deltas = flat_map_texts(
        sentences.where(has_identity_term), compute_deltas, schema, []
    )
    return deltas.groupBy("features", "amounts").agg(F.sum("weight").alias("weight"))
