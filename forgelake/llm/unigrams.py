"""Smoothed word unigram model, used as the baseline for language model scores."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from forgelake.llm.arrays import Ragged
from forgelake.llm.columns import stored
from forgelake.llm.sketches import count_exact_tokens
from forgelake.llm.tasks import Columns, to_unsigned_hashes, map_texts
from forgelake.llm.words import TokenizedTexts
from forgelake.operators.joins import lookup_join

END_TOKEN = 0
SMOOTHING = 0.5


def score_with_unigrams(
    docs: DataFrame,
    train_docs: DataFrame,
    keep_cols: Sequence[str] = ("doc_id",),
    max_broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return each row's `keep_cols` with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    A text is tokenized into 64-bit word hashes (with A-Z lowercased) plus an end token; a null
    text has only the end token. If `train_docs` has N tokens, V of them distinct, a token seen c
    times has probability (c + 0.5) / (N + 0.5 (V + 1)) and is known if c > 0. `base_score` is the
    sum of the log10 probabilities, or 0 if there are no training rows.

    Counts for up to `max_broadcast_words` most frequent tokens are broadcast. The rest are joined.
    """
    counts = stored(count_exact_tokens(train_docs, _tokenize), "word-counts")
    histogram = counts.groupBy(length(F.bin("count")).alias("bits"))
    histogram = sorted(
        histogram.agg(count("*"), F.sum("count")).collect(), reverse=True
    )
    vocab_size = 0
    n_train_tokens = 0
    min_broadcast_count = 2**62
    for bits, word_count, token_count in histogram:
        vocab_size = vocab_size + word_count
        n_train_tokens = n_train_tokens + token_count
        if vocab_size <= max_broadcast_words:
            min_broadcast_count = 1 << bits - 1

    is_frequent = col("count") >= min_broadcast_count
    partial_scores = _score_frequent_tokens(docs, counts.where(is_frequent), keep_cols)
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id()), "word-scores"
    )
    rare_tokens = partial_scores.select("row", explode("other_tokens").alias("token"))
    rare_tokens = lookup_join(
        rare_tokens, counts.where(~is_frequent), ["token"]
    ).groupBy("row")
    rare_tokens = rare_tokens.agg(
        count("*").alias("n_rare"),
        F.sum(log10(col("count") + SMOOTHING)).alias("rare_logs"),
    )
    n_tokens = col("n_tokens")
    n_known = col("n_frequent") + coalesce("n_rare", lit(0))
    score = (
        col("frequent_logs")
        + coalesce("rare_logs", lit(0))
        + (n_tokens - n_known) * np.log10(SMOOTHING)
        - n_tokens * np.log10(n_train_tokens + SMOOTHING * (vocab_size + 1))
    )
    return partial_scores.join(rare_tokens, "row", "left").select(
        *keep_cols,
        n_tokens,
        n_known.alias("n_known"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        score.alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = TokenizedTexts(texts).hashes()
    return Ragged.of_sizes(
        np.insert(words.values, words.offsets[1:], END_TOKEN), words.sizes + 1
    )


def _score_frequent_tokens(
    docs: DataFrame, frequent_counts: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    tokens, counts = frequent_counts.toArrow().columns
    lookup = (
        pd.Index(to_unsigned_hashes(tokens)),
        np.log10(counts.to_numpy() + SMOOTHING),
    )
    lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def score_batch(texts: pa.Array) -> Columns:
        (index, log_counts), doc_tokens = lookup.value, _tokenize(texts)
        positions = index.get_indexer(doc_tokens.values)
        matched = doc_tokens.with_values(positions).where(positions >= 0)
        log_sums = matched.with_values(log_counts[matched.values]).sums()
        return [
            doc_tokens.sizes,
            matched.sizes,
            log_sums,
            doc_tokens.where(positions < 0),
        ]

    schema = "n_tokens bigint, n_frequent bigint, frequent_logs double, other_tokens array<bigint>"
    return map_texts(docs, score_batch, schema, keep_cols)
