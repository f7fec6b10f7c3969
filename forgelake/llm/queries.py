"""Jobs that run the corpus operators on the tables in a data directory, with production settings.

The tables are `documents` (`doc_id`, `text`, ...), `benchmark` (`item_id`, `text`) and `labels`
(`doc_id`, `toxic`). Each job returns metrics and checksums instead of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from forgelake.llm.columns import select_keyed_texts, stored
from forgelake.llm.context_mixing import score_with_mixing_model, train_mixing_model
from forgelake.llm.decontamination import find_contamination
from forgelake.llm.jaccard_join import jaccard_join
from forgelake.llm.line_dedup import apply_keep_bitmaps, build_line_keep_bitmaps
from forgelake.llm.packing import pack_pieces, tokenize_into_pieces
from forgelake.llm.quality_classifier import score_quality, train_quality_model
from forgelake.llm.quality_rules import apply_quality_rules
from forgelake.llm.sharding import assign_shards
from forgelake.llm.tokenizing import TextEncoder
from forgelake.llm.toxicity import score_toxicity, train_toxicity_model
from forgelake.llm.unigrams import score_with_unigrams
from forgelake.sources.tables import table_path

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    groups = jaccard_join(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram that also occurs in a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on an 80% split."""
    docs = select_keyed_texts(read_corpus_table(spark, data_dir)).select(
        "*", _is_in_fold(5, 1)
    )
    train_docs = docs.where("NOT held_out")
    base_scores = stored(
        score_with_unigrams(docs, train_docs, ["doc_key", "doc_id", "held_out"]),
        "base-scores",
    )
    mixing_scores = score_with_mixing_model(
        docs, train_mixing_model(train_docs), keep=["doc_key"]
    )
    scores = base_scores.join(mixing_scores.dropDuplicates(["doc_key"]), "doc_key")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize every document and pack the pieces into 4,096-token sequences."""
    docs = read_corpus_table(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, TextEncoder(tokenizer), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    pieces = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document and return a digest of each remaining text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduped = apply_keep_bitmaps(docs, build_line_keep_bitmaps(docs), counts=True)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document. `base_failed` flags length or repetition failures."""
    base_rules = array(lit("too_short"), lit("repeated_phrases"))
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scores = score_toxicity(docs, train_toxicity_model(docs, labels))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 8, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size. `slot` is the position within the shard.

    Assignment depends on byte sizes rather than ids, so `grown_shard` cannot be known in advance
    and is always null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir), n_shards, map_folder
    ).selectExpr(
        *[
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ],
        *["int(NULL) AS grown_shard", "virtual_slot", "map_version"],
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a weakly supervised model that needs no labels."""
    docs = read_corpus_table(spark, data_dir)
    return score_quality(docs, train_quality_model(docs))


def _is_in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")
