"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the data directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from forgelake.llm.columns import stored
from forgelake.llm.decontamination import drop_contaminated
from forgelake.llm.jaccard_join import drop_near_duplicates
from forgelake.llm.line_dedup import drop_repeated_lines
from forgelake.llm.packing import pack_pieces, tokenize_into_pieces
from forgelake.llm.quality_rules import WORD_PATTERN, drop_low_quality
from forgelake.llm.queries import EOS_TOKEN_ID, SEQUENCE_LENGTH, read_corpus_table
from forgelake.llm.tokenizing import TextEncoder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute `n_chars`.

    Rows with no words left are dropped, which also removes exact duplicates of a document.
    """
    deduped_df = drop_repeated_lines(docs).where(col("text").rlike(WORD_PATTERN))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Duplicate rows collapse to one. Texts without words match nothing, so they are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `ids` and position in a 4,096-token sequence.

    `packing.build_sequences` turns these rows into padded sequences. A null or empty text produces
    one chunk containing only the EOS token.
    """
    chunks_df = tokenize_into_pieces(docs, TextEncoder(), SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
