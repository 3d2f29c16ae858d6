"""Predefined corpus queries. Each runs one operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from hourgrid.llm.embedding_dedup import embedding_duplicate_groups
from hourgrid.llm.language_id import fit_language_model, identify_languages
from hourgrid.llm.line_dedup import remove_repeated_lines
from hourgrid.llm.mixing import MixPlan, mix_sources, assign_schedules_round_robin
from hourgrid.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from hourgrid.llm.packing import pack_pieces
from hourgrid.llm.substring_dedup import remove_repeated_passages
from hourgrid.llm.suffix_dedup import remove_repeated_bytes
from hourgrid.llm.tables import read_table
from hourgrid.llm.tokens import Vocabulary, tokenize_documents

SEQUENCE_TOKENS = 4096

# Weights at the start, middle and end of training. The schedules integrate to 5, 2 and 1.
_SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 0.75, 2))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


def standard_mix(docs: DataFrame, whole_documents: bool = False) -> MixPlan:
    """Plan a mix of 1.5 times the corpus, with at most two epochs per source and round-robin weights of 5, 2 and 1."""
    return mix_sources(
        docs,
        assign_schedules_round_robin(*_SCHEDULES),
        volume=1.5,
        max_epochs=2,
        whole_documents=whole_documents,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and a representative flag."""
    return embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document, and report the removed positions."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_lines=1
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "runs", "text")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training order under :func:`standard_mix`."""
    usage = standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings that also occur elsewhere, and hash the remaining bytes."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    )
    span_count = size("spans").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score from a model trained without the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% Jaccard similarity over four-word shingles, and flag each group's representative."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's slot and a checksum of its token ids."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"),
        load_word_vocabulary(),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    """Return a predicate for the holdout split: 20% of documents by id hash, plus all with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
