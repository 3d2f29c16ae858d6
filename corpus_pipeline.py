"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the document schema.
Each stage's output is materialized as Parquet, so an executor failure recomputes at most part of one stage.
Empty input produces empty output, and extra columns pass through each stage unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from hourgrid.llm.language_id import fit_language_model, filter_by_language_score
from hourgrid.llm.line_dedup import remove_repeated_lines
from hourgrid.llm.near_dedup import near_duplicate_groups
from hourgrid.llm.packing import pack_documents
from hourgrid.llm.queries import SEQUENCE_TOKENS, standard_mix, load_word_vocabulary
from hourgrid.llm.tables import hash_join_on_doc_id, deduplicate_by_key, read_table
from hourgrid.storage.scratch import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop texts that are null, have no letters or match no known language.

    Each row is scored on its text alone, regardless of nulls or duplicates in other columns.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose every line are dropped, as are rows with a null ``doc_id``. Null and blank texts are kept.
    For a duplicate ``doc_id``, the row with the greatest text is kept.
    """
    passthrough = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough.alias("others"))
    )
    row = (
        col("others")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each group of documents that share 80% of their five-word shingles.

    Null and blank texts are kept, and rows with a null ``doc_id`` are dropped. For a duplicate ``doc_id``, the row
    with the greatest text is kept.
    """
    return hash_join_on_doc_id(
        deduplicate_by_key(docs, "doc_id", "text"),
        near_duplicate_groups(docs).filter("NOT kept"),
        "anti",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents zero, one or two times according to the curriculum, and return them in training order.

    Rows with a null or blank text or a null ``doc_id`` are never sampled. Rows that share a ``doc_id`` count as one
    document.
    """
    return standard_mix(docs, whole_documents=True).arrange(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, returning each segment's token ids and sequence position.

    Sequences are numbered in input order, which is the curriculum order. Null text is treated as empty.
    """
    return pack_documents(docs, load_word_vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
