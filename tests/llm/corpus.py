"""Synthetic documents and shared test helpers."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "size",
    "rank",
    "count",
    "starts",
    "group",
    "bucket",
    "position",
    "kept",
    "n_removed",
    "score",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "é \U0001d504\x00",
    "\n\nafter blank lines\r\n\n",
]


def read_texts(folder: str) -> list[str | None]:
    """Read the document texts in ``folder``, ordered by their zero-based ``doc_id``."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list | None = None,
    **columns: list,
) -> DataFrame:
    """Build a documents DataFrame with the given texts and string columns. IDs are zero-based by default.

    Also adds ``CONFLICTING_COLUMN_NAMES`` to expose column name collisions.
    """
    table = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    table |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(table)).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def add_duplicate_and_null_rows(docs: DataFrame) -> DataFrame:
    """Add three copies of each row: an exact duplicate, one with a null text and one with a null ID."""
    null_text_df = docs.withColumn("text", lit(None))
    null_id_df = docs.withColumn("doc_id", lit(None))
    return docs.union(docs).union(null_text_df).union(null_id_df).coalesce(2)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def find_flagged_spans(flags: list[bool]) -> list[dict]:
    mask = "".join("x" if flag else " " for flag in flags)
    return [{"start": run.start(), "end": run.end()} for run in re.finditer("x+", mask)]


def find_connected_components(count: int, edges: list[tuple[int, int]]) -> list[int]:
    """Label each of ``count`` nodes with the smallest node in its connected component, using union-find."""
    parents = list(range(count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(count)]
